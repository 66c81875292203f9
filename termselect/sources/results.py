"""Write job results as typed records and read them back."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termselect.sources.filesystem import FileSystem

FORMATS = ("parquet", "json")


def _is_result_folder(fs: FileSystem, folder: str, partition_by: str | None) -> bool:
    output_prefixes = (
        "part-",
        "_SUCCESS",
        *([f"{partition_by}="] if partition_by else []),
    )
    names = fs.names(folder)
    return not fs.is_file(folder) and all(
        name.lstrip(".").startswith(output_prefixes) for name in names
    )


def write_results(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    replace: bool = False,
    partition_by: str | None = None,
) -> DataFrame:
    """Write a DataFrame to a folder and read it back. Both formats preserve doubles exactly.

    The folder must not exist unless ``replace`` is set, in which case it may contain only a
    previous result. That result stays in place until the new write completes, and is then renamed
    to ``<folder>.replaced-<time>``. The caller is responsible for deleting this backup.
    """
    spark = df.sparkSession
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, not {file_format!r}")
    fs = FileSystem(spark, folder)
    folder_exists = fs.exists(folder)
    if folder_exists and not replace:
        raise FileExistsError(f"{folder} exists already")
    if folder_exists and not _is_result_folder(fs, folder, partition_by):
        raise FileExistsError(f"{folder} holds something other than an earlier result")

    with fs.finished_folder(folder) as staging_path:
        df.write.save(staging_path, file_format, partitionBy=partition_by)
        if folder_exists:
            now = datetime.now(timezone.utc)
            fs.rename(folder, f"{folder.rstrip('/')}.replaced-{now:%Y%m%dT%H%M%S%f}")
    return read_results(spark, folder, df.schema, file_format)


def read_results(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read saved results, failing on malformed records instead of returning null rows."""
    return spark.read.load(folder, file_format, schema, mode="FAILFAST")
