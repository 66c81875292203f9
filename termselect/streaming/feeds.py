"""File stream sources and helpers for replaying historical data through a streaming job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string, lit
from pyspark.sql.types import StructType

from termselect.sources.filesystem import FileSystem
from termselect.sources.scratch import new_scratch_path
from termselect.sources.text_files import write_line_files
from termselect.streaming.job import StreamJob

DEFAULT_REPLAY_STEPS = 2

# By default, Spark ignores files whose modification time is over a week older than the newest.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def read_line_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream text files from a folder and its subfolders into the column ``line``."""
    return (
        spark.readStream.options(**_FILE_SOURCE_OPTIONS | options)
        .text(folder)
        .toDF("line")
    )


def read_table_stream(
    spark: SparkSession, folder: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    return (
        spark.readStream.options(**_FILE_SOURCE_OPTIONS | options)
        .schema(schema)
        .parquet(folder)
    )


class _StreamReplayer:
    """Moves staged partitions into a landing folder in steps, running a job after each step."""

    def __init__(self, spark: SparkSession):
        root = new_scratch_path(spark, "replay")
        self.waiting = f"{root}/waiting"
        self.landing = f"{root}/landing"
        self._files = FileSystem(spark, root)
        self._files.make_folder(self.landing)

    def folders(self) -> list[str]:
        return [name for name in self._files.names(self.waiting) if "=" in name]

    def run(
        self, job: StreamJob, stream_df: DataFrame, steps: Sequence[Sequence[str]]
    ) -> DataFrame:
        for step, partitions in enumerate(steps):
            for index, name in enumerate(partitions):
                self._files.rename(
                    f"{self.waiting}/{name}", f"{self.landing}/{step}-{index}"
                )
            job.catch_up(stream_df)
        job.finish()
        return job.result()


def replay_table(
    job: StreamJob, df: DataFrame, n_steps: int = DEFAULT_REPLAY_STEPS
) -> DataFrame:
    """Replay a DataFrame through a job in ``received_at`` order and return the final result.

    Rows are split into ``n_steps`` time ranges with roughly equal row counts. The job stops after
    each range and resumes from its checkpoint for the next.
    """
    arrival_seconds = expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01', received_at)"
    )
    probabilities = [step / n_steps for step in range(1, n_steps)]
    quantiles = df.select(arrival_seconds.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    step = sum(
        ((arrival_seconds > quantile).cast("int") for quantile in quantiles), lit(0)
    )

    replayer = _StreamReplayer(job.spark)
    binned_df = df.withColumn("step", format_string("%06d", step))
    binned_df.write.partitionBy("step").parquet(replayer.waiting)
    stream_df = read_table_stream(job.spark, replayer.landing, df.schema)
    return replayer.run(job, stream_df, [[name] for name in replayer.folders()])


def replay_line_files(
    job: StreamJob, lines_df: DataFrame, n_steps: int = DEFAULT_REPLAY_STEPS
) -> DataFrame:
    """Replay ``file_name`` and ``line`` rows as text files and return the job's final result.

    Files arrive in ``n_steps`` groups. The job stops after each group and resumes for the next.
    """
    replayer = _StreamReplayer(job.spark)
    write_line_files(lines_df, replayer.waiting)
    partitions = replayer.folders()
    bounds = [len(partitions) * step // n_steps for step in range(n_steps + 1)]
    steps = [
        partitions[start:stop]
        for start, stop in zip(bounds, bounds[1:])
        if start < stop
    ]
    return replayer.run(job, read_line_stream(job.spark, replayer.landing), steps)
