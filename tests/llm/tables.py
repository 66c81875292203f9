"""Helpers for building small test tables. All texts are synthetic."""

import hashlib
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "One TWO three",
    "12 345 !!!",
    "İSTANBUL Straße ÉCOLE Σίσυφος 漢字 😀 a\u00a0b\u2028c\x85d\x1ce",
    "nul\x00byte and\x0bvertical\x0ctab",
    "x" * 5000,
]

# Column names that the operators use internally, plus some that are error-prone in any DataFrame.
CONFLICTING_COLUMNS = (
    "row key lines fields fields_ leader leads earlier hits digest label place fingerprint "
    "lookup_key lookup_value N_Words n_lines score strength host rule token_ids a.b id count"
).split()


def create_df(spark, rows, schema, n_partitions=3):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_documents_df(spark, list(enumerate(texts)))


def create_documents_df(spark, rows):
    return create_df(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(row, output_columns):
    """Return whether all conflicting columns, except the operator's outputs, are unchanged."""
    values = row.asDict()
    return all(
        values[name] == "mine"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in output_columns
    )


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row[0])


def read(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=lambda row: row[0]
    )


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def generate_prose(seed, n_words, syllables="ka to mi ra su ne lo pe di gu".split()):
    """Generate sentences of random words built from ``syllables``."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(
        f"{' '.join(words[i : i + 9]).capitalize()}." for i in range(0, n_words, 9)
    )


def generate_low_quality_text(seed):
    """Generate prose corrupted with all caps, symbols or repeated words."""
    words = generate_prose(seed, 40).split()
    corruptions = (
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w}###",
        lambda w: " ".join([w] * 9),
    )
    return " ".join(map(corruptions[seed % 3], words))


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds
