"""Clean and tokenize raw documents for language model training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also holds the
``labels`` and ``benchmark`` tables. A stage reads the columns in ``DOCUMENT_COLUMNS`` and drops any
others. Nulls pass through, null text is treated as empty, text is never truncated, and empty input
produces empty output. Duplicate rows are retained until the near-deduplication stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from termselect.llm.decontamination import mark_contamination
from termselect.llm.line_dedup import drop_repeated_lines
from termselect.llm.quality import score_quality
from termselect.llm.queries import load_tokenizer, load_training_labels
from termselect.llm.simhash import drop_near_copies
from termselect.llm.tokenization import round_trip
from termselect.session import get_or_create_session
from termselect.sources.results import write_results
from termselect.sources.scratch import replace_materialized
from termselect.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quantile separating bad from good training labels."""
    scored = score_quality(
        docs.select(DOCUMENT_COLUMNS), load_training_labels(spark, sf_dir)
    )
    return scored.filter("predicted = 1").select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines found in ten or more documents and update ``n_chars`` for affected rows."""
    cleaned = drop_repeated_lines(docs.select(DOCUMENT_COLUMNS), min_documents=10)
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the document with the smallest id per cluster."""
    return drop_near_copies(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    flagged = mark_contamination(docs.select(DOCUMENT_COLUMNS), benchmark)
    return flagged.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, plus digests of the ids and the decoded text."""
    return round_trip(docs.select(DOCUMENT_COLUMNS), load_tokenizer()).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args(argv)
    write_results(run(get_or_create_session(), args.data), args.output)


if __name__ == "__main__":
    main()
