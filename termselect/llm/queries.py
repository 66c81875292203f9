"""Queries that apply each corpus operator to a full table with production settings.

Every query takes ``(spark, data_dir)``. Texts and lists are reported as SHA-256 digests so that
runs can be compared cheaply. The underlying operators return the full values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    sha2,
)

from termselect.llm.decontamination import mark_contamination
from termselect.llm.hamming_search import nearest_codes, sign_code
from termselect.llm.kernels.byte_bpe import ByteBpe
from termselect.llm.language_id import LanguageIdentifier
from termselect.llm.line_dedup import drop_repeated_lines
from termselect.llm.lm_scoring import score_texts
from termselect.llm.quality import score_quality
from termselect.llm.simhash import near_copy_groups
from termselect.llm.tokenization import round_trip
from termselect.llm.toxicity import ToxicityClassifier
from termselect.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from termselect.sources.tables import read_table, read_text_table, table_path

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def load_tokenizer(folder: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteBpe.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def held_out(n_folds: int = 5, fold: int = 0) -> Column:
    """Flag documents in the given fold, assigned by the CRC-32 of the id cast to string."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 80% split of the labels used to train the classifiers."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and report the matching items."""
    benchmark_df = spark.read.parquet(table_path(data_dir, "benchmark"))
    contamination_df = mark_contamination(
        _read_documents(spark, data_dir), benchmark_df
    )
    items_digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", "n_items", items_digest, "contaminated"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages matching no rule are allowed."""
    verdicts_df = judge_urls(
        spark.read.parquet(table_path(data_dir, "pages")), URL_RULES
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 50th embedding by Hamming distance on sign bits."""
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    codes_df = embeddings_df.select("vec_id", sign_code("embedding").alias("code"))
    return nearest_codes(codes_df.filter("vec_id % 50 = 0"), codes_df, k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the 0.3 acceptance threshold."""
    scored_df = score_quality(
        _read_documents(spark, data_dir), load_training_labels(spark, data_dir)
    )
    return scored_df.select("doc_id", held_out(), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 6/7 of the corpus."""
    return score_texts(
        _read_documents(spark, data_dir), held_out(7, 2), load_tokenizer()
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents; return line counts and the cleaned text digest."""
    cleaned_df = drop_repeated_lines(_read_documents(spark, data_dir), min_documents=10)
    cleaned_digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", cleaned_digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is at least 0.5."""
    docs = _read_documents(spark, data_dir)
    scored_df = ToxicityClassifier.fit(
        docs, load_training_labels(spark, data_dir)
    ).predict(docs)
    return scored_df.select("doc_id", held_out(), "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 2/3 of the corpus."""
    docs = _read_documents(spark, data_dir)
    is_held_out = held_out(3, 1)
    predictions_df = LanguageIdentifier.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", is_held_out, "lang_pred", "score", "ambiguous"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_copy_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    round_trip_df = round_trip(_read_documents(spark, data_dir), load_tokenizer())
    return round_trip_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


QUERIES = (
    benchmark_contamination,
    url_verdicts,
    hamming_neighbours,
    quality_scores,
    language_model_scores,
    line_dedup,
    toxicity_scores,
    language_predictions,
    simhash_groups,
    bpe_round_trip,
)
