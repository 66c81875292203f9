"""Exact word counts for a corpus, computed without collecting the full table to the driver."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, length, log2

from termselect.llm.kernels.words import Words
from termselect.llm.tasks import bounded_batches, configure_workers
from termselect.sources.scratch import materialize

_BATCHES_PER_AGGREGATION = 4
_MAX_FREQUENT_WORD_LENGTH = 64


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = (
        Words.of(texts).values
        for batch in batches
        for texts in bounded_batches(batch[0])
    )
    for chunks in batched(words, _BATCHES_PER_AGGREGATION):
        distinct, counts = pc.value_counts(pa.chunked_array(chunks)).flatten()
        yield pa.record_batch({"word": distinct.cast(pa.binary()), "count": counts})


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``table`` of each ``word``, as normalized by ``Words``, and its ``count``."""

    table: DataFrame

    @classmethod
    def of(cls, texts: DataFrame) -> WordCounts:
        """Count the words in a single-column DataFrame. Map-side aggregation avoids hot keys."""
        configure_workers(texts.sparkSession)
        partial_counts = texts.mapInArrow(_partial_counts, "word BINARY, count BIGINT")
        return cls(
            materialize(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
            )
        )

    def totals(self) -> tuple[int, int]:
        """Return the total and distinct word counts."""
        return tuple(
            self.table.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
        )

    def frequent(self, max_words: int) -> DataFrame:
        """Return up to ``max_words`` of the most frequent words within the length limit."""
        candidates = self.table.filter(length("word") <= _MAX_FREQUENT_WORD_LENGTH)
        frequency_bucket = floor(2 * log2("count"))
        n_words = 0
        for bucket, bucket_size in sorted(
            candidates.groupBy(frequency_bucket).count().collect(), reverse=True
        ):
            n_words += bucket_size
            if n_words > max_words:
                return candidates.filter(frequency_bucket > bucket)
        return candidates
