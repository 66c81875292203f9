"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termselect.operators.tokens import StopWords, tokenize
from termselect.sources.stored_tables import pin_stop_words

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, n_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count, which a query captures at startup."""
    original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, n_partitions or original_value)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one shared folder.

    A job restarted on the same folder resumes from its checkpoint. Spark may then retry the last
    batch, so ``process`` must key its writes by batch ID and depend only on earlier batches.

    Attributes:
        output_mode: Output mode of the prepared stream: ``append`` or ``complete``.
        has_small_state: Whether the state store holds only a few rows. Spark writes files for every
            state partition in every batch, so such a job is limited to one partition per core.
    """

    output_mode = "append"
    has_small_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Any state here is managed by Spark."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def finish(self) -> None:
        """Flush pending output after the input has ended and the job has stopped.

        Retry this call if it is interrupted.
        """

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``writeStream.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.process)
        )
        n_cores = self.spark.sparkContext.defaultParallelism
        with _override_shuffle_partitions(
            stream_df.sparkSession, n_cores if self.has_small_state else None
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


class TextStreamJob(StreamJob):
    """A streaming job that tokenizes reviews. It can only be resumed with the same stop list."""

    def __init__(self, spark: SparkSession, folder: str, stop_words: StopWords = ()):
        super().__init__(spark, folder)
        self._stop_words = pin_stop_words(spark, folder, stop_words)

    def tokenized(self, reviews_df: DataFrame) -> DataFrame:
        """Tokenize ``review_text`` into a new ``tokens`` column."""
        return tokenize(reviews_df, self._stop_words, text="review_text")
