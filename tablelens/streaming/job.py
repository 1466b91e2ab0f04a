"""Base class and shared helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablelens.sources.workspace import temporary_tables

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables are stored under one directory.

    Writes are idempotent: each micro-batch uses its batch ID as the load ID. After a restart, Spark
    replays the unfinished batch with the same ID, and tables that already committed it skip the write.
    To resume, recreate the job with the same ``folder``.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful, that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    def start(
        self,
        stream_df: DataFrame,
        n_partitions: int | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start the query, forwarding ``trigger`` to ``DataStreamWriter.trigger``.

        The first run permanently sets the number of state store partitions to ``n_partitions``,
        which defaults to the session's shuffle partition count.
        """
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _shuffle_partitions(stream_df.sparkSession, n_partitions):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream_df: DataFrame, n_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, n_partitions, availableNow=True).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            self.store(batch_df, batch_id)


def advance_state(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch whose output is already written, since the state store won't commit otherwise."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _shuffle_partitions(
    spark: SparkSession, n_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    There is no per-query option for this; a query copies the session setting when it starts.
    """
    with _query_start_lock:
        previous_value = spark.conf.get(_PARTITIONS_SETTING)
        spark.conf.set(_PARTITIONS_SETTING, n_partitions or previous_value)
        try:
            yield
        finally:
            spark.conf.set(_PARTITIONS_SETTING, previous_value)
