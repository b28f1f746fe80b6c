"""Shared interface, micro-batch handling and query execution for streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skyledger.sinks.table import KeyedTable

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


class StreamingJob(Protocol):
    """Interface for streaming jobs. ``table`` is the job's target table."""

    table: KeyedTable

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the input streams. The caller sets the checkpoint location and trigger."""

    def read(self) -> DataFrame:
        """Return the result for the data processed so far."""


def build_foreach_batch_writer(
    stream: DataFrame, batch_handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch of new or updated rows to ``batch_handler``."""
    aqe_enabled = stream.sparkSession.conf.get(_AQE_ENABLED_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query disables adaptive query execution (AQE) in its cloned session. The handler's
        # writes are regular batch jobs and need AQE to size their output files.
        with _temporary_conf(batch_df.sparkSession, _AQE_ENABLED_KEY, aqe_enabled):
            batch_handler(batch_df)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def process_available_data(
    job: StreamingJob, *streams: DataFrame, progress: str
) -> None:
    """Start a job from the checkpoint location ``progress``, process all available data and stop.

    On its first run, a stateful query creates one state store per shuffle partition configured in the session.
    """
    query = (
        job.writer(*streams)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
