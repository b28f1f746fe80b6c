"""Replay stored tables through a streaming job to simulate incoming data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sinks.files import literal
from skyledger.streaming.running import StreamingJob, process_available_data
from skyledger.workspace import new_workspace_path


class Replay:
    """Manages the input files and checkpoint of one streaming job in a dedicated directory."""

    def __init__(self, job: StreamingJob, base_dir: str):
        self._job = job
        self._folder = base_dir

    def run(self, *tables: DataFrame, n_batches: int = 3) -> None:
        """Replay entire tables in batches ordered by ``fetched_at``, restarting the query between batches."""
        for period_filter in _build_period_filters(tables[0], n_batches):
            self.deliver(*(table.filter(period_filter) for table in tables))

    def deliver(self, *batches: DataFrame) -> None:
        """Append one batch to each stream's input directory and process the new data."""
        for index, batch_df in enumerate(batches):
            batch_df.write.parquet(self._inbox(index), mode="append")
        self.resume(*batches)

    def resume(self, *tables: DataFrame) -> None:
        """Resume from the checkpoint and process pending input files, using the schemas of ``tables``."""
        spark = self._job.table.spark
        input_paths = (literal(self._inbox(index)) for index in range(len(tables)))
        streams = [
            spark.readStream.schema(table.schema).parquet(path)
            for table, path in zip(tables, input_paths)
        ]
        process_available_data(self._job, *streams, progress=f"{self._folder}/progress")

    def _inbox(self, index: int) -> str:
        return f"{self._folder}/inbox-{index}"


def run_replay(
    job_factory: Callable[[SparkSession, str], StreamingJob], *tables: DataFrame
) -> DataFrame:
    """Create a job in a new directory, replay the tables through it and return its result."""
    spark = tables[0].sparkSession
    base_dir = new_workspace_path(spark, "replay")
    job = job_factory(spark, base_dir)
    Replay(job, base_dir).run(*tables)
    return job.read()


def _build_period_filters(df: DataFrame, n_periods: int) -> list[Column]:
    """Build filters that split the ``fetched_at`` range into equal periods. The first and last are open-ended."""
    start, end = (
        df.selectExpr("unix_micros(min(fetched_at))", "unix_micros(max(fetched_at))")
        .fillna(0)
        .first()
    )
    bounds = [
        f"fetched_at >= timestamp_micros({start + (end - start) * i // n_periods}L)"
        for i in range(1, n_periods)
    ]
    return [
        F.expr(f"{lower} AND NOT {upper}")
        for lower, upper in zip(["true", *bounds], [*bounds, "false"])
    ]
