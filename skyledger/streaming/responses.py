"""Streaming jobs that process forecast service responses."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.times import timestamp_to_utc_date
from skyledger.plans.daily.ranges import Digest, newest_days
from skyledger.schema import DAY_KEY, VALUE_COLUMNS
from skyledger.sinks.quarantine import Quarantine
from skyledger.sinks.table import KeyedTable, WeatherDays
from skyledger.sources.payloads import call_failed
from skyledger.sources.tables import load, load_tables
from skyledger.streaming.replay import Replay, run_replay
from skyledger.streaming.running import build_foreach_batch_writer
from skyledger.workspace import new_workspace_path


class ContinuousRefresh:
    """Upserts daily records into a weather table as responses arrive.

    Each row records its source run, so a late-arriving run cannot overwrite a newer one.
    ``read_requests`` is called for every micro-batch to pick up requests submitted after the query starts.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, read_requests: Callable[[], DataFrame]
    ):
        self.table = WeatherDays(spark, f"{base_dir}/weather")
        self.quarantine = Quarantine(spark, f"{base_dir}/quarantine")
        self._read_requests = read_requests

    def start_from(self, stored_df: DataFrame) -> None:
        """Create the table from stored daily records if it does not exist. Any run can overwrite these records."""
        self.table.create_if_absent(stored_df)

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of responses."""
        return build_foreach_batch_writer(responses, self._load)

    def read(self) -> DataFrame:
        """Return the daily records with their source ``response_id``."""
        return self.table.read_with_runs().selectExpr(
            *DAY_KEY, "response_id", *VALUE_COLUMNS
        )

    def _load(self, responses: DataFrame) -> None:
        digest = Digest.of(responses).pinned()
        self.quarantine.responses.insert_new(digest.rejected())
        self.table.put(newest_days(digest.requested_days(self._read_requests())))


def stream_range_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed responses into a copy of the stored weather table."""
    requests, responses, stored_df = load_tables(
        spark, data_dir, "forecast_requests", "forecast_responses", "stored_weather"
    )
    base_dir = new_workspace_path(spark, "continuous-refresh")
    job = ContinuousRefresh(spark, base_dir, lambda: requests)
    job.start_from(stored_df)
    Replay(job, base_dir).run(responses)
    return job.read()


class ServiceHealth:
    """Tracks failures, throttling and response times over 24-hour windows that slide every 6 hours.

    State holds one ID per response and one row per window, never response bodies. Setting ``lateness``
    (e.g. ``"14 days"``) adds a watermark that evicts older state and drops responses arriving later than that.
    """

    _SCHEMA = (
        "window_start timestamp, calls bigint, failures bigint, throttled bigint, failure_rate double, "
        "avg_elapsed_ms double, max_elapsed_ms int, body_bytes bigint"
    )

    def __init__(self, spark: SparkSession, base_dir: str, lateness: str | None = None):
        year_partition = F.trunc(timestamp_to_utc_date("window_start"), "year")
        self.table = KeyedTable(
            spark, f"{base_dir}/health", self._SCHEMA, ["window_start"], year_partition
        )
        self._lateness = lateness

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of responses."""
        metadata_df = responses.withColumn(
            "body_bytes", F.expr("coalesce(octet_length(body), 0)")
        ).drop("body")
        calls = _deduplicate_within_batches(metadata_df)
        if self._lateness:
            calls = calls.withWatermark("fetched_at", self._lateness)
        window_metrics = (
            calls.dropDuplicates(["response_id", "fetched_at"])
            .groupBy(F.window("fetched_at", "24 hours", "6 hours"))
            .agg(
                F.count("*").alias("calls"),
                F.count_if(call_failed()).alias("failures"),
                F.expr("count_if(http_status = 429) AS throttled"),
                F.avg("elapsed_ms").alias("avg_elapsed_ms"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
                F.sum("body_bytes").alias("body_bytes"),
            )
            .selectExpr(
                "*", "window.start AS window_start", "failures / calls AS failure_rate"
            )
        )
        return build_foreach_batch_writer(window_metrics, self.table.put)

    def read(self) -> DataFrame:
        """Return one row per window, including windows that are still open."""
        return self.table.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window health metrics for the forecast service from its response stream."""
    return run_replay(ServiceHealth, load(spark, data_dir, "forecast_responses"))


def _deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch. Streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)
