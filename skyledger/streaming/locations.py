"""Streaming jobs that track each location's latest readings and polling gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.times import HOUR, MICROS, timestamp_to_utc_date
from skyledger.functions.units import to_metric
from skyledger.operators.revisions import POLL_ORDER, is_forecast
from skyledger.operators.summary import latest_readings
from skyledger.schema import (
    HOUR_KEY,
    LAST_READING_VARIABLES,
    LAST_READING_COLUMNS,
    columns_ddl,
)
from skyledger.sinks.table import KeyedTable, id_range_partition
from skyledger.sources.tables import load
from skyledger.streaming.replay import run_replay
from skyledger.streaming.running import build_foreach_batch_writer


class LatestConditions:
    """Maintains the latest observed value of each variable per location. State is one row per location.

    Forecasts are ignored, and a missing value never overwrites a known one.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = f"location_id bigint, latest_time bigint, {columns_ddl(LAST_READING_COLUMNS, 'double')}"
        self.table = KeyedTable(
            spark,
            f"{base_dir}/conditions",
            schema,
            ["location_id"],
            id_range_partition("location_id"),
        )

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of hourly readings."""
        latest_df = (
            to_metric(readings.filter(~is_forecast()), LAST_READING_VARIABLES)
            .groupBy("location_id")
            .agg(
                F.max("time").alias("latest_time"),
                *latest_readings("struct(time, fetched_at, fetch_id)"),
            )
        )
        return build_foreach_batch_writer(latest_df, self.table.put)

    def read(self) -> DataFrame:
        """Return one row per location."""
        return self.table.read()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest known readings, updated incrementally from the hourly stream."""
    readings = load(spark, data_dir, "hourly_readings")
    return run_replay(
        LatestConditions,
        readings.select(*HOUR_KEY, *POLL_ORDER, *LAST_READING_VARIABLES),
    )


class FeedGapDetector:
    """Detects per-location polling gaps longer than ``gap_threshold_hours``.

    Such a gap cannot fit inside a tumbling window of that length, so the state holds only the first and last
    poll per location and window. A late poll can still shorten, split or remove a gap. Setting ``lateness``
    (e.g. ``"14 days"``) adds a watermark that evicts older state and drops polls arriving later than that.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        gap_threshold_hours: int = 180,
        lateness: str | None = None,
    ):
        schema = "location_id bigint, window_start timestamp, first_poll timestamp, last_poll timestamp"
        month_partition = F.trunc(timestamp_to_utc_date("window_start"), "month")
        self.table = KeyedTable(
            spark,
            f"{base_dir}/activity",
            schema,
            ["location_id", "window_start"],
            month_partition,
        )
        self._patience_hours = gap_threshold_hours
        self._lateness = lateness

    def writer(self, polls: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of poll records."""
        if self._lateness:
            polls = polls.withWatermark("fetched_at", self._lateness)
        activity = (
            polls.groupBy(
                "location_id", F.window("fetched_at", f"{self._patience_hours} hours")
            )
            .agg(
                F.min("fetched_at").alias("first_poll"),
                F.max("fetched_at").alias("last_poll"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        return build_foreach_batch_writer(activity, self.table.put)

    def read(self) -> DataFrame:
        """Return one row per gap. Ongoing gaps are measured up to the latest poll across all locations."""
        activity = self.table.read()
        latest_poll = activity.select(F.max("last_poll")).scalar()
        resumed_at = F.lead("first_poll").over(
            Window.partitionBy("location_id").orderBy("window_start")
        )
        gap_micros = F.unix_micros(
            F.coalesce("resumed_at", latest_poll)
        ) - F.unix_micros("silent_from")
        return (
            activity.select(
                "location_id",
                F.col("last_poll").alias("silent_from"),
                resumed_at.alias("resumed_at"),
            )
            .withColumn("silent_hours", gap_micros / (HOUR * MICROS))
            .filter(f"silent_hours > {self._patience_hours}")
        )


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's polling gaps longer than 180 hours, and when polling resumed."""
    return run_replay(
        FeedGapDetector,
        load(spark, data_dir, "daily_sun").select("location_id", "fetched_at"),
    )
