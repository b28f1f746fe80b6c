"""Streaming jobs that persist each poll's rows exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.missing import nan_to_null
from skyledger.functions.times import timestamp_to_utc_date
from skyledger.functions.units import to_metric
from skyledger.operators.joins import lookup_join
from skyledger.operators.revisions import VERSION_KEY, is_forecast
from skyledger.operators.timeline import join_intervals
from skyledger.schema import columns_ddl
from skyledger.sinks.table import KeyedTable, id_range_partition
from skyledger.sources.tables import SCHEMAS, load, load_tables
from skyledger.streaming.replay import run_replay
from skyledger.streaming.running import build_foreach_batch_writer
from skyledger.workspace import pinned

POLL_KEY = ["location_id", "fetch_id"]


class HourlyHistory:
    """Appends the hourly feed to a history table, dropping duplicates regardless of how late they arrive.

    Duplicates have the same ``fetched_at``, so each micro-batch is checked only against the matching week partitions.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        week_partition = F.trunc(timestamp_to_utc_date("fetched_at"), "week")
        self.table = KeyedTable(
            spark,
            f"{base_dir}/history",
            SCHEMAS["hourly_readings"],
            VERSION_KEY,
            week_partition,
        )

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of hourly readings."""
        return build_foreach_batch_writer(nan_to_null(readings), self.table.insert_new)

    def read(self) -> DataFrame:
        """Return the row counts and time range of each poll in the history table."""
        return (
            self.table.read()
            .groupBy(*POLL_KEY)
            .agg(
                F.count("*").alias("landed_rows"),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
                F.count_if(is_forecast()).alias("forecast_rows"),
                F.count_if(F.isnull("temperature_2m")).alias("missing_temperatures"),
            )
        )


def stream_hourly_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the hourly stream exactly once and return a per-poll summary of the history table."""
    return run_replay(HourlyHistory, load(spark, data_dir, "hourly_readings"))


def aggregate_poll_daylight(hourly_df: DataFrame, sun_df: DataFrame) -> DataFrame:
    """Aggregate hourly readings (in metric units) between sunrise and sunset for each poll and day."""
    # An invalid sunrise or sunset can be decades off. Clamp to the poll's time range to limit join fan-out.
    poll_ranges = hourly_df.groupBy(*POLL_KEY).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    intervals = lookup_join(
        sun_df.filter("sunrise <= sunset"), poll_ranges, POLL_KEY
    ).selectExpr(
        *POLL_KEY,
        "time AS day_time",
        "greatest(sunrise, first_time) AS dawn",
        "least(sunset, last_time) AS dusk",
    )
    return (
        join_intervals(hourly_df, intervals, POLL_KEY, "dawn", "dusk")
        .groupBy(*POLL_KEY, "day_time")
        .agg(
            F.expr("count(*) AS daylight_readings"),
            F.expr("avg(temperature_2m) AS avg_temperature_2m_daylight"),
            F.expr("coalesce(sum(rain), 0D) AS total_rain_daylight"),
        )
    )


class DaylightJoin:
    """Joins the hourly stream with the sunrise/sunset stream, regardless of arrival order or lateness.

    Both sides are buffered in one table. A new row on either side recomputes that poll's daily aggregates.
    """

    VARIABLES = ("temperature_2m", "rain")

    _SIDES = "is_sun boolean, time bigint, temperature_2m double, rain double, sunrise bigint, sunset bigint"
    _DAYS = "day_time bigint, daylight_readings bigint, avg_temperature_2m_daylight double, total_rain_daylight double"

    def __init__(self, spark: SparkSession, base_dir: str):
        key_ddl = columns_ddl(POLL_KEY, "bigint")
        partition = id_range_partition("fetch_id")
        self.sides = KeyedTable(
            spark,
            f"{base_dir}/sides",
            f"{key_ddl}, {self._SIDES}",
            ["is_sun", *VERSION_KEY],
            partition,
        )
        self.table = KeyedTable(
            spark,
            f"{base_dir}/days",
            f"{key_ddl}, {self._DAYS}",
            [*POLL_KEY, "day_time"],
            partition,
        )

    def writer(self, readings: DataFrame, sun_df: DataFrame) -> DataStreamWriter:
        """Build the writer for the hourly readings and sunrise/sunset streams."""
        hourly_df = to_metric(readings, self.VARIABLES).selectExpr(
            "false AS is_sun", *VERSION_KEY, *self.VARIABLES
        )
        daily_df = sun_df.selectExpr(
            "true AS is_sun", *VERSION_KEY, "sunrise", "sunset"
        )
        return build_foreach_batch_writer(
            hourly_df.unionByName(daily_df, allowMissingColumns=True), self._load
        )

    def read(self) -> DataFrame:
        """Return one row for each poll and day with daylight readings."""
        return self.table.read()

    def _load(self, batch_df: DataFrame) -> None:
        self.sides.insert_new(batch_df)
        poll_keys = pinned(batch_df.select(*POLL_KEY).distinct())
        buffered_df = pinned(
            self.sides.read_near(poll_keys).join(poll_keys, POLL_KEY, "left_semi")
        )
        self.table.put(
            aggregate_poll_daylight(
                buffered_df.filter("NOT is_sun"), buffered_df.filter("is_sun")
            )
        )


def stream_daylight_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each poll's daylight statistics from the hourly and sunrise/sunset streams."""
    readings, sun_df = load_tables(spark, data_dir, "hourly_readings", "daily_sun")
    return run_replay(
        DaylightJoin,
        readings.select(*VERSION_KEY, "fetched_at", *DaylightJoin.VARIABLES),
        sun_df,
    )
