"""Streaming jobs that maintain one row per location and day as hourly readings arrive and are revised."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.missing import null_if_nan
from skyledger.functions.times import utc_date
from skyledger.functions.units import metric_column
from skyledger.operators.revisions import (
    POLL_ORDER,
    is_forecast,
    latest_per_key,
    latest_per_key_with_min,
)
from skyledger.plans.daily.summaries import aggregate_daily_stats
from skyledger.schema import (
    MEAN_VARIABLES,
    DAY_KEY,
    HOUR_KEY,
    TOTAL_VARIABLES,
    WHOLE_DAY_COLUMNS,
    columns_ddl,
)
from skyledger.sinks.table import KeyedTable, day_table
from skyledger.sources.tables import load
from skyledger.streaming.replay import run_replay
from skyledger.streaming.running import build_foreach_batch_writer
from skyledger.workspace import pinned

FREEZING_POINT_F = 32

# Including the date in the hourly key lets the join, deduplication and daily aggregation share one shuffle.
_DATED_HOUR_KEY = (*DAY_KEY, "time")


class DailyRecomputeJob(ABC):
    """Base class for jobs that recompute daily aggregates from hourly readings.

    A revision replaces an hourly value, which a running sum cannot retract. Each micro-batch is therefore
    appended to a log, and the affected days are recomputed from the latest version of each hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        hourly_values_ddl: str,
        daily_values_ddl: str,
    ):
        day_key_ddl = "location_id bigint, date date"
        hourly_schema = f"{day_key_ddl}, time bigint, fetched_at timestamp, fetch_id bigint, {hourly_values_ddl}"
        self.log = KeyedTable(
            spark,
            f"{output_dir}/hours",
            hourly_schema,
            _DATED_HOUR_KEY,
            F.trunc("date", "week"),
        )
        self.table = day_table(
            spark, f"{output_dir}/days", f"{day_key_ddl}, {daily_values_ddl}"
        )

    def writer(self, readings_df: DataFrame) -> DataStreamWriter:
        """Build the writer that runs this job on a stream of hourly readings."""
        return build_foreach_batch_writer(
            readings_df.withColumn("date", utc_date("time")).select(
                *self.log.schema.names
            ),
            self._load,
        )

    def read(self) -> DataFrame:
        """Read the output table, with one row per location and UTC date."""
        return self.table.read()

    @abstractmethod
    def _current(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate the versions to one row per location and hour."""

    @abstractmethod
    def _days(self, hourly_df: DataFrame) -> DataFrame:
        """Aggregate all current hourly rows of the affected days into daily output rows."""

    def _load(self, batch_df: DataFrame) -> None:
        self.log.append_versions(batch_df, self._current)
        affected_days_df = pinned(batch_df.select(*DAY_KEY).distinct())
        versions_df = self.log.read_near(affected_days_df).join(
            affected_days_df, list(DAY_KEY), "left_semi"
        )
        self.table.put(self._days(self._current(versions_df)))


class DailyStatistics(DailyRecomputeJob):
    """Maintains whole-day means and totals."""

    def __init__(self, spark: SparkSession, output_dir: str):
        stats_ddl = f"hours bigint, {columns_ddl(WHOLE_DAY_COLUMNS, 'double')}"
        super().__init__(
            spark,
            output_dir,
            columns_ddl(MEAN_VARIABLES + TOTAL_VARIABLES, "double"),
            stats_ddl,
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, _DATED_HOUR_KEY, POLL_ORDER)

    def _days(self, hourly_df: DataFrame) -> DataFrame:
        return aggregate_daily_stats(hourly_df)


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the hourly readings as a stream and return the whole-day means and totals."""
    readings_df = load(spark, data_dir, "hourly_readings")
    return run_replay(
        DailyStatistics,
        readings_df.select(*HOUR_KEY, *POLL_ORDER, *MEAN_VARIABLES, *TOTAL_VARIABLES),
    )


class FrostAlerts(DailyRecomputeJob):
    """Raises an alert when a forecast first shows frost for a day, and withdraws it when newer ones do not."""

    def __init__(self, spark: SparkSession, output_dir: str):
        alert_ddl = "raised_at timestamp, frost_hours bigint, min_temperature_c double, status string"
        super().__init__(
            spark, output_dir, "temperature_2m double, raised_at timestamp", alert_ddl
        )

    def writer(self, readings_df: DataFrame) -> DataStreamWriter:
        forecasts_df = readings_df.filter(
            is_forecast() & null_if_nan("temperature_2m").isNotNull()
        )
        raised_at = F.expr(
            f"if(temperature_2m <= {FREEZING_POINT_F}, fetched_at, NULL)"
        )
        return super().writer(forecasts_df.withColumn("raised_at", raised_at))

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key_with_min(
            versions_df, _DATED_HOUR_KEY, POLL_ORDER, "raised_at"
        )

    def _days(self, hourly_df: DataFrame) -> DataFrame:
        return (
            hourly_df.groupBy(*DAY_KEY)
            .agg(
                F.min("raised_at").alias("raised_at"),
                F.expr(
                    f"count_if(temperature_2m <= {FREEZING_POINT_F}) AS frost_hours"
                ),
                F.min(metric_column("temperature_2m")).alias("min_temperature_c"),
            )
            .filter("raised_at IS NOT NULL")
            .withColumn(
                "status", F.expr("if(frost_hours > 0, 'standing', 'withdrawn')")
            )
        )


def stream_frost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the hourly readings as a stream and return the standing and withdrawn frost alerts."""
    readings_df = load(spark, data_dir, "hourly_readings")
    return run_replay(
        FrostAlerts, readings_df.select(*HOUR_KEY, *POLL_ORDER, "temperature_2m")
    )
