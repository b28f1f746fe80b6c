"""Publish the weather table as plain Parquet at a fixed path, for consumers that do not use this library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.missing import nan_to_null
from skyledger.plans.loads.refresh import refresh
from skyledger.schema import DAY_KEY, VALUE_COLUMNS, WEATHER_SCHEMA
from skyledger.sinks.files import list_folder, literal
from skyledger.sinks.quarantine import Quarantine
from skyledger.sinks.records import RecordFolder
from skyledger.sinks.stable import StableFolder
from skyledger.sinks.table import WeatherDays, create_empty_df
from skyledger.sinks.versions import PARTITION_COLUMN
from skyledger.sources.tables import load_tables
from skyledger.workspace import new_workspace_path, pinned


def publish(table: WeatherDays, path: str) -> list[str]:
    """Incrementally publish the table to ``path``, partitioned by month, and return the months written.

    Only partitions that changed since the last publish are written. The publish log is updated last,
    so an interrupted publish can safely be rerun.
    """
    if not table.exists():
        raise FileNotFoundError(f"there is no table at {table.folder.root}")
    target = StableFolder(table.spark, path, prefix="month=")
    publish_log = RecordFolder(table.spark, f"{target.work_folder}/published")
    entry_names = publish_log.names()
    target_partitions = target.files()
    source_partitions = table.folder.latest().parts
    last_published = publish_log.read(entry_names[-1]) if entry_names else {}
    changed_months = [
        month
        for month, parts in source_partitions.items()
        if month not in target_partitions or last_published.get(month) != parts
    ]
    if stale_months := {
        *changed_months,
        *target_partitions.keys() - source_partitions.keys(),
    }:
        days = nan_to_null(table.read(changed_months)).withColumn(
            PARTITION_COLUMN, F.trunc("date", "month").cast("string")
        )
        sorted_days = days.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
            PARTITION_COLUMN, *DAY_KEY
        )
        target.write(
            sorted_days.write.format("parquet").partitionBy(PARTITION_COLUMN),
            replacing=stale_months,
        )
        publish_log.add(f"{len(entry_names):010d}", source_partitions)
    return sorted(changed_months)


def summarise_published_months(spark: SparkSession, path: str) -> DataFrame:
    """Compute monthly control totals from the published data files alone, as an external reader would see them."""
    if list_folder(spark, path):
        days = spark.read.schema(WEATHER_SCHEMA).parquet(
            literal(path), recursiveFileLookup=True
        )
    else:
        days = create_empty_df(spark, StructType.fromDDL(WEATHER_SCHEMA))
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in VALUE_COLUMNS)
    return days.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT location_id) AS locations"),
        F.expr(f"sum({null_count_expr}) AS null_values"),
        F.expr("avg(avg_temperature_2m_24h) AS avg_temperature_c"),
    )


def weather_table_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the weather table to ``output``, refresh and republish it, and summarise the published data by month."""
    requests, responses, stored = load_tables(
        spark, data_dir, "forecast_requests", "forecast_responses", "stored_weather"
    )
    work_dir = new_workspace_path(spark, "publication")
    table = WeatherDays(spark, f"{work_dir}/weather")
    output = output or f"{work_dir}/published"
    table.create_if_absent(stored)
    publish(table, output)
    counts_before = pinned(
        summarise_published_months(spark, output).selectExpr(
            "month_start", "row_count AS rows_before"
        )
    )
    refresh(requests, responses, table, Quarantine(spark, f"{work_dir}/quarantine"))
    is_republished = (
        F.col("month_start")
        .cast("string")
        .isin(publish(table, output))
        .alias("republished")
    )
    monthly_stats = (
        summarise_published_months(spark, output)
        .join(counts_before, "month_start", "left")
        .fillna(0, "rows_before")
    )
    metric_columns = (
        "rows_before",
        "row_count",
        "locations",
        "null_values",
        "avg_temperature_c",
    )
    return monthly_stats.select("month_start", *metric_columns, is_republished)
