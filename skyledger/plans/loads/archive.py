"""A monthly CSV archive of the weather table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.summary import format_sun_times
from skyledger.schema import DAY_KEY, SUMMARY_SCHEMA, VALUE_COLUMNS
from skyledger.sinks.csv_export import CsvExport
from skyledger.sinks.versions import PARTITION_COLUMN
from skyledger.sources.tables import load
from skyledger.workspace import new_workspace_path


def archive_days(stored: DataFrame, path: str) -> CsvExport:
    """Write the stored days as CSV partitioned by month, overwriting any existing archive."""
    archive = CsvExport(
        stored.sparkSession, path, SUMMARY_SCHEMA, DAY_KEY, split_by=["location_id"]
    )
    archive.write(format_sun_times(stored), F.trunc("date", "month"))
    return archive


def build_manifest(archive: CsvExport) -> DataFrame:
    """Compute control totals for each monthly partition, reading the files back to verify what was written."""
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in VALUE_COLUMNS)
    return (
        archive.read()
        .groupBy(F.col(PARTITION_COLUMN).cast("date").alias("month_start"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT location_id) AS locations"),
            F.expr(f"sum({null_count_expr}) AS empty_fields"),
            F.expr("coalesce(sum(total_rain_24h), 0D) AS rain_mm"),
            F.expr("min(sunrise_iso) AS first_sunrise"),
            F.expr("max(sunset_iso) AS last_sunset"),
        )
    )


def weather_table_csv_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the stored days in ``output`` and return the manifest."""
    return build_manifest(
        archive_days(
            load(spark, data_dir, "stored_weather"),
            output or new_workspace_path(spark, "archive"),
        )
    )
