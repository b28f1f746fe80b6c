"""Repair stored days where a Fahrenheit-to-Celsius conversion was applied to temperatures already in Celsius."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.missing import nan_to_null
from skyledger.operators.joins import BROADCAST_ROWS
from skyledger.operators.revisions import RUN_ORDER
from skyledger.plans.spatial.neighbours import compare_with_neighbours
from skyledger.schema import DAY_KEY, NUMERIC_COLUMNS, VALUE_COLUMNS
from skyledger.sinks.table import WeatherDays, day_table
from skyledger.sources.tables import load_tables
from skyledger.workspace import new_workspace_path, pinned

TEMPERATURE_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if "temperature" in name or "dew_point" in name
)


def classify_cold_outliers(
    locations: DataFrame, stored: DataFrame, max_difference: float = 5
) -> DataFrame:
    """Return the days more than ``max_difference`` degrees below the neighbour median, each with an ``action``.

    The action is ``repaired`` if reversing the conversion brings the day within tolerance, otherwise ``unexplained``.
    """
    is_repairable = f"round(abs({_undo_celsius_conversion('temperature_c')} - neighbour_median), 3) <= {max_difference}"
    outliers = compare_with_neighbours(locations, stored).filter(
        f"round(difference, 3) < -{max_difference}"
    )
    return outliers.selectExpr(
        *DAY_KEY, f"if({is_repairable}, 'repaired', 'unexplained') AS action"
    )


def repair_temperatures(
    locations: DataFrame, table: WeatherDays, audit_path: str
) -> DataFrame:
    """Repair a table idempotently and return the audit rows: each cold outlier's original values and ``action``.

    The audit table is written before the target is modified, and corrections are always derived from its original
    values. A rerun or restart therefore never corrects a value twice or overwrites values from a newer run.
    """
    audit_table = day_table(
        table.spark, audit_path, f"{table.schema.toDDL()}, action string"
    )
    if not audit_table.exists():
        stored = table.read_with_runs()
        outliers = pinned(classify_cold_outliers(locations, stored))
        # Without a broadcast hint, Spark shuffles the entire stored table before it discovers how few outliers there are.
        outlier_lookup = (
            F.broadcast(outliers) if outliers.count() <= BROADCAST_ROWS else outliers
        )
        audit_table.create_if_absent(stored.join(outlier_lookup, list(DAY_KEY)))
    corrected_columns = {
        name: F.expr(_undo_celsius_conversion(name)) for name in TEMPERATURE_COLUMNS
    }
    table.put(
        nan_to_null(
            audit_table.read()
            .filter("action = 'repaired'")
            .withColumns(corrected_columns)
        )
    )
    return audit_table.read().drop(*RUN_ORDER)


def stored_temperature_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair double-converted temperatures in a copy of the weather table, saving the original values in ``output``."""
    locations, stored = load_tables(spark, data_dir, "locations", "stored_weather")
    output = output or new_workspace_path(spark, "repair")
    table = WeatherDays(spark, f"{output}/weather")
    table.create_if_absent(nan_to_null(stored))
    actions = repair_temperatures(locations, table, f"{output}/before_repair").select(
        *DAY_KEY, "action"
    )
    days = table.read().join(actions, list(DAY_KEY), "left").fillna("kept", "action")
    return days.select(*DAY_KEY, "action", *VALUE_COLUMNS)


def _undo_celsius_conversion(column: str) -> str:
    return f"({column} * 9 / 5 + 32)"
