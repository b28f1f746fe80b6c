"""Conversion of the feed's imperial units to metric ones."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Unit(NamedTuple):
    """A source unit, defined by its SQL template for metric conversion and its output column suffix."""

    formula: str
    suffix: str


# Conversion factors. Stored summaries use the knot factor rounded to six decimals, not the exact 1852/3600.
FAHRENHEIT = Unit("({} - 32) * 5 / 9", "_celsius")
KNOTS = Unit("{} * 0.514444D", "_m_per_s")
INCHES = Unit("{} * 25.4D", "_mm")
FEET = Unit("{} * 0.3048D", "_m")
PERCENT = Unit("{}", "")

RAW_UNITS = {
    "temperature_2m": FAHRENHEIT,
    "relative_humidity_2m": PERCENT,
    "dew_point_2m": FAHRENHEIT,
    "apparent_temperature": FAHRENHEIT,
    "temperature_80m": FAHRENHEIT,
    "temperature_120m": FAHRENHEIT,
    "wind_speed_10m": KNOTS,
    "wind_speed_80m": KNOTS,
    "visibility": FEET,
    "evapotranspiration": INCHES,
    "soil_temperature_0cm": FAHRENHEIT,
    "soil_temperature_6cm": FAHRENHEIT,
    "rain": INCHES,
    "showers": INCHES,
    "snowfall": INCHES,
}


def convert(value: str, unit: Unit) -> Column:
    """Convert a raw value to metric units, replacing NaN with NULL."""
    return F.expr(unit.formula.format(f"nanvl({value}, NULL)"))


def metric_column(variable: str) -> Column:
    """Convert a feed variable's column to metric units, replacing NaN with NULL."""
    return convert(variable, RAW_UNITS[variable])


def metric_name(variable: str) -> str:
    """Return the output column name for a converted variable, such as ``rain_mm``."""
    return variable + RAW_UNITS[variable].suffix


def to_metric(df: DataFrame, variables: Iterable[str]) -> DataFrame:
    """Convert the given variables to metric units, keeping their column names."""
    return df.withColumns({variable: metric_column(variable) for variable in variables})
