"""Feed variables and daily summary column definitions."""

from collections.abc import Iterable

from skyledger.functions.units import metric_name

# Variables included in a standard request to the forecast service.
DAILY_VARIABLES = ("sunrise", "sunset", "daylight_duration")
HOURLY_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "temperature_80m",
    "temperature_120m",
    "wind_speed_10m",
    "wind_speed_80m",
    "wind_direction_10m",
    "wind_direction_80m",
    "visibility",
    "evapotranspiration",
    "weather_code",
    "soil_temperature_0cm",
    "soil_temperature_6cm",
    "rain",
    "showers",
    "snowfall",
)

WIND_HEIGHTS = (10, 80)

# Variables grouped by how the summary aggregates them, in output column order.
MEAN_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "temperature_80m",
    "temperature_120m",
    "wind_speed_10m",
    "wind_speed_80m",
    "visibility",
)
TOTAL_VARIABLES = ("rain", "showers", "snowfall")
LAST_READING_VARIABLES = (
    "temperature_2m",
    "apparent_temperature",
    "temperature_80m",
    "temperature_120m",
    "soil_temperature_0cm",
    "soil_temperature_6cm",
    "rain",
    "showers",
    "snowfall",
    "wind_speed_10m",
    "wind_speed_80m",
)

# A response body must contain every variable that the summary reads.
REQUIRED_VARIABLES = tuple(
    name
    for name in HOURLY_VARIABLES
    if name in MEAN_VARIABLES + TOTAL_VARIABLES + LAST_READING_VARIABLES
)


def mean_name(variable: str, period: str = "24h") -> str:
    """Return the summary column name for a variable's mean over ``24h`` or ``daylight``."""
    return f"avg_{variable}_{period}"


def total_name(variable: str, period: str = "24h") -> str:
    """Return the summary column name for a variable's total over ``24h`` or ``daylight``."""
    return f"total_{variable}_{period}"


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns of the same data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


def _stat_column_names(period: str) -> tuple[str, ...]:
    return (
        *(mean_name(name, period) for name in MEAN_VARIABLES),
        *(total_name(name, period) for name in TOTAL_VARIABLES),
    )


HOUR_KEY = ("location_id", "time")
DAY_KEY = ("location_id", "date")

RUN_COLUMNS = ("response_id", "request_id", "fetched_at")
RESPONSE_COLUMNS = (*RUN_COLUMNS, "http_status", "elapsed_ms", "body")

WHOLE_DAY_COLUMNS = _stat_column_names("24h")
DAYLIGHT_COLUMNS = _stat_column_names("daylight")
LAST_READING_COLUMNS = tuple(metric_name(name) for name in LAST_READING_VARIABLES)
SUN_TIME_COLUMNS = ("sunrise_iso", "sunset_iso")
NUMERIC_COLUMNS = (
    *WHOLE_DAY_COLUMNS,
    *DAYLIGHT_COLUMNS,
    *LAST_READING_COLUMNS,
    "daylight_hours",
)
VALUE_COLUMNS = (*NUMERIC_COLUMNS, *SUN_TIME_COLUMNS)

VARIABLES_SCHEMA = ", ".join(
    f"{name} {'int' if name == 'weather_code' else 'double'}"
    for name in HOURLY_VARIABLES
)

# Sun times are strings in summaries and CSV exports, and timestamps in stored tables.
_DAY_NUMERIC_SCHEMA = (
    f"location_id bigint, date date, {columns_ddl(NUMERIC_COLUMNS, 'double')}"
)
SUMMARY_SCHEMA = f"{_DAY_NUMERIC_SCHEMA}, {columns_ddl(SUN_TIME_COLUMNS, 'string')}"
WEATHER_SCHEMA = f"{_DAY_NUMERIC_SCHEMA}, {columns_ddl(SUN_TIME_COLUMNS, 'timestamp')}"
