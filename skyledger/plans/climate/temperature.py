"""Per-location temperature analytics: rolling statistics, anomalies, degree days and seasonal fits."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.missing import null_if_nan
from skyledger.operators.joins import lookup_join
from skyledger.operators.summary import daily_temperatures
from skyledger.operators.timeline import assign_overlapping_blocks
from skyledger.schema import DAY_KEY
from skyledger.sources.tables import load

BLOCK_DAYS = 512


def compute_rolling_statistics(daily_weather: DataFrame) -> DataFrame:
    """Compute rolling 7- and 30-day temperature and rain, plus day-over-day and year-over-year temperature change.

    Windows span calendar days, so missing dates reduce their row count. 29 February is compared
    with 28 February of the previous year.
    """
    days = daily_weather.select(
        *DAY_KEY,
        F.unix_date("date").alias("day"),
        null_if_nan("avg_temperature_2m_24h").alias("temperature"),
        F.coalesce(null_if_nan("total_rain_24h"), F.lit(0.0)).alias("rain"),
    )
    window = Window.partitionBy("location_id", "block").orderBy("day")
    prev_day_window = window.rangeBetween(-1, -1)
    window_7d = window.rangeBetween(-6, 0)
    window_30d = window.rangeBetween(-29, 0)
    rolling_columns = {
        "temperature_7d": F.avg("temperature").over(window_7d),
        "temperature_30d": F.avg("temperature").over(window_30d),
        "rain_7d": F.sum("rain").over(window_7d),
        "rain_30d": F.sum("rain").over(window_30d),
        "days_30d": F.count("*").over(window_30d),
        "change_1d": F.col("temperature") - F.max("temperature").over(prev_day_window),
    }
    last_year = days.selectExpr(
        "location_id", "date AS year_ago", "temperature AS temperature_then"
    )
    return (
        assign_overlapping_blocks(days, "day", BLOCK_DAYS, behind=29, ahead=0)
        .withColumns({**rolling_columns, "year_ago": F.add_months("date", -12)})
        .filter("is_home")
        .join(last_year, ["location_id", "year_ago"], "left")
        .selectExpr(
            *DAY_KEY, *rolling_columns, "temperature - temperature_then AS change_1y"
        )
    )


def rolling_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling temperature and rain statistics for every stored day."""
    return compute_rolling_statistics(load(spark, data_dir, "stored_weather"))


def compute_anomalies(daily_weather: DataFrame, min_samples: int = 20) -> DataFrame:
    """Compare each day's temperature with the mean and exact p10/p90 for its location and month of the year.

    Each window partition grows by at most 31 rows per stored year. ``band`` is null for partitions
    with fewer than ``min_samples`` rows.
    """
    month_window = Window.partitionBy("location_id", "month")
    band_sql = f"""
        CASE WHEN peers < {min_samples} THEN NULL
             WHEN temperature_c < p10_c THEN 'cold'
             WHEN temperature_c > p90_c THEN 'warm'
             ELSE 'usual' END"""
    deciles = {
        f"p{decile}0_c": F.expr(
            f"max(if(position = ceil({decile} * peers / 10), temperature_c, NULL))"
        ).over(month_window)
        for decile in (1, 9)
    }
    return (
        daily_temperatures(daily_weather)
        .withColumn("month", F.month("date"))
        .withColumn(
            "position", F.row_number().over(month_window.orderBy("temperature_c"))
        )
        .withColumns(
            {
                "peers": F.count("*").over(month_window),
                "normal_c": F.avg("temperature_c").over(month_window),
            }
        )
        .withColumns({"anomaly_c": F.expr("temperature_c - normal_c"), **deciles})
        .selectExpr(
            *DAY_KEY,
            "temperature_c",
            "peers",
            "normal_c",
            "anomaly_c",
            *deciles,
            f"{band_sql} AS band",
        )
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored day's temperature deviation from its location's monthly normal."""
    return compute_anomalies(load(spark, data_dir, "stored_weather"))


def monthly_degree_days(daily_weather: DataFrame, base_c: float = 18) -> DataFrame:
    """Sum heating and cooling degree days relative to ``base_c`` per location and month, with year-to-date totals."""
    ytd_window = Window.partitionBy("location_id", F.year("month_start")).orderBy(
        "month_start"
    )
    return (
        daily_temperatures(daily_weather)
        .groupBy("location_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.expr("count(*) AS days"),
            F.expr(f"sum(greatest({base_c}D - temperature_c, 0D)) AS heating"),
            F.expr(f"sum(greatest(temperature_c - {base_c}D, 0D)) AS cooling"),
        )
        .withColumns(
            {
                f"{name}_ytd": F.sum(name).over(ytd_window)
                for name in ("heating", "cooling")
            }
        )
    )


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heating and cooling degree days, a measure of energy demand."""
    return monthly_degree_days(load(spark, data_dir, "stored_weather"))


def fit_seasonal_curves(
    daily_weather: DataFrame,
    origin: datetime.date = datetime.date(2024, 1, 1),
    min_days: int = 180,
) -> DataFrame:
    """Fit ``level + trend * y + a * cos(2 pi y) + b * sin(2 pi y)`` per location, ``y`` in years from ``origin``.

    Least squares needs only covariances, which support partial aggregation. The three normal
    equations are then solved in closed form, so a location's rows never have to be collected.
    """
    terms = ("trend", "cos", "sin")
    days = (
        daily_temperatures(daily_weather)
        .withColumn("trend", F.expr(f"datediff(date, DATE '{origin}') / 365.25D"))
        .withColumns(
            {trig_fn: F.expr(f"{trig_fn}(2 * pi() * trend)") for trig_fn in terms[1:]}
        )
    )
    cov_matrix = [
        [f"covar_pop({', '.join(sorted((a, b)))})" for b in terms] for a in terms
    ]
    target_cov = [f"covar_pop({term}, temperature_c)" for term in terms]
    slopes = [
        F.expr(f"{slope} AS {term}_c")
        for term, slope in zip(terms, _solve_3x3_sql(cov_matrix, target_cov))
    ]
    means = [F.avg(name).alias(f"mean_{name}") for name in (*terms, "temperature_c")]
    fits = (
        days.groupBy("location_id")
        .agg(F.count("*").alias("days"), *slopes, *means)
        .filter(f"days >= {min_days}")
        .selectExpr(
            "location_id",
            "days",
            f"mean_temperature_c - {' - '.join(f'{term}_c * mean_{term}' for term in terms)} AS level_c",
            *(f"{term}_c" for term in terms),
        )
    )
    # Compute residuals per row: deriving them from covariances causes catastrophic cancellation for close fits.
    residual_sql = f"temperature_c - level_c - {' - '.join(f'{term}_c * {term}' for term in terms)}"
    rmse = F.expr(f"sqrt(avg(pow({residual_sql}, 2))) AS rmse")
    fit_columns = (F.first(name).alias(name) for name in fits.columns[1:])
    return (
        lookup_join(days, fits, ["location_id"])
        .groupBy("location_id")
        .agg(*fit_columns, rmse)
    )


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the annual temperature cycle and trend for every location with enough history."""
    return fit_seasonal_curves(load(spark, data_dir, "stored_weather"))


def _solve_3x3_sql(matrix: list[list[str]], rhs: list[str]) -> list[str]:
    """Build SQL expressions that solve a symmetric 3x3 linear system using Cramer's rule."""
    numerators = ([*matrix[:row], rhs, *matrix[row + 1 :]] for row in range(3))
    return [
        f"try_divide({_determinant_sql(numerator)}, {_determinant_sql(matrix)})"
        for numerator in numerators
    ]


def _determinant_sql(matrix: list[list[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"
