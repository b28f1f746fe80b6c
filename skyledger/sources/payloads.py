"""Parse, validate and flatten the JSON response bodies of the forecast service.

A body contains two series, ``hourly`` and ``daily``, each an object of parallel arrays. Nearly all
bodies match the declared schema and are parsed in one pass. The rest are reparsed as variants,
which is several times slower but pinpoints the schema mismatch. If an object has duplicate keys,
the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, DayBasis, date_for_basis
from skyledger.schema import DAILY_VARIABLES, HOURLY_VARIABLES, REQUIRED_VARIABLES

REQUIRED_ARRAYS = {
    "hourly": ("time", *REQUIRED_VARIABLES),
    "daily": ("time", *DAILY_VARIABLES),
}

# Spark's JSON readers ignore trailing content after the first value. To detect it, wrap the body in an
# envelope that ends with its hash: the hash is the second item only if the body is a single value.
_ENVELOPE_SQL = """concat('{"items":[', body, ',{"seal":', xxhash64(body), '}]}')"""
_ENVELOPE_SCHEMA = """
    items array<struct<
        hourly: map<string, array<double>>, daily: map<string, array<double>>,
        utc_offset_seconds: double, seal: bigint>>,
    misfit string"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def is_number(element: str) -> str:
    """Return a SQL predicate for whether a variant is a JSON number. Numeric strings do not count."""
    return f"schema_of_variant({element}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"


def is_invalid_element(element: str) -> str:
    """Return a SQL predicate for whether a variant is neither a number nor JSON null."""
    return f"NOT (is_variant_null({element}) OR {is_number(element)})"


def parse_body_variant(spark: SparkSession) -> Column:
    """Parse ``body`` as a variant, yielding NULL unless it is exactly one complete JSON value.

    As a side effect, enables the session setting that Spark requires to accept duplicate JSON keys.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    hash_matches = (
        "try_variant_get(frame, '$.items[1].seal', 'bigint') = xxhash64(body)"
    )
    return F.expr(
        f"try_variant_get(get(filter(array(try_parse_json({_ENVELOPE_SQL})), frame -> {hash_matches}), 0), '$.items[0]')"
    )


def call_failed() -> Column:
    """Return whether a response has an HTTP error status or no status at all, e.g. after a timeout."""
    return F.expr("coalesce(http_status >= 400, true)")


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``response_id``."""
    return responses_df.dropDuplicates(["response_id"])


def decode_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each body into ``hourly`` and ``daily`` maps of arrays and a UTC offset, keeping duplicate rows.

    ``reason`` is the rejection reason, or NULL for a valid response. Valid rows keep only the arrays and
    rejected rows only their ``body``, so partially parsed data is never exposed. Malformed bodies never raise.
    """
    series_columns = {
        name: F.expr(f"if(reason IS NULL, {name}, NULL)") for name in REQUIRED_ARRAYS
    }
    return _decode_and_validate(responses_df).withColumns(
        {"body": F.expr("if(reason IS NULL, NULL, body)"), **series_columns}
    )


def with_rejection_reason(responses_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, NULL for valid responses, leaving the other columns unchanged."""
    return _decode_and_validate(responses_df).select(*responses_df.columns, "reason")


def _decode_and_validate(responses_df: DataFrame) -> DataFrame:
    key_exprs = (
        f"map_keys(get(frame.items, 0).{series})" for series in REQUIRED_ARRAYS
    )
    has_duplicate_keys = " OR ".join(
        f"array_size({keys}) > array_size(array_distinct({keys}))" for keys in key_exprs
    )
    matches_schema = f"(frame.misfit IS NULL AND ({has_duplicate_keys}) IS NOT TRUE)"
    envelope = F.from_json(
        F.when(~call_failed(), F.expr(_ENVELOPE_SQL)),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    parsed_df = responses_df.withColumn("frame", envelope).withColumns(
        {
            "fitted": F.expr(
                f"if({matches_schema} AND get(frame.items, 1).seal = xxhash64(body), get(frame.items, 0), NULL)"
            ),
            "loose": F.when(
                ~F.expr(matches_schema), parse_body_variant(responses_df.sparkSession)
            ),
        }
    )
    variant_offset = _number_or_null("try_variant_get(loose, '$.utc_offset_seconds')")
    decoded_df = parsed_df.selectExpr(
        *responses_df.columns,
        *(
            f"coalesce(fitted.{series}, {_variant_numeric_arrays(series)}) AS {series}"
            for series in REQUIRED_ARRAYS
        ),
        f"try_cast(coalesce(fitted.utc_offset_seconds, {variant_offset}) AS int) AS utc_offset_seconds",
        "fitted IS NOT NULL OR try_cast(loose AS map<string, variant>) IS NOT NULL AS is_object",
        f"loose IS NOT NULL AND ({' OR '.join(map(_has_invalid_elements, REQUIRED_ARRAYS))}) AS has_strays",
    )
    # The generator blocks predicate pushdown. Otherwise Spark would push downstream filters
    # through the projections, and each filter would parse the body again.
    return decoded_df.withColumn("reason", _rejection_reason()).selectExpr(
        *responses_df.columns,
        "inline(array(struct(reason, utc_offset_seconds, hourly, daily)))",
    )


def unnest_hours(decoded_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per hour, in raw units. Missing optional variables are NULL."""
    hourly_df = _unnest(decoded_df, "hourly", HOURLY_VARIABLES)
    return hourly_df.withColumn("weather_code", F.col("weather_code").try_cast("int"))


def unnest_days(decoded_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per day, with sunrise and sunset in epoch seconds."""
    daily_df = _unnest(decoded_df, "daily", DAILY_VARIABLES)
    return daily_df.withColumns({name: F.floor(name) for name in ("sunrise", "sunset")})


def unnest_hours_with_sun(
    decoded_df: DataFrame, basis: DayBasis = DayBasis.UTC
) -> DataFrame:
    """Explode decoded responses into hourly rows, adding the ``date`` and sun times from the daily series.

    These columns are NULL for hours with no matching day, and for the single row emitted for a response with
    no hours or days. Both series are in the same row, so the day is looked up by array index; a join would
    parse every body twice. Each date also gets marker rows with no ``time`` or values. Exactly one of them
    has ``marks_day`` set, so an aggregation can count how many copies of a response it has seen.
    """
    clock = DayBasis(basis).clock
    daily_arrays = {
        f"all_{name}": F.expr(f"daily['{name}']") for name in DAILY_VARIABLES
    }
    daily_arrays["all_days"] = F.expr(
        f"transform(daily['time'], midnight -> floor({clock('midnight')} / {DAY}))"
    )
    # Days are almost always consecutive, so try the offset from either end before a linear search.
    epoch_day = f"floor({clock('time')} / {DAY})"
    start_offset, end_offset = (
        f"try_cast(abs(double({epoch_day}) - try_element_at(all_days, {end})) AS int)"
        for end in (1, -1)
    )
    candidate_indexes = start_offset, f"size(all_days) - 1 - {end_offset}"
    when_clauses = (
        f"WHEN get(all_days, {index}) = {epoch_day} THEN {index}"
        for index in candidate_indexes
    )
    position = F.expr(
        f"CASE {' '.join(when_clauses)} ELSE int(array_position(all_days, {epoch_day})) - 1 END"
    )
    day_columns = {
        "date": F.when(F.expr("position >= 0"), date_for_basis(basis)),
        "sunrise": F.expr("floor(get(all_sunrise, position))"),
        "sunset": F.expr("floor(get(all_sunset, position))"),
        "daylight_duration": F.expr("get(all_daylight_duration, position)"),
        "marks_day": F.expr("day_place <=> position"),
        "time": F.expr("if(day_place IS NULL, time, NULL)"),
    }
    arrays_with_markers = {
        "time": "concat(hourly['time'], daily['time'])",
        "day_place": "concat(array_repeat(int(NULL), size(hourly['time'])), transform(all_days, (day, at) -> at))",
    }
    hourly_df = _unnest(
        decoded_df.withColumns(daily_arrays),
        "hourly",
        REQUIRED_VARIABLES,
        "inline_outer",
        **arrays_with_markers,
    )
    return (
        hourly_df.withColumn("position", position)
        .withColumns(day_columns)
        .drop("position", "day_place", *daily_arrays)
    )


def _unnest(
    decoded_df: DataFrame,
    series: str,
    variables: Sequence[str],
    generator: str = "inline",
    **extra_arrays: str,
) -> DataFrame:
    array_exprs = {
        name: f"{series}['{name}']" for name in ("time", *variables)
    } | extra_arrays
    arrays_sql = ", ".join(
        f"coalesce({expr}, array())" for expr in array_exprs.values()
    )
    passthrough_columns = [
        name for name in decoded_df.columns if name not in REQUIRED_ARRAYS
    ]
    exploded_df = decoded_df.selectExpr(
        *passthrough_columns,
        f"{generator}(arrays_zip({arrays_sql})) AS ({', '.join(array_exprs)})",
    )
    return exploded_df.withColumn("time", F.floor("time"))


def _rejection_reason() -> Column:
    """Return the reason code of the first check that a decoded response fails, or NULL if it is valid."""

    def check_any_series(template: str) -> Column:
        conditions = (
            template.format(series=series, required=_required_names_sql(series))
            for series in REQUIRED_ARRAYS
        )
        return F.expr(" OR ".join(conditions))

    def has_null_or_duplicate_times(series: str, step_seconds: int) -> Column:
        keys = f"transform({series}['time'], time -> floor(time / {step_seconds}))"
        return F.expr(
            f"array_size(array_compact(array_distinct({keys}))) < array_size({series}['time'])"
        )

    length_mismatch = "exists(map_values({series}), member -> array_size(member) <> array_size({series}['time']))"
    return (
        F.when(call_failed(), "http_error")
        .when(F.expr("NOT is_object"), "not_json")
        .when(check_any_series("{series} IS NULL"), "missing_series")
        .when(
            check_any_series("exists({required}, name -> {series}[name] IS NULL)"),
            "missing_variable",
        )
        .when(check_any_series(length_mismatch), "unequal_lengths")
        .when(F.col("has_strays"), "bad_value")
        .when(
            has_null_or_duplicate_times("hourly", 1)
            | has_null_or_duplicate_times("daily", DAY),
            "bad_key",
        )
    )


def _required_names_sql(series: str) -> str:
    return "array(" + ", ".join(f"'{name}'" for name in REQUIRED_ARRAYS[series]) + ")"


def _number_or_null(element: str) -> str:
    return f"if({is_number(element)}, try_cast({element} AS double), NULL)"


def _variant_arrays(series: str) -> str:
    return f"try_variant_get(loose, '$.{series}', 'map<string, array<variant>>')"


def _variant_numeric_arrays(series: str) -> str:
    numeric_array = f"transform(member, element -> {_number_or_null('element')})"
    return f"transform_values({_variant_arrays(series)}, (name, member) -> {numeric_array})"


def _has_invalid_elements(series: str) -> str:
    is_invalid_array = f"array_contains({_required_names_sql(series)}, member.key) AND exists(member.value, x -> {is_invalid_element('x')})"
    return (
        f"exists(map_entries({_variant_arrays(series)}), member -> {is_invalid_array})"
    )
