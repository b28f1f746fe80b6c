"""Property-based tests on generated poll data."""

import datetime
import statistics
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.plans.daily.summaries import summarise_polls
from tests.builders import DAY, HOUR, NAN, day, frame, reading, collect_sorted, setting

values = st.sampled_from([None, NAN]) | st.integers(-400, 1100).map(
    lambda tenths: tenths / 10
)
half_hours = st.integers(-8, 8).map(lambda step: step * 7 * HOUR // 2)
versions = st.dictionaries(
    st.tuples(st.integers(1, 2), half_hours, st.integers(1, 3)),
    values,
    min_size=8,
    max_size=60,
)


def compute_expected_summary(readings: dict) -> list[tuple]:
    """Return the mean temperature, total daylight rain and last non-null rain for each location and day."""
    readings_by_day = defaultdict(dict)
    for (location_id, time, _), value in sorted(readings.items()):
        readings_by_day[location_id, time // DAY][time % DAY] = (
            None if value is NAN else value
        )
    rows = []
    for (location_id, epoch_day), day_readings in sorted(readings_by_day.items()):
        valid_values = [value for value in day_readings.values() if value is not None]
        daylight_values = [
            value or 0
            for second, value in day_readings.items()
            if 7 * HOUR <= second <= 17 * HOUR
        ]
        metrics = (
            (statistics.mean(valid_values) - 32) * 5 / 9 if valid_values else None,
            sum(daylight_values) * 25.4 if daylight_values else None,
            valid_values[-1] * 25.4 if valid_values else None,
        )
        date = day("1970-01-01") + datetime.timedelta(epoch_day)
        rows.append(
            (
                location_id,
                date,
                *(pytest.approx(metric, abs=1e-9) for metric in metrics),
            )
        )
    return rows


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    versions,
    st.randoms(),
    st.integers(1, 5),
    st.sampled_from(["UTC", "Pacific/Kiritimati", "America/St_Johns"]),
)
def test_summary_is_invariant_to_duplicates_order_partitioning_and_timezone(
    readings, rng, num_partitions, timezone
):
    rows = [
        reading(
            time,
            location_id=location_id,
            fetch_id=fetch_id,
            temperature_2m=value,
            rain=value,
        )
        for (location_id, time, fetch_id), value in readings.items()
    ]
    rows += rows[: rng.randrange(len(rows))]
    rng.shuffle(rows)
    sun_rows = [
        reading(
            midnight,
            location_id=location_id,
            sunrise=midnight + 7 * HOUR,
            sunset=midnight + 17 * HOUR,
        )
        for location_id in (1, 2)
        for midnight in range(-2 * DAY, 2 * DAY, DAY)
    ]
    with setting("spark.sql.session.timeZone", timezone):
        summary_df = summarise_polls(
            frame("hourly_readings", rows).repartition(num_partitions),
            frame("daily_sun", sun_rows),
        )
        actual = collect_sorted(
            summary_df,
            "location_id",
            "date",
            "avg_temperature_2m_24h",
            "total_rain_daylight",
            "rain_mm",
        )
    assert actual == compute_expected_summary(readings)
