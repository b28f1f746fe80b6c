"""Tests comparing sketch-based approximate profiles with exact counts."""

import numpy as np
import pandas as pd
import pytest

from skyledger.plans.quality import profiles
from skyledger.schema import REQUIRED_VARIABLES


@pytest.fixture(scope="module")
def readings(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/hourly_readings.parquet")


def test_quantile_rank_error_is_within_one_percentage_point(spark, data_dir, readings):
    quantiles_pdf = (
        profiles.approx_variable_quantiles(spark, data_dir)
        .toPandas()
        .sort_values("percentile")
    )
    with_month_pdf = readings.assign(
        month=pd.to_datetime(readings.time, unit="s").dt.strftime("%Y-%m-01")
    )
    exact = dict(
        list(
            with_month_pdf.melt("month", REQUIRED_VARIABLES)
            .dropna()
            .groupby(["month", "variable"])
            .value
        )
    )
    assert len(quantiles_pdf) == len(exact) * len(profiles.PERCENTILES)
    for (month, variable), group in quantiles_pdf.groupby(
        ["month_start", "variable_name"]
    ):
        values = exact[str(month), variable]
        assert group.estimate.is_monotonic_increasing
        for row in group.itertuples():
            assert row.value_count == len(values)
            assert 100 * (values < row.estimate).mean() <= row.percentile + 1
            assert 100 * (values <= row.estimate).mean() >= row.percentile - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir, readings):
    estimates = {
        row.period: row
        for row in profiles.approx_distinct_coverage(spark, data_dir).collect()
    }
    patterns = ("%Y-%m-%d", "%Y-%m", "all")
    periods_pdf = pd.concat(
        readings.assign(period=readings.fetched_at.dt.strftime(pattern))
        for pattern in patterns
    )
    assert set(estimates) == set(periods_pdf.period)
    for period, group in periods_pdf.groupby("period"):
        distinct_hours = len(group.drop_duplicates(["location_id", "time"]))
        assert estimates[period].delivered_rows == len(group)
        assert estimates[period].distinct_hours == pytest.approx(
            distinct_hours, rel=0.05, abs=2
        )
        assert estimates[period].distinct_locations == pytest.approx(
            group.location_id.nunique(), rel=0.05, abs=2
        )


def assert_busiest(result_df, readings: pd.DataFrame) -> None:
    estimates = {(row.week_start, row.location_id): row for row in result_df.collect()}
    week_starts = (
        readings.fetched_at - pd.to_timedelta(readings.fetched_at.dt.weekday, unit="D")
    ).dt.date
    weekly_totals = week_starts.value_counts()
    for (week_start, location_id), count in (
        readings.groupby([week_starts, "location_id"]).size().items()
    ):
        if row := estimates.pop((week_start, location_id), None):
            assert row.week_rows == weekly_totals[week_start]
            assert (
                count
                >= 0.01 * weekly_totals[week_start]
                >= abs(row.estimated_rows - count)
            )
        else:
            assert count < 0.02 * weekly_totals[week_start]
    assert not estimates


def test_finds_all_heavy_hitter_locations(spark, data_dir, readings):
    assert_busiest(profiles.approx_busiest_locations(spark, data_dir), readings)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ids = np.concatenate(
        [np.arange(100, 50_100), np.repeat([1, 2, 3], [30_000, 1700, 800])]
    )
    np.random.default_rng(1).shuffle(ids)
    readings_pdf = pd.DataFrame(
        {"location_id": ids, "fetched_at": pd.Timestamp("2024-12-01 23:00", tz="UTC")}
    )
    assert_busiest(
        profiles.estimate_busiest_locations(spark.createDataFrame(readings_pdf)),
        readings_pdf,
    )
