"""Regression tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.catalogue import jobs
from skyledger.operators import proximity
from skyledger.operators.joins import lookup_join
from skyledger.plans.daily.summaries import summarise_period
from skyledger.sources.tables import load_tables
from tests.builders import day, setting
from tests.executed import capture_executed_plans

SLOW_OPERATOR_PATTERN = "Cartesian|NestedLoop|Broadcast|Python|InArrow|InPandas"


@pytest.fixture(scope="module", autouse=True)
def large_tables():
    """Disable broadcast joins to simulate planning for large tables."""
    with setting(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(proximity, "BROADCAST_ROWS", 0)
        yield


@pytest.fixture
def plan(spark, samples, capsys):
    def explain(job: str | DataFrame, mode: str = "simple") -> str:
        result_df = (
            jobs()[job](spark, str(samples / "sf0.001"))
            if isinstance(job, str)
            else job
        )
        result_df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_daily_summary_uses_one_join_and_one_hash_aggregation(plan):
    plan_text = plan("daily_summary")
    assert len(re.findall(r"\w+Join ", plan_text)) == 1
    assert (plan_text.count("HashAggregate"), plan_text.count("SortAggregate")) == (
        2,
        0,
    )
    assert plan_text.count("Exchange") == 3


def test_superseded_revisions_are_dropped_before_first_shuffle(plan):
    assert (
        len(
            re.findall(
                r"Exchange .*\n.*WindowGroupLimit .*Partial", plan("daily_summary")
            )
        )
        == 2
    )


def test_period_summary_pushes_down_filters_and_prunes_columns(spark, samples, plan):
    readings_df, sun_df = load_tables(
        spark, str(samples / "sf0.001"), "hourly_readings", "daily_sun"
    )
    plan_text = plan(
        summarise_period(readings_df, sun_df, day("2024-12-01"), day("2024-12-07")),
        "formatted",
    )
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(time,.*LessThan\(time,",
                plan_text,
            )
        )
        == 2
    )
    assert "weather_code" not in plan_text


def test_requested_ranges_are_pushed_down_to_polled_table_scans(plan):
    plan_text = plan("date_range_trim", "formatted")
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(time,.*LessThan\(time,",
                plan_text,
            )
        )
        == 2
    )


def test_incremental_upsert_checkpoints_batch_once(spark, samples):
    executed_plans = capture_executed_plans(
        jobs()["summary_incremental_upsert"], spark, str(samples / "sf0.001")
    )
    assert (
        sum(
            "avg_temperature_2m_24h" in executed_plan.schema().toDDL()
            for executed_plan in executed_plans[:-1]
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        "daily_summary",
        "night_summary",
        "forecast_error_by_lead",
        "nearest_locations",
        "neighbour_temperature_check",
        "grid_daily_weather",
        "approx_similar_days",
    ],
)
def test_plans_use_equi_joins_without_forced_broadcasts_or_python_udfs(
    spark, samples, job
):
    for executed_plan in capture_executed_plans(
        jobs()[job], spark, str(samples / "sf0.001")
    ):
        assert not re.search(SLOW_OPERATOR_PATTERN, executed_plan.toString())


def test_lookup_join_to_own_aggregates_splits_skewed_partition(spark, plan):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 9) AS key"
    )
    totals_df = skewed_df.groupBy("key").count()
    shares_df = (
        lookup_join(skewed_df, totals_df, ["key"])
        .groupBy("key")
        .agg(F.expr("sum(id / count)"))
    )
    with (
        setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"),
        setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"),
        setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        assert len(shares_df.collect()) == totals_df.count()
    assert "SortMergeJoin(skew=true)" in plan(shares_df)
