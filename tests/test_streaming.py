"""Tests that streaming results are unaffected by arrival order, duplicates and crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.sinks.versions import VersionedFolder
from skyledger.sources.tables import load, load_tables
from skyledger.statements import load_statement
from skyledger.streaming.days import DailyStatistics, FrostAlerts
from skyledger.streaming.history import DaylightJoin, HourlyHistory
from skyledger.streaming.locations import FeedGapDetector, LatestConditions
from skyledger.streaming.replay import Replay
from skyledger.streaming.responses import ContinuousRefresh, ServiceHealth
from tests.builders import at, epoch, frame, reading, response, collect_sorted, setting
from tests.comparing import assert_same_rows, run_sql


def deliver_with_duplicates_and_crash(
    job, folder: str, source_dfs: list, monkeypatch
) -> None:
    """Deliver two overlapping hash-bucketed batches, crash the second between its write and commit, then resume."""
    replay = Replay(job, folder)
    buckets = [F.pmod(F.xxhash64(*df.columns[:3]), 10) for df in source_dfs]
    replay.deliver(*(df.filter(bucket < 6) for df, bucket in zip(source_dfs, buckets)))

    original_publish = VersionedFolder.publish

    def publish_and_crash(target, *args, **kwargs):
        version = original_publish(target, *args, **kwargs)
        if target is job.table.folder:
            raise OSError("power cut")
        return version

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionedFolder, "publish", publish_and_crash)
        replay.deliver(
            *(df.filter(bucket > 3) for df, bucket in zip(source_dfs, buckets))
        )
    replay.resume(*source_dfs)


@pytest.mark.parametrize(
    ("job_in", "sources", "name"),
    [
        (DailyStatistics, ["hourly_readings"], "stream_daily_stats"),
        (FrostAlerts, ["hourly_readings"], "stream_frost_alerts"),
        (HourlyHistory, ["hourly_readings"], "stream_hourly_landing"),
        (DaylightJoin, ["hourly_readings", "daily_sun"], "stream_daylight_join"),
        (LatestConditions, ["hourly_readings"], "stream_latest_conditions"),
        (FeedGapDetector, ["daily_sun"], "stream_feed_silences"),
        (ServiceHealth, ["forecast_responses"], "stream_fetch_health"),
    ],
)
def test_output_is_exactly_once_after_redelivery_and_crash(
    spark, odd_folder, tmp_path, monkeypatch, job_in, sources, name
):
    job = job_in(spark, str(tmp_path))
    deliver_with_duplicates_and_crash(
        job, str(tmp_path), load_tables(spark, str(odd_folder), *sources), monkeypatch
    )
    assert_same_rows(job.read(), run_sql(load_statement(name), odd_folder))
    assert len(job.table.read().inputFiles()) == len(
        job.table.folder.paths(job.table.folder.latest())
    )


def test_continuous_refresh_keeps_latest_run_and_quarantines_once(
    spark, odd_folder, tmp_path, monkeypatch
):
    folder = str(odd_folder)
    job = ContinuousRefresh(
        spark, str(tmp_path), lambda: load(spark, folder, "forecast_requests")
    )
    job.start_from(load(spark, folder, "stored_weather"))
    deliver_with_duplicates_and_crash(
        job, str(tmp_path), [load(spark, folder, "forecast_responses")], monkeypatch
    )
    assert_same_rows(
        job.read(), run_sql(load_statement("stream_range_refresh"), odd_folder)
    )
    rejected_sql = f"SELECT response_id, body, reason FROM ({load_statement('checked_responses')}) WHERE reason IS NOT NULL"
    assert_same_rows(
        job.quarantine.responses.read()["response_id", "body", "reason"],
        run_sql(rejected_sql, odd_folder),
    )


def test_frost_alert_is_raised_withdrawn_and_not_reactivated_by_stale_forecast(
    spark, tmp_path
):
    job = FrostAlerts(spark, str(tmp_path))
    alert_states = []
    for fetch_date, temperature in [
        ("2025-01-02", 32),
        ("2025-01-03", 41),
        ("2025-01-01", 23),
    ]:
        forecast = reading(
            epoch("2025-01-05"), fetched_at=at(fetch_date), temperature_2m=temperature
        )
        Replay(job, str(tmp_path)).deliver(frame("hourly_readings", [forecast]))
        alert_states += collect_sorted(
            job.read().withColumn("raised", F.unix_seconds("raised_at")),
            "raised",
            "status",
        )
    assert alert_states == [
        (epoch("2025-01-02"), "standing"),
        (epoch("2025-01-02"), "withdrawn"),
        (epoch("2025-01-01"), "withdrawn"),
    ]


def test_late_poll_shortens_feed_gap(spark, tmp_path):
    job = FeedGapDetector(spark, str(tmp_path))
    for polls, gap_hours in [
        (["2025-01-01", "2025-01-21"], 480),
        (["2025-01-08 12:00"], 300),
    ]:
        Replay(job, str(tmp_path)).deliver(
            frame("daily_sun", [reading(0, fetched_at=at(poll)) for poll in polls])
        )
        assert collect_sorted(job.read(), "silent_hours") == [(gap_hours,)]


def test_watermark_drops_only_rows_beyond_allowed_lateness(spark, tmp_path):
    job = ServiceHealth(spark, str(tmp_path), lateness="14 days")
    for batch in [
        {1: "2025-03-01"},
        {1: "2025-03-01", 2: "2025-02-20", 3: "2025-01-01"},
    ]:
        rows = [
            response(response_id, fetched_at=at(fetch_date))
            for response_id, fetch_date in batch.items()
        ]
        Replay(job, str(tmp_path)).deliver(frame("forecast_responses", rows))
    assert collect_sorted(job.read(), "calls") == [(1,)] * 8


def test_stream_uses_one_state_store_per_shuffle_partition_regardless_of_input_size(
    spark, tmp_path
):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    with setting("spark.sql.shuffle.partitions", str(num_partitions)):
        Replay(FeedGapDetector(spark, str(tmp_path)), str(tmp_path)).deliver(
            frame("daily_sun", [reading(0)])
        )
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == num_partitions
