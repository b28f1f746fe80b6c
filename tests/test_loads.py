"""Tests for the load jobs, covering reruns, failures and restarts."""

import itertools

import pytest

from skyledger.operators.revisions import current_hours
from skyledger.plans.loads import repair
from skyledger.plans.loads.archive import weather_table_csv_archive
from skyledger.plans.loads.backlog import BacklogLoader
from skyledger.plans.loads.polls import (
    CURRENT_HOURS_SCHEMA,
    merge_polls,
    summarise_updated_days,
    summary_incremental_upsert,
)
from skyledger.plans.loads.repair import stored_temperature_repair
from skyledger.plans.quality.hours import (
    limit_quarantine,
    open_limit_tables,
    find_limit_violations,
    read_limits,
)
from skyledger.sinks.quarantine import Quarantine
from skyledger.sinks.table import KeyedTable, day_table, hour_table
from skyledger.sources.tables import load_tables
from tests.builders import (
    NAN,
    at,
    content,
    day,
    epoch,
    frame,
    reading,
    request,
    response,
    collect_sorted,
    setting,
    stored_day,
    write_tables,
)
from tests.comparing import assert_same_rows
from tests.executed import measure_pre_shuffle_memory, count_shuffled_rows

MEAN = "avg_temperature_2m_24h"
REFRESHED = [
    (1, day("2025-07-01"), -1),
    (1, day("2025-07-02"), 10),
    (1, day("2025-07-03"), None),
    (1, day("2025-07-04"), None),
    (2, day("2025-07-02"), -3),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write inputs with two overlapping runs (the newer all null), a rejected request and a malformed body."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("calls"),
        forecast_requests=[
            request(1),
            request(2, start_date="2025-07-03", end_date="2025-07-04"),
            request(3, temperature_unit="celsius"),
        ],
        forecast_responses=[
            response(9, content(), request_id=1, fetched_at=at("2025-06-30 23:59")),
            response(5, content(value=None), request_id=2, fetched_at=at("2025-07-01")),
            response(6, content(value=99), request_id=3, fetched_at=at("2025-07-09")),
            response(7, "{", request_id=1, fetched_at=at("2025-09-01")),
        ],
        stored_weather=[
            stored_day(1, "2025-07-01", **{MEAN: -1}),
            stored_day(1, "2025-07-02", **{MEAN: -2}),
            stored_day(2, "2025-07-02", **{MEAN: -3}),
        ],
    )
    return str(data_dir)


@pytest.mark.parametrize("job", [summary_incremental_upsert, weather_table_csv_archive])
def test_rerun_with_same_output_path_is_idempotent(spark, samples, tmp_path, job):
    first, second = (
        job(spark, str(samples / "sf0.001"), str(tmp_path)).toArrow() for _ in range(2)
    )
    assert first.num_rows > 0
    assert_same_rows(second, first)


def test_backlog_resumes_from_uncommitted_month_with_correct_counts(
    spark, folder, tmp_path
):
    requests_df, responses_df, stored_df = load_tables(
        spark, folder, "forecast_requests", "forecast_responses", "stored_weather"
    )
    table = day_table(spark, f"{tmp_path}/weather")
    table.create_if_absent(stored_df)

    def make_loader(late_responses=()):
        combined_df = responses_df.union(
            frame("forecast_responses", list(late_responses))
        )
        return BacklogLoader(
            requests_df,
            combined_df,
            table,
            f"{tmp_path}/ledger",
            Quarantine(spark, f"{tmp_path}/quarantine"),
        )

    june = day("2025-06-01")
    july = day("2025-07-01")
    september = day("2025-09-01")
    assert make_loader().record().count() == 0
    assert list(itertools.islice(make_loader().steps(), 2)) == [june, july]
    assert list(make_loader().steps()) == [july, september]
    assert list(make_loader().steps()) == []
    ledger_df = make_loader().record()
    assert collect_sorted(ledger_df, *ledger_df.columns) == [
        (june, 1, 1, 1, 1, 4),
        (july, 2, 1, 1, 1, 5),
        (september, 1, 0, 0, 0, 5),
    ]
    assert collect_sorted(table.read(), "location_id", "date", MEAN) == REFRESHED
    reopened_batches = make_loader(
        late_responses=[response(8, fetched_at=at("2025-07-20"))]
    ).open_batches()
    assert [batch.month for batch in reopened_batches] == [july, september]


def test_backlog_loads_late_arriving_data_and_records_each_month_once(spark, tmp_path):
    table = day_table(spark, f"{tmp_path}/weather")
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    valid_response = response(1, content())
    malformed_response = response(2, "{")
    for requests, responses, expected in [
        ([], [valid_response], (1, 0, 0)),
        ([request()], [valid_response], (1, 1, 2)),
        ([request()], [valid_response, malformed_response], (2, 1, 2)),
    ]:
        input_dfs = frame("forecast_requests", requests), frame(
            "forecast_responses", responses
        )
        loader = BacklogLoader(*input_dfs, table, f"{tmp_path}/ledger", quarantine)
        loader.run()
        assert collect_sorted(loader.record(), "responses", "runs", "table_rows") == [
            expected
        ]
    assert collect_sorted(quarantine.reasons(), "reason") == [("not_json",)]


def test_repair_reverts_double_conversion_once_and_backs_up_original_values(
    spark, tmp_path
):
    # Synthetic errors: 23 degrees converted to Celsius a second time, and a value that no conversion explains.
    values = [21, 22, 23, 24, -5, -40]
    write_tables(
        tmp_path,
        locations=[
            {"location_id": n, "latitude": 50, "longitude": 8} for n in range(6)
        ],
        stored_weather=[
            stored_day(n, "2025-07-01", rain_mm=1, **{MEAN: value})
            for n, value in enumerate(values)
        ],
    )
    for _ in range(2):
        result_df = stored_temperature_repair(spark, str(tmp_path), f"{tmp_path}/out")
        assert collect_sorted(result_df, "location_id", "action", MEAN, "rain_mm")[
            3:
        ] == [
            (3, "kept", 24, 1),
            (4, "repaired", 23, 1),
            (5, "unexplained", -40, 1),
        ]
    backup_df = spark.read.parquet(
        f"{tmp_path}/out/before_repair", recursiveFileLookup=True
    )
    assert collect_sorted(backup_df, "location_id", MEAN) == [(4, -5), (5, -40)]


@pytest.mark.parametrize(("limit", "shuffled"), [(1, 0), (0, 7)])
def test_backup_shuffles_only_when_outliers_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, limit, shuffled
):
    # Synthetic error: 23 degrees converted to Celsius a second time.
    stored_rows = [
        stored_day(n, "2025-07-01", **{MEAN: value})
        for n, value in enumerate([22, 23, 24, -5, None, NAN])
    ]
    locations_df = frame(
        "locations",
        [{"location_id": n, "latitude": 50, "longitude": 8} for n in range(6)],
    )
    table = day_table(spark, f"{tmp_path}/weather")
    original_create = KeyedTable.create_if_absent
    captured_dfs = []
    table.create_if_absent(frame("stored_weather", stored_rows))

    def create_spy(backup_table, df):
        captured_dfs.append(df)
        original_create(backup_table, df)

    monkeypatch.setattr(KeyedTable, "create_if_absent", create_spy)
    monkeypatch.setattr(repair, "BROADCAST_ROWS", limit)
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        outliers_df = repair.repair_temperatures(
            locations_df, table, f"{tmp_path}/record"
        )
        assert count_shuffled_rows(captured_dfs[0].select, "*") == shuffled
    assert collect_sorted(outliers_df, "location_id", "action", MEAN) == [
        (3, "repaired", -5)
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
def test_merge_is_independent_of_load_order(spark, tmp_path, order):
    versions = [
        reading(0, fetch_id=8, fetched_at=at("2025-01-01"), rain=1),
        reading(0, fetch_id=2, fetched_at=at("2025-01-02"), rain=2),
        reading(0, fetch_id=3, fetched_at=at("2025-01-02"), rain=NAN),
    ]
    table = hour_table(spark, str(tmp_path), CURRENT_HOURS_SCHEMA)
    for index in order:
        merge_polls(frame("hourly_readings", [versions[index]] * 2), table)
    current_df = table.read().selectExpr(
        "fetch_id", "rain", "unix_seconds(first_fetched_at) AS first"
    )
    assert collect_sorted(current_df, *current_df.columns) == [
        (3, None, epoch("2025-01-01"))
    ]


def spy_on_writes(table, monkeypatch):
    """Return a list that captures the DataFrame of each subsequent write to the table."""
    original_publish = table.folder.publish
    written_dfs = []

    def publish_spy(base, writer):
        written_dfs.append(writer._df)
        return original_publish(base, writer)

    monkeypatch.setattr(table.folder, "publish", publish_spy)
    return written_dfs


def test_merge_shuffles_each_row_once_without_pre_shuffle_sort(
    spark, tmp_path, monkeypatch
):
    table = hour_table(spark, str(tmp_path), CURRENT_HOURS_SCHEMA)
    written_dfs = spy_on_writes(table, monkeypatch)
    for fetch_id in (1, 2):
        merge_polls(
            frame(
                "hourly_readings",
                [reading(3600 * n, fetch_id=fetch_id) for n in range(300)],
            ),
            table,
        )
    assert [count_shuffled_rows(df.select, "*") for df in written_dfs] == [300, 600]
    assert measure_pre_shuffle_memory(written_dfs[1].select, "*") == 0
    assert collect_sorted(table.read(), "time", "fetch_id") == [
        (3600 * n, 2) for n in range(300)
    ]


def test_merge_deduplicates_skewed_key_before_shuffle(spark, tmp_path, monkeypatch):
    table = hour_table(spark, str(tmp_path), CURRENT_HOURS_SCHEMA)
    written_dfs = spy_on_writes(table, monkeypatch)
    hot_key_df = (
        frame("hourly_readings", [reading(0)]).drop("fetch_id").hint("broadcast")
    )
    other_keys_df = frame(
        "hourly_readings", [reading(0, location_id=n) for n in range(2, 20)]
    )
    merge_polls(
        spark.range(150_000, numPartitions=4)
        .toDF("fetch_id")
        .crossJoin(hot_key_df)
        .unionByName(other_keys_df),
        table,
    )
    assert count_shuffled_rows(written_dfs[0].select, "*") < 50
    assert collect_sorted(table.read(), "location_id", "fetch_id") == [
        (1, 149_999),
        *((n, 1) for n in range(2, 20)),
    ]


def test_merge_writes_about_one_file_per_week(spark, tmp_path):
    table = hour_table(spark, str(tmp_path), CURRENT_HOURS_SCHEMA)
    rows = [
        reading(week * 7 * 86400, location_id=n)
        for week in range(20)
        for n in range(30)
    ]
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        merge_polls(frame("hourly_readings", rows), table)
    assert table.read().count() == len(rows)
    assert len(table.read().inputFiles()) < 20 + int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@pytest.mark.parametrize("max_task_files", [16, 0], ids=["by hash", "by ranges"])
def test_merge_keeps_null_keys_and_ignores_duplicates_and_empty_batches(
    spark, tmp_path, max_task_files
):
    table = hour_table(spark, str(tmp_path), CURRENT_HOURS_SCHEMA)
    table.max_task_files = max_task_files
    keys = [(None, None), (None, 0), (1, None), (1, 0)]
    polls = [
        [
            reading(time, location_id=loc_id, fetched_at=at(date), rain=rain)
            for loc_id, time in keys
        ]
        for date, rain in [("2025-01-01", 1), ("2025-01-02", 2), ("2025-01-03", NAN)]
    ]
    for batch in ([], polls[1], (polls[0] + polls[2]) * 3, polls[1][-1:], []):
        merge_polls(frame("hourly_readings", batch), table)
        assert table.exists()
    current_df = table.read().selectExpr(
        "location_id", "time", "rain", "unix_seconds(first_fetched_at) AS first"
    )
    assert collect_sorted(current_df, *current_df.columns) == [
        (*key, None, epoch("2025-01-01")) for key in keys
    ]


def test_summarises_only_updated_days_using_all_their_rows():
    july_1 = epoch("2025-07-01")
    july_2 = epoch("2025-07-02")
    old = {"fetched_at": at("2025-07-01")}
    new = {"fetched_at": at("2025-07-09")}
    readings = [
        reading(july_1, rain=1, **old),
        reading(july_1 + 3600, rain=1, **new),
        reading(july_2, rain=1, **old),
    ]
    input_dfs = frame("hourly_readings", readings), frame(
        "daily_sun", [reading(july_1, **old), reading(july_2, **old)]
    )
    summary_df = summarise_updated_days(*input_dfs, since=at("2025-07-09"))
    assert collect_sorted(summary_df, "date", "total_rain_24h") == [
        (day("2025-07-01"), 50.8)
    ]
    assert summarise_updated_days(*input_dfs, since=at("2025-07-10")).isEmpty()


def test_limit_quarantine_nulls_only_quarantined_values(spark, odd_folder, tmp_path):
    readings_df, limits_df = load_tables(
        spark, str(odd_folder), "hourly_readings", "variable_limits"
    )
    quarantined_count = limit_quarantine(spark, str(odd_folder), str(tmp_path)).count()
    cleaned_df = open_limit_tables(spark, str(tmp_path))[1].read()
    assert find_limit_violations(cleaned_df, read_limits(limits_df)).isEmpty()
    before_pdf, after_pdf = (
        df.select(*readings_df.columns).orderBy("location_id", "time").toPandas()
        for df in (current_hours(readings_df), cleaned_df)
    )
    assert (after_pdf.isna() & before_pdf.notna()).sum().sum() == quarantined_count > 0
    assert (after_pdf.isna() | (after_pdf == before_pdf)).all().all()
