"""Tests for keyed tables, the database table and CSV exports."""

import csv
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.schema import SUMMARY_SCHEMA, VALUE_COLUMNS
from skyledger.sinks.csv_export import CsvExport, NamedExports
from skyledger.sinks.table import day_table
from tests.builders import NAN, at, frame, collect_sorted, stored_day
from tests.comparing import assert_same_rows
from tests.executed import measure_pre_shuffle_memory, count_shuffled_rows

BEFORE = [
    stored_day(1, "2025-06-30", rain_mm=7),
    stored_day(1, "2025-07-01", rain_mm=1),
    stored_day(1, "2025-07-02", rain_mm=2),
    stored_day(1, "2025-07-03", rain_mm=3, sunset_iso=at("2025-07-03 18:00")),
    stored_day(2, "2025-07-02", rain_mm=9),
]
BATCH = [
    stored_day(1, "2025-07-02", rain_mm=0.1 + 0.2, sunrise_iso=at("2025-03-09 02:30")),
    stored_day(1, "2025-07-03"),
    stored_day(1, "2025-07-04", rain_mm=4),
]
AFTER = [*BEFORE[:2], BEFORE[4], *BATCH]


def days(rows):
    return frame("stored_weather", rows)


def test_upsert_writes_only_batch_rows_and_preserves_reader_snapshot(spark, tmp_path):
    table = day_table(spark, str(tmp_path / "weather[1]"))
    table.create_if_absent(days(BEFORE))
    snapshot_df = table.read()
    existing_paths = set(tmp_path.rglob("*"))
    table.upsert(days(BATCH[:1]))
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert [
        pq.read_metadata(path).num_rows
        for path in set(tmp_path.rglob("*.parquet")) - existing_paths
    ] == [1]
    assert_same_rows(snapshot_df, days(BEFORE))


def test_cleanup_bounds_files_and_commits_without_deleting_other_writers_files(
    spark, tmp_path
):
    day_table(spark, str(tmp_path)).create_if_absent(days(BEFORE))
    previous_run_paths = set(tmp_path.rglob("*"))
    table = day_table(spark, str(tmp_path))
    path_counts = []
    table.max_pieces = table.folder.kept_versions = 2
    _, july_path = table.folder.paths(table.folder.latest())
    for rain in range(8):
        table.upsert(days([stored_day(2, "2025-07-02", rain_mm=rain)]))
        path_counts.append(len(list(tmp_path.rglob("*"))))
    assert max(path_counts[4:]) <= max(path_counts[:4])
    assert previous_run_paths <= set(tmp_path.rglob("*"))
    assert july_path in table.folder.superseded()
    assert_same_rows(
        table.read(), days([*BEFORE[:4], stored_day(2, "2025-07-02", rain_mm=7)])
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = day_table(spark, str(tmp_path))
    table.create_if_absent(days(BEFORE))
    failing_expr = F.expr("if(location_id = 2, raise_error('disk full'), rain_mm)")
    with pytest.raises(PySparkException, match="disk full"):
        table.merge(days(BATCH), lambda df: df.withColumn("rain_mm", failing_expr))
    assert_same_rows(table.read(), days(BEFORE))


def test_commit_fails_after_concurrent_write(spark, tmp_path):
    table = day_table(spark, str(tmp_path))

    def simulate_concurrent_write(df):
        table.upsert(days(BEFORE))
        return df

    with pytest.raises(FileExistsError):
        table.merge(days(BATCH), simulate_concurrent_write)
    assert_same_rows(table.read(), days(BEFORE))


def test_insert_adds_only_new_keys(spark, tmp_path):
    table = day_table(spark, str(tmp_path))
    table.insert_new(days(BEFORE * 2))
    table.insert_new(days(BATCH * 2))
    assert_same_rows(table.read(), days([*BEFORE, BATCH[2]]))
    assert table.folder.superseded() == []


def test_insert_does_not_buffer_rows_before_shuffle(spark, tmp_path, monkeypatch):
    table = day_table(spark, str(tmp_path))
    appended_dfs = []
    monkeypatch.setattr(table, "_append", lambda base, df: appended_dfs.append(df))
    table.insert_new(days(BEFORE * 2))
    table.create_if_absent(days(BEFORE))
    table.insert_new(days(BATCH * 2))
    for new_rows_df, expected in zip(appended_dfs, [BEFORE, BATCH[2:]], strict=True):
        assert measure_pre_shuffle_memory(new_rows_df.select, "*") == 0
        assert_same_rows(new_rows_df, days(expected))


def test_insert_deduplicates_hot_key_before_shuffle(spark, tmp_path, monkeypatch):
    table = day_table(spark, str(tmp_path))
    appended_dfs = []
    monkeypatch.setattr(table, "_append", lambda base, df: appended_dfs.append(df))
    duplicates_df = (
        spark.range(150_000, numPartitions=4)
        .crossJoin(F.broadcast(days(BEFORE[:1])))
        .drop("id")
    )
    table.insert_new(duplicates_df.union(days(BEFORE)))
    assert count_shuffled_rows(appended_dfs[0].select, "*") == 4 + len(BEFORE)
    assert_same_rows(appended_dfs[0], days(BEFORE))


def test_partition_is_compacted_after_repeated_appends(spark, tmp_path):
    table = day_table(spark, str(tmp_path))
    table.max_pieces = 2
    path_counts = []
    for row in BEFORE[1:]:
        table.insert_new(days([row]))
        path_counts.append(len(table.folder.paths(table.folder.latest())))
    assert path_counts == [1, 2, 1, 2]
    assert_same_rows(table.read(), days(BEFORE[1:]))


def test_csv_export_writes_header_sorted_rows_and_empty_fields_for_missing_values(
    spark, tmp_path
):
    rows = [
        stored_day(location_id, f"2025-07-{day:02}", rain_mm=day / 7)
        for day in range(28, 0, -1)
        for location_id in (10, 9)
    ]
    export = CsvExport(spark, str(tmp_path), SUMMARY_SCHEMA, ["location_id", "date"])
    export.write(
        frame(SUMMARY_SCHEMA, [row | {"showers_mm": NAN} for row in rows]).repartition(
            5
        )
    )
    (folder,) = export.paths()
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        reader = csv.DictReader(path.read_text().splitlines())
        assert reader.fieldnames == ["location_id", "date", *VALUE_COLUMNS]
        records += reader
    assert [
        (int(record["location_id"]), record["date"], float(record["rain_mm"]))
        for record in records
    ] == sorted((row["location_id"], str(row["date"]), row["rain_mm"]) for row in rows)
    assert {(record["showers_mm"], record["sunrise_iso"]) for record in records} == {
        ("", "")
    }


def test_export_overwrites_previous_output_even_when_input_is_empty(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path), "n int", ["n"])
    for numbers in ([1, 2], [3], []):
        export.write(frame("n int", [{"n": n} for n in numbers]))
        assert collect_sorted(export.read(), "n") == [(n,) for n in numbers]


def test_named_exports_prevent_path_traversal_and_overwrite_only_matching_targets(
    spark, tmp_path
):
    exports = NamedExports(spark, str(tmp_path / "exports"), "n int", ["n"])
    for batch_id, names in enumerate([["../../out", "a", "A"], ["a"]]):
        exports.write(
            frame(
                "target string, n int",
                [{"target": name, "n": batch_id} for name in names],
            )
        )
    assert collect_sorted(exports.read(), "target", "n") == [
        ("../../out", 0),
        ("A", 0),
        ("a", 1),
    ]
    assert {path.name for path in tmp_path.iterdir()} == {
        "exports",
        "_exports.skyledger",
    }
    assert {path.parent.parent.name for path in tmp_path.rglob("*.csv")} == {"exports"}
