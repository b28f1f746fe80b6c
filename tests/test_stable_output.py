"""Tests for exports and published tables as external readers see them at their stable paths."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.plans.loads.archive import weather_table_csv_archive
from skyledger.plans.loads.publication import publish
from skyledger.sinks import stable
from skyledger.sinks.csv_export import CsvExport
from skyledger.sinks.table import WeatherDays
from tests.builders import (
    NAN,
    content,
    frame,
    request,
    response,
    collect_sorted,
    stored_day,
    write_tables,
)


def make_numbers_df(*values):
    return frame("n int", [{"n": n} for n in values])


def read_csv_recursively(folder) -> list[dict]:
    """Return the rows of all CSV files in a folder and its subfolders."""
    files = (path for path in folder.rglob("*.csv") if path.is_file())
    return [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]


def write_input_tables(folder, num_days: int) -> str:
    folder.mkdir()
    write_tables(
        folder,
        forecast_requests=[
            request(
                start_date="2025-06-30",
                end_date=["2025-06-30", "2025-07-01"][num_days - 1],
            )
        ],
        forecast_responses=[response(1, content("2025-06-29"))],
        stored_weather=[
            stored_day(1, date) for date in ("2025-06-30", "2025-07-01")[:num_days]
        ],
    )
    return str(folder)


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (weather_table_csv_archive, ""),
    ],
)
def test_external_reader_sees_no_stale_rows_after_smaller_export(
    spark, tmp_path, job, folder
):
    for num_days in (2, 1):
        job(
            spark,
            write_input_tables(tmp_path / f"tables-{num_days}", num_days),
            str(tmp_path / "out"),
        )
        assert (
            spark.read.csv(str(tmp_path / "out" / folder), header=True).count()
            == len(read_csv_recursively(tmp_path))
            == num_days
        )


def test_previous_run_files_are_archived_not_deleted(spark, tmp_path, monkeypatch):
    export = CsvExport(spark, str(tmp_path / "out"), "n int", ["n"])
    export.write(make_numbers_df(1))
    monkeypatch.setattr(stable, "_WRITTEN_IN_THIS_RUN", set())
    export.write(make_numbers_df(2))
    assert (
        read_csv_recursively(tmp_path / "out"),
        read_csv_recursively(tmp_path / "_out.skyledger"),
    ) == ([{"n": "2"}], [{"n": "1"}])


@pytest.mark.parametrize("name", ["notes.txt", "part=old/part-00000.csv"])
def test_export_rejects_folder_with_unmanaged_file(spark, tmp_path, name):
    unmanaged_file = tmp_path / "out" / name
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("mine")
    with pytest.raises(FileExistsError, match=name):
        CsvExport(spark, str(tmp_path / "out"), "n int", ["n"]).write(
            make_numbers_df(1)
        )
    assert [path.read_text() for path in tmp_path.rglob("*") if path.is_file()] == [
        "mine"
    ]


def test_failed_write_or_swap_preserves_previous_export(spark, tmp_path, monkeypatch):
    export = CsvExport(spark, str(tmp_path / "out"), "n int", ["n"])
    export.write(make_numbers_df(1), F.col("n"))
    with pytest.raises(PySparkException, match="disk full"):
        export.write(
            spark.range(3).selectExpr(
                "int(if(id = 2, raise_error('disk full'), id)) AS n"
            ),
            F.col("n"),
        )

    def fail_on_partition_three(session, source, target, move=stable.move):
        if "part=3" in target:
            raise OSError("disk full")
        move(session, source, target)

    monkeypatch.setattr(stable, "move", fail_on_partition_three)
    with pytest.raises(OSError, match="disk full"):
        export.write(make_numbers_df(2, 3), F.col("n"))
    assert read_csv_recursively(tmp_path) == [{"n": "1"}]


def test_publish_syncs_table_and_skips_unchanged_months(spark, tmp_path):
    table = WeatherDays(spark, str(tmp_path / "weather"))
    publish_dir = tmp_path / "public"
    rows = [
        stored_day(1, "2025-06-30", rain_mm=NAN),
        *(stored_day(n, "2025-07-01", rain_mm=n) for n in (1, 2)),
    ]
    table.create_if_absent(frame("stored_weather", rows))
    assert publish(table, str(publish_dir)) == ["2025-06-01", "2025-07-01"]
    june_files = list(publish_dir.glob("month=2025-06-01/*.parquet"))

    table.upsert(frame("stored_weather", [stored_day(1, "2025-07-01", rain_mm=3)]))
    assert publish(table, str(publish_dir)) == ["2025-07-01"]
    assert publish(table, str(publish_dir)) == []
    assert list(publish_dir.glob("month=2025-06-01/*.parquet")) == june_files
    assert collect_sorted(spark.read.parquet(str(publish_dir)), "rain_mm") == [
        (None,),
        (2,),
        (3,),
    ]
    assert pq.read_schema(june_files[0]).names == frame("stored_weather", []).columns
