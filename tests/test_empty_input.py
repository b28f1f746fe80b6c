"""Check that every job handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

from skyledger.catalogue import jobs
from tests.builders import write_tables


def test_only_fixed_size_reports_return_rows_for_empty_input(spark, tmp_path):
    data_dir = str(write_tables(tmp_path))
    with ThreadPoolExecutor(max_workers=4) as pool:
        row_counts = dict(
            zip(
                jobs(),
                pool.map(
                    lambda job: len(job(spark, data_dir).collect()), jobs().values()
                ),
            )
        )
    nonzero_counts = {name: count for name, count in row_counts.items() if count}
    assert nonzero_counts == {"rain_forecast_skill": 3, "upsert_change_report": 36}
