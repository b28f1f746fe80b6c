"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.catalogue import jobs
from skyledger.statements import load_statement, statement_names
from tests.comparing import assert_same_rows, run_sql

JOBS_WITH_SQL = sorted(set(jobs()) & statement_names())


@pytest.fixture(scope="module")
def folders(samples, odd_folder):
    return {"samples": samples / "sf0.01", "odd": odd_folder}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected jobs, run concurrently because each leaves most cores idle on small inputs."""

    def run_job(name, tables):
        return jobs()[name](spark, str(folders[tables])).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["samples", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(load_statement(name), folders[tables])
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)
