"""Check that every deterministic job matches its reference SQL query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow
import pytest

from tests.support import assert_same_rows, run_sql
from viewmill import jobs
from viewmill.sql import has_sql, load_job_sql

JOBS_WITH_SQL = [name for name in jobs.__all__ if has_sql(getattr(jobs, name))]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures keyed by selected job and dataset. Jobs run concurrently because a single job leaves most cores idle."""

    def run_job(name: str, data_dir: str) -> pyarrow.Table:
        return getattr(jobs, name)(spark, data_dir).drop("elapsed_ms").toArrow()

    def submit_job(name: str, tables: str) -> Future:
        return pool.submit(run_job, name, request.getfixturevalue(tables))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {(case["name"], case["tables"]): submit_job(**case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, name, tables):
    actual = results[name, tables].result()
    expected = run_sql(
        request.getfixturevalue(tables), load_job_sql(getattr(jobs, name))
    )
    assert actual.column_names == expected.column_names
    assert len(expected) > 0
    assert_same_rows(actual, expected)
