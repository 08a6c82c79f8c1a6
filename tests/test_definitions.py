"""Tests that each job runs with default options and matches its SQL definition, if it has one."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shelflift.definitions import has_definition, get_sql_definition
from shelflift.jobs import discover_jobs
from tests.support.compare import assert_same_rows, run_sql
from tests.support.jobs import bind_definition_date_range

CSV_INGEST_JOBS = {"load_sales", "load_dimensions"}


def _has_no_required_options(job) -> bool:
    return all(
        param.default is not param.empty
        for param in list(inspect.signature(job).parameters.values())[2:]
    )


JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if _has_no_required_options(job) and name not in CSV_INGEST_JOBS
}
JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_definition(name)]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected test case. Query planning dominates on small tables, so jobs run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)

    def run_job(name: str, source_dir: str):
        return bind_definition_date_range(JOBS[name])(spark, source_dir).toArrow()

    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "empty_dir"])
def test_job_matches_sql_definition(request, results, name, tables):
    expected = run_sql(get_sql_definition(name), request.getfixturevalue(tables))
    assert expected.num_rows > 0 or tables != "odd_dir"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_SQL_DEFINITION]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_without_sql_definition_handles_empty_tables(results, name, tables):
    actual = results[name, tables].result()
    if "channel_mix" in name:
        assert actual["revenue_per_spend"].null_count == actual.num_rows == 10
    else:
        assert actual.num_rows == 0
