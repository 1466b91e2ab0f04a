"""Tests that each job with a reference SQL query matches it on sample, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablelens.plans.catalog import JOBS
from tablelens.sources.workspace import temporary_tables
from tests.support import to_multiset, sql

DATA_DIR_FIXTURES = ("sample_dir", "odd_dir", "empty_dir")
SQL_STATEMENTS = {
    name: getattr(importlib.import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in JOBS.items()
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Jobs run concurrently because one small job leaves most cores idle."""

    def run_job(name: str, data_dir: str):
        with temporary_tables(spark):
            return to_multiset(JOBS[name](spark, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_STATEMENTS.items() if statement]
)
def test_job_matches_reference_sql(request, results, name, folder):
    assert results[name, folder].result() == to_multiset(
        sql(request.getfixturevalue(folder), SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_STATEMENTS.items() if not statement]
)
def test_jobs_without_reference_sql_find_nothing_in_empty_tables(results, name, folder):
    assert [row for row in results[name, folder].result() if "no_key" not in row] == []
