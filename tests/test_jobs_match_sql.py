"""Tests that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from gridtide.catalog import JOBS
from tests.support import assert_same_rows, run_sql


def _get_reference_sql(job) -> str | None:
    package = job.__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), job.__name__.upper(), None)


REFERENCE_SQL_BY_JOB = {
    name: sql for name, job in JOBS.items() if (sql := _get_reference_sql(job))
}

# Input directory and Spark session fixtures for each scenario. Every job runs once per scenario.
SCENARIO_FIXTURES = {
    "sample": ("sample_dir", "spark"),
    "awkward": ("awkward_dir", "splitting_spark"),
    "empty": ("empty_dir", "spark"),
}


@pytest.fixture(scope="module", params=SCENARIO_FIXTURES)
def running_jobs(request):
    """Yield the input directory and a future per job. Small jobs mostly wait, so several run concurrently."""
    input_dir, session = map(request.getfixturevalue, SCENARIO_FIXTURES[request.param])

    def run_job(name):
        return JOBS[name](session, input_dir).drop("last_updated").toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield input_dir, {
        name: pool.submit(run_job, name) for name in dict.fromkeys(selected_jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(running_jobs, name):
    input_dir, futures = running_jobs
    assert_same_rows(
        futures[name].result(), run_sql(input_dir, REFERENCE_SQL_BY_JOB[name])
    )
