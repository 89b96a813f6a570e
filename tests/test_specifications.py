"""Tests that every job with a reference SQL query matches that query's output exactly."""

from importlib import resources

import pytest

from shoptrail.catalog import JOBS, load_reference_sql
from tests.comparison import assert_matches_sql

JOBS_WITH_SPECS = [
    name for name, job in JOBS.items() if load_reference_sql(job) is not None
]


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_reference_sql(spark, data_dir, name):
    job = JOBS[name]
    assert_matches_sql(job(spark, data_dir), load_reference_sql(job), data_dir)


def test_every_sql_file_belongs_to_a_job():
    files = {path.stem for path in resources.files("shoptrail").rglob("*.sql")}
    assert files == {*JOBS_WITH_SPECS, "decoded_records"}
