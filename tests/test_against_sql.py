"""Compare every job that has reference SQL against DuckDB on real, edge-case and empty tables."""

import pytest

from tests.comparing import assert_matches_sql
from tests.running import run_jobs_concurrently
from tests.sql_by_job import SQL_BY_JOB


@pytest.fixture(scope="module", params=["medium_dir", "reordered_dir", "empty_dir"])
def comparisons(spark, request):
    data_dir = request.getfixturevalue(request.param)

    def compare(job):
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    return run_jobs_concurrently(compare, SQL_BY_JOB)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
