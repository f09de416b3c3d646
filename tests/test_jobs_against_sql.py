"""Check that every job with a reference SQL query returns the same rows as that query."""

from seedline.catalog import JOBS
from tests.helpers import assert_same_rows, run_sql, parametrize_jobs, statement_for


@parametrize_jobs(filter(statement_for, JOBS), "usual", "awkward", "empty")
def test_job_matches_reference_sql(outcome):
    assert_same_rows(
        outcome.rows, run_sql(statement_for(outcome.job), outcome.data_dir)
    )
