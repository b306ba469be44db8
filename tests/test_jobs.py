"""Check each job that has a SQL equivalent against its reference query."""

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.plain_sql import find_sql_files, load_statement
from tests.support import query_duckdb, assert_same_rows

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in find_sql_files()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_cases(spark, odd_dir, name):
    assert_same_rows(
        JOBS[name](spark, odd_dir), query_duckdb(odd_dir, load_statement(name))
    )


@pytest.mark.slow
@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_without_broadcasts(spark, medium_dir, name):
    assert_same_rows(
        JOBS[name](spark, medium_dir), query_duckdb(medium_dir, load_statement(name))
    )


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_same_rows(result_df, query_duckdb(empty_dir, load_statement(name)))
    else:
        assert result_df.count() == (
            6 if name in ("database_warehouse_load", "shared_live_views") else 0
        )
