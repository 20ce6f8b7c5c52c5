"""Check that each job with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

from pathlib import Path

import pytest

import leadtime.plans
from leadtime.plans.catalog import JOBS
from leadtime.plans.statements import load_statement
from tests.comparison import assert_matches_sql

SQL_STATEMENT_NAMES = {
    path.stem for path in Path(leadtime.plans.__file__).parent.glob("*/*.sql")
}
JOBS_WITH_SQL = [name for name in JOBS if name in SQL_STATEMENT_NAMES]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, small_data, name):
    assert_matches_sql(JOBS[name](spark, small_data), load_statement(name), small_data)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_cases(
    spark, awkward_data, many_partitions, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_data), load_statement(name), awkward_data
    )


def test_unknown_statement_error_includes_statement_name():
    with pytest.raises(KeyError, match="no_such_job"):
        load_statement("no_such_job")
