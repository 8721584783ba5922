"""Check each job that has an equivalent SQL statement against DuckDB's result."""

import pytest

from modelmill.jobs import discover_jobs
from modelmill.statements import collect_sql_statements
from tests.support import assert_same_rows, run_sql

STATEMENTS = collect_sql_statements()


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_sql_statement(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        discover_jobs()[job](spark, data_dir).toArrow(),
        run_sql(STATEMENTS[job], data_dir),
    )
