"""Tests that every job with a reference SQL statement matches DuckDB's result for it."""

import pytest

from echofall.jobs import JOBS
from echofall.sql_statements import has_statement
from tests.comparison import assert_same_rows, run_named_query


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("job", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(request, result_of, job, tables):
    expected = run_named_query(job, request.getfixturevalue(f"{tables}_dir"))
    assert expected.num_rows > 0
    assert_same_rows(result_of(job, tables), expected)
