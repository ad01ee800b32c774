"""Test that empty tables produce empty results and a missing table raises a clear error."""

import pytest

from echofall.jobs import JOBS
from echofall.plans.rainfall import rainfall_table
from echofall.sql_statements import has_statement
from tests.comparison import run_named_query


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", JOBS)
def test_job_preserves_columns_on_empty_input(result_of, empty_dir, job, tables):
    result = result_of(job, tables)
    assert result.num_rows == 0
    if has_statement(job):
        assert result.column_names == run_named_query(job, empty_dir).column_names


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="table gates"):
        rainfall_table(spark, str(tmp_path))
