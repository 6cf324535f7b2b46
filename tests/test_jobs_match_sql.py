"""Test that each job with an equivalent SQL query returns the same columns, types and rows as that query."""

import pytest

from tallyhouse.plans import load_equivalent_sql, find_jobs
from tests.support import assert_same_rows, check_concurrently, connect_duckdb

JOBS = {name: job for name, job in find_jobs().items() if load_equivalent_sql(job)}
DUCKDB_TYPES = {
    "int": "integer",
    "string": "varchar",
    "timestamp_ntz": "timestamp",
    "array<string>": "varchar[]",
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def assert_matches_sql(data_dir):
        result_df = JOBS[name](spark, data_dir)
        connection = connect_duckdb(data_dir)
        query = load_equivalent_sql(JOBS[name])
        expected_schema = connection.execute(f"DESCRIBE {query}").fetchall()
        assert [
            (column, DUCKDB_TYPES.get(dtype, dtype))
            for column, dtype in result_df.dtypes
        ] == [
            (column, dtype.lower().replace(" ", ""))
            for column, dtype, *_ in expected_schema
        ]
        assert_same_rows(result_df, connection.execute(query).fetchall())

    check_concurrently(assert_matches_sql, [sample_dir, awkward_dir, empty_dir])
