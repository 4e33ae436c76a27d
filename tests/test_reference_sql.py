"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import os

import pytest

from cartlake.plans import jobs, reference_sql

from compare import diff, duckdb_connection, duckdb_rows, spark_rows


@pytest.fixture(scope="module")
def source_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(source_dir):
    return duckdb_connection(source_dir)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, con, source_dir, name):
    got = spark_rows(getattr(jobs, name)(spark, source_dir))
    expected = duckdb_rows(con, reference_sql.QUERIES[name])
    assert got == expected, diff(got, expected)
