"""Every job with expected-result SQL returns exactly what the SQL returns on the same tables."""

from __future__ import annotations

import pytest

from careflow.plans import jobs
from careflow.sql import oracle_queries
from tests.compare import diff, duckdb_rows, rows_of_spark

QUERIES = oracle_queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_expected_sql(spark, sf001, name):
    spark_cols, spark_rows = rows_of_spark(getattr(jobs, name)(spark, sf001))
    duck_cols, duck_rows = duckdb_rows(sf001, QUERIES[name])
    problem = diff(spark_cols, spark_rows, duck_cols, duck_rows)
    assert problem is None, problem
