"""Every job with a plain-SQL statement returns the same rows as DuckDB running it."""

import pytest

from fanmart import jobs
from fanmart.plans import query_sql, query_sql_names
from tests.support import assert_same_rows, duck_rows, spark_rows

# Jobs whose result is returned by another job name in `fanmart.jobs`.
NOT_PLAIN_JOBS: set[str] = set()


@pytest.mark.parametrize("name", [n for n in query_sql_names() if n not in NOT_PLAIN_JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_query_sql(spark, request, folder, name):
    source_dir = request.getfixturevalue(folder)
    cols, expected = duck_rows(query_sql(name), source_dir)
    df = getattr(jobs, name)(spark, source_dir)
    assert df.columns == cols
    assert_same_rows(spark_rows(df, cols), expected)
