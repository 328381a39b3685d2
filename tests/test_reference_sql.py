"""Each job with reference SQL returns the same multiset of rows as DuckDB
running that SQL over the same tables."""

from __future__ import annotations

import pytest

from curalink.jobs import JOBS
from curalink.plans.reference_sql import REFERENCE_SQL
from tests.conftest import duck_views
from tests.normalize import diff, duck_rows, spark_rows


@pytest.fixture(scope="module")
def con(small_dir):
    return duck_views(small_dir)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, small_dir, con, name):
    df = JOBS[name](spark, small_dir)
    got = spark_rows(df)
    want = duck_rows(con, REFERENCE_SQL[name])
    assert got == want, diff(got, want)
