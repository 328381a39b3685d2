"""Shared fixtures: one local Spark session, the test-data folder and DuckDB
views over a data folder's tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = [
    "trial_feed_lines",
    "catalog_lines",
    "ignore_lines",
    "spelling_fixes",
    "code_list_lines",
    "study_docs",
    "cid_replies",
]


@pytest.fixture(scope="session")
def spark():
    from curalink.session import local_session

    session = local_session(cores=4, shuffle_partitions=4, app="curalink-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="curalink-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck_views(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
