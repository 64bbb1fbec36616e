"""Shared fixtures: one local Spark session, the table folders and a DuckDB view set."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from cograph.session import build_session

TABLES = ["matches", "match_players", "match_file_lines", "player_file_lines",
          "route_requests", "match_lookups"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", app="cograph-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"SET temp_directory = '{tempfile.mkdtemp(prefix='duck-', dir='/tmp')}'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_small(small_dir):
    return duck_for(small_dir)


@pytest.fixture(scope="session")
def duck_mid(mid_dir):
    return duck_for(mid_dir)
