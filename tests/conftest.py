"""Shared fixtures: one local Spark session and DuckDB views over test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from tripflow.session import get_session

TABLES = ("rides", "trip_store", "ride_csv_lines")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR: 'sf0.01', 'odd' and so on."""
    return str(data_root() / name)


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        app_name="tripflow-tests", master="local[*]", shuffle_partitions=8
    )
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con
