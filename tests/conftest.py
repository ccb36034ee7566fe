"""Shared fixtures: one local Spark session for the whole run, and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def fresh_root():
    """A new scratch folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the folder's raw tables registered as views under their own names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("raw_products", "raw_users", "raw_carts", "landed_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def normalized(rows, ordered: bool = False, digits: int = 6):
    """Rows as tuples with floats rounded and time zones dropped, sorted unless the order matters."""
    out = []
    for row in rows:
        values = []
        for v in row:
            if isinstance(v, float):
                v = round(v, digits)
            elif hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            values.append(v)
        out.append(tuple(values))
    return out if ordered else sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
