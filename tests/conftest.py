"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from aluguel import session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aluguel-tests-")
    spark = (SparkSession.builder.master("local[8]")
             .appName("aluguel-tests")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.sql.shuffle.partitions", "8")
             .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
             .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    session.configure(spark)
    yield spark


@pytest.fixture()
def tmp_root(tmp_path) -> str:
    return str(tmp_path)


def duck(tables_root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_root}/{name}')")
    return con
