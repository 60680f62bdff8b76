"""Shared fixtures: one local Spark session and DuckDB views over raw tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("title_basics", "title_ratings", "tsv_lines", "rating_dumps", "title_updates", "rating_updates")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("refinery-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="refinery-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture
def scratch(tmp_path):
    """A fresh local folder for one test's outputs."""
    return str(tmp_path)


def duck(root: str):
    """A DuckDB connection with each raw table of ``root`` as a view."""
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
