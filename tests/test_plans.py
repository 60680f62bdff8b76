"""Plan checks: no Python evaluation, no driver-side copies, pruned scans."""

from __future__ import annotations

import os
import pathlib
import re

import pytest

from conftest import data_dir
from refinery.plans import gold, silver

PACKAGE = pathlib.Path(__file__).resolve().parent.parent / "refinery"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_package_never_copies_tables_to_the_driver():
    for path in PACKAGE.rglob("*.py"):
        text = path.read_text()
        assert "toPandas" not in text, path
        assert ".rdd" not in text, path
        assert "udf" not in text.lower().replace("pandas_udf", "udf"), path


@pytest.mark.parametrize(
    "query,table,columns",
    [
        (silver.key_uniqueness_query, "title_ratings", {"tconst"}),
        (silver.max_genre_list_length, "title_basics", {"genres"}),
        (silver.null_counts_ratings, "title_ratings", {"tconst", "averageRating", "numVotes"}),
    ],
)
def test_scans_read_only_needed_columns(spark, query, table, columns):
    plan = plan_text(query(spark, os.path.join(data_dir(), "sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    read = set()
    for schema in schemas:
        read |= {field.split(":")[0] for field in schema.split(",")}
    assert read, plan
    assert read <= columns, (table, read)
