"""The salted join for hot keys returns exactly the rows of the plain join.

Keys and values are invented for these tests.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from refinery.operators.combine import enrich, heaviest_keys, salted_join
from refinery.plans.catalog import to_gold


@pytest.fixture
def sides(spark):
    left = [("hot", i % 7, f"v{i % 5}") for i in range(400)] + [("cold", 1, "a"), (None, 2, "b"), ("lonely", 3, "c")]
    left += [("hot", 1, "v1")] * 3
    right = [("hot", 10.0), ("hot", 11.0), ("cold", 5.0), (None, 9.0), ("orphan", 1.0)]
    return (
        spark.createDataFrame(left, "k string, a int, b string"),
        spark.createDataFrame(right, "k string, r double"),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, sides, how):
    left, right = sides
    hot = heaviest_keys(left, "k", 1)
    assert [r.k for r in hot.collect()] == ["hot"]
    salted = salted_join(left, right, "k", hot, salts=8, how=how)
    plain = enrich(left, right, "k", how)
    assert salted.columns == plain.columns
    assert_same_rows(salted.collect(), plain.collect())


def test_salted_join_without_hot_keys(spark, sides):
    left, right = sides
    none = spark.createDataFrame([], "k string")
    assert_same_rows(salted_join(left, right, "k", none).collect(), enrich(left, right, "k").collect())


def test_gold_with_salted_keys(spark, sides):
    left, right = sides
    titles = left.withColumnRenamed("k", "tconst")
    ratings = right.withColumnRenamed("k", "tconst")
    assert_same_rows(to_gold(titles, ratings, hot_keys=2).collect(), to_gold(titles, ratings).collect())
