"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import os
import random

import pytest

from conftest import data_dir
from refinery.operators.stats import approx_quantiles_long, density, density_binned
from refinery.plans import gold, silver
from refinery.plans.catalog import Tables


def rank_ok(values, p, estimate, slack):
    n = len(values)
    below = sum(1 for v in values if v < estimate)
    at_or_below = sum(1 for v in values if v <= estimate)
    return below <= (p + slack) * n and at_or_below >= (p - slack) * n


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def test_votes_quantiles_within_rank_error(spark, root):
    votes = [r.numVotes for r in Tables(spark, root).silver_ratings().collect() if r.numVotes is not None]
    got = gold.approx_votes_quantiles(spark, root).collect()
    assert [r.p for r in got] == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        assert r.n == len(votes)
        assert rank_ok(votes, r.p, r.estimate, 0.001)


def test_year_quartiles_within_rank_error(spark, root):
    titles = Tables(spark, root).silver_titles().collect()
    for r in gold.approx_year_quartiles(spark, root).collect():
        values = [t[r.column_name] for t in titles if t[r.column_name] is not None]
        assert r.n == len(values)
        for p, e in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert rank_ok(values, p, e, 0.01)


def test_distinct_keys_within_five_percent(spark, root):
    exact = {r.table_name: r.distinct_keys for r in silver.key_uniqueness_query(spark, root).collect()}
    for r in silver.approx_distinct_keys(spark, root).collect():
        assert abs(r.approx_distinct_keys - exact[r.table_name]) <= 0.05 * exact[r.table_name]


def test_binned_density_on_real_ratings(spark, root):
    exact = {r.point: r for r in gold.rating_density(spark, root).collect()}
    approx = {r.point: r for r in gold.approx_rating_density(spark, root).collect()}
    assert set(exact) == set(approx) == set(range(200))
    top = max(r.density for r in exact.values())
    top_scaled = max(r.scaled_count for r in exact.values())
    for k, r in exact.items():
        assert approx[k].x == pytest.approx(r.x)
        assert abs(approx[k].density - r.density) <= 0.01 * top
        assert abs(approx[k].scaled_count - r.scaled_count) <= 0.01 * top_scaled


@pytest.mark.parametrize("seed", [1, 2])
def test_binned_density_on_many_distinct_values(spark, seed):
    rnd = random.Random(seed)
    # Invented heavy-tailed values with many distinct values and one far outlier.
    values = [rnd.lognormvariate(0, 1) for _ in range(3000)] + [rnd.gauss(30, 0.5) for _ in range(50)] + [400.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    exact = {r.point: r.density for r in density(df, "x").collect()}
    approx = {r.point: r.density for r in density_binned(df, "x").collect()}
    top = max(exact.values())
    assert all(abs(approx[k] - exact[k]) <= 0.01 * top for k in exact)


def test_quantiles_of_empty_column(spark):
    df = spark.createDataFrame([(None,)], "v int")
    assert approx_quantiles_long(df, ["v"], [0.5]).count() == 0
