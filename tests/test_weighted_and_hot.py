"""Weighted ranking and the profile of hot keys, against plain versions over the raw tables."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir

from refinery.plans.catalog import Tables
from refinery.plans.gold import hot_key_profile, top_weighted_titles


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


def test_top_weighted_titles(spark, root):
    gold = Tables(spark, root).gold_first_genre().toPandas()
    rated = gold[gold["averageRating"].between(1, 10) & (gold["numVotes"] >= 1)].sort_values(["numVotes", "averageRating"], ascending=False)
    rated = rated.drop_duplicates("tconst")
    rated["score"] = (rated["numVotes"] * rated["averageRating"] + 1000 * rated["averageRating"].mean()) / (rated["numVotes"] + 1000)
    expected = rated.sort_values(["score", "numVotes", "tconst"], ascending=[False, False, True]).head(250)
    found = top_weighted_titles(spark, root).toPandas()
    assert found["score"].tolist() == pytest.approx(expected["score"].tolist())
    assert found["rank"].tolist() == list(range(1, len(expected) + 1)) and set(found["tconst"]) == set(expected["tconst"])


def test_hot_key_profile(spark, root):
    t = Tables(spark, root)
    found = hot_key_profile(spark, root).toPandas()
    for name, silver, key_rows in (("titles", t.silver_titles(), t.titles()), ("ratings", t.silver_ratings(), t.ratings())):
        own = found[found["table_name"] == name]
        versions = silver.toPandas()["tconst"].value_counts()
        rows = key_rows.toPandas()["tconst"].value_counts()
        assert own["rank"].tolist() == list(range(1, 11))
        assert own["versions"].tolist() == versions.head(10).tolist()
        assert own["rows"].tolist() == [rows[k] for k in own["tconst"]]
        assert own["share"].tolist() == pytest.approx((own["versions"] / silver.count()).tolist())
