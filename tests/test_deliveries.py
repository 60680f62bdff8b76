"""Follow-up deliveries: merging twice, longer genre lists, re-rated titles and estimates."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from compare import assert_same_rows
from conftest import data_dir
from refinery.plans import deliveries
from refinery.plans.catalog import KEY, RATING_TYPES, TITLE_TYPES, Tables, read_table, to_gold, to_silver_ratings, to_silver_titles
from refinery.plans.pipeline import default_config, silver_job
from refinery.plans.silver import build_silver_ratings, build_silver_titles
from refinery.sources.files import read_parquet, write_parquet

TITLES = [
    ("t1", "movie", "One", "One", "0", "1990", "\\N", "90", "Drama"),
    ("t2", "movie", "Two", "Two", "0", "1991", "\\N", "\\N", "\\N"),
    (None, "short", "No key", "No key", "0", "1992", "\\N", "5", "Short"),
]
DELIVERED = [
    ("t1", "movie", "One", "One", "0", "1990.0", "\\N", "90", "Drama"),
    ("t2", "movie", "Two", "Two", "0", "1991", "\\N", "80", "Comedy,Drama,War"),
    ("t3", "short", "Three", "Three", "0", "2001", "\\N", "7", "Short"),
    ("t3", "short", "Three", "Three", "0", "2001", "\\N", "7", "Short"),
    (None, "short", "No key", "No key", "0", "1992", "\\N", "5", "Short"),
]
RATINGS = [("t1", "5.0", "10"), ("t2", "6.0", "20"), ("t2", "6.5", "21")]
RERATED = [("t2", "\\N", "30"), ("t3", "8.0", "3")]


def frame(spark, rows, types):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in types))


def test_a_delivery_merged_twice_adds_its_rows_once(spark, scratch):
    build_silver_titles(frame(spark, TITLES, TITLE_TYPES), scratch)
    first = deliveries.merge_titles(frame(spark, DELIVERED, TITLE_TYPES), scratch).collect()
    audit = read_parquet(spark, scratch, "reports/titles_delivery_audit").first()
    assert tuple(audit) == (2, 2)
    again = deliveries.merge_titles(frame(spark, DELIVERED, TITLE_TYPES), scratch)
    assert_same_rows(again.collect(), first)
    assert len(first) == 5 and again.columns[-1] == "genre_3"
    assert_same_rows(first, to_silver_titles(frame(spark, TITLES + DELIVERED, TITLE_TYPES)).collect())


def test_refreshed_gold_equals_gold_built_anew(spark, scratch):
    titles = build_silver_titles(frame(spark, TITLES, TITLE_TYPES), f"{scratch}/0").table
    ratings = build_silver_ratings(frame(spark, RATINGS, RATING_TYPES), f"{scratch}/0").table
    write_parquet(to_gold(titles, ratings), f"{scratch}/0", "gold")
    delivery = frame(spark, DELIVERED, TITLE_TYPES), frame(spark, RERATED, RATING_TYPES)
    gold = deliveries.refresh_gold(*delivery, f"{scratch}/0", f"{scratch}/1").collect()
    now = to_silver_ratings(frame(spark, RATINGS[:1] + RERATED, RATING_TYPES))
    assert_same_rows(gold, to_gold(to_silver_titles(frame(spark, TITLES + DELIVERED, TITLE_TYPES)), now).collect())
    assert_same_rows(deliveries.refresh_gold(*delivery, f"{scratch}/1", f"{scratch}/2").collect(), gold)
    with pytest.raises(ValueError):
        deliveries.refresh_gold(*delivery, f"{scratch}/2", f"{scratch}/2/")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_cover_unrated_titles_within_the_allowed_error(spark, scratch, scale):
    root = os.path.join(data_dir(), scale)
    t = Tables(spark, root)
    unrated = deliveries.unmatched(t.silver_titles_first_genre(), t.silver_ratings(), KEY)
    estimates, mean = deliveries.estimate_ratings(unrated, t.gold_first_genre(), scratch)
    rows = estimates.collect()
    assert {r[KEY] for r in rows} == {r[KEY] for r in unrated.select(KEY).distinct().collect()} - {None}
    assert len({r[KEY] for r in rows}) == len(rows) and all(1 <= r.estimated_rating <= 10 for r in rows)
    later = to_silver_ratings(read_table(spark, root, "rating_updates"))
    errors = deliveries.estimate_errors(estimates, mean, later).first()
    assert errors.ratings >= 100 and errors.error <= 1.1 * errors.error_of_mean


def test_estimates_without_any_rating_are_the_middle(spark, scratch):
    titles = to_silver_titles(frame(spark, TITLES, TITLE_TYPES))
    gold = to_gold(titles, to_silver_ratings(frame(spark, [], RATING_TYPES)))
    estimates, _ = deliveries.estimate_ratings(titles, gold, scratch)
    assert sorted(tuple(r) for r in estimates.collect()) == [("t1", 5.5), ("t2", 5.5)]


def test_an_unknown_silver_format_is_an_error(spark):
    config = replace(default_config(spark, os.path.join(data_dir(), "sf0.001")), silver_format="orc")
    with pytest.raises(ValueError):
        silver_job(spark, config)


def test_a_delivery_is_shuffled_once_to_find_its_new_rows(spark):
    rows = to_silver_titles(frame(spark, TITLES, TITLE_TYPES), 3), to_silver_titles(frame(spark, DELIVERED, TITLE_TYPES), 3)
    found = deliveries.new_titles(*rows)
    assert "LeftAnti" not in found._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(found.collect(), rows[1].subtract(rows[0]).collect())
