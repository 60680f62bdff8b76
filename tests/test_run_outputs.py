"""What runs leave in their folders, and row counts and joins where keys are hot or missing."""

from __future__ import annotations

import pytest

from refinery.functions import fold
from refinery.operators.combine import join_audit
from refinery.operators.profile import labelled_counts
from refinery.plans.pipeline import silver_to_gold
from refinery.plans.silver import build_silver_ratings, build_silver_titles, quarantine_numbers, write_silver_reports
from refinery.sources import files

TITLE = "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, startYear string, endYear string, runtimeMinutes string, genres string"


@pytest.fixture(scope="module")
def raw(spark):
    titles = [("tt1", "movie", "A", "A", "0", "1999", "\\N", "n/a", "Drama,Comedy,War"), ("tt2", "short", "B", None, "0", "2001", "\\N", "9", "\\N")]
    ratings = [("tt1", "7.5", "10"), ("tt3", "x", "5")]
    return spark.createDataFrame(titles, TITLE), spark.createDataFrame(ratings, "tconst string, averageRating string, numVotes string")


def test_a_width_below_the_longest_genre_list_is_an_error(raw, scratch):
    with pytest.raises(ValueError, match="3 genres"):
        build_silver_titles(raw[0], scratch, width=2)
    assert "genre_5" in build_silver_titles(raw[0], scratch, width=5).table.columns


def test_reports_and_unreadable_numbers_stay_beside_silver(spark, raw, scratch):
    built = build_silver_titles(raw[0], scratch)
    write_silver_reports(built, scratch, "titles")
    assert files.read_parquet(spark, scratch, "reports/titles_max_genre_list_length").first()[0] == 3
    assert files.read_parquet(spark, scratch, "reports/titles_duplicate_audit").first()["rows_after"] == 2
    quarantine_numbers(*raw, scratch)
    bad = files.read_parquet(spark, scratch, "invalid_numbers").collect()
    assert {(r["column_name"], r["raw_value"]) for r in bad} == {("runtimeMinutes", "n/a"), ("averageRating", "x")}


def test_gold_is_returned_as_written(spark, raw, scratch):
    silver = [build(df, scratch).table for build, df in ((build_silver_titles, raw[0]), (build_silver_ratings, raw[1]))]
    gold, _ = silver_to_gold(*silver, f"{scratch}/gold", f"{scratch}/reports")
    assert "Join" not in gold._jdf.queryExecution().executedPlan().toString()
    assert [r["tconst"] for r in gold.collect()] == ["tt1"]
    assert files.read_csv(spark, f"{scratch}/gold").count() == 1


def test_counts_of_empty_tables_and_joins(spark):
    some, none = spark.createDataFrame([("a",), ("a",), (None,)], "k string"), spark.createDataFrame([], "k string")
    assert {tuple(r) for r in labelled_counts({"some": some, "none": none}).collect()} == {("some", 3), ("none", 0)}
    assert tuple(join_audit(some, some, "k").first()) == (3, 4)
    assert tuple(join_audit(some, none, "k").first()) == (3, 0)
    assert tuple(join_audit(none, some, "k").first()) == (0, 0)


def test_text_with_line_breaks_and_tabs(spark, scratch):
    rows = [("a\nb", 1), ('say "x"', 2)]
    files.write_csv(spark.createDataFrame(rows, "t string, n int"), scratch)
    assert sorted(map(tuple, files.read_csv(spark, scratch, schema="t string, n int").collect())) == sorted(rows)
    assert spark.createDataFrame([("\t TT1\n",)], "k string").select(fold("k")).first()[0] == "tt1"


def test_documents_for_a_server_name_its_format_and_options(spark):
    calls = []

    class Writer:
        """Stands in for Spark's writer and records what it is told."""

        def __getattr__(self, name):
            return lambda *args: calls.append((name, *args)) or self

    class Table:
        write = Writer()
        columns = ["k"]

    files.write_documents(Table(), "mongodb://host", "catalogue", "titles", "mongodb")
    assert ("format", "mongodb") in calls and ("mode", "overwrite") in calls
    assert {c[2] for c in calls if c[0] == "option"} >= {"mongodb://host", "catalogue", "titles"}
