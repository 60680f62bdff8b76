"""The configured run: every report equals its stand-alone query, reruns replace outputs."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from conftest import data_dir
from refinery.plans import gold, silver
from refinery.plans.catalog import silver_ratings_schema, silver_titles_schema
from refinery.plans.pipeline import default_config, read_gold, run
from refinery.sources.files import read_documents

REPORTS = {
    "join_row_audit": gold.join_row_audit,
    "gold_correlation_matrix": gold.gold_correlation_matrix,
    "count_by_first_genre": silver.count_by_first_genre,
    "count_by_title_type": silver.count_by_title_type,
    "rating_histogram": gold.rating_histogram,
    "rating_density": gold.rating_density,
    "year_box_summary": gold.year_box_summary,
    "titles_null_counts_bronze": silver.null_counts_bronze_titles,
    "titles_null_counts_cleaned": silver.null_counts_cleaned_titles,
    "ratings_null_counts_bronze": silver.null_counts_ratings,
    "titles_max_genre_list_length": silver.max_genre_list_length,
    "titles_summary": silver.describe_silver_titles,
    "ratings_summary": silver.describe_silver_ratings,
}


@pytest.fixture(scope="module")
def finished(spark):
    root = os.path.join(data_dir(), "odd")
    config = default_config(spark, root)
    return root, config, run(spark, config)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_equals_query(spark, finished, name):
    root, _, result = finished
    assert_same_rows(result.reports[name].collect(), REPORTS[name](spark, root).collect())


def test_year_outliers_report(spark, finished):
    root, _, result = finished
    expected = gold.year_box_outliers(spark, root).collect()
    got = [(r.column_name, int(r.value), r.n) for r in result.reports["year_box_outliers"].collect()]
    assert_same_rows(got, expected)


def test_duplicate_audit_reports(spark, finished):
    root, _, result = finished
    expected = {r.table_name: tuple(r)[1:] for r in silver.duplicate_audit_query(spark, root).collect()}
    for table in ("titles", "ratings"):
        row = result.reports[f"{table}_duplicate_audit"].first()
        assert (row.rows_before, row.rows_after, row.has_duplicates) == expected[table]


def test_key_and_schema_reports(spark, finished):
    root, _, result = finished
    expected = [tuple(r)[1:] for r in silver.key_uniqueness_query(spark, root).orderBy("table_name").collect()]
    assert [tuple(result.reports[f"{table}_key_uniqueness"].first()) for table in ("titles", "ratings")] == expected
    assert [r.column_name for r in result.reports["titles_schema"].orderBy("position").collect()] == result.silver_titles.columns


def test_outputs_and_rerun(spark, finished):
    root, config, result = finished
    gold_rows = gold.silver_to_gold_rows(spark, root).collect()
    assert_same_rows(result.gold.collect(), gold_rows)
    width = len(result.silver_titles.columns) - 8
    from_csv = read_gold(spark, config.gold_path, width).collect()
    blank_to_null = [tuple(None if v == "" else v for v in r) for r in gold_rows]
    assert_same_rows(from_csv, blank_to_null)
    store = config.documents
    titles_docs = read_documents(spark, store.uri, store.database, "titles", silver_titles_schema(width), store.format)
    ratings_docs = read_documents(spark, store.uri, store.database, "ratings", silver_ratings_schema(), store.format)
    assert_same_rows(titles_docs.collect(), result.silver_titles.collect())
    assert_same_rows(ratings_docs.collect(), result.silver_ratings.collect())
    silver_rows = result.silver_titles.count()
    # A rerun replaces every output; earlier DataFrames over them must not be reused.
    again = run(spark, config)
    assert read_gold(spark, config.gold_path, width).count() == len(gold_rows)
    assert again.silver_titles.count() == silver_rows


def test_tsv_bronze(spark, scratch):
    """The run also reads headered TSV deliveries."""
    from refinery.plans.pipeline import RunConfig

    titles = os.path.join(scratch, "titles")
    ratings = os.path.join(scratch, "ratings")
    os.makedirs(titles)
    os.makedirs(ratings)
    # Invented rows.
    with open(os.path.join(titles, "part1.tsv"), "w") as f:
        f.write("tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n")
        f.write('tt1\tmovie\t"Quoted\t"Quoted\t0\t2001\t\\N\t12.7\tDrama,Comedy\n')
        f.write("tt2\tshort\tShort\tShort\t0\t1999\t\\N\t5\t\\N\n")
    with open(os.path.join(ratings, "part1.tsv"), "w") as f:
        f.write("tconst\taverageRating\tnumVotes\ntt1\t7.5\t10\ntt1\t7.5\t10\n")
    out = os.path.join(scratch, "out")
    config = RunConfig(titles, ratings, out + "/silver", out + "/gold", out + "/reports", bronze_format="tsv")
    result = run(spark, config)
    rows = result.gold.collect()
    assert len(rows) == 1 and rows[0].primaryTitle == '"Quoted' and rows[0].runtimeMinutes == 12
    assert result.silver_titles.columns[-2:] == ["genre_1", "genre_2"]


def test_written_tables_are_compressed(finished):
    _, config, _ = finished
    folders = {f"{config.silver_root}/titles": ".zstd.parquet", f"{config.gold_path}_table": ".zstd.parquet", config.gold_path: ".csv.gz"}
    for folder, ending in folders.items():
        names = [n for n in os.listdir(folder.removeprefix("file:")) if n.startswith("part-")]
        assert names and all(n.endswith(ending) for n in names), names
