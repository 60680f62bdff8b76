"""The small golden fixture: every operator's expected values, ANSI on and off.

The title and rating rows below are invented for these tests.
"""

from __future__ import annotations

import math

import pytest

from refinery.operators.combine import join_audit
from refinery.operators.profile import describe, duplicate_audit, key_uniqueness, null_counts_long
from refinery.operators.stats import box_outliers, box_summary, correlations, density, histogram, value_counts
from refinery.plans.catalog import (
    GOLD_NUMERIC,
    clean_ratings,
    clean_titles,
    rating_text_schema,
    title_text_schema,
    to_gold,
    to_silver_ratings,
    to_silver_titles,
)

TITLE_ROWS = """\
t01|movie|Harbor Lights|Harbor Lights|0|1994|\\N|120|Drama,Romance
t02|movie|Night Shift|Quart de nuit|0|2001|\\N|95|Action,Crime,Thriller
t03|short|First Train|First Train|0|1902|\\N|3|Documentary
t04|tvSeries|Flat Share|Flat Share|0|2005|2010|45|Comedy,Drama
t05|tvSeries|Corner Shop|Corner Shop|0|1998|2001|30|Comedy
t06|tvEpisode|Pilot|Pilot|0|2006|\\N|\\N|Comedy
t07|movie|After Hours|After Hours|1|2012|\\N|80|\\N
t08|movie|Untitled|\\N|0|\\N|\\N|n/a|Drama
t09|tvSeries|Cold Lake|Kalter See|0|2015|2016|60|Drama,Mystery
t10|short|Paper, Ink|Paper, Ink|0|2010|\\N|12.7|Animation,Short
t02|movie|Night Shift|Quart de nuit|0|2001|\\N|95|Action,Crime,Thriller"""

RATING_ROWS = """\
t01|8.2|1500
t02|6.4|820
t03|5.5|40
t04|7.9|2300
t05|7.1|610
t07|1.0|12
t09|10.0|5
t04|7.9|2300
t99|4.6|77"""


def rows(text):
    return [tuple(line.split("|")) for line in text.splitlines()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def tables(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    titles = spark.createDataFrame(rows(TITLE_ROWS), title_text_schema())
    ratings = spark.createDataFrame(rows(RATING_ROWS), rating_text_schema())
    yield titles, ratings
    spark.conf.set("spark.sql.ansi.enabled", "true")


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_silver_counts_and_audits(tables):
    titles, ratings = tables
    audit = duplicate_audit(clean_titles(titles)).first()
    assert (audit.rows_before, audit.rows_after, audit.has_duplicates) == (11, 10, True)
    audit = duplicate_audit(clean_ratings(ratings)).first()
    assert (audit.rows_before, audit.rows_after) == (9, 8)
    assert key_uniqueness(titles, "tconst").first().distinct_keys == 10
    assert key_uniqueness(ratings, "tconst").first().distinct_keys == 8


def test_gold_rows_and_join_audit(tables):
    titles, ratings = tables
    st, sr = to_silver_titles(titles), to_silver_ratings(ratings)
    gold = to_gold(st, sr)
    assert sorted(r.tconst for r in gold.collect()) == ["t01", "t02", "t03", "t04", "t05", "t07", "t09"]
    audit = join_audit(st, sr, "tconst").first()
    assert (audit.left_rows, audit.joined_rows) == (10, 7)
    assert gold.columns[0] == "tconst" and gold.columns[-2:] == ["averageRating", "numVotes"]


def test_silver_null_counts(tables):
    titles, _ = tables
    counts = {r.column_name: r.null_count for r in null_counts_long(to_silver_titles(titles)).collect()}
    expected = {"originalTitle": 1, "startYear": 1, "endYear": 7, "runtimeMinutes": 2, "genre_1": 1, "genre_2": 5, "genre_3": 9}
    assert {k: v for k, v in counts.items() if v} == expected
    assert list(counts) == [
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
        "runtimeMinutes", "genre_1", "genre_2", "genre_3",
    ]


def test_describe_ratings(tables):
    _, ratings = tables
    r = by_key(describe(to_silver_ratings(ratings)), "column_name")["averageRating"]
    assert r.n == 8 and r.mean == pytest.approx(6.3375) and r.stddev == pytest.approx(2.728651, abs=1e-6)
    assert (r.min, r.max) == ("1.0", "10.0")


def test_bar_chart_counts(tables):
    titles, _ = tables
    st = to_silver_titles(titles)
    genres = [(r.genre_1, r["count"]) for r in value_counts(st, "genre_1").collect()]
    assert genres == [("Comedy", 3), ("Drama", 3), ("Action", 1), ("Animation", 1), ("Documentary", 1), (None, 1)]
    types = [(r.titleType, r["count"]) for r in value_counts(st, "titleType").collect()]
    assert types == [("movie", 4), ("tvSeries", 3), ("short", 2), ("tvEpisode", 1)]


def test_histogram(tables):
    _, ratings = tables
    hist = histogram(to_silver_ratings(ratings), "averageRating", 20).collect()
    assert [r.bin for r in hist] == list(range(20))
    assert [i for i, r in enumerate(hist) if r.n] == [0, 8, 10, 12, 13, 15, 16, 19]
    assert all(r.n == 1 for r in hist if r.n)
    assert hist[0].bin_start == 1.0 and hist[19].bin_end == pytest.approx(10.0)


def test_density(tables):
    _, ratings = tables
    curve = density(to_silver_ratings(ratings), "averageRating").collect()
    assert len(curve) == 200
    got = {r.point: r.density for r in curve}
    assert got[0] == pytest.approx(0.033094, abs=1e-6)
    assert got[100] == pytest.approx(0.118644, abs=1e-6)
    assert got[199] == pytest.approx(0.071378, abs=1e-6)
    h = 2.728651 * 8 ** (-0.2)
    assert h == pytest.approx(1.800238, abs=1e-6)
    assert curve[100].scaled_count == pytest.approx(got[100] * 8 * 9.0 / 20)


def test_correlations(tables):
    titles, ratings = tables
    gold = to_gold(to_silver_titles(titles), to_silver_ratings(ratings))
    m = {(r.column_a, r.column_b): (r.r, r.n) for r in correlations(gold, GOLD_NUMERIC).collect()}
    assert len(m) == 36
    assert m[("averageRating", "numVotes")][0] == pytest.approx(0.368688, abs=1e-6)
    assert m[("averageRating", "numVotes")][1] == 7
    assert m[("startYear", "endYear")][0] == pytest.approx(0.976656, abs=1e-6)
    assert m[("endYear", "isAdult")] == (None, 3)
    assert m[("numVotes", "averageRating")] == m[("averageRating", "numVotes")]
    assert m[("startYear", "startYear")][0] == 1.0


def test_year_box(tables):
    titles, _ = tables
    st = to_silver_titles(titles)
    box = by_key(box_summary(st, ["startYear", "endYear"]), "column_name")
    s, e = box["startYear"], box["endYear"]
    assert (s.n, s.q1, s.median, s.q3, s.whisker_low, s.whisker_high) == (9, 1998, 2005, 2010, 1994, 2015)
    assert (e.n, e.q1, e.median, e.q3, e.whisker_low, e.whisker_high) == (3, 2005.5, 2010, 2013, 2001, 2016)
    out = [(r.column_name, r.value, r.n) for r in box_outliers(st, ["startYear", "endYear"]).collect()]
    assert out == [("startYear", 1902, 1)]


def test_histogram_edges_on_one_decimal_values(spark):
    values = spark.createDataFrame([(round(1.0 + i / 10, 1),) for i in range(91)], "x double")
    counts = [r.n for r in histogram(values, "x", 20).collect()]
    assert counts == [5, 4] * 9 + [5, 5]


def test_constant_column(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0), (5.0, 3.0)], "x double, y double")
    hist = histogram(df, "x", 20).collect()
    assert hist[0].bin_start == 4.5 and hist[19].bin_end == pytest.approx(5.5)
    assert [r.n for r in hist] == [0] * 10 + [3] + [0] * 9
    assert density(df, "x").count() == 0
    m = {(r.column_a, r.column_b): r.r for r in correlations(df, ["x", "y"]).collect()}
    assert m[("x", "y")] is None and m[("x", "x")] is None and m[("y", "y")] == 1.0


def test_pairwise_deletion(spark):
    df = spark.createDataFrame([(1, 2), (2, None), (3, 5), (4, 4), (None, 9)], "a int, b int")
    m = {(r.column_a, r.column_b): (r.r, r.n) for r in correlations(df, ["a", "b"]).collect()}
    assert m[("a", "b")][0] == pytest.approx(0.785714, abs=1e-6) and m[("a", "b")][1] == 3


@pytest.mark.parametrize(
    "values,quartiles,whisker_high,outliers",
    [([1, 2, 4, 10], (1.75, 3.0, 5.5), 10, []), ([1, 2, 4, 100], (1.75, 3.0, 28.0), 28.0, [100])],
)
def test_box_whiskers(spark, values, quartiles, whisker_high, outliers):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    b = box_summary(df, ["v"]).first()
    assert (b.q1, b.median, b.q3) == quartiles
    assert b.whisker_high == whisker_high
    assert [r.value for r in box_outliers(df, ["v"]).collect()] == outliers


def test_density_matches_direct_sum(spark):
    xs = [1.0, 2.5, 2.5, 3.0, 7.25, 9.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    n = len(xs)
    mean = sum(xs) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
    h = sd * n ** -0.2
    got = {r.point: r.density for r in density(df, "x").collect()}
    for k in (0, 57, 199):
        g = 1.0 + k * (9.0 - 1.0) / 199
        want = sum(math.exp(-(((g - x) / h) ** 2) / 2) for x in xs) / (n * h * math.sqrt(2 * math.pi))
        assert got[k] == pytest.approx(want, rel=1e-9)


def test_empty_inputs(spark):
    titles = spark.createDataFrame([], title_text_schema())
    st = to_silver_titles(titles)
    assert st.columns[-1] == "genre_1" and st.count() == 0
    assert histogram(st, "runtimeMinutes").count() == 0
    assert box_summary(st, ["startYear"]).count() == 0
    assert duplicate_audit(clean_titles(titles)).first().rows_before == 0


def test_matrix_and_describe_of_empty_table(spark):
    df = spark.createDataFrame([], "a int, b double, c string")
    m = correlations(df, ["a", "b"]).collect()
    assert len(m) == 4 and all(r.n == 0 and r.r is None for r in m)
    d = describe(df).collect()
    assert [(r.column_name, r.n, r.min) for r in d] == [("a", 0, None), ("b", 0, None), ("c", 0, None)]


def test_describe_keeps_large_integers_exact(spark):
    df = spark.createDataFrame([(2**62 + 1,), (-(2**62) - 3,)], "v bigint")
    r = describe(df).first()
    assert (r.min, r.max) == (str(-(2**62) - 3), str(2**62 + 1))
