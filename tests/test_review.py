"""Operators behind the review jobs against plain Python versions. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from compare import assert_same_rows
from conftest import data_dir, duck
from refinery.operators import dependencies
from refinery.operators.dependencies import column_dependencies
from refinery.operators.groups import connected_groups, similar_sets
from refinery.operators.stats import correlations, merge_moments, moments_to_correlations, pair_moments
from refinery.plans import history, review


def test_similar_sets_finds_every_pair(spark):
    rng = random.Random(2)
    words = [f"{'w' * (i % 5 + 1)}{i}" for i in range(18)]
    sets = {tuple(sorted(rng.sample(words, rng.randint(1, 13)))) for _ in range(900)}
    sets |= {tuple(sorted({*s, rng.choice(words)})) for s in list(sets)[:300]}
    rows = [(i % 2, list(s), i) for i, s in enumerate(sorted(sets))]
    expected = {
        (a[2], b[2]) for a, b in combinations(rows, 2)
        if a[0] == b[0] and 4 * len(set(a[1]) & set(b[1])) >= 3 * len(set(a[1]) | set(b[1]))
    }
    found = similar_sets(spark.createDataFrame(rows, "part int, words array<string>, id int"), ["part"], "words", "id").collect()
    assert expected and {tuple(sorted(r)) for r in found} == {tuple(sorted(p)) for p in expected} and len(found) == len(expected)
    with pytest.raises(ValueError):
        similar_sets(spark.createDataFrame(rows, "part int, words array<string>, id int"), ["part"], "words", "id", 0.5)


def test_groups_of_chains_stars_and_loops(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(70)]
    random.Random(1).shuffle(chain)
    star = [("s5", f"s{i}") for i in range(9)]
    found = {r.node: r.group for r in connected_groups(spark.createDataFrame(chain + star + [("x", "x"), ("s1", "s5")], "a string, b string")).collect()}
    assert found == {**{f"c{i:03d}": "c000" for i in range(71)}, **{f"s{i}": "s0" for i in range(9)}}
    assert connected_groups(spark.createDataFrame([], "a string, b string")).collect() == []


def test_groups_are_not_sent_through_the_driver(spark):
    title = lambda key: (key, "movie", "The Long Road", "The Long Road", 0, 2000, None, 90, "Drama")
    titles = spark.createDataFrame([title("tt1"), title("tt2")], "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult int, startYear int, endYear int, runtimeMinutes int, genres string")
    found = review.same_titles(titles)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in found.collect()) == [("tt1", "tt1", 2), ("tt2", "tt1", 2)]


def plain_dependencies(rows, names, tolerance):
    found = []
    for size in range(len(names)):
        for own in combinations(range(len(names)), size):
            for c in set(range(len(names))) - set(own):
                if any(d == c and set(s) < set(own) for s, d, _ in found):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in own)][r[c]] += 1
                out = len(rows) - sum(max(g.values()) for g in groups.values())
                if out / len(rows) <= tolerance:
                    found.append((own, c, out))
    return [(",".join(names[i] for i in own), names[c], n) for own, c, n in found]


@pytest.mark.parametrize("tolerance", [0.0, 0.02, 0.3])
def test_dependencies_match_a_full_search(spark, tolerance):
    rng = random.Random(5)
    rows = set()
    for i in range(400):
        a, b = rng.randint(0, 9), rng.choice(["x", "y", None])
        rows.add((str(i // 2), a, b, a % 3 if rng.random() > 0.01 else 7, f"{a}{b}", 1))
    names = ["id", "a", "b", "c", "d", "e"]
    found = column_dependencies(spark.createDataFrame(sorted(rows, key=str), "id string, a int, b string, c int, d string, e int"), tolerance)
    assert_same_rows(found.collect(), plain_dependencies(rows, names, tolerance))


def test_one_shuffle_serves_all_sets_with_a_column_of_many_values(spark):
    rng = random.Random(7)
    rows = sorted({(i // 3, rng.randint(0, 3), rng.randint(0, 2), rng.randint(0, 1)) for i in range(300)})
    names = ["a", "b", "c", "d"]
    found = dependencies._dealt(spark.createDataFrame(rows, "a int, b int, c int, d int"), len(rows), "a", names[1:])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    exceptions = {(frozenset(r["columns"]), r["dependent"]): r["exceptions"] for r in found.collect()}
    expected = {}
    for own, c in ((own, c) for n in range(3) for own in combinations(range(1, 4), n) for c in {1, 2, 3} - set(own)):
        groups = defaultdict(Counter)
        for r in rows:
            groups[r[0], *[r[i] for i in own]][r[c]] += 1
        if out := len(rows) - sum(max(g.values()) for g in groups.values()):
            expected[frozenset(names[i] for i in (0, *own)), names[c]] = out
    assert exceptions == expected and len(expected) > 5


def test_a_key_beside_a_column_of_one_value(spark):
    rows = [(i, 1) for i in range(100)]
    found = column_dependencies(spark.createDataFrame(rows, "a int, b int"))
    assert [tuple(r) for r in found.collect()] == [("", "b", 0)]


def test_a_table_without_rows_has_no_dependencies(spark):
    assert column_dependencies(spark.createDataFrame([], "a int, b int")).collect() == []


def test_moments_follow_added_and_removed_rows(spark):
    rng = random.Random(3)
    rows = [(2000.0 + rng.random(), rng.choice([None, rng.gauss(0, 1e6)]), 5.0 if i < 200 else 6.0) for i in range(300)]
    frame = lambda part: spark.createDataFrame(part, "a double, b double, c double")
    names = ["a", "b", "c"]
    moments = [pair_moments(frame(part), names) for part in (rows[:250], rows[250:280], rows[200:250])]
    now = rows[:200] + rows[250:280]
    assert_same_rows(moments_to_correlations(merge_moments(*moments), names).collect(), correlations(frame(now), names).collect())
    # Once only rows with one value of c are left, its correlations are undefined again.
    gone = merge_moments(moments[0], pair_moments(frame([]), names), moments[2])
    assert_same_rows(moments_to_correlations(gone, names).collect(), correlations(frame(rows[:200]), names).collect())


def test_a_new_title_displaces_at_most_one_of_its_type(spark):
    rows = [("movie", f"tt{i}") for i in range(300)] + [(None, "tt1"), ("short", None)]
    sample = lambda r: {(x.titleType, x.tconst) for x in review.sample_per_group(spark.createDataFrame(r, "titleType string, tconst string"), "titleType", "tconst", 20).collect()}
    before, after = sample(rows), sample(rows + rows[:50] + [("movie", "tt900")])
    assert len(before) == 21 and len(before - after) <= 1 and after - before <= {("movie", "tt900")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_titles_are_within_five_percent(spark, scale):
    root = os.path.join(data_dir(), scale)
    exact = duck(root).execute(
        "WITH d AS (SELECT DISTINCT CAST(dump_date AS DATE) AS day FROM rating_dumps), "
        "t AS (SELECT DISTINCT CAST(dump_date AS DATE) AS day, nullif(tconst, chr(92) || 'N') AS tconst FROM rating_dumps) "
        "SELECT a.day, b.day, count(DISTINCT tconst) FROM d a JOIN d b ON a.day <= b.day JOIN t ON t.day BETWEEN a.day AND b.day GROUP BY ALL"
    ).fetchall()
    found = {(r.first_day, r.last_day): r.titles for r in history.distinct_titles_by_day_range(spark, root).collect()}
    assert len(found) == len(exact)
    assert all(abs(found[a, b] - n) <= 0.05 * n for a, b, n in exact)
