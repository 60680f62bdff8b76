"""Nearest neighbours, vector codes and hard negatives against plain versions over the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm import codes, negatives, neighbours
from refinery.llm.codes import CoverTree

SCHEMA = "vec_id long, embedding array<float>, label int, list string, score double"


def table(spark, rows):
    """Rows with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1.0) for r in rows], SCHEMA)


def odd_rows(count, seed=3, size=8):
    """Clustered vectors, some of them equal, then rows that can't be compared."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    values = (centres[rng.integers(12, size=count)] + rng.normal(size=(count, size)) / 4).astype(np.float32)
    values[count // 2 : count * 2 // 3] = values[0]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(values)]
    bad = [None, [0.0] * size, [float("nan")] * size, [None] + [1.0] * (size - 1), [float("inf")] * size]
    return rows + [(1000 * i + 100_000, v, 1) for i, v in enumerate(bad)] + [(None, values[1].tolist(), 1), (7, rows[7][1], 7 % 3), (200_000, values[2].tolist(), None)]


def usable(rows, zeros=False):
    return {r[0]: r for r in rows if r[0] is not None and r[1] is not None and all(v is not None and np.isfinite(v) for v in r[1]) and (zeros or any(r[1]))}


def test_neighbours_match_a_full_search(spark):
    rows = odd_rows(1500)
    found = neighbours.nearest(table(spark, rows), F.col("vec_id") % 50 == 0, 4).collect()
    known = usable(rows)
    ids, points = np.array(list(known)), np.array([r[1] for r in known.values()])
    hits = 0
    for query in ids[ids % 50 == 0]:
        distance = np.sqrt(((points - points[ids == query]) ** 2).sum(axis=1))
        others = sorted((d, i) for d, i in zip(distance.tolist(), ids.tolist()) if i != query)
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == [1, 2, 3, 4]
        assert [r[2] for r in own] == pytest.approx([dict(map(reversed, others))[r[1]] for r in own])
        hits += len({r[1] for r in own} & {i for _, i in others[:4]})
    assert hits >= 0.9 * 4 * (ids % 50 == 0).sum()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_small_tables_give_all_neighbours(spark, count):
    rows = [(i, [1.0, float(i)], None) for i in range(count)]
    found = neighbours.nearest(table(spark, rows), F.col("vec_id") == 0, 4).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(0, i, i, float(i)) for i in range(1, count)]


def test_crowded_lists_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 8)
    test_neighbours_match_a_full_search(spark)


def test_cover_tree_assigns_like_a_full_comparison():
    rng = np.random.default_rng(1)
    rows = np.floor(np.concatenate([rng.normal(size=(900, 3)) * 40, np.repeat(rng.normal(size=(5, 3)) * 40, 60, axis=0)]))
    tree = CoverTree(rows)
    assert (tree.points[tree.place] == rows).all()
    for entries in (rows[:1], rows[:20], np.repeat(rows[:9], 2, axis=0)):
        nearest, sums = tree.assign(entries)
        plain = ((rows[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest[tree.place] == plain).all()
        assert sums.tolist() == [[*rows[plain == e].sum(axis=0), (plain == e).sum()] for e in range(len(entries))]


def plain_codes(rows, parts, entries):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    start = np.argsort([r[0] if r[0] is not None else 10**9 for r in rows], kind="stable")[:entries]
    found, errors, books = [], 0, []
    for part in np.split(whole, parts, axis=1):
        book = part[start]
        for left in (2, 1, 0):
            squares = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = squares.argmin(axis=1)
            if left:
                book = np.array([part[nearest == e].sum(axis=0) // max(1, (nearest == e).sum()) if (nearest == e).any() else b for e, b in enumerate(book)])
        found.append(nearest)
        errors = errors + squares.min(axis=1)
        books.append(book)
    return np.stack(found, axis=1).tolist(), errors.tolist(), np.stack(books)


def test_codes_match_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(codes, "BLOCK", 100)
    rows = odd_rows(700)
    coded, books = codes.encode(table(spark, rows), parts=4, entries=16)
    kept = [r for r in rows if r[1] is not None and all(v is not None and np.isfinite(v) for v in r[1])]
    want, errors, plain = plain_codes(kept, 4, 16)
    assert (books == plain).all()
    expected = sorted(zip([str(r[0]) for r in kept], want, errors, [str(r[2]) for r in kept]))
    assert sorted((str(r.vec_id), r.code, r.error, str(r.label)) for r in coded.collect()) == expected
    for r in codes.with_label_errors(coded).collect():
        assert r.label_error == sum(e for e, k in zip(errors, kept) if k[2] == r.label)


def test_codes_of_no_rows_and_of_uneven_parts(spark):
    coded, books = codes.encode(table(spark, [(1, None, 1)]))
    assert codes.with_label_errors(coded).collect() == [] and books.size == 0
    with pytest.raises(ValueError):
        codes.encode(table(spark, [(1, [1.0, 2.0, 3.0], 1)]), parts=2)


def plain_negatives(rows, every):
    known = {i: r for i, r in usable(rows, zeros=True).items() if r[2] is not None}
    ids, labels = np.array(list(known)), np.array([r[2] for r in known.values()])
    whole = np.floor(np.array([r[1] for r in known.values()]) * 256).astype(int)
    for a in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[a]
        best = sorted((-s, i) for s, i, l in zip(scores.tolist(), ids.tolist(), labels) if l == labels[a] and i != ids[a])[:5]
        for s, positive in best:
            fits = sorted((-n, i) for n, i, l in zip(scores.tolist(), ids.tolist(), labels) if l != labels[a] and -50 * s <= 100 * n <= -95 * s)
            yield from ((int(ids[a]), positive, rank, i, -s, -n) for rank, (n, i) in enumerate(fits[:3], 1))


@pytest.mark.parametrize("group", [negatives.GROUP_ROWS, 90])
def test_hard_negatives_match_a_full_search(spark, monkeypatch, group):
    monkeypatch.setattr(negatives, "GROUP_ROWS", group)
    monkeypatch.setattr(negatives, "GROUP_ANCHORS", group)
    monkeypatch.setattr(negatives, "STEP", 16)
    rows = odd_rows(800)
    found = negatives.mine(table(spark, rows), F.col("vec_id") % 20 == 0)
    expected = sorted(plain_negatives(rows, 20))
    assert expected and sorted(tuple(r) for r in found.collect()) == expected


def test_a_search_ends_before_cells_that_cannot_matter():
    import pandas as pd

    rng = np.random.default_rng(5)
    values = np.repeat(rng.normal(size=(16, 6)), 300, axis=0) + rng.normal(size=(4800, 6)) / 100
    rows = pd.DataFrame({"vec_id": range(4800), "label": 0, "embedding": list(values)})
    cells = negatives.Cells(rows, negatives.half_codebooks(np.floor(values[::5] * 256)))
    scored = []
    real = cells.by_bound
    cells.by_bound = lambda anchor: (scored.append(c[2] - c[1]) or c for c in real(anchor))
    cells.best(np.floor(values[0] * 256), np.ones(4800, dtype=bool), [(-np.inf, np.inf)], 5)
    assert sum(scored) < 2400


def test_no_anchors_give_no_negatives(spark):
    assert negatives.mine(table(spark, []), F.col("vec_id") == 0).collect() == []
    assert negatives.mine(table(spark, [(1, [1.0, 2.0], 1)]), F.col("vec_id") == 0).collect() == []
