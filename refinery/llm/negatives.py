"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Each group of rows is indexed by cells. Two codebooks, one for each half of a vector,
give a row two numbers, which are its cell. A cell can't hold a higher inner
product with an anchor than the sum of two half-bounds: that of the entry's
half plus the anchor's length times the entry's radius. A heap hands out cells by
falling bound, and the search of a group ends when no cell left can change
its result. What it returns is therefore exact, however loose the bounds are.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.texts import written
from refinery.llm.vectors import drawn, finite, one_per_id, whole_numbers

#: Rows indexed in one group, and anchors that search it.
GROUP_ROWS = 16_384
GROUP_ANCHORS = 8192
#: Entries of each codebook, and the vectors that they are learned from.
ENTRIES = 16
SAMPLE = 8192
#: Rows scored at a time; the search can only end in between.
STEP = 1024


def half_codebooks(sample: np.ndarray) -> list[np.ndarray]:
    """``ENTRIES`` typical values for each half of the vectors, by a few rounds of Lloyd's method."""
    books = []
    for half in np.split(sample, [sample.shape[1] // 2], axis=1):
        book = half[np.linspace(0, len(half) - 1, min(ENTRIES, len(half))).astype(int)]
        for _ in range(8):
            nearest = ((book**2).sum(axis=1) - 2 * half @ book.T).argmin(axis=1)
            book = np.array([half[nearest == i].mean(axis=0) if (nearest == i).any() else b for i, b in enumerate(book)])
        books.append(book)
    return books


class Cells:
    """Rows of a group, ordered by cell."""

    def __init__(self, rows: pd.DataFrame, books: list[np.ndarray]):
        vectors = whole_numbers(rows["embedding"])
        self.halves, cells = [], 0
        for book, half in zip(books, np.split(vectors, [vectors.shape[1] // 2], axis=1)):
            entry = ((book**2).sum(axis=1) - 2 * half @ book.T).argmin(axis=1)
            radii = np.zeros(len(book))
            np.maximum.at(radii, entry, np.sqrt(((half - book[entry]) ** 2).sum(axis=1)))
            self.halves.append((book, radii))
            cells = cells * len(book) + entry
        order = np.lexsort((rows["vec_id"], cells))
        self.vectors, self.ids, self.labels = vectors[order], rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.edges = np.searchsorted(cells[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def by_bound(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells with rows by falling bound: the bound, and where the cell's rows start and end."""
        orders, bounds = [], []
        for (book, radii), half in zip(self.halves, np.split(anchor, [len(anchor) // 2])):
            most = book @ half + np.sqrt(half @ half) * radii
            orders.append(np.argsort(-most).tolist())
            bounds.append(np.sort(most)[::-1].tolist())
        (left, right), (high, low) = orders, bounds
        heap = [(-high[0] - low[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            cell = left[i] * len(right) + right[j]
            if self.edges[cell] < self.edges[cell + 1]:
                yield -bound, self.edges[cell], self.edges[cell + 1]
            if j + 1 < len(right):
                heappush(heap, (-high[i] - low[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heappush(heap, (-high[i + 1] - low[0], i + 1, 0))

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores the ``k`` best allowed rows in it, as (score, id): highest score, then smallest id."""
        found = [[] for _ in windows]
        floors = [low for low, _ in windows]
        pending, waiting = [], 0
        for bound, start, end in chain(self.by_bound(anchor), [(-np.inf, 0, 0)]):
            pending.append(np.arange(start, end))
            waiting += end - start
            last = start == end or bound + 1e-9 * abs(bound) + 1e-6 < min(floors)
            if waiting < STEP and not last:
                continue
            rows = np.concatenate(pending)
            rows = rows[allowed[rows]]
            scores = self.vectors[rows] @ anchor
            for w, (_, high) in enumerate(windows):
                fits = np.flatnonzero((scores >= floors[w]) & (scores <= high))
                if len(fits):
                    fits = fits[np.lexsort((self.ids[rows[fits]], -scores[fits]))[:k]]
                    new = zip((-scores[fits]).tolist(), self.ids[rows[fits]].tolist())
                    found[w] = sorted([*found[w], *new])[:k]
                    if len(found[w]) == k:
                        floors[w] = -found[w][-1][0]
            if last:
                break
            pending, waiting = [], 0
        return [[(int(-score), i) for score, i in own] for own in found]


def search(anchors: pd.DataFrame, rows: pd.DataFrame, books: list[np.ndarray], k: int) -> pd.DataFrame:
    """The best ``k`` rows of a group for every anchor.

    Anchors without ``windows`` look for rows of their own label, others
    for rows of other labels in each of their windows, given by number, low and high.
    """
    found = []
    if len(anchors) and len(rows):
        cells = Cells(rows, books)
        vectors = whole_numbers(anchors["embedding"])
        for anchor, label, vector, windows in zip(anchors["anchor_id"], anchors["label"], vectors, anchors["windows"]):
            same = cells.labels == label
            own = windows is None
            allowed = same & (cells.ids != anchor) if own else ~same
            limits = [(-np.inf, np.inf)] if own else [(w["low"], w["high"]) for w in windows]
            for w, best in enumerate(cells.best(vector, allowed, limits, k)):
                found += [(anchor, 0 if own else windows[w]["number"], i, score) for score, i in best]
    return pd.DataFrame(found, columns=["anchor_id", "number", "vec_id", "score"]).astype("int64")


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Hard negatives for each row that ``anchors`` holds for.

    A score is the inner product of two vectors, whose components are first taken times
    256 and rounded down. An anchor's positives are its ``positives`` best rows of the
    same label. For each, the ``negatives`` best rows of other labels are returned that
    score from ``least`` to ``most`` percent of it: ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the
    smaller id, and there are fewer rows only where no more exist.

    Rows without an id, label or vector, or with a null or non-finite component, take no
    part. Rows with the same id count once. All vectors must have one length. An empty
    table gives an empty result. Scores are exact while they stay below 2^53. Rows are
    dealt out by a hash of their id, so a common label or vector crowds no group.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", F.coalesce(anchors, F.lit(False)).alias("asks"))
    rows = written(one_per_id(rows.where(F.col("label").isNotNull() & finite(F.col("embedding")))), "vectors")
    total, questions = rows.count(), rows.where("asks").count()
    books = half_codebooks(np.floor(drawn(rows, total, SAMPLE) * 256)) if questions else []
    groups, parts = total // GROUP_ROWS + 1, questions // GROUP_ANCHORS + 1

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    held = rows.select("vec_id", "label", "embedding", dealt(groups).alias("group"), numbers(parts).alias("part"))
    asked = written(rows.where("asks").select(F.col("vec_id").alias("anchor_id"), "label", "embedding", dealt(parts).alias("part")), "anchors")

    def searched(asked: DataFrame, k: int) -> DataFrame:
        asked = asked.withColumn("group", numbers(groups))
        met = asked.groupBy("group", "part").cogroup(held.groupBy("group", "part"))
        found = met.applyInPandas(lambda a, b: search(a, b, books, k), "anchor_id long, number int, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    window = "array<struct<number: int, low: long, high: long>>"
    pairs = written(searched(asked.withColumn("windows", F.lit(None).cast(window)), positives), "positives")
    pairs = pairs.select("anchor_id", F.col("rank").alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = F.ceil(F.col("positive_score") * least / 100), F.floor(F.col("positive_score") * most / 100)
    windows = pairs.select("anchor_id", F.struct("number", low.alias("low"), high.alias("high")).alias("w")).where("w.low <= w.high")
    windows = windows.groupBy("anchor_id").agg(F.collect_list("w").alias("windows"))
    found = searched(asked.join(windows, "anchor_id"), negatives)
    return pairs.join(found, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
