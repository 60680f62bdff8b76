"""Short codes for vectors: each part of a vector is replaced by the number of a similar codebook entry.

Codebooks are learned by Lloyd's rounds in whole numbers, so results don't
depend on how the rows are dealt out. Every block of rows keeps a cover tree
for each part: a tree of balls, each holding its points next to each other. If
one entry is nearer to a ball's centre than any other by more than twice the
ball's radius, it is nearest to all points inside, and the ball is assigned as one,
its sum taken from running totals. Only other balls are opened, down to single points.
"""

from __future__ import annotations

import hashlib
import pickle
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.texts import written
from refinery.llm.vectors import finite, whole_numbers

#: Rows that share cover trees, which bounds a task's memory.
BLOCK = 4096
#: Balls of so few points aren't divided.
LEAF = 12


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges, one range after the other."""
    lengths = ends - starts
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(lengths.sum())


class CoverTree:
    """Balls over the distinct points of a block; an inner ball has at most half the radius.

    ``points`` are ordered so that every ball is a range, its first point being
    the centre. ``counts`` says how many rows each point stands for, and ``place``
    which point is that of a row.
    """

    def __init__(self, rows: np.ndarray):
        points, place, counts = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
        order = np.arange(len(points))
        balls, level = [], [(0, len(points))]
        while level:
            inner, after = [], len(balls) + len(level)
            for start, end in level:
                left, first = order[start:end], after + len(inner)
                gaps = np.sqrt(((points[left] - points[left[0]]) ** 2).sum(axis=1))
                radius = gaps.max()
                if len(left) > LEAF:
                    pieces = []
                    while len(left):
                        near = gaps <= radius / 2
                        pieces.append(left[near])
                        left = left[~near]
                        gaps = np.sqrt(((points[left] - points[left[:1]]) ** 2).sum(axis=1))
                    order[start:end] = np.concatenate(pieces)
                    edges = (start + np.cumsum([0, *map(len, pieces)])).tolist()
                    inner += zip(edges[:-1], edges[1:])
                balls.append((start, end, radius, first, after + len(inner)))
            level = inner
        self.start, self.end, self.radius, self.first, self.last = map(np.array, zip(*balls))
        self.points, self.counts, self.place = points[order], counts[order], np.argsort(order)[place.ravel()]

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, ties to the lower number; and for each entry the sum of its rows, then their number."""
        nearest = np.empty(len(self.points), dtype=np.int64)
        rows = self.counts[:, None]
        totals = np.concatenate([np.zeros((1, self.points.shape[1] + 1)), np.hstack([self.points * rows, rows]).cumsum(axis=0)])
        sums = np.zeros((len(entries), totals.shape[1]))

        def give(start: np.ndarray, end: np.ndarray, entry: np.ndarray) -> None:
            nearest[spans(start, end)] = np.repeat(entry, end - start)
            np.add.at(sums, entry, totals[end] - totals[start])

        balls = np.array([0])
        while len(balls):
            squares = ((self.points[self.start[balls], None] - entries) ** 2).sum(axis=2)
            entry = squares.argmin(axis=1)
            best = np.sqrt(np.partition(squares, 1, axis=1)[:, :2]) if len(entries) > 1 else np.array([[0, np.inf]])
            sure = best[:, 0] + 2 * self.radius[balls] < best[:, 1] * (1 - 1e-12)
            give(self.start[balls[sure]], self.end[balls[sure]], entry[sure])
            balls = balls[~sure]
            single = self.first[balls] == self.last[balls]
            points = spans(self.start[balls[single]], self.end[balls[single]])
            give(points, points + 1, ((self.points[points, None] - entries) ** 2).sum(axis=2).argmin(axis=1))
            balls = spans(self.first[balls[~single]], self.last[balls[~single]])
        return nearest, sums.astype(np.int64)


def encode(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that they refer to.

    Components are taken times 256 and rounded down. Vectors are cut into
    ``parts`` equal parts, each position having its own codebook, which starts as
    that part of the vectors with the smallest ids. In each round every entry
    becomes the mean, rounded down, of the parts nearest to it; unused entries stay.

    Returns per row ``vec_id``, ``label``, ``code`` (array of entry numbers) and ``error``
    (squared distance to the entries, summed over parts), and the codebooks by part,
    entry and component. Vectors that are null or hold null or non-finite
    components are left out; repeated rows all stay, and null ids come last when
    codebooks start. Vectors must have one length that ``parts`` divides. Without rows
    there are no entries. Distances are exact while they stay below 2^53.
    """
    good = vectors.where(finite(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    first = good.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    label = good.schema["label"].dataType.simpleString()
    if not first:
        return good.select("vec_id", "label", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0))
    start = whole_numbers([r["embedding"] for r in first])
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    codebooks = np.stack(np.split(start, parts, axis=1))

    def plant(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                own = batch.slice(i, BLOCK)
                trees = [CoverTree(part) for part in np.split(whole_numbers(own["embedding"].to_numpy(False)), parts, axis=1)]
                row = [pa.ListArray.from_arrays([0, own.num_rows], pa.concat_arrays([own[c]])) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*row, pa.array([pickle.dumps(trees)], pa.binary())], ["vec_ids", "labels", "trees"])

    blocks = written(good.mapInArrow(plant, f"vec_ids array<long>, labels array<{label}>, trees binary"), "vector-trees")

    def gather(batches, codebooks):
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
        for trees in (pickle.loads(t) for rows in batches for t in rows["trees"]):
            for part, tree in enumerate(trees):
                sums[part] += tree.assign(codebooks[part])[1]
        part, entry, place = np.indices(sums.shape).reshape(3, -1)
        yield pd.DataFrame({"part": part, "entry": entry, "place": place, "total": sums.ravel()})

    for _ in range(rounds):
        shape = "part int, entry int, place int, total long"
        found = blocks.select("trees").mapInPandas(partial(gather, codebooks=codebooks), shape)
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
        for r in found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
            sums[r["part"], r["entry"], r["place"]] = r["total"]
        counts = sums[..., -1:]
        codebooks = np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks).astype(np.float64)

    def finish(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                codes, error = [], 0
                for entries, tree in zip(codebooks, pickle.loads(batch["trees"][i].as_py())):
                    nearest = tree.assign(entries)[0]
                    off = ((tree.points - entries[nearest]) ** 2).sum(axis=1)
                    codes.append(nearest[tree.place])
                    error = error + off[tree.place]
                code = np.stack(codes, axis=1).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(len(code) + 1, dtype=np.int32) * parts, code.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_ids"].slice(i, 1).flatten(), batch["labels"].slice(i, 1).flatten(), lists, pa.array(error.astype(np.int64))],
                    ["vec_id", "label", "code", "error"],
                )

    return written(blocks.mapInArrow(finish, f"vec_id long, label {label}, code array<int>, error long"), "vector-codes"), codebooks


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``: the errors of all rows with an equal label, summed; null labels count as equal."""
    sums = written(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components by part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(int(v)) for v in codebooks.ravel()).encode()).hexdigest()
