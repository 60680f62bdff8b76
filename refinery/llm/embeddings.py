"""Near-duplicate embeddings through an index of pivot permutations.

Each vector is described by its nearest pivots, reference vectors drawn from
the data. Two vectors are compared if they share at least three of their nearest
six: inverted lists are kept per combination of three pivots, so vectors with
fewer in common never meet. Every pair that meets is verified by its cosine.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.components import components
from refinery.llm.texts import written

#: Pivots, a bounded sample that every task gets a copy of.
PIVOTS = 256
#: They are picked from this many vectors so that no two are more alike than this cosine: of a large
#: group of near copies only one becomes a pivot, else noise would order the group's own pivots.
PIVOT_SAMPLE = 4096
MOST_ALIKE = 0.7
NEAREST = 6
SHARED = 3
LEAST_COSINE = 0.98
#: Longer inverted lists are compared in blocks of this many vectors.
BLOCK = 1024
#: Rows of inverted lists compared in one group of a task.
GROUP_ROWS = 20_000


def comparable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``unit``, scaled to length 1 in double precision; ``unit`` is null if the vector can't be compared.

    That holds for vectors that are null, zero, or have null or non-finite components, and for those without a label or id.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists(values, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.when(good, values).alias("values"))
    largest = F.array_max(F.transform("values", F.abs))
    rows = rows.select("vec_id", "label", F.transform("values", lambda v: v / largest).alias("scaled"))  # their squares stay finite
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, v: total + v * v))
    return rows.select("vec_id", "label", "scaled", norm.alias("norm")).select("vec_id", "label", F.transform("scaled", lambda v: v / F.col("norm")).alias("unit"))


def spread_out(drawn: np.ndarray) -> np.ndarray:
    """The first vectors that aren't alike to one chosen before, at most ``PIVOTS``."""
    chosen: list[int] = []
    for i in range(len(drawn)):
        if len(chosen) < PIVOTS and (not chosen or (drawn[chosen] @ drawn[i]).max() <= MOST_ALIKE):
            chosen.append(i)
    return drawn[chosen]


def pivot_keys(units: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest pivots, by number, and a key for each combination of three of them."""
    count = min(NEAREST, len(pivots))
    near = np.sort(np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :count], axis=1)
    shared = min(SHARED, count)
    keys = [near[:, list(c)] @ (PIVOTS ** np.arange(shared)) for c in combinations(range(count), shared)]
    return near, np.stack(keys, axis=1)


def compare(unit: np.ndarray, near: np.ndarray, block: np.ndarray, key: int, crossing: bool, least: float) -> np.ndarray:
    """Which vectors of one inverted list link, as a symmetric matrix.

    A pair that shares several combinations of pivots counts only under its
    first: where no other shared pivot comes before the combination's last. In
    lists of several blocks, pairs within a block count where the block meets itself.
    """
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    if crossing:
        linked &= block[:, None] != block[None]
    if linked.any():
        own = [key // PIVOTS**i % PIVOTS for i in range(min(SHARED, near.shape[1]))]
        earlier = np.zeros((len(unit), PIVOTS), dtype=np.float32)
        row, place = np.nonzero((near < own[-1]) & ~np.isin(near, own))
        earlier[row, near[row, place]] = 1
        linked &= earlier @ earlier.T == 0
    return linked


def reach(linked: np.ndarray) -> np.ndarray:
    """The smallest place that each place reaches by links."""
    reached = np.arange(len(linked))
    while True:
        lower = np.minimum(reached, np.where(linked, reached[None], len(linked)).min(axis=1))
        lower = lower[lower]
        if (lower == reached).all():
            return reached
        reached = lower


def near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE, block: int = BLOCK) -> DataFrame:
    """Links and groups of near-duplicate vectors with equal labels.

    Returns per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors of at
    least this cosine), ``component_id`` (the smallest id reachable) and ``kept``.
    Vectors that can't be compared, see ``comparable``, link with nothing. All
    vectors are indexed; only the pivots are a sample. Long inverted lists are
    compared in blocks spread over tasks, which return a row per vector and no pairs.
    """
    rows = comparable(vectors).withColumn("content", F.sha2(F.to_json(F.struct("label", "unit")), 256))
    rows = written(rows, "vectors")
    known = rows.where(F.col("unit").isNotNull())
    distinct = known.groupBy("content").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("unit").alias("unit"))
    distinct = written(distinct, "vector-classes")
    drawn = [r["unit"] for r in distinct.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("unit").collect()]
    width = max(map(len, drawn), default=0)
    points = spread_out(np.array([u + [0.0] * (width - len(u)) for u in drawn]).reshape(len(drawn), width))

    def describe(batches):
        for rows in batches:
            for _, same in rows.groupby(rows["unit"].map(len)):
                units, used = np.stack(same["unit"]), min(width, len(same["unit"].iloc[0]))
                near, keys = pivot_keys(units[:, :used], points[:, :used])
                yield pd.DataFrame({"id": same["id"], "near": list(near), "keys": list(keys)})

    described = written(distinct.select("id", "unit").mapInPandas(describe, "id long, near array<long>, keys array<long>"), "vector-keys")
    indexed = distinct.join(described, "id")
    lists = indexed.select("id", "label", F.size("unit").alias("size"), F.explode("keys").alias("key"))
    list_of = ["label", "size", "key"]
    shared = lists.groupBy(*list_of).count().where("count > 1").select(*list_of, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    placed = lists.join(shared, list_of).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("id", *list_of, "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    placed = written(placed, "vector-lists")
    groups = placed.count() // GROUP_ROWS + 1
    group = F.pmod(F.xxhash64(*list_of, "left", "right"), F.lit(groups))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, _, key, left, right), own in rows.sort_values("id").groupby([*list_of, "left", "right"], sort=False):
            if len(own) > 1:
                linked = compare(np.stack(own["unit"]), np.stack(own["near"]), own["block"].to_numpy(), int(key), left != right, least)
                some = linked.any(axis=1)
                if some.any():
                    ids = own["id"].to_numpy()
                    found.append(pd.DataFrame({"id": ids, "links": linked @ own["copies"].to_numpy(), "low": ids[reach(linked)]})[some])
        return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "low": []}).astype("int64")

    members = placed.join(indexed.select("id", "copies", "unit", "near"), "id").withColumn("group", group)
    links = written(members.groupBy("group").applyInPandas(link, "id long, links long, low long"), "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(links.select("id", "low"))
    classes = distinct.join(counts, "id", "left").join(reached, F.col("id") == F.col("node"), "left").select(
        F.col("content").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("class_links"), F.coalesce("component", "id").alias("class_component")
    )
    # Vectors that can't be compared have no class, so their content must not match one.
    content = F.when(F.col("unit").isNotNull(), F.col("content"))
    found = rows.select("vec_id", content.alias("content")).join(classes, F.col("content") == F.col("class"), "left")
    component = F.coalesce("class_component", "vec_id")
    return found.select("vec_id", F.coalesce("class_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
