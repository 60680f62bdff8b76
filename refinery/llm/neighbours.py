"""Nearest neighbours by Euclidean distance, searched through balanced posting lists.

Vectors are kept in lists around centres that split the data evenly. A vector
near a boundary is kept in several lists, so that a search on the other side
still meets it. The centres are few enough for every task to hold a graph of them,
which finds the lists near a vector. A query first visits the nearest ones. Of the
others it visits those whose centre is at most so many times as far as the last
neighbour found so far. That ratio is measured on the data, see ``needed_ratio``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.texts import written
from refinery.llm.vectors import drawn, finite, one_per_id

#: Vectors in a list, on average, before those near boundaries are repeated.
LIST_ROWS = 256
#: Every task holds the centres, so there are never more; beyond that, lists grow and are searched in blocks.
MOST_LISTS = 8192
#: Centres are learned from this many vectors for each list.
SAMPLE_PER_LIST = 16
#: A vector is also kept in lists whose centre is at most this many times as far as its nearest one, in ``MOST_COPIES`` at most.
BOUNDARY = 1.05
MOST_COPIES = 3
#: Links of each centre in the graph, and centres at which every search of it starts.
LINKS = 24
STARTS = 16
#: Queries searched exactly to measure the ratio, and the share of their neighbours that it must reach.
MEASURED = 128
WANTED_RECALL = 0.97
#: Lists that a query visits first. Their neighbours bound what the others may still return.
FIRST_LISTS = 8
#: Vectors of a list, and queries, compared in one group.
BLOCK = 4096
QUERY_BLOCK = 32_768


def balanced_centres(sample: np.ndarray, lists: int) -> np.ndarray:
    """``lists`` centres, each the mean of an equal share of the sample.

    The sample is halved again and again: two means pull apart, and the cut goes
    through the median, so a crowded region gets more centres and no list grows large.
    """
    if lists <= 1 or len(sample) < 2:
        return sample.mean(axis=0, keepdims=True)
    low = sample[0]
    high = sample[((sample - low) ** 2).sum(axis=1).argmax()]
    cut = len(sample) * (lists // 2) // lists
    for _ in range(6):
        order = np.argsort(sample @ (high - low), kind="stable")
        low, high = sample[order[:cut]].mean(axis=0), sample[order[cut:]].mean(axis=0)
    return np.concatenate([balanced_centres(sample[order[:cut]], lists // 2), balanced_centres(sample[order[cut:]], lists - lists // 2)])


def centre_graph(centres: np.ndarray) -> np.ndarray:
    """For each centre, the numbers of those nearest to it."""
    count = min(LINKS, len(centres))
    norms = (centres**2).sum(axis=1)
    parts = np.array_split(np.arange(len(centres)), len(centres) // 1024 + 1)
    return np.concatenate([np.argpartition(norms - 2 * centres[p] @ centres.T, count - 1, axis=1)[:, :count] for p in parts])


def walk(points: np.ndarray, centres: np.ndarray, links: np.ndarray, reach: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each point the numbers of the centres near it, nearest first.

    Near are those at most ``BOUNDARY`` times as far as the nearest one, or within
    the point's ``reach``. Searches start from centres spread over all lists and follow
    the graph from every centre that is near so far, for all points of a batch at once.
    """
    count = len(centres)
    starts = np.unique(np.linspace(0, count - 1, min(STARTS, count)).astype(int))
    step = max(1, 4_000_000 // count)
    for first in range(0, len(points), step):
        own = points[first : first + step]
        least = np.zeros(len(own)) if reach is None else reach[first : first + step]
        seen = np.full((len(own), count), np.inf)
        row, node = np.repeat(np.arange(len(own)), len(starts)), np.tile(starts, len(own))
        while len(row):
            for part in np.array_split(np.arange(len(row)), len(row) // 100_000 + 1):
                seen[row[part], node[part]] = np.sqrt(((own[row[part]] - centres[node[part]]) ** 2).sum(axis=1))
            close = seen[row, node] <= np.maximum(BOUNDARY * seen.min(axis=1), least)[row]
            found = np.unique((row[close, None] * count + links[node[close]]).ravel())
            row, node = found // count, found % count
            fresh = np.isinf(seen[row, node])
            row, node = row[fresh], node[fresh]
        for distances, far in zip(seen, least):
            near = np.flatnonzero(distances <= max(BOUNDARY * distances.min(), far))
            yield near[np.argsort(distances[near], kind="stable")]


def closest(asked: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest held vectors of every query but its own, as ``query_id``, ``vec_id`` and ``score``.

    A query with a ``bound`` gets none that are farther.
    """
    found = []
    if len(asked) and len(held):
        ids, vectors = held["vec_id"].to_numpy(), np.stack(held["embedding"]).astype(np.float64)
        norms = (vectors**2).sum(axis=1)
        for start in range(0, len(asked), 512):
            names = asked["query_id"].to_numpy()[start : start + 512]
            points = np.stack(asked["embedding"].iloc[start : start + 512]).astype(np.float64)
            rough = norms - 2 * points @ vectors.T
            # Rounding in the product must not lose a neighbour, so a little more is taken and measured exactly.
            last = np.partition(rough, k, axis=1)[:, k] if len(ids) > k else np.full(len(points), np.inf)
            squares = (points**2).sum(axis=1)
            if "bound" in asked:
                last = np.minimum(last, asked["bound"].to_numpy()[start : start + 512] ** 2 - squares)
            slack = 1e-11 * (squares + norms.max())
            query, place = np.nonzero(rough <= (last + slack)[:, None])
            exact = np.sqrt(((points[query] - vectors[place]) ** 2).sum(axis=1))
            rows = pd.DataFrame({"query_id": names[query], "vec_id": ids[place], "score": exact})
            rows = rows[rows["query_id"] != rows["vec_id"]].sort_values(["query_id", "score", "vec_id"])
            found.append(rows.groupby("query_id").head(k))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


FOUND = "query_id long, vec_id long, score double"


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, ties to the smaller ``vec_id``; a vector found in several lists counts once."""
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return once.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def search_all(vectors: DataFrame, asked: pd.DataFrame, k: int) -> DataFrame:
    """The exact neighbours of a few queries, which every task gets whole: one pass over all vectors."""

    def scan(batches):
        for held in batches:
            yield closest(asked, held, k)

    return ranked(vectors.mapInPandas(scan, FOUND), k)


def needed_ratio(vectors: DataFrame, asked: DataFrame, total: int, centres: np.ndarray, links: np.ndarray, k: int) -> float:
    """How many times the distance of its last neighbour a query must reach to meet ``WANTED_RECALL`` of its true neighbours.

    Measured on about ``MEASURED`` queries at most, searched among all vectors.
    """
    share = F.pmod(F.xxhash64("vec_id"), F.lit(max(total, 1)))
    drawn_queries = asked.where(share < MEASURED).select("vec_id", "embedding").collect()
    some = pd.DataFrame(drawn_queries, columns=["query_id", "embedding"])
    found = search_all(vectors, some, k).join(vectors, "vec_id").select("query_id", "score", "embedding").collect()  # k rows a query
    truth = pd.DataFrame(found, columns=["query_id", "score", "embedding"])
    last = truth.groupby("query_id")["score"].transform("max").to_numpy()
    truth, last = truth[last > 0], last[last > 0]
    if truth.empty:
        return 1.0
    queries = np.stack(truth[["query_id"]].merge(some, on="query_id", how="left")["embedding"]).astype(np.float64)
    holding = [own[:MOST_COPIES] for own in walk(np.stack(truth["embedding"]).astype(np.float64), centres, links)]
    away = np.array([np.sqrt(((centres[own] - query) ** 2).sum(axis=1)).min() for own, query in zip(holding, queries)])
    away[[bool(np.isin(own, first[:FIRST_LISTS]).any()) for own, first in zip(holding, walk(queries, centres, links))]] = 0  # met at once
    return float(np.quantile(away / last, WANTED_RECALL, method="higher")) * (1 + 1e-9)


def nearest(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each row that ``queries`` holds for.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance in double precision. A query's own row is no neighbour; ties go to
    the smaller id, and a query gets fewer rows only if there are fewer others.
    Vectors that are null or zero, or hold null or non-finite components, take
    no part, nor do rows without an id. Rows with the same id count once. All
    vectors must have one length. An empty table gives an empty result.

    Of equal vectors only the first ``k + 1`` ids can be among anyone's nearest,
    so the others stay out of the lists: copies never crowd one.
    """
    vector = F.col("embedding")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = written(one_per_id(rows.where(finite(vector) & F.exists(vector, lambda v: v != 0))), "vectors")
    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    held = rows.select("vec_id", "embedding", nth.alias("nth")).where(F.col("nth") <= k + 1).drop("nth")
    held = written(held, "vector-held")
    asked = rows.where("asks").select("vec_id", "embedding")
    total, questions = held.count(), asked.count()
    lists = min(MOST_LISTS, total // LIST_ROWS + 1)
    if not questions:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    centres = balanced_centres(drawn(held, total, max(lists, 64) * SAMPLE_PER_LIST), lists)
    links = centre_graph(centres)

    def post(batches):
        for rows in batches:
            near = walk(np.stack(rows["embedding"]).astype(np.float64), centres, links)
            found = [(i, c, j == 0) for i, own in enumerate(near) for j, c in enumerate(own[:MOST_COPIES])]
            place, centre, first = map(list, zip(*found))
            yield pd.DataFrame({"list": centre, "first": first, "vec_id": rows["vec_id"].to_numpy()[place], "embedding": rows["embedding"].to_numpy()[place]})

    kind = held.schema["embedding"].dataType.simpleString()
    posted = written(held.mapInPandas(post, f"list int, first boolean, vec_id long, embedding {kind}"), "vector-lists")
    sizes = np.zeros((2, len(centres)), dtype=np.int64)
    for r in posted.groupBy("list").agg(F.count("*").alias("rows"), F.count_if("first").alias("firsts")).collect():
        sizes[:, r["list"]] = r["rows"], r["firsts"]
    blocks = -(-sizes[0] // BLOCK)
    ratio = needed_ratio(held, asked, questions, centres, links, k)

    def start(batches):
        for rows in batches:
            points, lists = np.stack(rows["embedding"]).astype(np.float64), []
            for point, near in zip(points, walk(points, centres, links)):
                near = near[:FIRST_LISTS]
                if sizes[1][near].sum() <= k:  # too few vectors there: take the nearest lists that have enough
                    near = np.argsort(((centres - point) ** 2).sum(axis=1), kind="stable")
                    near = near[: int((sizes[1][near].cumsum() <= k).sum()) + 1]
                lists.append(near)
            yield rows.assign(lists=lists)

    def go_on(batches):
        for rows in batches:
            points = np.stack(rows["embedding"]).astype(np.float64)
            near = walk(points, centres, links, ratio * rows["bound"].to_numpy())
            yield rows.assign(lists=[np.setdiff1d(own, before) for own, before in zip(near, rows["lists"])])

    parts = questions // QUERY_BLOCK + 1
    group = ["list", "block", "part"]
    known = vectors.sparkSession.createDataFrame([(i, int(b)) for i, b in enumerate(blocks)], "list int, blocks int")
    dealt = posted.join(F.broadcast(known), "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(*group, "vec_id", "embedding")

    def searched(asked: DataFrame) -> DataFrame:
        visits = asked.withColumn("list", F.explode("lists")).drop("lists").join(F.broadcast(known), "list").where("blocks > 0")
        visits = visits.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
        visits = visits.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
        met = visits.groupBy(*group).cogroup(dealt.groupBy(*group))
        return ranked(met.applyInPandas(lambda a, b: closest(a, b, k), FOUND), k)

    shape = f"query_id long, embedding {kind}, lists array<int>"
    asked = written(asked.withColumnRenamed("vec_id", "query_id").mapInPandas(start, shape), "vector-queries")
    early = written(searched(asked), "vector-neighbours")
    bounds = early.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    # Queries with fewer neighbours have already seen every list.
    late = asked.join(bounds, "query_id").select("query_id", "embedding", "lists", "bound").mapInPandas(go_on, f"{shape}, bound double")
    return ranked(early.drop("rank").unionByName(searched(late).drop("rank")), k)
