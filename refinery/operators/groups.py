"""Records that are nearly alike, and the groups that links between records form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.plans.workspace import stored

# Two different sets that are alike enough share at least this many tokens.
LEAST_SHARED = 3


def _combinations(tokens: Column) -> Column:
    """All combinations of three tokens of an array, each in the array's order."""
    size = F.size(tokens)

    def rest(i: Column) -> Column:
        return F.slice(tokens, i + 2, F.greatest(size - i - 1, F.lit(0)))

    def pairs(a: Column, i: Column) -> Column:
        later = rest(i)
        return F.flatten(
            F.transform(later, lambda b, j: F.transform(F.slice(later, j + 2, F.greatest(F.size(later) - j - 1, F.lit(0))), lambda c: F.array(a, b, c)))
        )

    return F.flatten(F.transform(tokens, pairs))


def similar_sets(sets: DataFrame, by: list[str], tokens: str, name: str, least: float = 0.75) -> DataFrame:
    """Pairs of different token sets in one group of ``by`` whose shared tokens are at least ``least`` of all their tokens.

    ``sets`` holds each set once, as an array without repeats, and a ``name`` for
    it; returns ``left`` and ``right`` names. Every set is listed in one fixed order, here
    longer tokens first as they are rarer. Sets that are alike then share three
    tokens among their first few, so only those combinations are joined, not all
    pairs of a group. ``least`` must be at least 0.75: below it, sets may share fewer than three.
    """
    if least < 0.75:
        raise ValueError("sets less alike than 0.75 may share fewer than three tokens")
    order = F.array_sort(F.transform(tokens, lambda t: F.struct((-F.length(t)).alias("size"), t.alias("token"))))
    missing = F.floor(F.size(tokens) * F.lit(1 - least) + 1e-9).cast("int")  # tokens that a partner may lack
    listed = sets.where(F.size(tokens) >= LEAST_SHARED).select(*by, F.col(tokens).alias("_tokens"), F.col(name).alias("_name"), F.slice(order["token"], F.lit(1), missing + LEAST_SHARED).alias("_first"))
    keyed = listed.select(*by, "_tokens", "_name", F.explode(_combinations(F.col("_first"))).alias("_key"))
    left = keyed.select(*by, "_key", F.col("_tokens").alias("_a"), F.col("_name").alias("left"))
    right = keyed.select(*by, "_key", F.col("_tokens").alias("_b"), F.col("_name").alias("right"))
    shared = F.size(F.array_intersect("_a", "_b"))
    alike = shared >= F.lit(least) * (F.size("_a") + F.size("_b") - shared) - 1e-9
    return left.join(right, [*by, "_key"]).where((F.col("_a") < F.col("_b")) & alike).select("left", "right").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that it reaches by links, of every linked node.

    ``links`` has two columns of nodes. In each round a node takes the smallest group
    known to its neighbours, and then the group of that group's own node, so that
    rounds grow with the logarithm of a group's size. A node of very many links is
    reduced by partial minima, never gathered in one task. Groups grow with the
    table and are joined in every round, so they are shuffled and never sent through the driver.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node != other")
    both = stored(both.union(both.select("other", "node")).distinct(), "links")
    groups = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("group")), "groups")
    while True:
        known = groups.select(F.col("node").alias("other"), F.col("group").alias("near"))
        near = both.join(known.hint("merge"), "other").groupBy("node").agg(F.min("near").alias("near"))
        nearer = stored(groups.join(near.hint("merge"), "node").select("node", "group", F.least("group", "near").alias("next")), "groups")
        jump = nearer.select(F.col("node").alias("next"), F.col("next").alias("far"))
        changed = nearer.join(jump.hint("merge"), "next").select("node", F.least("next", "far").alias("group"), (F.least("next", "far") != F.col("group")).alias("moved"))
        changed = stored(changed, "groups")
        groups = changed.drop("moved")
        if changed.where("moved").isEmpty():
            return groups
