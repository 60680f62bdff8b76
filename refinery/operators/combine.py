"""Joins between tables and the audits that go with them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions import fold


def enrich(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on exact key equality; the key columns appear once, first.

    NULL keys never match and repeated keys multiply. Spark chooses the
    strategy from the sides' sizes (a broadcast only under the size
    threshold); adaptive execution splits skewed key partitions at run time.
    """
    return left.join(right, on=on, how=how)


def join_audit(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row: ``left_rows`` beside ``joined_rows`` of an inner join on ``key``, exposing loss and fan-out.

    Rows are counted per key on each side and the counts joined, so no joined
    row is built and a key of very many rows is one row in the join.
    """
    a, b = _key_counts(left, key, "_left"), _key_counts(right, key, "_right")
    both = a.join(b, a[key] == b[key], "left")
    return both.agg(
        F.coalesce(F.sum("_left"), F.lit(0)).alias("left_rows"),
        F.coalesce(F.sum(F.col("_left") * F.col("_right")), F.lit(0)).alias("joined_rows"),
    )


def joined_count(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row, ``joined_rows``: how many rows an inner join on ``key`` gives, without building them."""
    return join_audit(left, right, key).select("joined_rows")


def _key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def unmatched(left: DataFrame, right: DataFrame, key: str, distinct: bool = True) -> DataFrame:
    """Rows of ``left`` whose key is NULL or equals no key of ``right``.

    ``distinct`` reduces the right keys first: right where single keys repeat
    very often there. Without it, Spark can split a key that repeats often on the left.
    """
    keys = right.select(key).where(F.col(key).isNotNull())
    keys = keys.distinct() if distinct else keys
    return left.join(keys, on=key, how="left_anti").select(*left.columns)


def near_miss_keys(left: DataFrame, right: DataFrame, key: str, names: tuple[str, str] = ("left_key", "right_key")) -> DataFrame:
    """Distinct key pairs equal after trimming spaces and lower-casing, but not exactly.

    Such keys silently fail an exact join. Only distinct keys are joined, on
    their folded form, so no key is hot.
    """
    a = left.select(F.col(key).alias(names[0])).where(F.col(names[0]).isNotNull()).distinct()
    b = right.select(F.col(key).alias(names[1])).where(F.col(names[1]).isNotNull()).distinct()
    a = a.withColumn("_folded", fold(names[0]))
    b = b.withColumn("_folded", fold(names[1]))
    return a.join(b, "_folded").where(F.col(names[0]) != F.col(names[1])).select(*names)


def heaviest_keys(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` non-NULL keys holding the most rows: at most ``k`` rows, so safe to broadcast."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.col("_rows").desc(), F.col(key).asc()).limit(k).select(key)


def heaviest_versions(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` non-NULL keys with the most distinct rows: ``rank``, the key, ``rows``, ``versions`` and ``share``.

    ``share`` is a key's part of all distinct rows, those with a NULL key
    included. Equal rows collapse before the shuffle, so copies of a hot key cost little.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    keys = versions.groupBy(key).agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    total = keys.agg(F.sum("versions").alias("n")).first()["n"]
    order = [F.col("versions").desc(), F.col("rows").desc(), F.col(key)]
    top = keys.where(F.col(key).isNotNull()).orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), key, "rows", "versions", (F.col("versions") / F.lit(total)).alias("share"))


def salted_join(left: DataFrame, right: DataFrame, key: str, hot: DataFrame, salts: int = 32, how: str = "inner") -> DataFrame:
    """Equi-join like :func:`enrich` that spreads the rows of known hot keys over ``salts`` tasks.

    ``hot`` lists the hot keys (a bounded list, for example from
    :func:`heaviest_keys`), so it is broadcast. Left rows of a hot key get a
    salt from a hash of the whole row, which is deterministic, so a retried
    task routes every row as before; the right rows of a hot key are repeated
    once per salt. Every left row therefore meets each matching right row
    exactly once, and other keys join as usual. ``how`` is ``"inner"`` or
    ``"left"``.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    marks = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salt = F.when(is_hot, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("long")
    l = left.join(marks, key, "left").withColumn("_salt", salt)
    spread = F.when(is_hot, F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).otherwise(
        F.array(F.lit(0).cast("long"))
    )
    r = right.join(marks, key, "left").select(*right.columns, F.explode(spread).alias("_salt"))
    joined = l.drop("_hot").join(r, [key, "_salt"], how)
    return joined.select(*left.columns, *[c for c in right.columns if c != key])
