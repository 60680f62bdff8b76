"""Shared helpers for tables of vectors: ``vec_id``, ``embedding`` and ``label``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors that are not null and hold neither null nor non-finite components."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def one_per_id(rows: DataFrame) -> DataFrame:
    """One row for each ``vec_id`` that isn't null: the one whose other columns come first.

    Copies of an id collapse before the shuffle, however many there are.
    """
    others = [c for c in rows.columns if c != "vec_id"]
    least = F.min(F.struct(*others)).alias("least")
    return rows.where("vec_id IS NOT NULL").groupBy("vec_id").agg(least).select("vec_id", "least.*")


def drawn(rows: DataFrame, total: int, wanted: int) -> np.ndarray:
    """About ``wanted`` of the ``total`` vectors, picked by a hash of their ids, so the same ones in every run."""
    share = F.pmod(F.xxhash64("vec_id"), F.lit(max(total, 1)))
    found = [r["embedding"] for r in rows.where(share < wanted).select("vec_id", "embedding").orderBy("vec_id").collect()]
    return np.array(found, dtype=np.float64).reshape(len(found), -1)


def whole_numbers(vectors) -> np.ndarray:
    """Every component times 256, rounded down. Kept as doubles, which are exact for whole numbers below 2^53."""
    return np.floor(np.stack(vectors).astype(np.float64) * 256)
