"""Cleaning operators: typing, exact de-duplication and list widening.

All of them take and return DataFrames, so they chain with
``DataFrame.transform``. Only :func:`list_width` runs a job, because the
number of positional columns it reports shapes the schema of the next plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions import MISSING, split_list, typed


def normalize(df: DataFrame, types: Mapping[str, str], marker: str = MISSING) -> DataFrame:
    """Type the listed columns in one projection; others pass through untouched.

    ``types`` maps column name to target type (``"string"``, ``"int"``,
    ``"double"``, ...). The missing marker becomes NULL and unreadable numbers
    become NULL (see :func:`refinery.functions.typed`). Column order is kept.
    """
    return df.withColumns({name: typed(name, kind, marker) for name, kind in types.items()})


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column, NULL equal to NULL.

    Rows that share a key but differ anywhere else all stay. Spark plans this
    as a hash aggregate with a map-side partial step, so a hot group of exact
    copies collapses before the shuffle.
    """
    return df.dropDuplicates()


def token_count(c: Column | str, separator: str = ",") -> Column:
    """Number of tokens of a list value, empty tokens counted; NULL for NULL."""
    return F.array_size(split_list(c, separator))


def list_width(df: DataFrame, column: str, separator: str = ",") -> int:
    """Length of the longest list in ``column``; 0 for no rows or all NULL.

    Exact copies share their list, so this may run before or after
    de-duplication with the same answer; it reads one column only.
    """
    row = df.agg(F.coalesce(F.max(token_count(column, separator)), F.lit(0)).alias("w")).first()
    return int(row["w"]) if row is not None else 0


def widen(df: DataFrame, column: str, prefix: str, separator: str = ",", width: int | None = None) -> DataFrame:
    """Replace a list column by ``prefix1..prefixN`` positional columns, appended last.

    Token ``i`` goes to ``prefix{i}``; shorter lists are padded with NULL and
    longer lists lose their later tokens. ``width`` fixes N; when omitted it is
    the longest list (:func:`list_width`), which costs one scan of the column.
    """
    n = list_width(df, column, separator) if width is None else width
    parts = split_list(column, separator)
    keep = [F.col(c) for c in df.columns if c != column]
    return df.select(*keep, *[F.get(parts, i).alias(f"{prefix}{i + 1}") for i in range(n)])


def positional_columns(df: DataFrame, prefix: str) -> list[str]:
    """Names of the ``prefix1..prefixN`` columns of a widened table, in order."""
    names = [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    return sorted(names, key=lambda c: int(c[len(prefix):]))


def lengthen(df: DataFrame, key: str, prefix: str, value_name: str) -> DataFrame:
    """Inverse of :func:`widen`: one row per input row and non-NULL position.

    Returns ``(key, position, value_name)`` with 1-based positions. Rows that
    share a key each contribute, so output rows may repeat.
    """
    cols = positional_columns(df, prefix)
    if not cols:
        empty = F.lit(None)
        return df.select(F.col(key), empty.cast("int").alias("position"), empty.cast("string").alias(value_name)).where(
            F.lit(False)
        )
    entries = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(c).alias(value_name)) for i, c in enumerate(cols)])
    return (
        df.select(F.col(key), F.inline(entries))
        .where(F.col(value_name).isNotNull())
        .select(key, F.col("position").cast("int"), value_name)
    )


def distinct_values(df: DataFrame, prefix: str) -> Column:
    """The distinct non-NULL values of the positional columns of a row, as an array."""
    cols = positional_columns(df, prefix)
    if not cols:
        return F.array().cast("array<string>")
    return F.array_distinct(F.array_compact(F.array(*[F.col(c) for c in cols])))
