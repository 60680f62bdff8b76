"""Profiling operators. Every report is a DataFrame computed on the cluster.

Each report is one aggregation (a map-side partial step, then a small final
step) rather than a job per column or per count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions import double_text, number_value

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: all rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def labelled_counts(tables: Mapping[str, DataFrame], label: str = "table_name", name: str = "row_count") -> DataFrame:
    """Row counts of several tables in one job: one row per label, 0 for an empty table."""
    parts = [df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias(label), name) for t, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """One row: ``distinct_keys`` (non-NULL, exact text), ``total_rows``, ``is_unique``.

    A repeated key or a NULL key makes ``is_unique`` false.
    """
    return df.agg(
        F.count_distinct(F.col(key)).alias("distinct_keys"), F.count(F.lit(1)).alias("total_rows")
    ).withColumn("is_unique", F.col("distinct_keys") == F.col("total_rows"))


def approx_key_count(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """One row: ``approx_distinct_keys`` (HyperLogLog++, relative error ``rsd``)
    and the exact ``total_rows``. Memory per task is fixed by ``rsd``."""
    return df.agg(
        F.approx_count_distinct(F.col(key), rsd).alias("approx_distinct_keys"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row; each column holds the number of NULLs in the same input column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def null_counts_long(df: DataFrame) -> DataFrame:
    """``(position, column_name, null_count)``, one row per column in order."""
    wide = null_counts(df)
    return unpivot_row(wide, df.columns, "null_count")


def unpivot_row(wide: DataFrame, columns: Sequence[str], value_name: str) -> DataFrame:
    """Turn a one-row report into ``(position, column_name, value_name)`` rows."""
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias(value_name))
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(entries))


def schema_report(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, nullable)`` for each column in order."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, _INTEGRAL):
        return "whole"
    if isinstance(data_type, _FRACTIONAL):
        return "frac"
    return "text"


def describe(df: DataFrame) -> DataFrame:
    """Summary per column: ``(column_name, n, mean, stddev, min, max)``.

    ``n`` counts non-NULL values. Numeric columns give the mean and sample
    standard deviation of their values and min/max as text; text columns give
    mean and deviation over the values that read as decimal numbers (optional
    sign, fraction and exponent) and min/max by code-point order. Deviation is
    NULL below two values.

    One global aggregation over all columns: with no grouping key, the text
    minimum and maximum need no sort. Its one row is then turned into one row
    per column by a single SQL expression.
    """
    fields = list(df.schema.fields)
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        kind = _kind(f.dataType)
        if kind == "whole":
            num, low, high = c.cast("double"), F.min(c).cast("string"), F.max(c).cast("string")
        elif kind == "frac":
            num = c.cast("double")
            low, high = double_text(F.min(num)), double_text(F.max(num))
        else:
            num, low, high = number_value(c), F.min(c.cast("string")), F.max(c.cast("string"))
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(num).alias(f"m{i}"),
            F.stddev_samp(num).alias(f"s{i}"),
            low.alias(f"lo{i}"),
            high.alias(f"hi{i}"),
        ]
    cells = ", ".join(
        f"named_struct('pos', {i}, 'n', n{i}, 'mean', m{i}, 'stddev', s{i}, 'min', lo{i}, 'max', hi{i})"
        for i in range(len(fields))
    )
    names = F.array(*[F.lit(f.name) for f in fields])
    return df.agg(*aggs).select(F.expr(f"inline(array({cells}))")).select(
        names[F.col("pos")].alias("column_name"),
        F.col("n").cast("bigint").alias("n"),
        F.col("mean").cast("double").alias("mean"),
        F.col("stddev").cast("double").alias("stddev"),
        F.col("min").cast("string").alias("min"),
        F.col("max").cast("string").alias("max"),
    )


def column_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Schema, missing values, key uniqueness and summary of a table, one row per column.

    ``distinct_keys`` counts the distinct non-NULL values of ``key`` and is NULL
    for other columns; the rest is as in :func:`describe`. An empty table gives
    its rows with counts 0.
    """
    total, keys = df.agg(F.count(F.lit(1)), F.count_distinct(F.col(key))).first()
    column = F.col("column_name")
    names = F.array(*[F.lit(f.name) for f in df.schema.fields])
    kinds = F.array(*[F.lit(f.dataType.simpleString()) for f in df.schema.fields])
    position = F.array_position(names, column).cast("int")
    return describe(df).select(
        F.lit(table_name).alias("table_name"),
        position.alias("position"),
        column,
        F.element_at(kinds, position).alias("data_type"),
        F.lit(total).cast("bigint").alias("total_rows"),
        (F.lit(total) - F.col("n")).cast("bigint").alias("nulls"),
        F.when(column == key, F.lit(keys)).cast("bigint").alias("distinct_keys"),
        "mean",
        "stddev",
        "min",
        "max",
    )


def duplicate_audit(df: DataFrame) -> DataFrame:
    """One row: ``rows_before``, ``rows_after`` exact de-duplication, ``has_duplicates``.

    Rows equal in every column (NULL equal to NULL) count once after. One
    shuffle: the grouped count by all columns, partially combined map-side.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).withColumn("has_duplicates", F.col("rows_after") < F.col("rows_before"))


def ordered_ascending(columns: Sequence[str]) -> list[Column]:
    """Ascending sort keys with NULLs last; strings compare by code point."""
    return [F.col(c).asc_nulls_last() for c in columns]


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order, with a 1-based ``rank`` first.

    Ordering defaults to every column ascending, NULLs last. Spark plans the
    sort and limit as a per-partition top-n, so only ``n`` rows per task move.
    """
    keys = ordered_ascending(order_by or df.columns)
    top = df.orderBy(*keys).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("int"))
    return ranked.select("rank", *df.columns)


def top_counts(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``key``: ``(rank, key, rows, share)``.

    ``share`` is the value's rows over all rows of the table. Ties break by the
    key in code-point order. The grouped count is combined map-side, so a hot
    key costs no more than a cold one.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    keys = [F.col("rows").desc(), F.col(key).asc()]
    top = counts.orderBy(*keys).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*keys)).cast("int").alias("rank"),
        key,
        "rows",
        (F.col("rows") / total).alias("share"),
    )
