"""Which columns of a table determine others, up to a few exceptions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.plans.workspace import stored

# Rows are dealt over tasks by a column if none of its values has more than one in so many rows.
SPREAD = 32
# Rows that a task searches on average.
TASK_ROWS = 50_000
# Columns of few values are first tried on one in so many of their joint values.
PART = 8

Sets = dict[tuple[frozenset[str], str], int]


def _frequencies(rows: DataFrame) -> dict[str, tuple[int, int]]:
    """Distinct values of each column and the rows of its most frequent one, NULL being a value."""
    counts = [
        rows.groupBy(c).agg(F.count(F.lit(1)).alias("n")).agg(F.lit(c).alias("name"), F.count("n").alias("values"), F.max("n").alias("most"))
        for c in rows.columns
    ]
    return {r["name"]: (r["values"], r["most"]) for r in reduce(DataFrame.union, counts).collect()}


def _counted(rows: DataFrame, total: int, wanted: list[tuple[frozenset[str], str]]) -> Sets:
    """For each set of columns and dependent column, the rows to leave out so that the set determines the column.

    These are all rows but those with the most frequent dependent value of each group. ``_rows`` says how
    many rows one stands for. Rows are counted once per union of set and column, which serves every
    pair with that union; the counts are then reduced per pair.
    """
    columns = [c for c in rows.columns if c != "_rows"]
    bit = {c: 1 << i for i, c in enumerate(columns)}
    pairs = [(sum(bit[c] for c in found | {dependent}), dependent) for found, dependent in wanted]
    unions = F.explode(F.lit(sorted({union for union, _ in pairs}))).alias("_union")
    # A column outside the union is NULL. One expression for all unions keeps the generated code small.
    inside = [F.when(F.col("_union").bitwiseAND(b) > 0, F.col(c)).alias(c) for c, b in bit.items()]
    counts = rows.select("*", unions).groupBy("_union", *inside).agg(F.sum("_rows").alias("_rows"))
    asked = F.broadcast(rows.sparkSession.createDataFrame(pairs, "_union int, _dependent string"))
    within = [F.when(F.col("_dependent") != c, F.col(c)).alias(c) for c in columns]
    most = counts.join(asked, "_union").groupBy("_union", "_dependent", *within).agg(F.max("_rows").alias("_most"))
    kept = most.groupBy("_union", "_dependent").agg(F.sum("_most").alias("kept")).collect()
    by_pair = {(r["_union"], r["_dependent"]): total - r["kept"] for r in kept}
    return {w: by_pair.get(p, total) for w, p in zip(wanted, pairs, strict=True)}


def _search(codes: dict[str, np.ndarray], first: str, others: list[str]) -> Iterator[tuple[list[str], str, int]]:
    """Exceptions of every set of ``first`` and some of ``others``, for each dependent column; sets without any are left out.

    Only groups with several dependent values have exceptions, and a larger set splits groups
    further, so it is tried on the rows of those groups alone.
    """
    sizes = {c: int(v.max()) + 1 for c, v in codes.items()}
    for dependent in codes:
        if dependent == first:
            continue
        free = [c for c in others if c != dependent]
        left = [([first], 0, np.arange(len(codes[first])), codes[first])]
        while left:
            names, start, at, group = left.pop()
            value, pairs = pd.factorize(group * sizes[dependent] + codes[dependent][at])
            owner, rows = pairs // sizes[dependent], np.bincount(value)
            most = np.zeros(int(group.max()) + 1, dtype=np.int64)
            np.maximum.at(most, owner, rows)
            exceptions = len(at) - int(most.sum())
            if not exceptions:
                continue
            yield names, dependent, exceptions
            mixed = np.bincount(owner, minlength=len(most))[group] > 1
            at, group = at[mixed], group[mixed]
            for i in range(start, len(free)):
                split = pd.factorize(group * sizes[free[i]] + codes[free[i]][at])[0]
                left.append(([*names, free[i]], i + 1, at, split))


def _dealt(rows: DataFrame, total: int, first: str, others: list[str]) -> DataFrame:
    """``columns``, ``dependent`` and ``exceptions`` of all sets of ``first`` and some of ``others``, part by part.

    Rows equal in ``first`` meet in one task, so every group of such a set is whole there
    and one shuffle serves all of the sets.
    """
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            codes = {c: np.concatenate([k.indices.to_numpy() for k in table[c].dictionary_encode("encode").chunks]).astype(np.int64) for c in names}
            found = [{"columns": s, "dependent": d, "exceptions": n} for s, d, n in _search(codes, first, others)]
            yield from pa.Table.from_pylist(found, schema).to_batches()

    schema = pa.schema([("columns", pa.list_(pa.string())), ("dependent", pa.string()), ("exceptions", pa.int64())])
    return rows.repartition(ceil(total / TASK_ROWS), first).mapInArrow(run, "columns array<string>, dependent string, exceptions bigint")


def _subsets(columns: list[str]) -> list[frozenset[str]]:
    return [frozenset(s) for s in chain.from_iterable(combinations(columns, n) for n in range(len(columns) + 1))]


def _narrowed(rows: DataFrame, total: int, tolerance: float, columns: list[str], dependents: list[str]) -> Sets:
    """All sets of ``columns`` that determine one of ``dependents`` with at most ``tolerance`` of all rows as exceptions.

    The search starts from all columns together and leaves out one more at a time, as
    fewer columns never bring fewer exceptions.
    """
    found: Sets = {}
    level = {(frozenset(columns) - {c}, c) for c in dependents}
    while level := {(s, c) for s, c in level if s}:
        kept = {pair: n for pair, n in _counted(rows, total, sorted(level, key=str)).items() if n / total <= tolerance}
        found |= kept
        fewer = {(s - {x}, c) for s, c in kept for x in s}
        level = {(s, c) for s, c in fewer if all((s | {x}, c) in kept for x in columns if x != c and x not in s)}
    return found


def column_dependencies(rows: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Smallest sets of columns that determine another column with at most ``tolerance`` of all rows as exceptions.

    Returns ``determinant`` (names in table order, joined by commas, empty for a column
    that hardly varies), ``dependent`` and ``exceptions``. NULL equals NULL. Every set is looked at,
    and there are twice as many with each further column, so this suits tables of about a dozen.

    Sets that hold a column of many values are searched together, with the rows dealt by that column
    (see :func:`_dealt`). The other columns have few values, so their sets are searched on counts of
    distinct rows (see :func:`_narrowed`).
    """
    spark = rows.sparkSession
    rows = stored(rows, "dependency-rows")
    columns, total = rows.columns, rows.count()
    exceptions: Sets = {}
    if total:
        frequencies = _frequencies(rows)
        exceptions = {(frozenset(), c): total - most for c, (_, most) in frequencies.items()}
        many = sorted((c for c in columns if frequencies[c][1] * SPREAD <= total), key=lambda c: -frequencies[c][0])
        few = [c for c in columns if c not in many]
        if many:
            others = {c: [o for o in columns if o not in many[: i + 1]] for i, c in enumerate(many)}
            parts = reduce(DataFrame.union, [_dealt(rows, total, c, o) for c, o in others.items()])
            sums = parts.groupBy("columns", "dependent").agg(F.sum("exceptions").alias("n")).collect()
            exceptions |= {(s | {c}, d): 0 for c, o in others.items() for s in _subsets(o) for d in columns if d != c and d not in s}
            exceptions |= {(frozenset(r["columns"]), r["dependent"]): r["n"] for r in sums}
        if few:
            distinct = stored(rows.groupBy(*few).agg(F.count(F.lit(1)).alias("_rows")), "dependency-counts")
            exceptions |= _narrowed(distinct, total, tolerance, few, few)
            # All rows with one in so many values of these columns already rule out most columns of many values.
            single = rows.withColumn("_rows", F.lit(1))
            part = single.where(F.pmod(F.xxhash64(*few), F.lit(PART)) == 0)
            tried = _counted(part, part.count(), [(frozenset(few), c) for c in many]) if many else {}
            if likely := [c for (_, c), n in tried.items() if n / total <= tolerance]:
                exceptions |= _narrowed(single, total, tolerance, few, likely)
    found: list[tuple[frozenset[str], str, int]] = []
    for (s, dependent), n in sorted(exceptions.items(), key=lambda e: len(e[0][0])):
        if n / total <= tolerance and not any(o <= s for o, c, _ in found if c == dependent):
            found.append((s, dependent, n))
    lines = [(",".join(c for c in columns if c in s), dependent, n) for s, dependent, n in found]
    return spark.createDataFrame(lines, "determinant string, dependent string, exceptions bigint")
