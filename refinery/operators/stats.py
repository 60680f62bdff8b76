"""Distribution statistics behind exploratory charts, computed on the cluster.

Nothing here copies a column to the driver. Each statistic reduces the data
with an aggregation that has a map-side partial step; scalars such as a
column's minimum and maximum reach later steps as scalar subqueries, which
Spark evaluates once and inlines, so there is no cross join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per distinct value (exact text, NULL its own group), largest first.

    Ties break by the value ascending in code-point order, NULL last. The
    count is combined map-side, so a value holding a third of all rows is
    reduced before the shuffle.
    """
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(column).asc_nulls_last())
    )


def _finite(df: DataFrame, column: str) -> DataFrame:
    x = F.col(column).cast("double")
    return df.select(x.alias("x")).where(x.isNotNull() & ~F.isnan(x))


def _edge(i: Column, low: Column, width: Column) -> Column:
    return i * width + low


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram: ``(bin, bin_start, bin_end, n)``, every bin listed.

    NULL and NaN are ignored. Edge ``i`` is ``i * ((max - min) / bins) + min``;
    bins are half-open except the last, which also holds the maximum. Values
    are compared with the computed edges, so a value equal to an edge always
    lands in the bin the edge starts. A constant column spans value +- 0.5.
    No rows when there are no values.
    """
    values = _finite(df, column)
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    bounds = stats.select(
        F.struct(
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        )
    ).scalar()
    low = bounds.getField("lo")
    width = (bounds.getField("hi") - low) / F.lit(bins)
    x = F.col("x")
    guess = F.least(F.greatest(F.floor((x - low) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    # The division may land one bin off near an edge; settle it against the edges.
    settled = (
        F.when(x < _edge(guess, low, width), guess - 1)
        .when((guess < bins - 1) & (x >= _edge(guess + 1, low, width)), guess + 1)
        .otherwise(guess)
    )
    counts = values.select(settled.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    # At most `bins` rows: gather them into one map, then list every bin from it,
    # in order (one row exploded). No values leave the map empty: no rows.
    gathered = counts.agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("m"))
    return (
        gathered.where(F.size("m") > 0)
        .select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "m")
        .select(
            F.col("bin").cast("int"),
            _edge(F.col("bin"), low, width).alias("bin_start"),
            _edge(F.col("bin") + 1, low, width).alias("bin_end"),
            F.coalesce(F.col("m")[F.col("bin")], F.lit(0)).cast("bigint").alias("n"),
        )
    )


def _kernel_curve(weighted: DataFrame, stats: DataFrame, points: int, bins: int) -> DataFrame:
    """Gaussian kernel sums of weighted values ``(x, w)`` at ``points`` grid points.

    ``stats`` is a one-row frame with ``n``, ``sd``, ``lo``, ``hi``. Each value
    row is expanded to the fixed grid and summed per grid point; the sum is
    combined map-side, so each task ships at most ``points`` rows.
    """
    s = stats.select(F.struct("n", "sd", "lo", "hi").alias("s")).scalar()
    n, sd, lo, hi = s.getField("n"), s.getField("sd"), s.getField("lo"), s.getField("hi")
    h = sd * F.pow(n.cast("double"), F.lit(-0.2))
    k = F.col("point")
    grid = lo + k * (hi - lo) / F.lit(points - 1)
    kernel = F.col("w") * F.exp(-0.5 * F.pow(F.try_divide(grid - F.col("x"), h), 2))
    sums = (
        weighted.where((n >= 2) & (sd > 0))
        .select("x", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .groupBy("point")
        .agg(F.sum(kernel).alias("k"))
    )
    # At most `points` rows: gather them into one map and list the grid in order.
    gathered = sums.agg(F.map_from_entries(F.collect_list(F.struct("point", "k"))).alias("m"))
    curve = gathered.where(F.size("m") > 0).select(
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "m"
    )
    density = F.try_divide(F.col("m")[F.col("point")], n * h * F.lit(math.sqrt(2 * math.pi)))
    return curve.select(
        F.col("point").cast("int"),
        grid.alias("x"),
        density.alias("density"),
        (density * n * (hi - lo) / F.lit(bins)).alias("scaled_count"),
    )


def _curve_stats(values: DataFrame) -> DataFrame:
    return values.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("sd"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )


def density(df: DataFrame, column: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced points from min to max.

    Bandwidth is Scott's rule, ``h = stddev_samp * n^(-1/5)``. Returns
    ``(point, x, density, scaled_count)``; ``scaled_count`` is the curve drawn
    over a ``bins``-bin histogram (``density * n * (max - min) / bins``). No
    rows when ``n < 2`` or the deviation is 0. Exact: values are first reduced
    to distinct values with their counts, then each distinct value is summed
    into every grid point.
    """
    values = _finite(df, column)
    weighted = values.groupBy("x").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return _kernel_curve(weighted, _curve_stats(values), points, bins)


def density_binned(df: DataFrame, column: str, points: int = 200, bins: int = 20, tolerance: float = 0.01) -> DataFrame:
    """:func:`density` with bounded error, for columns with many distinct values.

    Values are linearly binned onto a fine grid of spacing ``d`` (each value's
    weight split between its two neighbouring nodes) and the kernel is summed
    over the nodes. Linear binning moves each kernel contribution by at most
    ``d^2/8 * max|K''| = d^2 / (8 h^3 sqrt(2 pi))``, and the curve's maximum is
    at least ``0.997 / (max - min + 6h)`` (the mass within 3h of the data).
    Spacing ``d = h * sqrt(2 sqrt(2 pi) * tolerance / ((max - min) / h + 6))``
    keeps the error within a quarter of ``tolerance`` times that maximum,
    leaving room for the grid missing the peak. The work is nodes x points,
    independent of the row count.
    """
    values = _finite(df, column)
    stats = _curve_stats(values)
    s = stats.select(F.struct("n", "sd", "lo", "hi").alias("s")).scalar()
    n, sd, lo, hi = s.getField("n"), s.getField("sd"), s.getField("lo"), s.getField("hi")
    h = sd * F.pow(n.cast("double"), F.lit(-0.2))
    spread = F.try_divide(hi - lo, h)
    # Node spacing that satisfies the error bound in the docstring.
    step = h * F.sqrt(F.lit(2 * math.sqrt(2 * math.pi) * tolerance) / (spread + F.lit(6.0)))
    pos = F.try_divide(F.col("x") - lo, step)
    left = F.floor(pos)
    frac = pos - left
    halves = F.array(
        F.struct(left.alias("node"), (F.lit(1.0) - frac).alias("w")),
        F.struct((left + 1).alias("node"), frac.alias("w")),
    )
    nodes = (
        values.select(F.inline(halves))
        .where(F.col("w") > 0)
        .groupBy("node")
        .agg(F.sum("w").alias("w"))
        .select((lo + F.col("node") * step).alias("x"), "w")
    )
    return _kernel_curve(nodes, stats, points, bins)


def correlation_sums(columns: Sequence[str]) -> list[Column]:
    """Aggregate expressions holding, per unordered pair, the pair count and
    centred sums that :func:`correlation_matrix` turns into coefficients.

    They can run in any aggregation, or be observed while a table is written.
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            y, x = F.col(cols[j]).cast("double"), F.col(a).cast("double")
            aggs += [
                F.regr_count(y, x).alias(f"n_{i}_{j}"),
                F.regr_sxx(y, x).alias(f"xx_{i}_{j}"),
                F.regr_syy(y, x).alias(f"yy_{i}_{j}"),
                F.regr_sxy(y, x).alias(f"xy_{i}_{j}"),
            ]
    return aggs


def correlation_matrix(sums: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coefficients from the one-row result of :func:`correlation_sums`."""
    cols = list(columns)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            p, q = min(i, j), max(i, j)
            n, xx, yy, xy = (F.col(f"{t}_{p}_{q}") for t in ("n", "xx", "yy", "xy"))
            defined = (n >= 2) & (xx > 0) & (yy > 0)
            r = F.lit(1.0) if i == j else F.try_divide(xy, F.sqrt(xx * yy))
            entries.append(
                F.struct(
                    F.lit(a).alias("column_a"),
                    F.lit(b).alias("column_b"),
                    F.when(defined, r).cast("double").alias("r"),
                    n.cast("bigint").alias("n"),
                )
            )
    return sums.select(F.inline(F.array(*entries)))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation matrix with pairwise deletion of NULLs.

    One row per ordered pair: ``(column_a, column_b, r, n)`` where ``n`` counts
    rows with both values present and ``r`` is NULL when ``n < 2`` or either
    column is constant on those rows. The diagonal is exactly 1 when defined.

    Each input row is turned into one ``(pair, x, y)`` row per unordered pair
    with both values present, and centred sums (``regr_sxx``, ``regr_syy``,
    ``regr_sxy``) are aggregated per pair, combined map-side. Four compact
    aggregates per group keep the generated code small however many columns
    there are; the few pair rows are then gathered into one map so that every
    ordered pair is reported, even one without rows.
    """
    return moments_to_correlations(pair_moments(df, columns, means=False), columns)


def pair_moments(df: DataFrame, columns: Sequence[str], means: bool = True) -> DataFrame:
    """Per unordered pair of columns the rows with both values, centred sums and, if asked for, means.

    ``pair`` is the first column's place times the number of columns plus the
    second one's. With means, moments of parts can be merged (see :func:`merge_moments`).
    """
    cols = list(columns)
    k = len(cols)
    # Built as SQL text: one expression instead of hundreds of small calls.
    entries = ", ".join(
        f"named_struct('pair', {i * k + j}, 'x', CAST({sql_name(cols[i])} AS DOUBLE), 'y', CAST({sql_name(cols[j])} AS DOUBLE))"
        for i in range(k)
        for j in range(i, k)
    )
    extra = [F.regr_avgx("y", "x").alias("mx"), F.regr_avgy("y", "x").alias("my")] if means else []
    return (
        df.select(F.expr(f"inline(array({entries}))"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("pair")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_sxx("y", "x").alias("xx"),
            F.regr_syy("y", "x").alias("yy"),
            F.regr_sxy("y", "x").alias("xy"),
            *extra,
        )
    )


def merge_moments(moments: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Moments after some rows came and others went, from the :func:`pair_moments` of all three.

    Sums are taken around the former means, so that large values far from zero lose no precision.
    """
    base = moments.select("pair", F.col("mx").alias("_x"), F.col("my").alias("_y"))
    parts = [df.withColumn("s", F.lit(sign)) for df, sign in ((moments, 1), (added, 1), (removed, -1))]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).join(F.broadcast(base), "pair", "left")
    rows = rows.select("*", F.coalesce("_x", F.lit(0.0)).alias("bx"), F.coalesce("_y", F.lit(0.0)).alias("by"))
    dx, dy = F.col("mx") - F.col("bx"), F.col("my") - F.col("by")
    weight = F.col("s") * F.col("n")
    raw = {"xx": F.col("xx") + F.col("n") * dx * dx, "yy": F.col("yy") + F.col("n") * dy * dy, "xy": F.col("xy") + F.col("n") * dx * dy}
    sums = rows.groupBy("pair").agg(
        F.sum(weight).alias("n"), F.max("bx").alias("bx"), F.max("by").alias("by"), F.sum(weight * dx).alias("x"), F.sum(weight * dy).alias("y"),
        *[F.sum(F.col("s") * v).alias(c) for c, v in raw.items()], *[F.sum(v).alias(f"{c}_all") for c, v in raw.items()],
    ).where("n > 0")

    def centred(c: str, a: str, b: str) -> Column:
        left = F.col(c) - F.col(a) * F.col(b) / F.col("n")
        # What rounding leaves of a column that has become constant is no spread.
        return (left if a != b else F.when(left > 1e-12 * F.col(f"{c}_all"), left).otherwise(0.0)).alias(c)

    return sums.select(
        "pair", "n", centred("xx", "x", "x"), centred("yy", "y", "y"), centred("xy", "x", "y"),
        (F.col("bx") + F.col("x") / F.col("n")).alias("mx"), (F.col("by") + F.col("y") / F.col("n")).alias("my"),
    )


def moments_to_correlations(sums: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coefficients of all ordered pairs from the result of :func:`pair_moments`."""
    cols = list(columns)
    k = len(cols)
    gathered = sums.agg(F.map_from_entries(F.collect_list(F.struct("pair", F.struct("n", "xx", "yy", "xy")))).alias("m"))
    cells = []
    for i in range(k):
        for j in range(k):
            v = f"m[{min(i, j) * k + max(i, j)}]"
            r = "1.0D" if i == j else f"try_divide({v}.xy, sqrt({v}.xx * {v}.yy))"
            cells.append(
                f"named_struct('a', {i}, 'b', {j}, 'r', CASE WHEN {v}.n >= 2 AND {v}.xx > 0 AND {v}.yy > 0 THEN {r} END, "
                f"'n', coalesce({v}.n, 0L))"
            )
    names = F.array(*[F.lit(c) for c in cols])
    return gathered.select(F.expr(f"inline(array({', '.join(cells)}))")).select(
        names[F.col("a")].alias("column_a"),
        names[F.col("b")].alias("column_b"),
        F.col("r").cast("double").alias("r"),
        F.col("n").cast("bigint").alias("n"),
    )


def sql_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def grouped_correlation(df: DataFrame, group: str, a: str, b: str) -> DataFrame:
    """Pearson correlation of ``a`` and ``b`` within each group (NULL its own group).

    ``(group, r, n)``: ``n`` counts rows with both values; ``r`` is NULL when
    ``n < 2`` or either is constant. A hot group is combined map-side.
    """
    y, x = F.col(b).cast("double"), F.col(a).cast("double")
    stats = df.groupBy(group).agg(
        F.regr_count(y, x).alias("n"), F.regr_sxx(y, x).alias("xx"), F.regr_syy(y, x).alias("yy"),
        F.regr_sxy(y, x).alias("xy"),
    )
    defined = (F.col("n") >= 2) & (F.col("xx") > 0) & (F.col("yy") > 0)
    return stats.select(
        group,
        F.when(defined, F.try_divide(F.col("xy"), F.sqrt(F.col("xx") * F.col("yy")))).alias("r"),
        F.col("n").cast("bigint"),
    )


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(*by, column_name, value)`` for each non-NULL value of the listed columns."""
    cols = list(columns)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return df.select(*by, F.inline(entries)).where(F.col("value").isNotNull())


def _value_counts_long(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    return long_values(df, columns, by).groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("c"))


def box_summary(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Box-plot figures per column (and per group of ``by``), NULLs dropped.

    ``(*by, column_name, n, q1, median, q3, whisker_low, whisker_high)``.
    Quartiles interpolate linearly between order statistics (position
    ``p (n - 1)``). Fences lie 1.5 IQR beyond the quartiles; each whisker is
    the most extreme value inside its fence, never inside the box. The data
    is first reduced to counts of distinct values, so exact quantiles cost
    memory per distinct value, not per row.
    """
    counts = _value_counts_long(df, columns, by)
    return _box_from_counts(counts, by)


def _box_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = [*by, "column_name"]
    quart = counts.groupBy(*keys).agg(
        F.sum("c").cast("bigint").alias("n"),
        F.percentile(F.col("value").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("c")).alias("q"),
    ).select(*keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    fenced = _fences(quart)
    inside = _join_groups(counts, fenced, keys)
    v = F.col("value").cast("double")
    whiskers = inside.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("lo_fence"), v)).alias("lo_in"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("hi_in"),
    )
    return _join_groups(fenced, whiskers, keys).select(
        *keys,
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("lo_in"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("hi_in"), F.col("q3")).alias("whisker_high"),
    )


def _fences(quart: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quart.withColumns({"lo_fence": F.col("q1") - 1.5 * iqr, "hi_fence": F.col("q3") + 1.5 * iqr})


def _join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on group keys where NULL is a group of its own (null-safe equality)."""
    if not keys:
        raise ValueError("group keys are required")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def box_outliers(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Values strictly beyond the whiskers of :func:`box_summary`: ``(*by, column_name, value, n)``."""
    keys = [*by, "column_name"]
    counts = _value_counts_long(df, columns, by)
    box = _box_from_counts(counts, by).select(*keys, "whisker_low", "whisker_high")
    v = F.col("value").cast("double")
    return (
        _join_groups(counts, box, keys)
        .where((v < F.col("whisker_low")) | (v > F.col("whisker_high")))
        .select(*keys, "value", F.col("c").cast("bigint").alias("n"))
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Estimated quartiles per column: ``(column_name, n, q1, median, q3)``.

    Uses Spark's mergeable quantile sketch (Greenwald-Khanna), whose rank
    error is at most ``n / accuracy``; memory per task is bounded by
    ``accuracy``, not by the data.
    """
    return approx_quantiles_long(df, columns, [0.25, 0.5, 0.75], accuracy).groupBy("column_name").agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("p") == 0.25, F.col("estimate"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("estimate"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("estimate"))).alias("q3"),
    )


def approx_quantiles_long(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """``(column_name, p, n, estimate)`` for each column with values and each ``p``."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    sketch = long_values(df, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("value").cast("double"), probs, accuracy).alias("q"),
    )
    entries = F.arrays_zip(probs.alias("p"), F.col("q").alias("estimate"))
    return sketch.select("column_name", "n", F.inline(entries)).select(
        "column_name", F.col("p").cast("double"), "n", F.col("estimate").cast("double")
    )
