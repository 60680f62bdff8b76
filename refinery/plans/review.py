"""Jobs that prepare the catalogue for people to review it.

They find titles listed under several keys, draw samples to check by hand,
compare a delivery with the stored catalogue and show which columns depend on others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions import fold
from refinery.operators.clean import deduplicate
from refinery.operators.dependencies import column_dependencies
from refinery.operators.groups import connected_groups, similar_sets
from refinery.plans.catalog import (
    CLEANED_RATINGS_SQL,
    CLEANED_TITLES_SQL,
    KEY,
    RATING_UPDATES,
    RATINGS,
    TITLE_UPDATES,
    TITLES,
    Tables,
    clean_ratings,
    clean_titles,
    read_table,
)
from refinery.plans.workspace import stored

# A run of letters, combining marks and digits of any script.
TITLE_WORD = r"[\p{L}\p{M}\p{Nd}]+"
# Episodes are named too alike to be compared without their series.
EPISODE = "tvepisode"
# Columns whose values a delivery is compared by: numbers by size, others by value.
DRIFT_NUMBERS = ["isAdult", "startYear", "endYear", "runtimeMinutes", "averageRating", "numVotes"]
DRIFT_TEXTS = ["titleType", "genres"]


def same_titles(titles: DataFrame) -> DataFrame:
    """Groups of different keys whose titles agree in type, start year and nearly all words.

    Returns ``tconst``, ``group_key`` (the smallest key of the group) and ``titles`` (its number of keys).
    Keys with equal words are linked to one of them, and only distinct word sets are
    compared, so a title that very many keys share makes no more pairs than rows.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("primaryTitle"), F.lit(TITLE_WORD), F.lit(0))))
    group = ["type", "startYear", "words"]
    rows = titles.select(KEY, fold("titleType").alias("type"), "startYear", words.alias("words"))
    rows = rows.where(F.col(KEY).isNotNull() & F.col("startYear").isNotNull() & (F.col("type") != EPISODE) & (F.size("words") > 0))
    rows = stored(rows.distinct(), "title-words")
    sets = stored(rows.groupBy(*group).agg(F.min(KEY).alias("name")), "title-word-sets")
    equal = rows.join(sets.hint("merge"), group).select(KEY, "name").where(F.col(KEY) != F.col("name"))
    found = connected_groups(equal.union(similar_sets(sets, group[:2], "words", "name")))
    sizes = stored(found.groupBy("group").agg(F.count(F.lit(1)).alias("titles")), "group-sizes")
    return found.join(sizes.hint("merge"), "group").select(F.col("node").alias(KEY), F.col("group").alias("group_key"), "titles")


def sample_per_group(df: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """The ``size`` keys of each group whose SHA-256 comes first: ``group``, ``rank``, the key and ``population``.

    A key's digest never changes, so the sample stays when other keys come or go, and
    samples of parts merge into that of the whole. NULL is a group of its own.
    """
    keys = stored(df.where(F.col(key).isNotNull()).select(group, key).distinct(), "sampled-keys")
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.sha2(key, 256), key))
    drawn = keys.withColumn("rank", rank).where(F.col("rank") <= size)
    sizes = keys.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("population"))
    return drawn.join(sizes, F.col(group).eqNullSafe(F.col("_group"))).select(group, "rank", key, "population")


def drift(before: DataFrame, delivered: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """How far the values of a delivery stray from those stored before, per column.

    ``stored_missing`` and ``delivered_missing`` are shares of NULL. ``distance`` runs from 0 to 1: for
    numbers the largest gap between the two cumulative shares, for texts half the sum of
    differences between the shares of each value. Rows are first counted per
    value, so the running shares are taken over distinct values only.
    """
    columns = [*texts, *numbers]
    kinds = {c: F.struct(F.lit(c).alias("column_name"), (F.col(c).cast("double") if c in numbers else F.lit(None).cast("double")).alias("number"), (F.col(c) if c in texts else F.lit(None).cast("string")).alias("text")) for c in columns}
    long = [df.select(F.inline(F.array(*kinds.values()))).withColumn("new", F.lit(new)) for df, new in ((before, False), (delivered, True))]
    each = long[0].union(long[1]).groupBy("column_name", "number", "text")
    each = stored(each.agg(F.count_if(~F.col("new")).alias("old"), F.count_if("new").alias("new")), "value-counts")
    missing = F.col("number").isNull() & F.col("text").isNull()

    def total(side: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(side))), F.lit(0))

    totals = each.groupBy("column_name").agg(
        total("old", ~missing).alias("old_values"), total("new", ~missing).alias("new_values"), F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows")
    )
    upto = Window.partitionBy("column_name").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    shares = each.where(~missing).join(F.broadcast(totals.select("column_name", "old_values", "new_values")), "column_name")
    gap = F.try_divide("old", "old_values") - F.try_divide("new", "new_values")
    running = F.try_divide(F.sum("old").over(upto), "old_values") - F.try_divide(F.sum("new").over(upto), "new_values")
    by_size = shares.where(F.col("number").isNotNull()).select("column_name", F.abs(running).alias("gap")).groupBy("column_name").agg(F.max("gap").alias("distance"))
    by_value = shares.where(F.col("text").isNotNull()).groupBy("column_name").agg((F.sum(F.abs(gap)) / 2).alias("distance"))
    names = before.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(totals, "column_name", "left").join(by_size.union(by_value), "column_name", "left").select(
        "column_name",
        (1 - F.try_divide("old_values", "old_rows")).alias("stored_missing"),
        (1 - F.try_divide("new_values", "new_rows")).alias("delivered_missing"),
        F.when((F.col("old_values") > 0) & (F.col("new_values") > 0), F.col("distance")).alias("distance"),
    )


# ---------------------------------------------------------------------------
# Registered queries. Each takes (spark, root) of the raw Parquet tables.


def titles_under_several_keys(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue entries that seem to be one title listed under different keys."""
    return same_titles(clean_titles(Tables(spark, root).titles()))


def review_sample_by_type(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable sample of 100 titles per title type, with the number of titles that it stands for."""
    titles = clean_titles(Tables(spark, root).titles()).withColumn("titleType", fold("titleType"))
    return sample_per_group(titles, "titleType", KEY, 100)


def delivery_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the next delivery's values stray from the stored catalogue, column by column."""
    t = Tables(spark, root)
    updates = read_table(spark, root, TITLE_UPDATES), read_table(spark, root, RATING_UPDATES)
    sides = []
    for titles, ratings in ((t.titles(), t.ratings()), updates):
        sides.append((deduplicate(clean_titles(titles)), deduplicate(clean_ratings(ratings))))
    (old_titles, old_ratings), (new_titles, new_ratings) = sides
    in_ratings = [c for c in DRIFT_NUMBERS if c in old_ratings.columns]
    in_titles = [c for c in DRIFT_NUMBERS if c not in in_ratings]
    return drift(old_titles, new_titles, in_titles, DRIFT_TEXTS).union(drift(old_ratings, new_ratings, in_ratings, []))


def title_column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which title columns determine others for all but one in a hundred silver rows."""
    return column_dependencies(deduplicate(clean_titles(Tables(spark, root).titles())), 0.01)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, for tests.

_FOLDED_TYPE = r"lower(regexp_replace(titleType, '^\s+|\s+$', '', 'g'))"

TITLES_UNDER_SEVERAL_KEYS_SQL = (
    f"WITH RECURSIVE t AS (SELECT DISTINCT tconst, {_FOLDED_TYPE} AS type, startYear, "
    f"list_sort(list_distinct(regexp_extract_all(lower(primaryTitle), '{TITLE_WORD}'))) AS words FROM ({CLEANED_TITLES_SQL}) "
    f"WHERE tconst IS NOT NULL AND startYear IS NOT NULL AND {_FOLDED_TYPE} <> '{EPISODE}' AND primaryTitle IS NOT NULL), "
    "w AS (SELECT * FROM t WHERE len(words) > 0), "
    "links AS (SELECT DISTINCT a.tconst AS a, b.tconst AS b FROM w a JOIN w b ON a.type = b.type AND a.startYear = b.startYear "
    "AND a.tconst <> b.tconst WHERE 4 * len(list_intersect(a.words, b.words)) >= "
    "3 * (len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)))), "
    "reach AS (SELECT a AS tconst, a AS other FROM links UNION SELECT r.tconst, l.b FROM reach r JOIN links l ON r.other = l.a), "
    "g AS (SELECT tconst, min(other) AS group_key FROM reach GROUP BY tconst) "
    "SELECT tconst, group_key, count(*) OVER (PARTITION BY group_key) AS titles FROM g"
)

REVIEW_SAMPLE_BY_TYPE_SQL = (
    f"WITH k AS (SELECT DISTINCT tconst, {_FOLDED_TYPE} AS titleType FROM ({CLEANED_TITLES_SQL}) WHERE tconst IS NOT NULL), "
    "r AS (SELECT titleType, CAST(row_number() OVER (PARTITION BY titleType ORDER BY sha256(tconst)) AS INTEGER) AS rank, tconst, "
    "count(*) OVER (PARTITION BY titleType) AS population FROM k) SELECT * FROM r WHERE rank <= 100"
)


def _drift_sql(column: str) -> str:
    cleaned, table, update = (CLEANED_RATINGS_SQL, RATINGS, RATING_UPDATES) if column in ("averageRating", "numVotes") else (CLEANED_TITLES_SQL, TITLES, TITLE_UPDATES)
    old, new = (f"(SELECT {column} AS v FROM (SELECT DISTINCT * FROM ({cleaned.replace(table, name)})))" for name in (table, update))
    values = f"(SELECT v FROM {old} UNION SELECT v FROM {new})"
    compare, combine = ("=", "sum(abs(p - q)) / 2") if column in DRIFT_TEXTS else ("<=", "max(abs(p - q))")
    share = lambda side: f"(SELECT count(*) FILTER (WHERE o.v {compare} x.v) / nullif(count(o.v), 0) FROM {side} o)"
    missing = lambda side: f"(SELECT count(*) FILTER (WHERE v IS NULL) / nullif(count(*), 0) FROM {side})"
    return (
        f"SELECT '{column}' AS column_name, {missing(old)} AS stored_missing, {missing(new)} AS delivered_missing, "
        f"(SELECT {combine} FROM (SELECT {share(old)} AS p, {share(new)} AS q FROM {values} x WHERE x.v IS NOT NULL)) AS distance"
    )


DELIVERY_DRIFT_REPORT_SQL = " UNION ALL ".join(_drift_sql(c) for c in [*DRIFT_TEXTS, *DRIFT_NUMBERS])
