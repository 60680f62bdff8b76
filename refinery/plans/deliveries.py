"""Follow-up deliveries merged into the stored catalogue.

A delivery holds new or corrected titles and fresh ratings. The jobs here
touch what it names and take everything else as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from refinery.operators.clean import deduplicate, positional_columns
from refinery.operators.combine import unmatched
from refinery.operators.stats import merge_moments, moments_to_correlations, pair_moments
from refinery.plans import workspace
from refinery.plans.catalog import (
    CLEANED_RATINGS_SQL,
    CLEANED_TITLES_SQL,
    GENRE_PREFIX,
    GOLD_NUMERIC,
    KEY,
    RATING_UPDATES,
    RATINGS,
    SILVER_TITLES_SQL,
    TITLE_TYPES,
    TITLE_UPDATES,
    Tables,
    clean_titles,
    genre_width,
    read_table,
    silver_ratings_schema,
    silver_titles_schema,
    to_gold,
    to_silver_ratings,
    to_silver_titles,
)
from refinery.plans.gold import correlation_sql
from refinery.plans.silver import build_silver_ratings, build_silver_titles
from refinery.plans.workspace import fresh_folder
from refinery.sources.files import read_parquet, write_parquet


def stored_titles(spark: SparkSession, root: str, least_width: int = 1) -> DataFrame:
    """Silver titles under ``<root>/titles``, whose files may differ in their number of genre columns."""
    found = spark.read.option("mergeSchema", True).parquet(f"{root.rstrip('/')}/titles")
    width = max(least_width, len(positional_columns(found, GENRE_PREFIX)))
    return read_parquet(spark, root, "titles", silver_titles_schema(width))


def _named_by(rows: DataFrame, delivery: DataFrame) -> DataFrame:
    """The rows whose key the delivery names, NULL equal to NULL.

    The delivery's keys are stored first: Spark then knows their size and can split a key that repeats often in ``rows``.
    """
    keys = workspace.stored(delivery.select(F.col(KEY).alias("_named")).distinct(), "delivered-keys")
    return rows.join(keys, rows[KEY].eqNullSafe(keys["_named"]), "left_semi")


def new_titles(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered silver rows that equal no stored row in all columns, each once; NULL equals NULL.

    Only stored rows of delivered keys are compared, so a small delivery
    doesn't shuffle the stored table. Both sides meet in one grouping, so the
    delivery is shuffled once.
    """
    columns = delivered.columns
    known = _named_by(stored, delivered).select(*columns, F.lit(True).alias("_stored"))
    rows = delivered.withColumn("_stored", F.lit(False)).unionByName(known)
    return rows.groupBy(*columns).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored")).select(*columns)


def merge_titles(bronze: DataFrame, root: str) -> DataFrame:
    """Add a raw title delivery to the silver titles stored under ``root``; returns the whole table.

    Only rows not stored yet are appended, so merging a delivery again, also
    after a stop, adds nothing. Longer genre lists bring new columns, NULL in
    the rows stored before. The numbers of rows added and of distinct rows stored
    already go to ``<root>/reports/titles_delivery_audit``.
    """
    spark = bronze.sparkSession
    width = genre_width(clean_titles(bronze))
    stored = stored_titles(spark, root, width)
    width = len(positional_columns(stored, GENRE_PREFIX))
    delivered = to_silver_titles(bronze, width)
    total = delivered.count()
    added = Observation("added")
    fresh = new_titles(stored, delivered).observe(added, F.count(F.lit(1)).alias("rows"))
    fresh.write.mode("append").parquet(f"{root.rstrip('/')}/titles")
    counts = (int(added.get["rows"]), total - int(added.get["rows"]))
    audit = spark.createDataFrame([counts], "rows_added bigint, rows_already_stored bigint")
    write_parquet(audit, f"{root}/reports", "titles_delivery_audit")
    return stored_titles(spark, root, width)


def refresh_gold(titles_bronze: DataFrame, ratings_bronze: DataFrame, current: str, refreshed: str) -> DataFrame:
    """Bring stored gold up to date after a delivery; returns the refreshed gold.

    ``current`` holds the folders ``titles``, ``ratings`` and ``gold`` of the last
    state; the next one is written to ``refreshed``. The old state is left as it
    is, so a stopped refresh is simply run again. A title's delivered ratings
    replace all its earlier ones. Gold rows are joined anew only for re-rated
    titles and for added title rows; all others are copied as stored. The folders
    ``gold_added`` and ``gold_removed`` keep the rows by which the new gold differs.
    """
    spark = titles_bronze.sparkSession
    if current.rstrip("/") == refreshed.rstrip("/"):
        raise ValueError("the refreshed tables need a folder of their own")
    old_titles = stored_titles(spark, current, genre_width(clean_titles(titles_bronze)))
    width = len(positional_columns(old_titles, GENRE_PREFIX))
    added_rows = new_titles(old_titles, to_silver_titles(titles_bronze, width))
    write_parquet(added_rows, refreshed, "added_titles")
    added = read_parquet(spark, refreshed, "added_titles", old_titles.schema)
    write_parquet(to_silver_ratings(ratings_bronze), refreshed, "delivered_ratings")
    rerated = read_parquet(spark, refreshed, "delivered_ratings", silver_ratings_schema())

    kept_ratings = unmatched(read_parquet(spark, current, "ratings", silver_ratings_schema()), rerated, KEY)
    gold = read_parquet(spark, current, "gold")
    missing = [c for c in old_titles.columns if c not in gold.columns]
    gold = gold.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else gold
    titles = old_titles.unionByName(added)
    joined = to_gold(_named_by(titles, rerated), rerated).unionByName(to_gold(added, _named_by(kept_ratings, added)))
    write_parquet(joined, refreshed, "gold_added")
    write_parquet(_named_by(gold, rerated.where(F.col(KEY).isNotNull())).select(*joined.columns), refreshed, "gold_removed")
    joined = read_parquet(spark, refreshed, "gold_added")
    write_parquet(unmatched(gold, rerated, KEY).select(*joined.columns).unionByName(joined), refreshed, "gold")
    write_parquet(titles, refreshed, "titles")
    write_parquet(kept_ratings.unionByName(rerated), refreshed, "ratings")
    return read_parquet(spark, refreshed, "gold")


def value_totals(titles: DataFrame) -> DataFrame:
    """Silver title rows per first genre and per title type, as ``column_name``, ``value`` and ``titles``."""
    counted = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("genre_1", "titleType")])
    return titles.select(F.inline(counted)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("titles"))


def store_summaries(titles: DataFrame, gold: DataFrame, root: str) -> None:
    """Write the summaries that :func:`update_summaries` keeps current: column pairs of gold and counts of silver titles."""
    write_parquet(pair_moments(gold, GOLD_NUMERIC), root, "gold_moments")
    write_parquet(value_totals(titles), root, "title_counts")


def update_summaries(current: str, refreshed: str, spark: SparkSession) -> DataFrame:
    """Summaries under ``current`` brought up to date with the changes that :func:`refresh_gold` left under ``refreshed``.

    Only added and removed rows are read. The new summaries are written to ``refreshed`` for the
    next delivery; returns gold's correlation matrix.
    """
    changes = [pair_moments(read_parquet(spark, refreshed, f"gold_{name}"), GOLD_NUMERIC) for name in ("added", "removed")]
    moments = merge_moments(read_parquet(spark, current, "gold_moments"), *changes)
    write_parquet(moments, refreshed, "gold_moments")
    counts = read_parquet(spark, current, "title_counts").unionByName(value_totals(read_parquet(spark, refreshed, "added_titles")))
    write_parquet(counts.groupBy("column_name", "value").agg(F.sum("titles").alias("titles")), refreshed, "title_counts")
    return moments_to_correlations(read_parquet(spark, refreshed, "gold_moments"), GOLD_NUMERIC)


def field_changes(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Values that a delivery brings for stored keys and that none of the key's stored rows holds.

    One row per key, column and new value, as text. ``old_value`` is the value
    that all stored rows of the key share, NULL where they differ. Repeated rows
    change nothing and NULL keys are left out.
    """
    columns = [c for c in delivered.columns if c != key]

    def values(df: DataFrame, name: str) -> DataFrame:
        text: list[Column] = [F.col(c).cast("string").alias(c) for c in columns]
        long = df.where(F.col(key).isNotNull()).select(key, *text).unpivot(key, columns, "column_name", name)
        return long.distinct()

    new = values(delivered, "new_value")
    held = values(_named_by(stored, delivered), "old_value")
    old = held.groupBy(key, "column_name").agg(
        F.when(F.count(F.lit(1)) == 1, F.max("old_value")).alias("old_value"),
    )
    changed = new.subtract(held)
    return changed.join(old, [key, "column_name"]).select(key, "column_name", "old_value", "new_value")


def estimate_ratings(titles: DataFrame, gold: DataFrame, folder: str, weight: float = 300.0) -> tuple[DataFrame, float]:
    """A rating for each title key from rated titles of its type, first genre and decade.

    Starts from the mean of all ratings from 1 to 10 and moves toward the mean
    of the type, then of type and genre, then of all three; ``weight`` is the
    number of ratings that the wider group counts for; a large one suits catalogues
    whose groups differ little. Unseen or missing values
    keep the wider group's estimate, and versions of a title are averaged.
    Returns the estimates and the overall mean (5.5 where nothing is rated).
    Group sums are written under ``folder``, so gold is read once.
    """
    spark = titles.sparkSession
    groups = ["titleType", "genre_1", "decade"]
    decade = F.floor(F.col("startYear") / 10).alias("decade")
    rated = gold.where(F.col("averageRating").between(1, 10))
    sums = rated.select("titleType", "genre_1", decade, "averageRating").groupBy(*groups)
    write_parquet(sums.agg(F.sum("averageRating").alias("total"), F.count(F.lit(1)).alias("n")), folder, "rating_sums")
    cells = read_parquet(spark, folder, "rating_sums")
    overall = cells.agg(F.sum("total") / F.sum("n")).first()[0]
    mean = 5.5 if overall is None else float(overall)
    found = titles.where(F.col(KEY).isNotNull()).select(KEY, "titleType", "genre_1", decade, F.lit(mean).alias("estimate"))
    for depth in range(1, len(groups) + 1):
        names = groups[:depth]
        level = cells.groupBy(*[F.col(c).alias(f"_{c}") for c in names]).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]
        closer = (F.col("total") + weight * F.col("estimate")) / (F.col("n") + weight)
        found = found.join(level, same, "left").select(
            KEY, *groups, F.coalesce(closer, F.col("estimate")).alias("estimate")
        )
    return found.groupBy(KEY).agg(F.avg("estimate").alias("estimated_rating")), mean


def estimate_errors(estimates: DataFrame, mean: float, later: DataFrame) -> DataFrame:
    """Root mean square error of the estimates on later first ratings, beside that of the mean."""
    seen = later.where(F.col("averageRating").between(1, 10)).join(estimates, KEY)
    off = F.col("averageRating") - F.col("estimated_rating")
    off_mean = F.col("averageRating") - F.lit(mean)
    return seen.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.sqrt(F.avg(off * off)).alias("error"),
        F.sqrt(F.avg(off_mean * off_mean)).alias("error_of_mean"),
    )


# ---------------------------------------------------------------------------
# Registered queries. Each takes (spark, root) of the raw Parquet tables.


def silver_titles_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Silver titles after the next delivery, of which only rows not stored yet are added."""
    out = fresh_folder(spark, "silver")
    build_silver_titles(Tables(spark, root).titles(), out)
    return merge_titles(read_table(spark, root, TITLE_UPDATES), out)


def _refreshed(spark: SparkSession, root: str, summaries: bool = False) -> tuple[str, DataFrame]:
    """Gold stored from the first delivery, then refreshed by the next one: the folder of both states, and the new gold."""
    out = fresh_folder(spark, "refresh")
    t = Tables(spark, root)
    titles = build_silver_titles(t.titles(), f"{out}/stored").table
    ratings = build_silver_ratings(t.ratings(), f"{out}/stored").table
    write_parquet(to_gold(titles, ratings), f"{out}/stored", "gold")
    if summaries:
        store_summaries(titles, read_parquet(spark, f"{out}/stored", "gold"), f"{out}/stored")
    updates = read_table(spark, root, TITLE_UPDATES), read_table(spark, root, RATING_UPDATES)
    return out, refresh_gold(*updates, f"{out}/stored", f"{out}/refreshed")


def gold_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Gold after the next delivery of titles and ratings, joined anew only where something changed."""
    return _refreshed(spark, root)[1]


def gold_statistics_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Gold's correlation matrix after the next delivery, from stored summaries and the changed rows."""
    out, _ = _refreshed(spark, root, summaries=True)
    return update_summaries(f"{out}/stored", f"{out}/refreshed", spark)


def title_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fields of stored titles that the next delivery changes, for review before it is merged."""
    delivered = clean_titles(read_table(spark, root, TITLE_UPDATES))
    return field_changes(clean_titles(Tables(spark, root).titles()), delivered, KEY)


def unrated_title_estimates(spark: SparkSession, root: str) -> DataFrame:
    """An estimated rating for every unrated title; the error on later first ratings is kept as a report."""
    out = fresh_folder(spark, "estimates")
    t = Tables(spark, root)
    unrated = unmatched(t.silver_titles_first_genre(), t.silver_ratings(), KEY, distinct=False)
    estimates, mean = estimate_ratings(unrated, t.gold_first_genre(), out)
    write_parquet(estimates, out, "estimates")
    estimates = read_parquet(spark, out, "estimates")
    later = to_silver_ratings(read_table(spark, root, RATING_UPDATES))
    write_parquet(estimate_errors(estimates, mean, later), out, "estimate_errors")
    return estimates


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, for tests.

_ALL_TITLES = f"FROM (SELECT * FROM title_basics UNION ALL BY NAME SELECT * FROM {TITLE_UPDATES})"
SILVER_TITLES_INCREMENTAL_SQL = SILVER_TITLES_SQL.replace("FROM title_basics", _ALL_TITLES)

_UPDATED_RATINGS = CLEANED_RATINGS_SQL.replace(RATINGS, RATING_UPDATES)
GOLD_INCREMENTAL_REFRESH_SQL = (
    f"WITH titles AS ({SILVER_TITLES_INCREMENTAL_SQL}), delivered AS (SELECT DISTINCT * FROM ({_UPDATED_RATINGS})), "
    f"ratings AS (SELECT * FROM delivered UNION ALL SELECT DISTINCT * FROM ({CLEANED_RATINGS_SQL}) "
    "WHERE tconst NOT IN (SELECT tconst FROM delivered WHERE tconst IS NOT NULL)) "
    "SELECT t.*, r.averageRating, r.numVotes FROM titles t JOIN ratings r ON t.tconst = r.tconst"
)

GOLD_STATISTICS_INCREMENTAL_SQL = correlation_sql(f"({GOLD_INCREMENTAL_REFRESH_SQL})")


def _long_sql(cleaned: str) -> str:
    return " UNION ".join(
        f"SELECT tconst, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {cleaned} WHERE tconst IS NOT NULL"
        for c in TITLE_TYPES
        if c != KEY
    )


TITLE_FIELD_CHANGES_SQL = (
    f"WITH stored AS ({CLEANED_TITLES_SQL}), delivered AS ({CLEANED_TITLES_SQL.replace('title_basics', TITLE_UPDATES)}), "
    f"held AS ({_long_sql('stored')}), brought AS ({_long_sql('delivered')}), "
    "shared AS (SELECT tconst, column_name, CASE WHEN count(*) = 1 THEN max(value) END AS old_value FROM held GROUP BY ALL) "
    "SELECT b.tconst, b.column_name, s.old_value, b.value AS new_value FROM brought b JOIN shared s USING (tconst, column_name) "
    "WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.tconst = b.tconst AND h.column_name = b.column_name "
    "AND h.value IS NOT DISTINCT FROM b.value)"
)
