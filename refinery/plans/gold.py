"""Silver to gold: the join, its audits, and the statistics behind the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.operators.combine import heaviest_versions, join_audit, near_miss_keys, unmatched
from refinery.operators.stats import (
    approx_quantiles_long,
    approx_quartiles,
    box_outliers,
    box_summary,
    correlation_matrix,
    correlation_sums,
    correlations,
    density,
    density_binned,
    grouped_correlation,
    histogram,
    value_counts,
)
from refinery.plans.catalog import GOLD_NUMERIC, KEY, LEFT_GOLD_SQL, Tables, clean_ratings, clean_titles, to_gold, with_tables

YEAR_COLUMNS = ["startYear", "endYear"]


def silver_reports(titles: DataFrame, ratings: DataFrame) -> dict[str, DataFrame]:
    """The gold step's reports that read the silver tables, not the join.

    Bar-chart counts, the rating histogram and density and the year box plot
    cover all silver rows, rated or not.
    """
    return {
        "count_by_first_genre": value_counts(titles, "genre_1"),
        "count_by_title_type": value_counts(titles, "titleType"),
        "rating_histogram": histogram(ratings, "averageRating", 20),
        "rating_density": density(ratings, "averageRating", 200, 20),
        "year_box_summary": box_summary(titles, YEAR_COLUMNS),
        "year_box_outliers": box_outliers(titles, YEAR_COLUMNS),
    }


def gold_observations() -> list:
    """Aggregates observed while gold is written: its row count and the
    correlation sums, so the join runs once and is never cached."""
    return [F.count(F.lit(1)).alias("gold_rows"), *correlation_sums(GOLD_NUMERIC)]


def gold_observed_reports(spark: SparkSession, metrics: dict, left_rows: int) -> dict[str, DataFrame]:
    """Join audit and correlation matrix from the metrics observed on the gold write."""
    audit = spark.createDataFrame([(left_rows, int(metrics["gold_rows"]))], "left_rows bigint, joined_rows bigint")
    names = [k for k in metrics if k != "gold_rows"]
    types = ", ".join(f"`{k}` {'bigint' if k.startswith('n_') else 'double'}" for k in names)
    sums = spark.createDataFrame([tuple(metrics[k] for k in names)], types)
    return {"join_row_audit": audit, "gold_correlation_matrix": correlation_matrix(sums, GOLD_NUMERIC)}


def _rating_summary(gold: DataFrame, by: str) -> DataFrame:
    return gold.groupBy(by).agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("averageRating").alias("mean_rating"),
        F.sum(F.col("numVotes").cast("bigint")).alias("total_votes"),
    )


# ---------------------------------------------------------------------------
# Registered queries. Each takes (spark, root) of the raw Parquet tables.


def silver_to_gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows: the inner join of silver titles and silver ratings (lazy)."""
    return Tables(spark, root).gold()


def titles_left_join_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Gold keeping every silver title; unrated titles get NULL rating and votes."""
    return Tables(spark, root).gold(how="left")


def unrated_titles(spark: SparkSession, root: str) -> DataFrame:
    """Silver title rows no silver rating matches (NULL keys included): the rows the inner join loses."""
    t = Tables(spark, root)
    return unmatched(t.silver_titles_first_genre(), t.silver_ratings(), KEY, distinct=False).select(KEY, "titleType", "primaryTitle", "startYear")


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Silver rating rows whose key is NULL or matches no silver title."""
    t = Tables(spark, root)
    return unmatched(t.silver_ratings(), t.silver_titles_first_genre(), KEY)


def near_miss_keys_query(spark: SparkSession, root: str) -> DataFrame:
    """Title and rating keys equal only after trimming white space and ignoring case."""
    t = Tables(spark, root)
    return near_miss_keys(t.silver_titles_first_genre(), t.silver_ratings(), KEY, ("title_key", "rating_key"))


def join_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Silver title rows beside gold rows, exposing titles lost by the inner join and fan-out."""
    t = Tables(spark, root)
    return join_audit(t.silver_titles_first_genre(), t.silver_ratings(), KEY)


def gold_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of the six numeric gold columns, NULLs deleted pairwise."""
    return correlations(Tables(spark, root).gold_first_genre(), GOLD_NUMERIC)


def correlation_by_title_type(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of rating and votes within each title type of gold."""
    return grouped_correlation(Tables(spark, root).gold_first_genre(), "titleType", "averageRating", "numVotes")


def rating_by_first_genre(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows, mean rating and total votes per first genre."""
    return _rating_summary(Tables(spark, root).gold_first_genre(), "genre_1")


def rating_by_title_type(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows, mean rating and total votes per title type."""
    return _rating_summary(Tables(spark, root).gold_first_genre(), "titleType")


def year_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows, mean rating and total votes per start year."""
    return _rating_summary(Tables(spark, root).gold_first_genre(), "startYear")


def top_voted_titles(spark: SparkSession, root: str) -> DataFrame:
    """The 100 rated titles with the most votes; a title's votes are its largest."""
    t = Tables(spark, root)
    # One row per key on both sides of the join, so that no key is hot in it.
    rated = t.silver_ratings().where(F.col(KEY).isNotNull() & F.col("numVotes").isNotNull())
    most = rated.groupBy(KEY).agg(F.max("numVotes").alias("numVotes"))
    titles = t.silver_titles_first_genre().select(KEY).distinct()
    return _top_by_votes(most.join(titles, KEY, "left_semi"))


def _top_by_votes(per_title: DataFrame, k: int = 100) -> DataFrame:
    keys = [F.col("numVotes").desc(), F.col(KEY).asc()]
    top = per_title.orderBy(*keys).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*keys)).cast("int").alias("rank"), KEY, "numVotes")


def top_weighted_titles(spark: SparkSession, root: str) -> DataFrame:
    """The 250 best-rated titles, each rating pulled toward the overall mean the fewer votes it has.

    A title counts once, with its rating of most votes. A thousand imagined
    votes at the mean keep titles that few people rated from leading the list.
    """
    t = Tables(spark, root)
    rated = t.silver_ratings().where(F.col(KEY).isNotNull() & F.col("averageRating").between(1, 10) & (F.col("numVotes") >= 1))
    best = rated.groupBy(KEY).agg(F.max(F.struct("numVotes", "averageRating")).alias("best")).select(KEY, "best.*")
    best = best.join(t.silver_titles_first_genre().select(KEY).distinct(), KEY, "left_semi")
    mean = best.agg(F.avg("averageRating").alias("mean")).first()["mean"]
    score = (F.col("numVotes") * F.col("averageRating") + F.lit(1000.0) * F.lit(mean)) / (F.col("numVotes") + 1000)
    order = [F.col("score").desc(), F.col("numVotes").desc(), F.col(KEY)]
    top = best.withColumn("score", score).orderBy(*order).limit(250)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), KEY, "score", "averageRating", "numVotes")


def hot_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct versions and share of the ten heaviest keys on both sides of the gold join."""
    t = Tables(spark, root)
    titles = heaviest_versions(clean_titles(t.titles()), KEY).select(F.lit("titles").alias("table_name"), "*")
    return titles.unionByName(heaviest_versions(clean_ratings(t.ratings()), KEY).select(F.lit("ratings").alias("table_name"), "*"))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bin histogram of silver average ratings (the rating chart's bars)."""
    return histogram(Tables(spark, root).silver_ratings(), "averageRating", 20)


def runtime_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bin histogram of silver running times."""
    return histogram(Tables(spark, root).silver_titles_first_genre(), "runtimeMinutes", 20)


def votes_log_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bin histogram of log10(numVotes) over silver ratings with at least one vote.

    Vote counts are heavy-tailed; equal-width bins on the log scale give a
    readable chart where bins on the raw scale would put nearly every title
    in the first bin.
    """
    ratings = Tables(spark, root).silver_ratings().where(F.col("numVotes") >= 1)
    return histogram(ratings.select(F.log10(F.col("numVotes")).alias("log_votes")), "log_votes", 20)


def rating_density(spark: SparkSession, root: str) -> DataFrame:
    """Exact Gaussian density curve of silver ratings at 200 points, and its histogram scaling."""
    return density(Tables(spark, root).silver_ratings(), "averageRating", 200, 20)


def approx_rating_density(spark: SparkSession, root: str) -> DataFrame:
    """The rating density curve from linearly binned values, within 1% of the exact peak."""
    return density_binned(Tables(spark, root).silver_ratings(), "averageRating", 200, 20, tolerance=0.01)


def year_box_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and whiskers of start and end years over silver titles."""
    return box_summary(Tables(spark, root).silver_titles_first_genre(), YEAR_COLUMNS)


def year_box_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Start and end years beyond the whiskers, with how many titles hold each."""
    out = box_outliers(Tables(spark, root).silver_titles_first_genre(), YEAR_COLUMNS)
    return out.select("column_name", F.col("value").cast("int"), "n")


def runtime_box_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and whiskers of running time within each title type."""
    box = box_summary(Tables(spark, root).silver_titles_first_genre(), ["runtimeMinutes"], by=["titleType"])
    return box.drop("column_name")


def approx_year_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles; rank error at most n/1000, well inside 1% of n."""
    return approx_quartiles(Tables(spark, root).silver_titles_first_genre(), ["startYear", "endYear", "runtimeMinutes"], accuracy=1000)


def approx_votes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based vote quantiles; rank error at most n/10000, inside 0.1% of n."""
    q = approx_quantiles_long(Tables(spark, root).silver_ratings(), ["numVotes"], [0.5, 0.9, 0.99, 0.999], accuracy=10000)
    return q.select("p", "n", "estimate")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, for tests.

GOLD_SQL_REF = with_tables("SELECT * FROM gold")
TITLES_LEFT_JOIN_RATINGS_SQL = LEFT_GOLD_SQL

UNRATED_TITLES_SQL = with_tables(
    "SELECT tconst, titleType, primaryTitle, startYear FROM silver_titles t "
    "WHERE tconst IS NULL OR NOT EXISTS (SELECT 1 FROM silver_ratings r WHERE r.tconst = t.tconst)"
)

ORPHAN_RATINGS_SQL = with_tables(
    "SELECT * FROM silver_ratings r "
    "WHERE tconst IS NULL OR NOT EXISTS (SELECT 1 FROM silver_titles t WHERE t.tconst = r.tconst)"
)

NEAR_MISS_KEYS_SQL = with_tables(
    "SELECT DISTINCT t.tconst AS title_key, r.tconst AS rating_key FROM "
    "(SELECT DISTINCT tconst FROM silver_titles WHERE tconst IS NOT NULL) t JOIN "
    "(SELECT DISTINCT tconst FROM silver_ratings WHERE tconst IS NOT NULL) r "
    "ON lower(trim(t.tconst)) = lower(trim(r.tconst)) AND t.tconst <> r.tconst"
)

JOIN_ROW_AUDIT_SQL = with_tables(
    "SELECT (SELECT count(*) FROM silver_titles) AS left_rows, (SELECT count(*) FROM gold) AS joined_rows"
)


def _corr_cell(a: str, b: str) -> str:
    n = f"regr_count({b}, {a})"
    sxx, syy, sxy = f"regr_sxx({b}, {a})", f"regr_syy({b}, {a})", f"regr_sxy({b}, {a})"
    r = "1.0" if a == b else f"{sxy} / sqrt({sxx} * {syy})"
    return (
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
        f"CASE WHEN {n} >= 2 AND {sxx} > 0 AND {syy} > 0 THEN {r} END AS r, CAST({n} AS BIGINT) AS n FROM g"
    )


def correlation_sql(gold: str) -> str:
    """The correlation matrix of the rows that ``gold`` names or selects."""
    numbers = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in GOLD_NUMERIC)
    cells = " UNION ALL ".join(_corr_cell(a, b) for a in GOLD_NUMERIC for b in GOLD_NUMERIC)
    return f"SELECT * FROM (WITH g AS (SELECT {numbers} FROM {gold}) {cells})"


GOLD_CORRELATION_MATRIX_SQL = with_tables(correlation_sql("gold"))

CORRELATION_BY_TITLE_TYPE_SQL = with_tables(
    "SELECT titleType, CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 "
    "THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r, CAST(regr_count(y, x) AS BIGINT) AS n "
    "FROM (SELECT titleType, CAST(averageRating AS DOUBLE) AS x, CAST(numVotes AS DOUBLE) AS y FROM gold) GROUP BY titleType"
)


def _rating_summary_sql(by: str) -> str:
    return with_tables(
        f"SELECT {by}, count(*) AS titles, avg(averageRating) AS mean_rating, "
        f"CAST(sum(CAST(numVotes AS BIGINT)) AS BIGINT) AS total_votes FROM gold GROUP BY {by}"
    )


RATING_BY_FIRST_GENRE_SQL = _rating_summary_sql("genre_1")
RATING_BY_TITLE_TYPE_SQL = _rating_summary_sql("titleType")
YEAR_RATING_TREND_SQL = _rating_summary_sql("startYear")

TOP_VOTED_TITLES_SQL = with_tables(
    "SELECT CAST(row_number() OVER (ORDER BY numVotes DESC, tconst) AS INTEGER) AS rank, tconst, numVotes FROM "
    "(SELECT tconst, max(numVotes) AS numVotes FROM gold WHERE tconst IS NOT NULL AND numVotes IS NOT NULL GROUP BY tconst) "
    "ORDER BY rank LIMIT 100"
)


def _histogram_sql(source: str, column: str) -> str:
    return with_tables(
        f"SELECT * FROM (WITH v AS (SELECT CAST({column} AS DOUBLE) AS x FROM {source} "
        f"WHERE {column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE))), "
        "s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, "
        "CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n FROM v), "
        "e AS (SELECT CAST(i AS INTEGER) AS bin, i * ((hi - lo) / 20) + lo AS bin_start, "
        "(i + 1) * ((hi - lo) / 20) + lo AS bin_end FROM s, range(20) t(i) WHERE n > 0) "
        "SELECT bin, bin_start, bin_end, (SELECT count(*) FROM v WHERE x >= e.bin_start AND (e.bin = 19 OR x < e.bin_end)) AS n "
        "FROM e)"
    )


RATING_HISTOGRAM_SQL = _histogram_sql("silver_ratings", "averageRating")
VOTES_LOG_HISTOGRAM_SQL = _histogram_sql(
    "(SELECT log10(numVotes) AS log_votes FROM silver_ratings WHERE numVotes >= 1)", "log_votes"
)
RUNTIME_HISTOGRAM_SQL = _histogram_sql("silver_titles", "runtimeMinutes")

RATING_DENSITY_SQL = with_tables(
    "SELECT * FROM (WITH v AS (SELECT averageRating AS x FROM silver_ratings WHERE averageRating IS NOT NULL), "
    "s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v), "
    "g AS (SELECT CAST(k AS INTEGER) AS point, lo + k * (hi - lo) / 199 AS gx, n, sd * pow(n, -0.2) AS h, lo, hi "
    "FROM s, range(200) t(k) WHERE n >= 2 AND sd > 0) "
    "SELECT point, gx AS x, sum(exp(-0.5 * pow((gx - v.x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density, "
    "sum(exp(-0.5 * pow((gx - v.x) / h, 2))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 20 AS scaled_count "
    "FROM g, v GROUP BY point, gx, n, h, lo, hi)"
)


def _box_sql(value_sql: str, keys: str) -> str:
    return (
        f"SELECT * FROM (WITH v AS ({value_sql}), "
        f"q AS (SELECT {keys}, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, "
        f"quantile_cont(value, 0.75) AS q3 FROM v GROUP BY {keys}), "
        "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence FROM q) "
        f"SELECT f.{keys.replace(', ', ', f.')}, n, q1, median, q3, "
        f"least((SELECT min(value) FROM v WHERE {_match(keys)} AND value >= f.lo_fence), q1) AS whisker_low, "
        f"greatest((SELECT max(value) FROM v WHERE {_match(keys)} AND value <= f.hi_fence), q3) AS whisker_high FROM f)"
    )


def _match(keys: str) -> str:
    return " AND ".join(f"v.{k} IS NOT DISTINCT FROM f.{k}" for k in keys.split(", "))


_YEAR_VALUES_SQL = (
    "SELECT 'startYear' AS column_name, CAST(startYear AS DOUBLE) AS value FROM silver_titles WHERE startYear IS NOT NULL "
    "UNION ALL SELECT 'endYear', CAST(endYear AS DOUBLE) FROM silver_titles WHERE endYear IS NOT NULL"
)

YEAR_BOX_SUMMARY_SQL = with_tables(_box_sql(_YEAR_VALUES_SQL, "column_name"))

YEAR_BOX_OUTLIERS_SQL = with_tables(
    f"SELECT v.column_name, CAST(v.value AS INTEGER) AS value, count(*) AS n FROM ({_YEAR_VALUES_SQL}) v "
    f"JOIN ({_box_sql(_YEAR_VALUES_SQL, 'column_name')}) b ON v.column_name = b.column_name "
    "WHERE v.value < b.whisker_low OR v.value > b.whisker_high GROUP BY 1, 2"
)

RUNTIME_BOX_BY_TYPE_SQL = with_tables(
    _box_sql(
        "SELECT titleType, CAST(runtimeMinutes AS DOUBLE) AS value FROM silver_titles WHERE runtimeMinutes IS NOT NULL",
        "titleType",
    )
)
