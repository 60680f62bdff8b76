"""Ratings as they stood on earlier days, from the daily deliveries.

A title's rating only changes on days that bring a line for it. The jobs keep one
row for each such change, with the days that it holds for, not one row per title and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions import MISSING
from refinery.operators.upsert import day_winners
from refinery.plans.catalog import KEY, SILVER_RATINGS_SQL, SILVER_TITLES_SQL, Tables
from refinery.plans.dumps import VALID_DUMPS_SQL, WINNER_ORDER, typed_dumps
from refinery.plans.workspace import stored

# Imagined votes at the mean, which pull rarely rated titles toward it.
MEAN_VOTES = 1000.0
CHART_SIZE = 250
# Precision of stored distinct counts, as a power of two: about 0.6% standard error.
SKETCH_BITS = 15


def restatements(lines: DataFrame) -> DataFrame:
    """Ratings that a day's report had wrong or not at all, since lines came in after the day.

    ``lines`` are typed delivery lines. A title's final state on a day is its winner among
    lines for days up to then, the published one its winner among those that had
    arrived by then. Returns a row per report day and title where they differ.
    """
    state = F.struct(*WINNER_ORDER)
    known = F.greatest("dump_date", F.to_date(F.col("loaded_at").cast("timestamp_ntz")))
    changes = F.array(
        F.struct(F.col("dump_date").alias("day"), state.alias("final"), F.lit(None).alias("published")),
        F.struct(known.alias("day"), F.lit(None).alias("final"), state.alias("published")),
    )
    by_day = lines.select(KEY, F.inline(changes)).groupBy(KEY, "day").agg(F.max("final").alias("final"), F.max("published").alias("published"))
    days = Window.partitionBy(KEY).orderBy("day")
    upto = days.rowsBetween(Window.unboundedPreceding, 0)
    spans = by_day.select(
        KEY, "day", F.lead("day").over(days).alias("until"),
        F.max("final").over(upto).alias("final"), F.max("published").over(upto).alias("published"),
    )
    differ = ~F.struct("final.averageRating", "final.numVotes").eqNullSafe(F.struct("published.averageRating", "published.numVotes"))
    reports = F.broadcast(lines.select(F.col("dump_date").alias("report_date")).distinct())  # no more rows than the calendar has days
    shown = (F.col("report_date") >= F.col("day")) & (F.col("until").isNull() | (F.col("report_date") < F.col("until")))
    return spans.where(F.col("published").isNull() | differ).join(reports, shown).select(
        "report_date", KEY,
        F.col("published.averageRating").alias("published_rating"), F.col("published.numVotes").alias("published_votes"),
        F.col("final.averageRating").alias("final_rating"), F.col("final.numVotes").alias("final_votes"),
    )


def _counts(df: DataFrame) -> Column:
    return df["averageRating"].between(1, 10) & (df["numVotes"] >= 1)


def rating_spans(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """Each title's ratings with the days they hold for: ``since`` (NULL: from the start) and ``until`` (exclusive, NULL: still).

    A title starts with its row of most votes in ``ratings``, if it has one, and changes with each day's winning line.
    """
    first = ratings.where(F.col(KEY).isNotNull() & _counts(ratings)).groupBy(KEY).agg(F.max(F.struct("numVotes", "averageRating")).alias("best"))
    first = first.select(KEY, F.lit(None).cast("date").alias("since"), "best.averageRating", "best.numVotes")
    later = day_winners(lines.where(_counts(lines)), KEY, "dump_date", WINNER_ORDER, ["averageRating", "numVotes"])
    states = first.unionByName(later.withColumnRenamed("dump_date", "since"))
    return states.withColumn("until", F.lead("since").over(Window.partitionBy(KEY).orderBy(F.asc_nulls_first("since"))))


def daily_charts(spans: DataFrame, days: list, size: int = CHART_SIZE) -> DataFrame:
    """The ``size`` best titles of each day by weighted rating, with their rank on the day before.

    ``spans`` come from :func:`rating_spans` and ``days`` are in order. A title's score depends on
    the day only through the mean rating. Scores at the lowest and highest mean of all
    days therefore show which ratings can't enter any chart, and only the others are ranked.
    """
    spark = spans.sparkSession
    since, until = F.col("since"), F.col("until")
    holds = lambda day: (since.isNull() | (since <= day)) & (until.isNull() | (until > day))
    moves = F.array(F.struct(since.alias("day"), F.lit(1).alias("sign")), F.struct(until.alias("day"), F.lit(-1).alias("sign")))
    moves = spans.select("averageRating", F.posexplode(moves).alias("end", "move")).where((F.col("end") == 0) | F.col("move.day").isNotNull())
    moved = moves.groupBy("move.day").agg(F.sum(F.col("averageRating") * F.col("move.sign")).alias("total"), F.sum("move.sign").alias("titles")).collect()
    means = []
    for number, day in enumerate(days):
        own = [m for m in moved if m["day"] is None or m["day"] <= day]
        titles = sum(m["titles"] for m in own)
        if titles:
            means.append((number, day, sum(m["total"] for m in own) / titles))
    if not means:
        return spark.createDataFrame([], "dump_date date, rank int, tconst string, score double, averageRating double, numVotes int, previous_rank int")

    def score(mean: Column) -> Column:
        return (F.col("numVotes") * F.col("averageRating") + F.lit(MEAN_VOTES) * mean) / (F.col("numVotes") + MEAN_VOTES)

    low, high = (F.lit(pick(m for _, _, m in means)) for pick in (min, max))
    always = spans.where(holds(F.lit(days[0])) & holds(F.lit(days[-1]))).select(score(low).alias("least"))
    bar = always.orderBy(F.desc("least")).limit(size).agg(F.min("least").alias("bar"), F.count(F.lit(1)).alias("n")).first()
    able = spans.where(score(high) >= bar["bar"] - 1e-9) if bar["n"] == size else spans
    calendar = F.broadcast(spark.createDataFrame(means, "number int, dump_date date, mean double"))
    rated = able.join(calendar, holds(F.col("dump_date"))).withColumn("score", score(F.col("mean")))
    best = Window.partitionBy("dump_date").orderBy(F.desc("score"), F.desc("numVotes"), KEY)
    chart = rated.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
    before = Window.partitionBy(KEY).orderBy("number")
    previous = F.when(F.lag("number").over(before) == F.col("number") - 1, F.lag("rank").over(before))
    return chart.select("dump_date", "rank", KEY, "score", "averageRating", "numVotes", previous.alias("previous_rank"))


def day_sketches(dumps: DataFrame) -> DataFrame:
    """One summary per delivery day of the distinct titles that its lines name."""
    named = F.when(F.col(KEY) != MISSING, F.col(KEY))
    return dumps.groupBy(F.to_date("dump_date").alias("day")).agg(F.hll_sketch_agg(named, F.lit(SKETCH_BITS)).alias("sketch"))


def distinct_in_spans(sketches: DataFrame) -> DataFrame:
    """Estimated distinct titles from every first to every last day, from stored day summaries alone."""
    starts = F.broadcast(sketches.select(F.col("day").alias("first_day")))
    running = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    titles = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running))
    return sketches.join(starts, F.col("first_day") <= F.col("day")).select("first_day", F.col("day").alias("last_day"), titles.alias("titles"))


# ---------------------------------------------------------------------------
# Registered queries. Each takes (spark, root) of the raw Parquet tables.


def restated_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings that a daily report showed wrongly or not at all because their lines arrived late."""
    return restatements(typed_dumps(Tables(spark, root).rating_dumps()))


def daily_top_chart(spark: SparkSession, root: str) -> DataFrame:
    """The 250 best-rated titles of every delivery day, with their places the day before."""
    t = Tables(spark, root)
    dumps = t.rating_dumps()
    days = sorted(r["day"] for r in dumps.select(F.to_date("dump_date").alias("day")).distinct().collect())
    spans = rating_spans(t.silver_ratings(), typed_dumps(dumps))
    titles = t.titles().select(KEY).where(F.col(KEY) != MISSING).distinct()
    return daily_charts(stored(spans.join(titles, KEY, "left_semi"), "rating-spans"), days)


def distinct_titles_by_day_range(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of different titles re-rated in any span of delivery days."""
    return distinct_in_spans(stored(day_sketches(Tables(spark, root).rating_dumps()), "day-sketches"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, for tests.

_ORDER_SQL = "dump_date DESC, loaded_at DESC, numVotes DESC, averageRating DESC"


def _state_sql(condition: str) -> str:
    return (
        "SELECT d.day, v.tconst, first(v.averageRating ORDER BY " + ", ".join(f"v.{o}" for o in _ORDER_SQL.split(", ")) + ") AS r, "
        "first(v.numVotes ORDER BY " + ", ".join(f"v.{o}" for o in _ORDER_SQL.split(", ")) + f") AS n FROM days d JOIN v ON {condition} GROUP BY ALL"
    )


RESTATED_RATINGS_SQL = (
    f"WITH v AS ({VALID_DUMPS_SQL}), days AS (SELECT DISTINCT dump_date AS day FROM v), f AS ({_state_sql('v.dump_date <= d.day')}), "
    f"p AS ({_state_sql('v.dump_date <= d.day AND CAST(v.loaded_at AS DATE) <= d.day')}) "
    "SELECT f.day AS report_date, f.tconst, p.r AS published_rating, p.n AS published_votes, f.r AS final_rating, f.n AS final_votes "
    "FROM f LEFT JOIN p USING (day, tconst) WHERE p.r IS DISTINCT FROM f.r OR p.n IS DISTINCT FROM f.n"
)

DAILY_TOP_CHART_SQL = (
    f"WITH v AS (SELECT * FROM ({VALID_DUMPS_SQL}) WHERE averageRating BETWEEN 1 AND 10 AND numVotes >= 1), "
    "days AS (SELECT DISTINCT CAST(dump_date AS DATE) AS day FROM rating_dumps), "
    f"titles AS (SELECT DISTINCT tconst FROM ({SILVER_TITLES_SQL})), f AS ({_state_sql('v.dump_date <= d.day')}), "
    f"b AS (SELECT tconst, first(averageRating ORDER BY numVotes DESC, averageRating DESC) AS r, max(numVotes) AS n FROM ({SILVER_RATINGS_SQL}) "
    "WHERE averageRating BETWEEN 1 AND 10 AND numVotes >= 1 AND tconst IS NOT NULL GROUP BY tconst), "
    "s AS (SELECT * FROM f UNION ALL SELECT d.day, b.* FROM days d, b WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.day = d.day AND f.tconst = b.tconst)), "
    "k AS (SELECT s.* FROM s JOIN titles USING (tconst)), c AS (SELECT day, avg(r) AS mean FROM k GROUP BY day), "
    "g AS (SELECT k.*, (n * r + 1000 * mean) / (n + 1000) AS score FROM k JOIN c USING (day)), "
    "o AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, n DESC, tconst) AS INTEGER) AS rank FROM g), "
    "t AS (SELECT * FROM o WHERE rank <= 250), "
    "e AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM days) "
    "SELECT t.day AS dump_date, t.rank, t.tconst, t.score, t.r AS averageRating, t.n AS numVotes, y.rank AS previous_rank "
    "FROM t JOIN e USING (day) LEFT JOIN t y ON y.day = e.before AND y.tconst = t.tconst"
)
