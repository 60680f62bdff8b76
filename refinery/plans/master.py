"""The master catalogue: one settled row for each title, from both deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions import MISSING, split_list
from refinery.plans.catalog import (
    CLEANED_RATINGS_SQL,
    CLEANED_TITLES_SQL,
    GENRE_SEPARATOR,
    GENRES,
    KEY,
    RATING_TYPES,
    RATING_UPDATES,
    TITLE_TYPES,
    TITLE_UPDATES,
    Tables,
    clean_ratings,
    clean_titles,
    read_table,
)

# Text columns whose spellings differ only by case.
FOLDED = (KEY, "titleType", GENRES)


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _bare(column: str) -> Column:
    """A text column without white space at its ends, lower-cased if case doesn't matter; NULL if nothing or only the missing marker is left."""
    inner = _trimmed(F.col(column))
    return F.when((inner != "") & (inner != MISSING), F.lower(inner) if column in FOLDED else inner)


def unify_titles(cleaned: DataFrame) -> DataFrame:
    """Typed title rows with one spelling for equal types and genre lists, exact repeats removed."""
    tokens = F.filter(F.transform(split_list(F.col(GENRES), GENRE_SEPARATOR), _trimmed), lambda t: t != "")
    listed = F.array_join(F.array_sort(F.array_distinct(tokens)), GENRE_SEPARATOR)
    return cleaned.withColumns({c: _bare(c) for c, kind in TITLE_TYPES.items() if kind == "string"}).withColumn(GENRES, F.when(listed != "", listed)).distinct()


def settle(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """One row per key: in each column the value of most rows of ``newer``, or of ``older`` where that has none.

    Ties go to the smallest value. Counts are combined before the shuffle, and hold an entry per
    distinct value of a key, so a title with very many rows is settled like any other.
    """
    columns = [c for c in older.columns if c != key]
    rows = older.withColumn("_new", F.lit(False)).unionByName(newer.withColumn("_new", F.lit(True))).where(F.col(key).isNotNull())
    usual = [F.coalesce(*[F.mode(F.when(side, F.col(c)), True) for side in (F.col("_new"), ~F.col("_new"))]).alias(c) for c in columns]
    return rows.groupBy(key).agg(*usual)


def best_ratings(older: DataFrame, newer: DataFrame) -> DataFrame:
    """One valid rating per key: of ``newer`` if it has any, else of ``older``; most votes first, then the higher rating."""
    rows = older.withColumn("new", F.lit(False)).unionByName(newer.withColumn("new", F.lit(True))).withColumn(KEY, _bare(KEY))
    rows = rows.where(F.col(KEY).isNotNull() & F.col("averageRating").between(1, 10) & (F.col("numVotes") >= 1))
    best = rows.groupBy(KEY).agg(F.max(F.struct("new", "numVotes", "averageRating")).alias("best"))
    return best.select(KEY, "best.averageRating", "best.numVotes")


def title_master(spark: SparkSession, root: str) -> DataFrame:
    """One row per title: spellings unified, versions of both deliveries settled, best-supported rating attached."""
    t = Tables(spark, root)
    older, newer = (unify_titles(clean_titles(df)) for df in (t.titles(), read_table(spark, root, TITLE_UPDATES)))
    ratings = best_ratings(*(clean_ratings(df) for df in (t.ratings(), read_table(spark, root, RATING_UPDATES))))
    return settle(older, newer, KEY).join(ratings, KEY, "left")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, for tests.


def _trimmed_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"


def _bare_sql(column: str) -> str:
    bare = f"nullif(nullif({_trimmed_sql(column)}, ''), chr(92) || 'N')"
    return f"lower({bare})" if column in FOLDED else bare


def _unified_sql(table: str) -> str:
    columns = []
    for c, kind in TITLE_TYPES.items():
        if c == GENRES:
            tokens = f"list_filter(list_transform(string_split({_bare_sql(c)}, ','), lambda x: {_trimmed_sql('x')}), lambda x: x <> '')"
            columns.append(f"nullif(array_to_string(list_sort(list_distinct({tokens})), ','), '') AS {c}")
        else:
            columns.append(f"{_bare_sql(c)} AS {c}" if kind == "string" else c)
    return f"SELECT DISTINCT {', '.join(columns)} FROM ({CLEANED_TITLES_SQL.replace('title_basics', table)})"


def _usual_sql(column: str) -> str:
    return (
        f"(SELECT tconst, first(v ORDER BY new DESC, n DESC, v) AS {column} FROM (SELECT tconst, new, {column} AS v, count(*) AS n FROM u "
        f"WHERE {column} IS NOT NULL GROUP BY ALL) GROUP BY tconst)"
    )


TITLE_MASTER_SQL = (
    f"WITH u AS (SELECT *, 0 AS new FROM ({_unified_sql('title_basics')}) UNION ALL SELECT *, 1 FROM ({_unified_sql(TITLE_UPDATES)})), "
    f"r AS (SELECT *, 0 AS new FROM ({CLEANED_RATINGS_SQL}) UNION ALL SELECT *, 1 FROM ({CLEANED_RATINGS_SQL.replace('title_ratings', RATING_UPDATES)})), "
    f"b AS (SELECT {_bare_sql('tconst')} AS tconst, first(averageRating ORDER BY new DESC, numVotes DESC, averageRating DESC) AS averageRating, "
    "first(numVotes ORDER BY new DESC, numVotes DESC, averageRating DESC) AS numVotes FROM r WHERE averageRating BETWEEN 1 AND 10 AND numVotes >= 1 GROUP BY 1) "
    f"SELECT k.tconst, {', '.join(c for c in [*TITLE_TYPES, *RATING_TYPES] if c != KEY)} FROM (SELECT DISTINCT tconst FROM u WHERE tconst IS NOT NULL) k "
    + " ".join(f"LEFT JOIN {_usual_sql(c)} USING (tconst)" for c in TITLE_TYPES if c != KEY)
    + " LEFT JOIN b USING (tconst)"
)
