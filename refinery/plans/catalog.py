"""The title catalogue: raw table names, column types and the silver jobs.

This is the one module that knows the title and rating column names. The
operators it composes are table-agnostic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from refinery.operators.clean import deduplicate, list_width, normalize, widen
from refinery.operators.combine import heaviest_keys, salted_join

TITLES = "title_basics"
RATINGS = "title_ratings"
TEXT_LINES = "tsv_lines"
RATING_DUMPS = "rating_dumps"
TITLE_UPDATES = "title_updates"
RATING_UPDATES = "rating_updates"

KEY = "tconst"
GENRES = "genres"
GENRE_PREFIX = "genre_"
GENRE_SEPARATOR = ","

# Raw title columns in delivery order, with the type each gets in silver.
TITLE_TYPES = {
    "tconst": "string",
    "titleType": "string",
    "primaryTitle": "string",
    "originalTitle": "string",
    "isAdult": "int",
    "startYear": "int",
    "endYear": "int",
    "runtimeMinutes": "int",
    "genres": "string",
}

# Raw rating columns in delivery order, with their silver types.
RATING_TYPES = {
    "tconst": "string",
    "averageRating": "double",
    "numVotes": "int",
}

# Columns compared in the gold correlation matrix, in report order.
GOLD_NUMERIC = ["averageRating", "numVotes", "startYear", "endYear", "runtimeMinutes", "isAdult"]

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType(), "bigint": T.LongType()}


def text_schema(names) -> T.StructType:
    """All-string schema for raw deliveries, so nothing is inferred."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def title_text_schema() -> T.StructType:
    """Raw title columns, all text, in delivery order."""
    return text_schema(TITLE_TYPES)


def rating_text_schema() -> T.StructType:
    """Raw rating columns, all text, in delivery order."""
    return text_schema(RATING_TYPES)


def silver_titles_schema(width: int) -> T.StructType:
    """Silver titles with ``width`` positional genre columns."""
    fields = [T.StructField(n, _SPARK_TYPES[t], True) for n, t in TITLE_TYPES.items() if n != GENRES]
    fields += [T.StructField(f"{GENRE_PREFIX}{i + 1}", T.StringType(), True) for i in range(width)]
    return T.StructType(fields)


def silver_ratings_schema() -> T.StructType:
    """Silver ratings: key, double rating, int votes."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in RATING_TYPES.items()])


def gold_schema(width: int) -> T.StructType:
    """Gold: silver title columns followed by the rating columns."""
    ratings = [f for f in silver_ratings_schema().fields if f.name != KEY]
    return T.StructType(list(silver_titles_schema(width).fields) + ratings)


def table_path(root: str, name: str) -> str:
    """Where the raw table ``name`` is stored as Parquet under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def clean_titles(bronze: DataFrame) -> DataFrame:
    """Raw titles typed: markers to NULL, integer casts; genres still a list."""
    return normalize(bronze.select(*TITLE_TYPES), TITLE_TYPES)


def clean_ratings(bronze: DataFrame) -> DataFrame:
    """Raw ratings typed: markers to NULL, rating to double, votes to int."""
    return normalize(bronze.select(*RATING_TYPES), RATING_TYPES)


def genre_width(cleaned_titles: DataFrame) -> int:
    """Number of positional genre columns: the longest list, at least one."""
    return max(1, list_width(cleaned_titles, GENRES, GENRE_SEPARATOR))


def to_silver_titles(bronze: DataFrame, width: int | None = None) -> DataFrame:
    """Silver titles: typed, exact repeats removed, genres widened.

    ``width`` fixes the number of genre columns (later tokens dropped); by
    default it is the longest list among the rows, found with one scan of the
    genres column.
    """
    cleaned = clean_titles(bronze)
    n = genre_width(cleaned) if width is None else width
    return widen(deduplicate(cleaned), GENRES, GENRE_PREFIX, GENRE_SEPARATOR, n)


def to_silver_ratings(bronze: DataFrame) -> DataFrame:
    """Silver ratings: typed and exact repeats removed."""
    return deduplicate(clean_ratings(bronze))


def to_gold(titles: DataFrame, ratings: DataFrame, how: str = "inner", hot_keys: int = 0) -> DataFrame:
    """Gold: silver titles joined with silver ratings on the exact key.

    The key appears once, first; title columns follow, then rating columns.
    NULL keys never match; repeated keys on both sides multiply. ``how`` may
    be ``"left"`` to keep unrated titles. With ``hot_keys > 0`` the rows of
    the heaviest title keys are salted across tasks (see
    :func:`refinery.operators.combine.salted_join`); otherwise adaptive
    execution splits skewed partitions at run time.
    """
    if hot_keys > 0:
        hot = heaviest_keys(titles, KEY, hot_keys)
        return salted_join(titles, ratings, KEY, hot, how=how)
    return titles.join(ratings, on=KEY, how=how)


@dataclass(frozen=True)
class Tables:
    """Raw tables of one delivery, read from a folder of Parquet files."""

    spark: SparkSession
    root: str

    def titles(self) -> DataFrame:
        return read_table(self.spark, self.root, TITLES).select(*TITLE_TYPES)

    def ratings(self) -> DataFrame:
        return read_table(self.spark, self.root, RATINGS).select(*RATING_TYPES)

    def text_lines(self) -> DataFrame:
        return read_table(self.spark, self.root, TEXT_LINES)

    def rating_dumps(self) -> DataFrame:
        return read_table(self.spark, self.root, RATING_DUMPS)

    def silver_titles(self, width: int | None = None) -> DataFrame:
        return to_silver_titles(self.titles(), width)

    def silver_titles_first_genre(self) -> DataFrame:
        """Silver title rows with ``genre_1`` as their only genre column.

        The rows are those of :meth:`silver_titles` (repeats are judged on the
        whole genre list before widening); reports that read no later genre
        column use this to skip the scan that finds the list width.
        """
        return to_silver_titles(self.titles(), width=1)

    def silver_ratings(self) -> DataFrame:
        return to_silver_ratings(self.ratings())

    def gold(self, how: str = "inner", width: int | None = None) -> DataFrame:
        return to_gold(self.silver_titles(width), self.silver_ratings(), how)

    def gold_first_genre(self) -> DataFrame:
        """Gold rows with ``genre_1`` as their only genre column (see :meth:`silver_titles_first_genre`)."""
        return to_gold(self.silver_titles_first_genre(), self.silver_ratings())



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the same tables, registered as views under
# their raw names. Tests compare the DataFrame jobs with it.


def _sql_text(c: str) -> str:
    return f"CASE WHEN {c} = chr(92) || 'N' THEN NULL ELSE {c} END"


def _sql_int(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN {c} = chr(92) || 'N' THEN NULL "
        f"WHEN regexp_full_match({t}, '[+-]?[.][0-9]*') THEN 0 "
        f"ELSE TRY_CAST(NULLIF(regexp_extract({t}, '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) END"
    )


def _sql_double(c: str) -> str:
    t = f"trim({c})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"


SQL_TYPED = {"string": _sql_text, "int": _sql_int, "double": _sql_double}

# Typed title rows, before de-duplication.
CLEANED_TITLES_SQL = "SELECT " + ", ".join(
    f"{SQL_TYPED[t](c)} AS {c}" for c, t in TITLE_TYPES.items()
) + " FROM title_basics"

# Silver titles: typed, exact repeats removed, nine positional genre columns.
SILVER_TITLES_SQL = (
    "SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, "
    + ", ".join(f"string_split(genres, ',')[{i}] AS genre_{i}" for i in range(1, 10))
    + f" FROM (SELECT DISTINCT * FROM ({CLEANED_TITLES_SQL}))"
)

# Typed rating rows, before de-duplication.
CLEANED_RATINGS_SQL = "SELECT " + ", ".join(
    f"{SQL_TYPED[t](c)} AS {c}" for c, t in RATING_TYPES.items()
) + " FROM title_ratings"

# Silver ratings: typed, exact repeats removed.
SILVER_RATINGS_SQL = f"SELECT DISTINCT * FROM ({CLEANED_RATINGS_SQL})"

# Gold: inner join of silver titles and silver ratings on the exact key.
GOLD_SQL = (
    f"SELECT t.*, r.averageRating, r.numVotes FROM ({SILVER_TITLES_SQL}) t "
    f"JOIN ({SILVER_RATINGS_SQL}) r ON t.tconst = r.tconst"
)

# Gold keeping unrated titles.
LEFT_GOLD_SQL = (
    f"SELECT t.*, r.averageRating, r.numVotes FROM ({SILVER_TITLES_SQL}) t "
    f"LEFT JOIN ({SILVER_RATINGS_SQL}) r ON t.tconst = r.tconst"
)


def with_tables(body: str) -> str:
    """Prefix ``body`` with the silver and gold CTEs it may name."""
    return (
        f"WITH silver_titles AS ({SILVER_TITLES_SQL}), silver_ratings AS ({SILVER_RATINGS_SQL}), "
        f"gold AS ({GOLD_SQL}) {body}"
    )
