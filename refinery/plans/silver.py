"""Bronze to silver: the silver jobs and the reports over raw and silver tables.

Each ``(spark, root)`` function reads the raw tables stored as Parquet under
``root`` and returns a DataFrame; only the silver jobs write anything.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions import MISSING, fold, split_list, typed
from refinery.operators.clean import (
    deduplicate,
    distinct_values,
    lengthen,
    normalize,
    token_count,
    widen,
)
from refinery.operators.combine import joined_count
from refinery.operators.profile import (
    approx_key_count,
    describe,
    duplicate_audit,
    key_uniqueness,
    labelled_counts,
    null_counts,
    null_counts_long,
    preview,
    schema_report,
    top_counts,
)
from refinery.operators.stats import value_counts
from refinery.plans.catalog import (
    GENRE_PREFIX,
    GENRE_SEPARATOR,
    GENRES,
    KEY,
    RATING_TYPES,
    TITLE_TYPES,
    CLEANED_RATINGS_SQL,
    CLEANED_TITLES_SQL,
    SQL_TYPED,
    Tables,
    clean_ratings,
    clean_titles,
    with_tables,
)
from refinery.plans.concurrency import in_parallel
from refinery.plans.workspace import fresh_folder
from refinery.sources.files import read_csv, read_parquet, write_csv, write_parquet


@dataclass
class SilverOutput:
    """A silver table read back from where it was written, and its reports."""

    table: DataFrame
    path: str
    reports: dict[str, DataFrame] = field(default_factory=dict)


def _one_pass_profile(bronze: DataFrame, cleaned: DataFrame) -> dict:
    """NULL counts before and after cleaning and the row count, from one
    aggregation over the raw rows (a single scan)."""
    raw_cols = list(bronze.columns)
    typed_cols = {c: typed(c, t) for c, t in (TITLE_TYPES if GENRES in raw_cols else RATING_TYPES).items()}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if GENRES in raw_cols:
        aggs.append(F.max(F.size(split_list(typed_cols[GENRES], GENRE_SEPARATOR))).alias("_longest"))
    aggs += [F.count_if(F.col(c).isNull()).alias(f"raw_{c}") for c in raw_cols]
    aggs += [F.count_if(typed_cols[c].isNull()).alias(f"clean_{c}") for c in cleaned.columns]
    return bronze.agg(*aggs).first().asDict()


def _one_row(spark: SparkSession, **values: object) -> DataFrame:
    """A report of one row, written by a single task; whole numbers are bigint."""
    kinds = {c: F.lit(v).cast("bigint") if type(v) is int else F.lit(v) for c, v in values.items()}
    return spark.range(1, numPartitions=1).select(*[v.alias(c) for c, v in kinds.items()])


def _counts_frame(spark: SparkSession, values: dict, prefix: str, columns: list[str]) -> DataFrame:
    return _one_row(spark, **{c: int(values[f"{prefix}{c}"]) for c in columns})


def build_silver_titles(
    bronze: DataFrame, root: str, width: int | None = None, least_width: int = 1, file_format: str = "parquet"
) -> SilverOutput:
    """Clean, de-duplicate and widen raw titles; write them to ``<root>/titles``.

    Reports: NULL counts before and after cleaning, the duplicate audit and
    the longest genre list. One pass profiles the raw rows and finds the longest
    list, which sets the number of genre columns; a second one writes silver.
    ``width`` asks for more columns than that, never fewer: a smaller one is an
    error, as genres would be lost. ``least_width`` only pads: longer lists still
    bring more columns. The written row count is observed on the
    write, and silver is read back, which cuts lineage.
    """
    spark = bronze.sparkSession
    bronze = bronze.select(*TITLE_TYPES)
    cleaned = clean_titles(bronze)
    prof = _one_pass_profile(bronze, cleaned)
    longest = max(0, prof["_longest"] or 0)
    if width is not None and width < longest:
        raise ValueError(f"{width} genre columns can't hold the longest genre list, which has {longest} genres")
    silver = widen(deduplicate(cleaned), GENRES, GENRE_PREFIX, GENRE_SEPARATOR, width or max(1, least_width, longest))
    path, after = _write_counted(silver, root, "titles", file_format)
    table = read_silver(spark, root, "titles", silver.schema, file_format)
    reports = {
        "null_counts_bronze": _counts_frame(spark, prof, "raw_", list(bronze.columns)),
        "null_counts_cleaned": _counts_frame(spark, prof, "clean_", list(cleaned.columns)),
        "duplicate_audit": _audit_frame(spark, "titles", int(prof["_rows"]), after),
        "max_genre_list_length": _one_row(spark, max_tokens=longest).select(F.col("max_tokens").cast("int")),
    }
    return SilverOutput(table, path, reports)


def build_silver_ratings(bronze: DataFrame, root: str, file_format: str = "parquet") -> SilverOutput:
    """Type and de-duplicate raw ratings; write them to ``<root>/ratings``.

    Reports: NULL counts before and after typing, and the duplicate audit.
    The profile and the write run as concurrent jobs.
    """
    spark = bronze.sparkSession
    bronze = bronze.select(*RATING_TYPES)
    cleaned = clean_ratings(bronze)
    done = in_parallel(
        spark,
        {
            "profile": lambda: _one_pass_profile(bronze, cleaned),
            "write": lambda: _write_counted(deduplicate(cleaned), root, "ratings", file_format),
        },
    )
    prof, (path, after) = done["profile"], done["write"]
    table = read_silver(spark, root, "ratings", cleaned.schema, file_format)
    reports = {
        "null_counts_bronze": _counts_frame(spark, prof, "raw_", list(bronze.columns)),
        "null_counts_cleaned": _counts_frame(spark, prof, "clean_", list(cleaned.columns)),
        "duplicate_audit": _audit_frame(spark, "ratings", int(prof["_rows"]), after),
    }
    return SilverOutput(table, path, reports)


def read_silver(spark: SparkSession, root: str, name: str, schema: T.StructType, file_format: str = "parquet") -> DataFrame:
    """A silver table under ``root`` with its declared types; CSV returns empty strings as NULL."""
    if file_format == "csv":
        return read_csv(spark, f"{root.rstrip('/')}/{name}", schema=schema)
    return read_parquet(spark, root, name, schema)


def _write_counted(df: DataFrame, root: str, name: str, file_format: str) -> tuple[str, int]:
    """Write ``df`` as Parquet or headered CSV to ``<root>/<name>`` and count its rows on the way.

    The count is observed in the write's final stage, where a retried task's
    update is applied once, so no second job reads the table back to count it.
    """
    observation = Observation(name)
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if file_format == "csv":
        path = f"{root.rstrip('/')}/{name}"
        write_csv(counted, path)
    elif file_format == "parquet":
        path = write_parquet(counted, root, name)
    else:
        raise ValueError(f"unknown silver format {file_format!r}")
    return path, int(observation.get["rows"])


def _audit_frame(spark: SparkSession, name: str, before: int, after: int) -> DataFrame:
    return _one_row(spark, table_name=name, rows_before=before, rows_after=after, has_duplicates=after < before)


# ---------------------------------------------------------------------------
# Registered queries over raw and silver tables. Each takes (spark, root).


def write_silver_reports(built: SilverOutput, root: str, name: str) -> None:
    """Write a silver table's reports beside it, to ``<root>/reports/<name>_<report>``, all at the same time."""
    writes = {r: partial(write_parquet, df, f"{root}/reports", f"{name}_{r}") for r, df in built.reports.items()}
    in_parallel(built.table.sparkSession, writes)


def bronze_to_silver_titles(spark: SparkSession, root: str) -> DataFrame:
    """Silver titles (typed, exact repeats removed, genres widened), written as Parquet with their reports and read back."""
    out = fresh_folder(spark, "silver")
    built = build_silver_titles(Tables(spark, root).titles(), out)
    write_silver_reports(built, out, "titles")
    return built.table


def bronze_to_silver_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Silver ratings (typed, exact repeats removed), written as Parquet with their reports and read back."""
    out = fresh_folder(spark, "silver")
    built = build_silver_ratings(Tables(spark, root).ratings(), out)
    write_silver_reports(built, out, "ratings")
    return built.table


def widen_genres_fixed_width(spark: SparkSession, root: str) -> DataFrame:
    """Silver titles with exactly three genre columns; the schema never depends on data."""
    return Tables(spark, root).silver_titles(width=3)


def null_counts_bronze_titles(spark: SparkSession, root: str) -> DataFrame:
    """NULLs (empty fields) per raw title column; the missing marker is not NULL here."""
    return null_counts(Tables(spark, root).titles())


def null_counts_cleaned_titles(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per title column after typing, before de-duplication and widening."""
    return null_counts(clean_titles(Tables(spark, root).titles()))


def null_counts_ratings(spark: SparkSession, root: str) -> DataFrame:
    """NULLs (empty fields) per raw rating column."""
    return null_counts(Tables(spark, root).ratings())


def null_counts_silver_titles(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per silver title column, positional genre columns included, in column order."""
    return null_counts_long(Tables(spark, root).silver_titles())


def describe_bronze_titles(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum per raw title column, all text."""
    return describe(Tables(spark, root).titles())


def describe_silver_titles(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum per silver title column."""
    return describe(Tables(spark, root).silver_titles())


def describe_silver_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum per silver rating column."""
    return describe(Tables(spark, root).silver_ratings())


def schema_report_silver_titles(spark: SparkSession, root: str) -> DataFrame:
    """Position, name, type and nullability of each silver title column."""
    return schema_report(Tables(spark, root).silver_titles())


def clean_int_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw titles with the flag, years and running time typed as integers; other columns as delivered."""
    titles = Tables(spark, root).titles()
    return normalize(titles, {c: t for c, t in TITLE_TYPES.items() if t == "int"})


def clean_string_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw titles with missing markers in the text columns turned into NULL; other columns as delivered."""
    titles = Tables(spark, root).titles()
    return normalize(titles, {c: t for c, t in TITLE_TYPES.items() if t == "string"})


def split_to_array(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned title rows with the genre list split into an array, before widening."""
    cleaned = clean_titles(Tables(spark, root).titles())
    return cleaned.select(KEY, split_list(GENRES, GENRE_SEPARATOR).alias("genres_array"))


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned title rows with exact repeats removed, genres still one list (the step before widening)."""
    return deduplicate(clean_titles(Tables(spark, root).titles()))


def max_genre_list_length(spark: SparkSession, root: str) -> DataFrame:
    """Longest genre list; exact repeats share their list, so no de-duplication is needed."""
    cleaned = clean_titles(Tables(spark, root).titles())
    return cleaned.agg(F.coalesce(F.max(token_count(GENRES, GENRE_SEPARATOR)), F.lit(0)).cast("int").alias("max_tokens"))


def duplicate_audit_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after removing exact repeats, for typed titles and typed ratings."""
    t = Tables(spark, root)
    titles = duplicate_audit(clean_titles(t.titles())).select(F.lit("titles").alias("table_name"), "*")
    ratings = duplicate_audit(clean_ratings(t.ratings())).select(F.lit("ratings").alias("table_name"), "*")
    return titles.unionByName(ratings)


def key_uniqueness_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys against total rows in each raw table."""
    t = Tables(spark, root)
    parts = [
        key_uniqueness(df, KEY).select(F.lit(name).alias("table_name"), "*")
        for name, df in (("title_basics", t.titles()), ("title_ratings", t.ratings()))
    ]
    return parts[0].unionByName(parts[1])


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys (within 5%) and exact rows of each raw table."""
    t = Tables(spark, root)
    parts = [
        approx_key_count(df, KEY).select(F.lit(name).alias("table_name"), "*")
        for name, df in (("title_basics", t.titles()), ("title_ratings", t.ratings()))
    ]
    return parts[0].unionByName(parts[1])


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows at every layer: raw titles and ratings, silver titles and ratings, gold."""
    t = Tables(spark, root)
    titles, ratings = t.silver_titles_first_genre(), t.silver_ratings()
    layers = {"bronze_titles": t.titles(), "bronze_ratings": t.ratings(), "silver_titles": titles, "silver_ratings": ratings}
    gold = joined_count(titles, ratings, KEY).select(F.lit("gold").alias("table_name"), F.col("joined_rows").alias("row_count"))
    return labelled_counts(layers).unionByName(gold)


def preview_silver_titles(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty silver title rows, sorted by every column."""
    return preview(Tables(spark, root).silver_titles(), 20)


def count_by_first_genre(spark: SparkSession, root: str) -> DataFrame:
    """Silver titles per first genre, largest groups first (the genre chart's bars)."""
    return value_counts(Tables(spark, root).silver_titles_first_genre(), "genre_1")


def count_by_title_type(spark: SparkSession, root: str) -> DataFrame:
    """Silver titles per title type, largest groups first (the type chart's bars)."""
    return value_counts(Tables(spark, root).silver_titles_first_genre(), "titleType")


def conflicting_title_versions(spark: SparkSession, root: str) -> DataFrame:
    """Title keys that keep more than one differing row after exact repeats are removed."""
    silver = Tables(spark, root).silver_titles_first_genre()
    return (
        silver.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def genre_exploded_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver titles per genre at any position, each row counted once per genre."""
    silver = Tables(spark, root).silver_titles()
    genres = silver.select(F.explode(distinct_values(silver, GENRE_PREFIX)).alias("genre"))
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))


def genre_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Titles per unordered pair of distinct genres held by the same row.

    Each row yields at most n(n-1)/2 pairs of its own n genres (n is the list
    width), generated with array functions and counted with a map-side
    combined aggregation.
    """
    silver = Tables(spark, root).silver_titles()
    g = F.array_sort(distinct_values(silver, GENRE_PREFIX))
    pairs = F.flatten(
        F.transform(
            g,
            lambda a, i: F.transform(
                F.slice(g, i + 2, F.greatest(F.array_size(g) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    return (
        silver.select(F.inline(pairs))
        .groupBy("genre_a", "genre_b")
        .agg(F.count(F.lit(1)).alias("titles"))
    )


def title_genre_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Long form of the genre columns: one row per title row and filled position."""
    return lengthen(Tables(spark, root).silver_titles(), KEY, GENRE_PREFIX, "genre")


def titles_per_start_year(spark: SparkSession, root: str) -> DataFrame:
    """Silver titles per start year, NULL its own group."""
    return Tables(spark, root).silver_titles_first_genre().groupBy("startYear").agg(F.count(F.lit(1)).alias("titles"))


def decade_by_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver titles with a start year, per decade and title type."""
    silver = Tables(spark, root).silver_titles_first_genre().where(F.col("startYear").isNotNull())
    decade = (F.floor(F.col("startYear") / 10) * 10).cast("int").alias("decade")
    return silver.groupBy(decade, "titleType").agg(F.count(F.lit(1)).alias("titles"))


def series_run_length(spark: SparkSession, root: str) -> DataFrame:
    """Series and mini-series per number of years run (end year minus start year)."""
    silver = Tables(spark, root).silver_titles_first_genre()
    series = silver.where(
        F.col("titleType").isin("tvSeries", "tvMiniSeries") & F.col("startYear").isNotNull() & F.col("endYear").isNotNull()
    )
    run = (F.col("endYear") - F.col("startYear")).cast("int").alias("run_years")
    return series.groupBy(run).agg(F.count(F.lit(1)).alias("titles"))


def original_title_differs_share(spark: SparkSession, root: str) -> DataFrame:
    """Per title type, the share of titles whose original title differs from the display title."""
    silver = Tables(spark, root).silver_titles_first_genre()
    differs = (
        F.col("primaryTitle").isNotNull() & F.col("originalTitle").isNotNull() & (F.col("primaryTitle") != F.col("originalTitle"))
    )
    return (
        silver.groupBy("titleType")
        .agg(F.count(F.lit(1)).alias("titles"), F.count_if(differs).alias("differing"))
        .withColumn("share", F.col("differing") / F.col("titles"))
    )


def end_before_start_titles(spark: SparkSession, root: str) -> DataFrame:
    """Silver title rows whose end year is earlier than their start year.

    Such rows are kept in silver (the delivery is not corrected), so this
    lists them for review: ``(tconst, titleType, startYear, endYear)``.
    """
    silver = Tables(spark, root).silver_titles_first_genre()
    return silver.where(F.col("endYear") < F.col("startYear")).select(KEY, "titleType", "startYear", "endYear")


def top_repeated_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten raw title keys with the most rows and their share, to expose skew before joins."""
    return top_counts(Tables(spark, root).titles(), KEY, 10)


def category_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw title types and genre lists that differ only by case or surrounding spaces.

    Values are first counted per distinct raw text (combined map-side); only
    that small table of distinct values is grouped by folded form.
    """
    titles = Tables(spark, root).titles()
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in ("titleType", "genres")])
    raw = titles.select(F.inline(entries)).where(F.col("raw_value").isNotNull() & (F.col("raw_value") != MISSING))
    counts = raw.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("folded", fold("raw_value"))
    shared = (
        counts.groupBy("column_name", "folded")
        .agg(F.count(F.lit(1)).alias("_forms"))
        .where(F.col("_forms") > 1)
        .drop("_forms")
    )
    return counts.join(shared, ["column_name", "folded"]).select("column_name", "folded", "raw_value", "rows")


def invalid_numeric_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw numeric values that are neither missing markers nor readable numbers, kept in a quarantine folder."""
    t = Tables(spark, root)
    return quarantine_numbers(t.titles(), t.ratings(), fresh_folder(spark, "silver"))


def quarantine_numbers(titles: DataFrame, ratings: DataFrame, silver_root: str) -> DataFrame:
    """Write unreadable numeric values to ``<silver_root>/invalid_numbers`` and return them read back.

    A narrow projection per table, no shuffle: each listed column becomes
    ``(table_name, column_name, tconst, raw_value)`` rows where typing gives NULL.
    """
    parts = []
    for name, df, types in (("title_basics", titles, TITLE_TYPES), ("title_ratings", ratings, RATING_TYPES)):
        numeric = [c for c, k in types.items() if k != "string"]
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), typed(c, types[c]).isNull().alias("bad"))
                for c in numeric
            ]
        )
        rows = df.select(F.col(KEY).alias("tconst"), F.inline(entries)).where(
            F.col("raw_value").isNotNull() & (F.col("raw_value") != MISSING) & F.col("bad")
        )
        parts.append(rows.select(F.lit(name).alias("table_name"), "column_name", "tconst", "raw_value"))
    write_parquet(parts[0].unionByName(parts[1]), silver_root, "invalid_numbers")
    return read_parquet(titles.sparkSession, silver_root, "invalid_numbers")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, for tests.

_TITLE_COLS = list(TITLE_TYPES)
_SILVER_COLS = [c for c in TITLE_TYPES if c != GENRES] + [f"genre_{i}" for i in range(1, 10)]
_GENRE_LIST = "list_distinct(list_filter([" + ", ".join(f"genre_{i}" for i in range(1, 10)) + "], lambda x: x IS NOT NULL))"

SILVER_TITLES_SQL_REF = with_tables("SELECT * FROM silver_titles")
SILVER_RATINGS_SQL_REF = with_tables("SELECT * FROM silver_ratings")

WIDEN_GENRES_FIXED_WIDTH_SQL = with_tables(
    "SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, "
    "genre_1, genre_2, genre_3 FROM silver_titles"
)

NULL_COUNTS_BRONZE_TITLES_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in _TITLE_COLS
) + " FROM title_basics"

NULL_COUNTS_CLEANED_TITLES_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in _TITLE_COLS
) + f" FROM ({CLEANED_TITLES_SQL})"

NULL_COUNTS_RATINGS_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in RATING_TYPES
) + " FROM title_ratings"

NULL_COUNTS_SILVER_TITLES_SQL = with_tables(
    " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count "
        "FROM silver_titles"
        for i, c in enumerate(_SILVER_COLS)
    )
)

_NUMBER_SQL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _describe_text_sql(c: str, source: str) -> str:
    num = f"CASE WHEN regexp_full_match(trim({c}), {_NUMBER_SQL}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    return (
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({num}) AS mean, stddev_samp({num}) AS stddev, "
        f"min({c}) AS min, max({c}) AS max FROM {source}"
    )


def _describe_number_sql(c: str, source: str, as_text: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
        f"CAST(min({c}) AS {as_text}) AS min, CAST(max({c}) AS {as_text}) AS max FROM {source}"
    )


DESCRIBE_BRONZE_TITLES_SQL = " UNION ALL ".join(_describe_text_sql(c, "title_basics") for c in _TITLE_COLS)

DESCRIBE_SILVER_TITLES_SQL = with_tables(
    " UNION ALL ".join(
        _describe_number_sql(c, "silver_titles", "VARCHAR") if TITLE_TYPES.get(c) == "int" else _describe_text_sql(c, "silver_titles")
        for c in _SILVER_COLS
    )
)

DESCRIBE_SILVER_RATINGS_SQL = with_tables(
    " UNION ALL ".join(
        [
            _describe_text_sql("tconst", "silver_ratings"),
            _describe_number_sql("averageRating", "silver_ratings", "VARCHAR"),
            _describe_number_sql("numVotes", "silver_ratings", "VARCHAR"),
        ]
    )
)

CLEAN_INT_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{SQL_TYPED['int'](c)} AS {c}" if t == "int" else c for c, t in TITLE_TYPES.items()
) + " FROM title_basics"

CLEAN_STRING_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{SQL_TYPED['string'](c)} AS {c}" if t == "string" else c for c, t in TITLE_TYPES.items()
) + " FROM title_basics"

SPLIT_TO_ARRAY_SQL = f"SELECT tconst, string_split(genres, ',') AS genres_array FROM ({CLEANED_TITLES_SQL})"

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT * FROM ({CLEANED_TITLES_SQL})"

MAX_GENRE_LIST_LENGTH_SQL = (
    f"SELECT CAST(coalesce(max(len(string_split(genres, ','))), 0) AS INTEGER) AS max_tokens FROM ({CLEANED_TITLES_SQL})"
)

DUPLICATE_AUDIT_SQL = (
    f"WITH c AS (SELECT 'titles' AS table_name, (SELECT count(*) FROM ({CLEANED_TITLES_SQL})) AS rows_before, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM ({CLEANED_TITLES_SQL}))) AS rows_after "
    f"UNION ALL SELECT 'ratings', (SELECT count(*) FROM ({CLEANED_RATINGS_SQL})), "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM ({CLEANED_RATINGS_SQL})))) "
    "SELECT table_name, rows_before, rows_after, rows_after < rows_before AS has_duplicates FROM c"
)

KEY_UNIQUENESS_SQL = (
    "SELECT 'title_basics' AS table_name, count(DISTINCT tconst) AS distinct_keys, count(*) AS total_rows, "
    "count(DISTINCT tconst) = count(*) AS is_unique FROM title_basics UNION ALL "
    "SELECT 'title_ratings', count(DISTINCT tconst), count(*), count(DISTINCT tconst) = count(*) FROM title_ratings"
)

LAYER_ROW_COUNTS_SQL = with_tables(
    "SELECT 'bronze_titles' AS table_name, count(*) AS row_count FROM title_basics UNION ALL "
    "SELECT 'bronze_ratings', count(*) FROM title_ratings UNION ALL "
    "SELECT 'silver_titles', count(*) FROM silver_titles UNION ALL "
    "SELECT 'silver_ratings', count(*) FROM silver_ratings UNION ALL SELECT 'gold', count(*) FROM gold"
)

PREVIEW_SILVER_TITLES_SQL = with_tables(
    "SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in _SILVER_COLS)
    + ") AS INTEGER) AS rank, * FROM silver_titles ORDER BY rank LIMIT 20"
)

COUNT_BY_FIRST_GENRE_SQL = with_tables(
    "SELECT genre_1, count(*) AS count FROM silver_titles GROUP BY genre_1 ORDER BY count DESC, genre_1 ASC NULLS LAST"
)

COUNT_BY_TITLE_TYPE_SQL = with_tables(
    "SELECT titleType, count(*) AS count FROM silver_titles GROUP BY titleType ORDER BY count DESC, titleType ASC NULLS LAST"
)

CONFLICTING_TITLE_VERSIONS_SQL = with_tables(
    "SELECT tconst, count(*) AS versions FROM silver_titles WHERE tconst IS NOT NULL GROUP BY tconst HAVING count(*) > 1"
)

GENRE_EXPLODED_COUNTS_SQL = with_tables(
    f"SELECT genre, count(*) AS titles FROM (SELECT unnest({_GENRE_LIST}) AS genre FROM silver_titles) GROUP BY genre"
)

GENRE_PAIR_COUNTS_SQL = with_tables(
    f"SELECT * FROM (WITH g AS (SELECT rid, unnest(gl) AS genre FROM "
    f"(SELECT row_number() OVER () AS rid, {_GENRE_LIST} AS gl FROM silver_titles)) "
    "SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles FROM g a JOIN g b "
    "ON a.rid = b.rid AND a.genre < b.genre GROUP BY 1, 2)"
)

TITLE_GENRE_PAIRS_SQL = with_tables(
    " UNION ALL ".join(
        f"SELECT tconst, {i} AS position, genre_{i} AS genre FROM silver_titles WHERE genre_{i} IS NOT NULL" for i in range(1, 10)
    )
)

TITLES_PER_START_YEAR_SQL = with_tables("SELECT startYear, count(*) AS titles FROM silver_titles GROUP BY startYear")

DECADE_BY_TYPE_COUNTS_SQL = with_tables(
    "SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, titleType, count(*) AS titles "
    "FROM silver_titles WHERE startYear IS NOT NULL GROUP BY 1, 2"
)

SERIES_RUN_LENGTH_SQL = with_tables(
    "SELECT CAST(endYear - startYear AS INTEGER) AS run_years, count(*) AS titles FROM silver_titles "
    "WHERE titleType IN ('tvSeries', 'tvMiniSeries') AND startYear IS NOT NULL AND endYear IS NOT NULL GROUP BY 1"
)

ORIGINAL_TITLE_DIFFERS_SHARE_SQL = with_tables(
    "SELECT titleType, count(*) AS titles, count(*) FILTER (WHERE primaryTitle <> originalTitle) AS differing, "
    "differing / titles AS share FROM silver_titles GROUP BY titleType"
)

END_BEFORE_START_TITLES_SQL = with_tables(
    "SELECT tconst, titleType, startYear, endYear FROM silver_titles WHERE endYear < startYear"
)

TOP_REPEATED_KEYS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY rows DESC, tconst) AS INTEGER) AS rank, tconst, rows, "
    "rows / (SELECT count(*) FROM title_basics) AS share FROM "
    "(SELECT tconst, count(*) AS rows FROM title_basics WHERE tconst IS NOT NULL GROUP BY tconst) "
    "ORDER BY rank LIMIT 10"
)

CATEGORY_VARIANTS_SQL = (
    "WITH v AS (SELECT 'titleType' AS column_name, titleType AS raw_value FROM title_basics UNION ALL "
    "SELECT 'genres', genres FROM title_basics), "
    "c AS (SELECT column_name, raw_value, lower(trim(raw_value)) AS folded, count(*) AS rows FROM v "
    "WHERE raw_value IS NOT NULL AND raw_value <> chr(92) || 'N' GROUP BY 1, 2) "
    "SELECT column_name, folded, raw_value, rows FROM c WHERE (column_name, folded) IN "
    "(SELECT column_name, folded FROM c GROUP BY 1, 2 HAVING count(*) > 1)"
)

INVALID_NUMERIC_VALUES_SQL = " UNION ALL ".join(
    [
        f"SELECT 'title_basics' AS table_name, '{c}' AS column_name, tconst, {c} AS raw_value FROM title_basics "
        f"WHERE {c} IS NOT NULL AND {c} <> chr(92) || 'N' AND ({SQL_TYPED['int'](c)}) IS NULL"
        for c in ("isAdult", "startYear", "endYear", "runtimeMinutes")
    ]
    + [
        f"SELECT 'title_ratings', '{c}', tconst, {c} FROM title_ratings "
        f"WHERE {c} IS NOT NULL AND {c} <> chr(92) || 'N' AND ({SQL_TYPED[t](c)}) IS NULL"
        for c, t in (("averageRating", "double"), ("numVotes", "int"))
    ]
)
