"""The configured end-to-end run: raw deliveries to silver to gold.

Every write replaces its target through Spark's commit protocol, and each
step reads only what the previous step wrote, so a run that was stopped at
any point is repaired by running it again with the same configuration.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession

from refinery.operators.clean import positional_columns
from refinery.operators.profile import column_profile, describe, key_uniqueness, schema_report
from refinery.plans.catalog import (
    GENRE_PREFIX,
    GOLD_SQL,
    KEY,
    RATINGS,
    TITLES,
    Tables,
    gold_schema,
    rating_text_schema,
    silver_ratings_schema,
    silver_titles_schema,
    table_path,
    title_text_schema,
    to_gold,
)
from refinery.plans.concurrency import in_parallel
from refinery.plans.gold import gold_observations, gold_observed_reports, silver_reports
from refinery.plans.silver import SilverOutput, build_silver_ratings, build_silver_titles, quarantine_numbers, read_silver
from refinery.plans.workspace import fresh_folder
from refinery.sources.files import read_csv, read_delimited, read_parquet, write_csv, write_documents, write_parquet


# Heaviest title keys salted across tasks in the gold join, unless a run says otherwise.
SALTED_KEYS = 16


@dataclass(frozen=True)
class DocumentStore:
    """Where silver tables go as documents: one collection per table.

    ``format="mongodb"`` needs the MongoDB Spark connector on the classpath;
    ``format="json"`` keeps one JSON document per line under
    ``<uri>/<database>/<collection>``.
    """

    uri: str
    database: str
    collections: Mapping[str, str] = field(default_factory=lambda: {"titles": "titles", "ratings": "ratings"})
    format: str = "mongodb"


@dataclass(frozen=True)
class RunConfig:
    """Inputs and output locations of one run. Paths are any Hadoop URI.

    ``silver_format`` is ``"parquet"`` or ``"csv"``; as CSV, empty strings of
    silver are read back as NULL. ``least_genres`` pads the genre columns.
    """

    titles: str
    ratings: str
    silver_root: str
    gold_path: str
    reports_root: str
    documents: DocumentStore | None = None
    bronze_format: str = "parquet"
    genre_width: int | None = None
    least_genres: int = 1
    silver_format: str = "parquet"
    hot_keys: int = SALTED_KEYS


@dataclass
class RunResult:
    silver_titles: DataFrame
    silver_ratings: DataFrame
    gold: DataFrame
    reports: dict[str, DataFrame]


def _report_writer(name: str, report: DataFrame, root: str) -> Callable[[], DataFrame]:
    def write() -> DataFrame:
        path = f"{root.rstrip('/')}/{name}"
        report.write.mode("overwrite").parquet(path)
        return report.sparkSession.read.parquet(path)

    return write


def write_reports(reports: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each report as a small Parquet folder under ``root``; return them read back."""
    spark = next(iter(reports.values())).sparkSession
    return in_parallel(spark, {name: _report_writer(name, df, root) for name, df in reports.items()})


def read_bronze(spark: SparkSession, path: str, fmt: str, text_schema) -> DataFrame:
    """Raw rows, every column text: Parquet, or headered TSV with quoting off."""
    if fmt == "parquet":
        return spark.read.parquet(path).select(*text_schema.fieldNames())
    if fmt == "tsv":
        return read_delimited(spark, path, sep="\t", schema=text_schema)
    raise ValueError(f"unknown bronze format {fmt!r}")


def silver_to_gold(
    titles: DataFrame, ratings: DataFrame, gold_path: str, reports_root: str, hot_keys: int = 0
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Join silver tables into gold, write gold as Parquet and headered CSV (gzip), and write the reports.

    The join runs once, for the Parquet write to ``<gold_path>_table``: its row
    count and the correlation sums are observed on the rows as they are written.
    The CSV is made from that table, which is also what is returned. The observation sits in the write's final
    stage, where a retried task's update counts once. ``hot_keys`` salts the
    heaviest title keys across tasks (see :func:`to_gold`). Reports over silver
    read the written silver columns they need. Every report lands as a small
    Parquet folder under ``reports_root`` and is returned read back from there.
    """
    spark = titles.sparkSession
    observation = Observation("gold")
    table = f"{gold_path.rstrip('/')}_table"
    gold = to_gold(titles, ratings, hot_keys=hot_keys)

    def write_gold() -> dict[str, DataFrame]:
        write_parquet(gold.observe(observation, *gold_observations()), *table.rsplit("/", 1))
        write_csv(spark.read.parquet(table), gold_path, compression="gzip")
        return gold_observed_reports(spark, observation.get, titles.count())

    # Reports over silver do not wait for gold: they run beside its write.
    steps = {"gold": write_gold}
    steps.update({name: _report_writer(name, df, reports_root) for name, df in silver_reports(titles, ratings).items()})
    done = in_parallel(spark, steps)
    written = write_reports(done.pop("gold"), reports_root)
    written.update(done)
    return spark.read.parquet(table), written


def _raw_tables(spark: SparkSession, config: RunConfig) -> tuple[DataFrame, DataFrame]:
    titles = read_bronze(spark, config.titles, config.bronze_format, title_text_schema())
    return titles, read_bronze(spark, config.ratings, config.bronze_format, rating_text_schema())


def silver_job(spark: SparkSession, config: RunConfig) -> dict[str, SilverOutput]:
    """Write both silver tables in the configured format, each to its own folder."""
    titles, ratings = _raw_tables(spark, config)
    root, kind = config.silver_root, config.silver_format
    return in_parallel(
        spark,
        {
            "titles": lambda: build_silver_titles(titles, root, config.genre_width, config.least_genres, kind),
            "ratings": lambda: build_silver_ratings(ratings, root, kind),
        },
    )


def gold_job(spark: SparkSession, config: RunConfig) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Gold and its reports from the silver folders alone, as a job of its own may run it.

    The number of genre columns is taken from the stored titles, all types are declared.
    """
    root, kind = config.silver_root, config.silver_format
    path = f"{root.rstrip('/')}/titles"
    found = read_csv(spark, path) if kind == "csv" else spark.read.parquet(path)
    width = len(positional_columns(found, GENRE_PREFIX))
    titles = read_silver(spark, root, "titles", silver_titles_schema(width), kind)
    ratings = read_silver(spark, root, "ratings", silver_ratings_schema(), kind)
    return silver_to_gold(titles, ratings, config.gold_path, config.reports_root, config.hot_keys)


def _raw_profile(titles: DataFrame, ratings: DataFrame, root: str) -> DataFrame:
    """Profile of both tables as delivered, written to ``<root>/profile``."""
    both = column_profile(titles, TITLES, KEY).unionByName(column_profile(ratings, RATINGS, KEY))
    write_parquet(both, root, "profile")
    return read_parquet(titles.sparkSession, root, "profile")


def run(spark: SparkSession, config: RunConfig) -> RunResult:
    """Raw tables to silver (Parquet or CSV, optionally documents) to gold (CSV), with reports.

    Silver is read back by its own schema before the gold step, never by text
    inference. Unreadable numbers are kept beside silver. Returns gold as written and every
    report, silver and gold, each also written under ``reports_root``. Both tables are
    profiled: NULL counts and key uniqueness as delivered, summary and schema of silver.
    """
    titles_raw, ratings_raw = _raw_tables(spark, config)
    built = silver_job(spark, config)
    st, sr = built["titles"], built["ratings"]
    titles, ratings = st.table, sr.table
    steps = {"gold": lambda: silver_to_gold(titles, ratings, config.gold_path, config.reports_root, config.hot_keys)}
    if config.documents is not None:
        store = config.documents
        for name, df in (("titles", titles), ("ratings", ratings)):
            steps[f"documents_{name}"] = lambda df=df, name=name: write_documents(
                df, store.uri, store.database, store.collections[name], store.format
            )
    silver_reps = {f"titles_{k}": v for k, v in st.reports.items()}
    silver_reps.update({f"ratings_{k}": v for k, v in sr.reports.items()})
    for name, raw, table in (("titles", titles_raw, titles), ("ratings", ratings_raw, ratings)):
        silver_reps[f"{name}_key_uniqueness"] = key_uniqueness(raw, KEY)
        silver_reps[f"{name}_summary"] = describe(table)
        silver_reps[f"{name}_schema"] = schema_report(table)
    steps["invalid_numbers"] = lambda: quarantine_numbers(titles_raw, ratings_raw, config.silver_root)
    steps["profile"] = lambda: _raw_profile(titles_raw, ratings_raw, config.silver_root)
    steps["silver_reports"] = lambda: write_reports(silver_reps, config.reports_root)
    # Documents, silver reports and gold all read what silver wrote, so they run together.
    done = in_parallel(spark, steps)
    gold, gold_reps = done["gold"]
    reports = dict(done["silver_reports"])
    reports.update(gold_reps)
    reports["profile"] = done["profile"]
    return RunResult(titles, ratings, gold, reports)


def read_gold(spark: SparkSession, gold_path: str, width: int) -> DataFrame:
    """Gold read back from its CSV folder with gold's declared types.

    The text format returns empty strings as NULL.
    """
    return read_csv(spark, gold_path, schema=gold_schema(width))


def default_config(spark: SparkSession, root: str, with_documents: bool = True) -> RunConfig:
    """A run over the raw Parquet tables under ``root`` writing to a fresh shared folder.

    The gold join salts the :data:`SALTED_KEYS` heaviest title keys: one
    delivered programme can hold a large share of all rows.
    """
    out = fresh_folder(spark, "run")
    store = DocumentStore(uri=f"{out}/documents", database="catalog", format="json") if with_documents else None
    return RunConfig(
        titles=table_path(root, TITLES),
        ratings=table_path(root, RATINGS),
        silver_root=f"{out}/silver",
        gold_path=f"{out}/gold",
        reports_root=f"{out}/reports",
        documents=store,
    )


# ---------------------------------------------------------------------------
# Registered queries. Each takes (spark, root) of the raw Parquet tables.


def silver_to_gold_query(spark: SparkSession, root: str) -> DataFrame:
    """Silver jobs, then the gold step with its CSV write and reports; returns gold."""
    out = fresh_folder(spark, "gold")
    t = Tables(spark, root)
    built = in_parallel(
        spark,
        {
            "titles": lambda: build_silver_titles(t.titles(), f"{out}/silver").table,
            "ratings": lambda: build_silver_ratings(t.ratings(), f"{out}/silver").table,
        }
    )
    titles, ratings = built["titles"], built["ratings"]
    gold, _ = silver_to_gold(titles, ratings, f"{out}/gold", f"{out}/reports", hot_keys=SALTED_KEYS)
    return gold


def bronze_to_gold_run(spark: SparkSession, root: str) -> DataFrame:
    """The configured run over the raw tables, with a file-backed document store."""
    return run(spark, default_config(spark, root)).gold


def gold_from_silver_csv(spark: SparkSession, root: str) -> DataFrame:
    """Silver kept as CSV by one job, then gold built by another from those folders alone."""
    config = replace(default_config(spark, root, with_documents=False), silver_format="csv")
    silver_job(spark, config)
    return gold_job(spark, config)[0]


def run_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """The profile of both raw tables that the end-to-end run leaves beside silver."""
    return run(spark, default_config(spark, root)).reports["profile"]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, for tests.

# An empty key comes back from CSV as NULL and matches nothing.
GOLD_FROM_SILVER_CSV_SQL = (
    "SELECT "
    + ", ".join(
        f"NULLIF({f.name}, '') AS {f.name}" if f.dataType.simpleString() == "string" else f.name for f in gold_schema(9).fields
    )
    + f" FROM ({GOLD_SQL}) WHERE tconst <> ''"
)

_NUMBER = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _profile_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {i} AS position, '{c}' AS column_name, 'string' AS data_type, count(*) AS total_rows, "
        f"count(*) - count({c}) AS nulls, {f'count(DISTINCT {c})' if c == KEY else 'NULL'} AS distinct_keys, "
        f"avg(v) AS mean, stddev_samp(v) AS stddev, min({c}) AS min, max({c}) AS max "
        f"FROM (SELECT {c}, CASE WHEN regexp_full_match(trim({c}), {_NUMBER}) THEN TRY_CAST(trim({c}) AS DOUBLE) END AS v FROM {table})"
        for i, c in enumerate(columns, 1)
    )


RUN_PROFILE_REPORT_SQL = (
    _profile_sql(TITLES, title_text_schema().fieldNames()) + " UNION ALL " + _profile_sql(RATINGS, rating_text_schema().fieldNames())
)
