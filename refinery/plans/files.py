"""Round trips of silver tables through each sink, and what each format changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.plans.catalog import Tables, silver_ratings_schema, silver_titles_schema, with_tables
from refinery.plans.pipeline import DocumentStore
from refinery.plans.workspace import fresh_folder
from refinery.sources.files import (
    infer_types,
    read_csv,
    read_documents,
    read_parquet,
    write_csv,
    write_documents,
    write_parquet,
)


def _width(silver_titles: DataFrame) -> int:
    return len(silver_titles.columns) - len(silver_titles_schema(0).fields)


def silver_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Silver titles written as headered CSV (spaces kept) and read back by schema.

    Empty strings come back as NULL; every other value survives.
    """
    titles = Tables(spark, root).silver_titles()
    path = f"{fresh_folder(spark, 'csv')}/titles"
    write_csv(titles, path)
    return read_csv(spark, path, schema=silver_titles_schema(_width(titles)))


def scan_silver_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Types inferred from all of a silver titles CSV folder, as a gold step reading text would see them."""
    titles = Tables(spark, root).silver_titles()
    path = f"{fresh_folder(spark, 'csv')}/titles"
    write_csv(titles, path)
    return infer_types(read_csv(spark, path))


def silver_parquet_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Both silver tables under one root, one folder each; ratings read back unchanged."""
    t = Tables(spark, root)
    out = fresh_folder(spark, "parquet")
    write_parquet(t.silver_titles(), out, "titles")
    write_parquet(t.silver_ratings(), out, "ratings")
    return read_parquet(spark, out, "ratings", silver_ratings_schema())


def silver_document_export(spark: SparkSession, root: str) -> DataFrame:
    """Silver tables as documents, one collection each, in a file-backed store.

    Returns the titles collection read back onto the silver titles schema.
    """
    t = Tables(spark, root)
    titles, ratings = t.silver_titles(), t.silver_ratings()
    store = DocumentStore(uri=f"{fresh_folder(spark, 'documents')}", database="catalog", format="json")
    write_documents(titles, store.uri, store.database, store.collections["titles"], store.format)
    write_documents(ratings, store.uri, store.database, store.collections["ratings"], store.format)
    schema = silver_titles_schema(_width(titles))
    return read_documents(spark, store.uri, store.database, store.collections["titles"], schema, store.format)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, for tests.

_TEXT_COLUMNS = [f.name for f in silver_titles_schema(9).fields if f.dataType.simpleString() == "string"]

# Silver titles as they return from CSV: empty strings read back as NULL.
SILVER_CSV_ROUND_TRIP_SQL = with_tables(
    "SELECT "
    + ", ".join(
        f"NULLIF({f.name}, '') AS {f.name}" if f.name in _TEXT_COLUMNS else f.name for f in silver_titles_schema(9).fields
    )
    + " FROM silver_titles"
)

SILVER_PARQUET_ROUND_TRIP_SQL = with_tables("SELECT * FROM silver_ratings")
SILVER_DOCUMENT_EXPORT_SQL = with_tables("SELECT * FROM silver_titles")
