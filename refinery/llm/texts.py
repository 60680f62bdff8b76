"""Shared helpers: words of a text, batches of whole texts, and tables written to cut lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans.workspace import fresh_folder

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
#: carriage return. ``bytes.split()`` splits UTF-8 text at exactly these.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the files, so a lost executor costs a re-read and no
    recomputation, and Spark knows the table's real size when it plans joins.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def bucket_of(key: Column, buckets: int) -> Column:
    """CRC-32 of a key's decimal text modulo ``buckets``: a split that any tool can repeat."""
    return F.crc32(key.cast("string").cast("binary")) % buckets


def map_texts(
    docs: DataFrame,
    columns: list[Column],
    make: Callable[[], Callable[[list], list]],
    schema: str,
) -> DataFrame:
    """Apply a function to whole rows in Arrow batches, without a shuffle.

    ``make`` runs once per task and returns a function from one row's values to
    the output row's values, so models are loaded once. Output is emitted in
    small batches: memory stays near one input batch however long texts are.
    """
    source = docs.select(*columns)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = zip(*(c.to_pylist() for c in batch.slice(start, 1024).columns), strict=True)
                out = [work(*row) for row in rows]
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out], schema=arrow)

    arrow = _arrow_schema(schema)
    return source.mapInArrow(run, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    kinds = {
        "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(),
        "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()),
        "array<binary>": pa.list_(pa.binary()),
    }
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))])
