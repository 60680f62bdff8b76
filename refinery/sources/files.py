"""File sources and sinks for the bronze, silver and gold layers.

Readers take an explicit schema so that no extra scan is spent on inference;
when types must come from the data, :func:`infer_types` finds them with one
distributed aggregation. Writers always replace their target through Spark's
commit protocol, so a rerun never appends to an earlier attempt.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions import only_chars

# Candidate types tried in order by inference, then "string".
_INFERRED = ("int", "bigint", "double")


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = "\t",
    schema: T.StructType | str | None = None,
    header: bool = True,
    quote: str | None = None,
    infer: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Read headered delimited text.

    With ``schema`` the columns are declared and nothing is inferred: empty
    fields become NULL, short rows are padded with NULL and extra fields are
    dropped. Without it every header column is read as text. ``quote=None``
    turns quoting off for tab-separated input (free text may hold stray
    double quotes) and keeps the CSV quote ``"`` otherwise. ``infer=True``
    types the text columns with :func:`infer_types` over all of the data.
    Line 1 of every file is its header. ``line_breaks`` lets quoted values hold
    line breaks; a file is then read by one task, so it suits files of moderate size.
    """
    if quote is None:
        quote = "" if sep == "\t" else '"'
    reader = spark.read.option("header", header).option("sep", sep).option("quote", quote).option("mode", "PERMISSIVE")
    reader = reader.option("multiLine", line_breaks)
    if quote == '"':
        reader = reader.option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    if infer:
        return apply_types(df, inferred_type_map(df))
    return df


def type_checks(df: DataFrame) -> DataFrame:
    """One row of counts: per column, non-NULL values and those that fail each type.

    Columns are ``<i>_n`` and ``<i>_not_<type>`` for the i-th input column.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(c).cast("string")
        present = v.isNotNull()
        # Restricting the characters first makes the casts accept exactly
        # signed digit strings and decimal numbers with optional exponent.
        integral = only_chars(v, "0123456789+-")
        fits = {
            "int": integral & v.try_cast("int").isNotNull(),
            "bigint": integral & v.try_cast("bigint").isNotNull(),
            "double": only_chars(v, "0123456789.+-eE") & v.try_cast("double").isNotNull(),
        }
        aggs.append(F.count_if(present).alias(f"{i}_n"))
        aggs += [F.count_if(present & ~fits[t]).alias(f"{i}_not_{t}") for t in _INFERRED]
    return df.agg(*aggs)


def infer_types(df: DataFrame) -> DataFrame:
    """Each column's type from all of its values: ``(position, column_name, data_type)``.

    A column is ``int`` when every non-NULL value is an optionally signed digit
    string within 32 bits, else ``bigint`` within 64 bits, else ``double``
    when every value is a decimal number with optional fraction and exponent,
    else ``string``; a column without values is ``string``. One aggregation.
    """
    checks = type_checks(df)
    entries = []
    for i, c in enumerate(df.columns):
        kind = F.lit("string")
        for t in reversed(_INFERRED):
            kind = F.when((F.col(f"{i}_n") > 0) & (F.col(f"{i}_not_{t}") == 0), F.lit(t)).otherwise(kind)
        entries.append(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), kind.alias("data_type")))
    return checks.select(F.inline(F.array(*entries)))


def inferred_type_map(df: DataFrame) -> dict[str, str]:
    """:func:`infer_types` as a ``{column: type}`` map (one small row per column)."""
    return {r["column_name"]: r["data_type"] for r in infer_types(df).collect()}


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to the given types; values that do not fit become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if t != "string"})


def write_csv(df: DataFrame, path: str, keep_spaces: bool = True, compression: str = "none") -> None:
    """Write headered CSV to ``path``, replacing it.

    Leading and trailing spaces of values are kept (Spark's writer trims them
    by default). Quotes inside values are doubled. NULL and empty strings are
    both written as empty fields. ``compression="gzip"`` makes far smaller
    files, each then read by one task.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("compression", compression)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", not keep_spaces)
        .option("ignoreTrailingWhiteSpace", not keep_spaces)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False) -> DataFrame:
    """Read a headered CSV folder written by :func:`write_csv`.

    With ``schema`` the types are declared; otherwise values are text unless
    ``infer`` asks for :func:`infer_types` over the whole folder. Large files are
    split over tasks unless a value holds a line break, see :func:`needs_whole_files`.
    """
    return read_delimited(spark, path, sep=",", schema=schema, quote='"', infer=infer, line_breaks=needs_whole_files(spark, path))


def needs_whole_files(spark: SparkSession, path: str) -> bool:
    """Whether lines of CSV files can't be read one by one, each file then being read by one task.

    A record that goes on in the next line leaves a quote open, so its first line
    holds an odd number of quotes. Lines of white space alone may be values of a
    table with one column, which a reader of single lines drops.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.translate(line, '"', ""))
    found = spark.read.text(path).where((quotes % 2 == 1) | ((line != "") & line.rlike(r"^\s+$")))
    return not found.isEmpty()


def write_parquet(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as Parquet to ``<root>/<name>``, replacing only that folder.

    Titles are mostly text, which zstd makes about a quarter smaller than Spark's default does.
    """
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def read_parquet(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>``, with ``schema`` declared when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}")


def write_documents(
    df: DataFrame, uri: str, database: str, collection: str, format: str = "mongodb", options: Mapping[str, str] | None = None
) -> None:
    """Write each row as one document of ``database.collection``, replacing the collection.

    ``format="mongodb"`` uses the MongoDB Spark connector (10.x option names),
    which must be on the classpath. ``format="json"`` is a file-backed document
    store: ``<uri>/<database>/<collection>`` holds one JSON document per line,
    with NULL fields left out, in gzip files, as every document repeats all field names.
    """
    if format == "json":
        df.write.mode("overwrite").option("compression", "gzip").json(f"{uri.rstrip('/')}/{database}/{collection}")
        return
    writer = df.write.format(format).mode("overwrite")
    writer = writer.option("connection.uri", uri).option("database", database).option("collection", collection)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_documents(
    spark: SparkSession,
    uri: str,
    database: str,
    collection: str,
    schema: T.StructType,
    format: str = "mongodb",
) -> DataFrame:
    """Read a collection back, projected onto ``schema`` (missing fields NULL)."""
    if format == "json":
        return spark.read.schema(schema).json(f"{uri.rstrip('/')}/{database}/{collection}")
    reader = spark.read.format(format).schema(schema)
    return reader.option("connection.uri", uri).option("database", database).option("collection", collection).load()
