"""Checks on raw delimited text held as lines ``(chunk, line_no, line)``.

A chunk is one delivered file; line 1 is its header. These operators find
malformed lines before parsing, so bad input can be quarantined instead of
being padded or truncated silently by a reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions import literal_pattern


def without_cr(line: Column | str) -> Column:
    """The line without a trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, "\r$", "")


def field_count(line: Column, sep: str = "\t") -> Column:
    """Number of separators plus one."""
    return F.array_size(F.split(line, literal_pattern(sep), -1))


def _shaped(lines: DataFrame, sep: str) -> DataFrame:
    text = without_cr("line")
    return lines.select(
        "chunk",
        "line_no",
        text.alias("text"),
        field_count(text, sep).cast("int").alias("fields"),
        (F.col("line_no") == 1).alias("is_header"),
        ((F.col("line_no") > 1) & (F.trim(text) == "")).alias("is_blank"),
        F.col("line").endswith("\r").alias("has_cr"),
    ).withColumn("is_data", (F.col("line_no") > 1) & ~F.col("is_blank"))


def shape_audit(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Per chunk: data, short, long, blank, quoted and carriage-return lines.

    ``(chunk, data_lines, short_lines, long_lines, blank_lines, quote_lines,
    crlf_lines)``. A carriage return ending a line is removed before counting;
    the header (line 1) sets the expected field count. Lines are first
    reduced to counts per chunk and field count, so a chunk of any size is
    combined map-side and never gathered into one task.
    """
    shaped = _shaped(lines, sep)
    per_width = shaped.groupBy("chunk", "fields").agg(
        F.count_if("is_data").alias("data"),
        F.count_if(F.col("is_data") & F.col("text").contains('"')).alias("quoted"),
        F.count_if("is_blank").alias("blank"),
        F.count_if("has_cr").alias("cr"),
        F.max(F.col("is_header").cast("int")).alias("header"),
    )
    # One row per chunk and distinct field count: small enough for a window.
    expected = F.max(F.when(F.col("header") == 1, F.col("fields"))).over(Window.partitionBy("chunk"))
    with_expected = per_width.withColumn("expected", expected)
    return with_expected.groupBy("chunk").agg(
        F.sum("data").cast("bigint").alias("data_lines"),
        F.coalesce(F.sum(F.when(F.col("fields") < F.col("expected"), F.col("data"))), F.lit(0)).cast("bigint").alias("short_lines"),
        F.coalesce(F.sum(F.when(F.col("fields") > F.col("expected"), F.col("data"))), F.lit(0)).cast("bigint").alias("long_lines"),
        F.sum("blank").cast("bigint").alias("blank_lines"),
        F.sum("quoted").cast("bigint").alias("quote_lines"),
        F.sum("cr").cast("bigint").alias("crlf_lines"),
    )


def header_widths(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """``(chunk, expected)``: the field count of each chunk's header."""
    return _shaped(lines, sep).where("is_header").select("chunk", F.col("fields").alias("expected"))


def bad_lines(lines: DataFrame, sep: str = "\t", headers: DataFrame | None = None) -> DataFrame:
    """Data lines whose field count differs from their chunk's header.

    ``(chunk, line_no, fields, expected, line)`` with the carriage return
    removed. Blank lines are not data and are not listed. ``headers`` may hold
    the result of :func:`header_widths` as a stored table: Spark then knows its
    size before it reads a line, and broadcasts it when small instead of
    shuffling all lines.
    """
    shaped = _shaped(lines, sep)
    headers = header_widths(lines, sep) if headers is None else headers
    return (
        shaped.where("is_data")
        .join(headers, "chunk")
        .where(F.col("fields") != F.col("expected"))
        .select("chunk", "line_no", "fields", "expected", F.col("text").alias("line"))
    )
