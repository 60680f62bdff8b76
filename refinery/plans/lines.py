"""Validation of delivered text chunks before they are parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.operators.lines import bad_lines, header_widths, shape_audit
from refinery.plans.catalog import Tables
from refinery.plans.workspace import fresh_folder
from refinery.sources.files import read_parquet, write_parquet


def tsv_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose field count differs from their chunk's header, kept in a quarantine folder."""
    lines = Tables(spark, root).text_lines()
    headers = _kept(header_widths(lines, "\t"), "header_widths")
    return _kept(bad_lines(lines, "\t", headers), "bad_lines")


def tsv_row_shape_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per chunk: data, short, long, blank, quoted and carriage-return line counts."""
    return _kept(shape_audit(Tables(spark, root).text_lines(), "\t"), "row_shapes")


def _kept(report: DataFrame, name: str) -> DataFrame:
    """A report written to a folder of its own, beside the delivery's other outputs, and read back."""
    folder = fresh_folder(report.sparkSession, "delivery")
    write_parquet(report, folder, name)
    return read_parquet(report.sparkSession, folder, name)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw line table, for tests.

_SHAPED_SQL = (
    "SELECT chunk, line_no, regexp_replace(line, '\\r$', '') AS t, ends_with(line, chr(13)) AS cr, "
    "len(string_split(regexp_replace(line, '\\r$', ''), chr(9))) AS fields FROM tsv_lines"
)

TSV_BAD_LINES_SQL = (
    f"WITH f AS ({_SHAPED_SQL}), h AS (SELECT chunk, fields AS expected FROM f WHERE line_no = 1) "
    "SELECT f.chunk, f.line_no, CAST(f.fields AS INTEGER) AS fields, CAST(h.expected AS INTEGER) AS expected, f.t AS line "
    "FROM f JOIN h ON f.chunk = h.chunk WHERE f.line_no > 1 AND trim(f.t) <> '' AND f.fields <> h.expected"
)

TSV_ROW_SHAPE_AUDIT_SQL = (
    f"WITH f AS ({_SHAPED_SQL}), h AS (SELECT chunk, fields AS expected FROM f WHERE line_no = 1) "
    "SELECT f.chunk, "
    "count(*) FILTER (WHERE line_no > 1 AND trim(t) <> '') AS data_lines, "
    "count(*) FILTER (WHERE line_no > 1 AND trim(t) <> '' AND fields < expected) AS short_lines, "
    "count(*) FILTER (WHERE line_no > 1 AND trim(t) <> '' AND fields > expected) AS long_lines, "
    "count(*) FILTER (WHERE line_no > 1 AND trim(t) = '') AS blank_lines, "
    "count(*) FILTER (WHERE line_no > 1 AND trim(t) <> '' AND contains(t, '\"')) AS quote_lines, "
    "count(*) FILTER (WHERE cr) AS crlf_lines "
    "FROM f JOIN h ON f.chunk = h.chunk GROUP BY f.chunk"
)
