"""Line audits, quarantines, category variants and daily changes on small invented rows."""

from __future__ import annotations

import datetime

from refinery.operators.lines import bad_lines, shape_audit
from refinery.operators.profile import top_counts

H = "a\tb\tc"


def lines_frame(spark, chunks):
    rows = [(chunk, i + 1, line) for chunk, lines in chunks.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "chunk string, line_no bigint, line string")


def test_shape_audit_and_bad_lines(spark):
    df = lines_frame(
        spark,
        {
            "f1": [H + "\r", "1\t2\t3\r", "1\t2\r", "1\t2\t3\t4\r", "\r", '"q\t2\t3\r'],
            "f2": [H, "   ", "x\ty\tz", "only"],
        },
    )
    audit = {r.chunk: r for r in shape_audit(df).collect()}
    f1, f2 = audit["f1"], audit["f2"]
    assert (f1.data_lines, f1.short_lines, f1.long_lines, f1.blank_lines, f1.quote_lines, f1.crlf_lines) == (4, 1, 1, 1, 1, 6)
    assert (f2.data_lines, f2.short_lines, f2.long_lines, f2.blank_lines, f2.quote_lines, f2.crlf_lines) == (2, 1, 0, 1, 0, 0)
    bad = sorted((r.chunk, r.line_no, r.fields, r.expected, r.line) for r in bad_lines(df).collect())
    assert bad == [("f1", 3, 2, 3, "1\t2"), ("f1", 4, 4, 3, "1\t2\t3\t4"), ("f2", 4, 1, 3, "only")]


def test_top_counts_ties_and_share(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("b",), ("c",), (None,)], "k string")
    got = [(r.rank, r.k, r.rows, round(r.share, 4)) for r in top_counts(df, "k", 2).collect()]
    assert got == [(1, "a", 2, 0.3333), (2, "b", 2, 0.3333)]
