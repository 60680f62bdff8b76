"""Properties that must hold for any input, checked on generated rows."""

from __future__ import annotations

import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same_rows
from refinery.functions import parse_decimal, parse_integral
from refinery.operators.clean import deduplicate, lengthen, widen
from refinery.operators.stats import correlations, histogram
from refinery.plans.catalog import title_text_schema, to_silver_titles

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Text drawn from the characters that matter to number parsing.
number_like = st.text(alphabet=st.sampled_from(list("0123456789+-. eE,x")), max_size=12)


def legacy_integer(text: str):
    """The integer rule stated directly: trimmed, truncated toward zero, 32-bit."""
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?\.[0-9]*", t):
        return 0
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def plain_decimal(text: str):
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t) else None


@SETTINGS
@given(values=st.lists(number_like, min_size=1, max_size=60))
def test_number_parsing_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_integral("v").alias("i"), parse_decimal("v").alias("d")).collect()
    assert [r.i for r in got] == [legacy_integer(v) for v in values]
    assert [r.d for r in got] == [plain_decimal(v) for v in values]


title_rows = st.lists(
    st.tuples(
        st.sampled_from(["tt1", "tt2", " tt1", "\\N"]),
        st.sampled_from(["movie", "Movie", "short", None]),
        st.sampled_from(["A", "B", ""]),
        st.sampled_from(["A", None]),
        st.sampled_from(["0", "1", "\\N"]),
        st.sampled_from(["1999", "2001.5", "\\N", None, "n/a"]),
        st.sampled_from(["\\N", "2003"]),
        st.sampled_from(["90", " 45 ", "1e3", None]),
        st.sampled_from(["Drama", "Drama,Comedy", "a,,b,", "", None, "\\N", "x,y,z,w"]),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(rows=title_rows, parts=st.integers(min_value=1, max_value=5))
def test_silver_is_idempotent_and_partitioning_free(spark, rows, parts):
    raw = spark.createDataFrame(rows, title_text_schema())
    silver = to_silver_titles(raw)
    again = deduplicate(silver)
    assert_same_rows(again.collect(), silver.collect())
    spread = to_silver_titles(raw.repartition(parts))
    assert_same_rows(spread.collect(), silver.collect())
    # Distinct raw rows can only merge when cleaned (\N and an empty field both become NULL).
    assert silver.count() <= len(set(rows))


@SETTINGS
@given(rows=title_rows)
def test_widen_and_lengthen_round_trip(spark, rows):
    raw = spark.createDataFrame([(str(i), r[8]) for i, r in enumerate(rows)], "k string, genres string")
    wide = widen(raw, "genres", "g_", ",")
    long = lengthen(wide, "k", "g_", "g").collect()
    for i, r in enumerate(rows):
        tokens = None if r[8] is None else r[8].split(",")
        got = sorted((x.position, x.g) for x in long if x.k == str(i))
        assert got == ([] if tokens is None else list(enumerate(tokens, start=1)))


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=80))
def test_histogram_counts_every_value_once(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    bins = histogram(df, "x", 20).collect()
    present = [v for v in values if v is not None]
    assert sum(b.n for b in bins) == len(present)
    assert len(bins) == (20 if present else 0)
    for b in bins:
        members = [v for v in present if b.bin_start <= v < b.bin_end or (b.bin == 19 and v >= b.bin_start)]
        assert len(members) == b.n


pairs = st.lists(
    st.tuples(*[st.one_of(st.none(), st.integers(-50, 50)) for _ in range(3)]), min_size=0, max_size=40
)


@SETTINGS
@given(rows=pairs)
def test_correlation_matrix_is_symmetric(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int, c int")
    m = {(r.column_a, r.column_b): (r.r, r.n) for r in correlations(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    for (a, b), (r, n) in m.items():
        assert m[(b, a)] == (r, n)
        if r is not None:
            assert -1 - 1e-9 <= r <= 1 + 1e-9
        if a == b:
            assert r in (None, 1.0)
    for a, b in (("a", "b"), ("a", "c"), ("b", "c")):
        i, j = "abc".index(a), "abc".index(b)
        both = [(x[i], x[j]) for x in rows if x[i] is not None and x[j] is not None]
        assert m[(a, b)][1] == len(both)
        if len(both) >= 2:
            xs, ys = zip(*both)
            mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
            sxx = sum((x - mx) ** 2 for x in xs)
            syy = sum((y - my) ** 2 for y in ys)
            if sxx > 0 and syy > 0:
                want = sum((x - mx) * (y - my) for x, y in both) / math.sqrt(sxx * syy)
                assert m[(a, b)][0] == pytest.approx(want, abs=1e-9)
