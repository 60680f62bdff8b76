"""Edge cases of typing, splitting, widening and de-duplication."""

from __future__ import annotations

import pytest

from refinery.functions import MISSING, missing_to_null, number_value, parse_decimal, parse_integral, split_list
from refinery.operators.clean import deduplicate, lengthen, list_width, widen
from refinery.operators.combine import enrich, near_miss_keys, unmatched
from refinery.operators.profile import key_uniqueness


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", "true")


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_integer_parse(ansi):
    good = ["7", " 42 ", "+5", "12.7", "-3.9", "5.", ".5", "007", "1999.0", "-.5", "2147483647"]
    bad = [MISSING, "abc", "1e3", "1.2.3", "", "99999999999", "1,200", "n/a", "2O15", "+", "-", "true", "2147483648"]
    df = one_column(ansi, good + bad)
    got = [r[0] for r in df.select(parse_integral("v")).collect()]
    assert got == [7, 42, 5, 12, -3, 5, 0, 7, 1999, 0, 2147483647] + [None] * len(bad)


def test_integer_parse_bigint(ansi):
    df = one_column(ansi, ["99999999999", "-12.9"])
    assert [r[0] for r in df.select(parse_integral("v", "bigint")).collect()] == [99999999999, -12]


def test_decimal_parse(ansi):
    values = ["7.5", " 6.6", "10.01", "+1", "-.25", "5.", "0", "7,5", "NaN", "3e4", MISSING, "", ".", "1.2.3", "Infinity", "1d"]
    df = one_column(ansi, values)
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert got == [7.5, 6.6, 10.01, 1.0, -0.25, 5.0, 0.0] + [None] * 9


def test_number_value_accepts_exponents(ansi):
    df = one_column(ansi, ["1e3", " -2.5E-1 ", "e3", "1e", "NaN", "1.5f"])
    assert [r[0] for r in df.select(number_value("v")).collect()] == [1000.0, -0.25, None, None, None, None]


def test_missing_marker_is_whole_value_and_case_sensitive(ansi):
    df = one_column(ansi, [MISSING, "a\\Nb", "\\n", " \\N", None])
    assert [r[0] for r in df.select(missing_to_null("v")).collect()] == [None, "a\\Nb", "\\n", " \\N", None]


def test_missing_marker_on_numeric_column(ansi):
    df = one_column(ansi, [1, None, 3], "int")
    assert [r[0] for r in df.select(missing_to_null("v")).collect()] == [1, None, 3]


def test_split_keeps_empty_tokens(ansi):
    df = one_column(ansi, ["a,,b,", "", None])
    assert [r[0] for r in df.select(split_list("v", ",")).collect()] == [["a", "", "b", ""], [""], None]


@pytest.mark.parametrize("sep", [".", "|", "\\", "+"])
def test_split_separator_is_literal(spark, sep):
    df = one_column(spark, [f"a{sep}b{sep}{sep}c"])
    assert df.select(split_list("v", sep)).first()[0] == ["a", "b", "", "c"]


def test_widen_pads_and_truncates(ansi):
    df = one_column(ansi, ["a,b,c", "x", None, ""])
    wide = widen(df, "v", "g_", ",")
    assert wide.columns == ["g_1", "g_2", "g_3"]
    assert [tuple(r) for r in wide.collect()] == [("a", "b", "c"), ("x", None, None), (None, None, None), ("", None, None)]
    fixed = widen(df, "v", "g_", ",", width=2)
    assert fixed.columns == ["g_1", "g_2"] and fixed.first() == ("a", "b")


def test_width_of_empty_or_all_null(ansi):
    assert list_width(ansi.createDataFrame([], "v string"), "v") == 0
    assert list_width(one_column(ansi, [None, None]), "v") == 0
    assert widen(one_column(ansi, [None]), "v", "g_", ",").columns == []


def test_lengthen_inverts_widen(spark):
    df = spark.createDataFrame([("k1", "a,b"), ("k2", None), ("k1", "c")], "k string, v string")
    long = lengthen(widen(df, "v", "g_", ","), "k", "g_", "g")
    assert sorted(tuple(r) for r in long.collect()) == [("k1", 1, "a"), ("k1", 1, "c"), ("k1", 2, "b")]


def test_exact_duplicates_with_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x")], "k string, v string")
    assert sorted(deduplicate(df).collect(), key=str) == sorted([("a", None), ("a", "x")], key=str)


def test_repeated_key_fans_out_and_null_never_matches(spark):
    left = spark.createDataFrame([("k", 1), ("k", 2), (None, 3)], "key string, l int")
    right = spark.createDataFrame([("k", 10), ("k", 20), (None, 30)], "key string, r int")
    assert enrich(left, right, "key").count() == 4
    assert key_uniqueness(left, "key").first().is_unique is False
    assert [r.l for r in unmatched(left, right, "key").collect()] == [3]


def test_near_miss_keys(spark):
    left = spark.createDataFrame([("tt1",), (" tt2",), ("TT3",)], "k string")
    right = spark.createDataFrame([("tt1",), ("tt2",), ("tt3",)], "k string")
    got = sorted(tuple(r) for r in near_miss_keys(left, right, "k").collect())
    assert got == [(" tt2", "tt2"), ("TT3", "tt3")]


def test_typing_never_raises_under_ansi(ansi):
    df = one_column(ansi, ["x" * 300, "-", ".", "+.", "١٢٣", "12\t3"])
    out = df.select(parse_integral("v").alias("i"), parse_decimal("v").alias("d")).collect()
    assert [r.i for r in out] == [None, None, 0, 0, None, None]
    assert all(r.d is None for r in out)


def test_lengthen_and_distinct_values_without_positions(spark):
    from refinery.operators.clean import distinct_values

    df = spark.createDataFrame([("k", None)], "k string, v string")
    wide = widen(df, "v", "g_", ",")
    assert lengthen(wide, "k", "g_", "g").collect() == []
    assert wide.select(distinct_values(wide, "g_")).first()[0] == []
