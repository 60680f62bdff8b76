"""Sources and sinks: TSV parsing rules, type inference and round trips.

Titles, keys and values below are invented for these tests.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from refinery.plans.catalog import silver_titles_schema, title_text_schema
from refinery.sources.files import (
    infer_types,
    read_csv,
    read_delimited,
    read_documents,
    read_parquet,
    write_csv,
    write_documents,
    write_parquet,
)

HEADER = "\t".join(title_text_schema().fieldNames())


def write_text(folder, name, lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        for line in lines:
            f.write(line + end)


def test_tsv_quoting_off_padding_and_truncation(spark, scratch):
    write_text(
        scratch,
        "a.tsv",
        [
            HEADER,
            'tt1\tmovie\t"Open quote\tOpen quote\t0\t2001\t\\N\t90\tDrama',
            "tt2\tshort\tShort row",
            "tt3\tmovie\tLong\tLong\t0\t2001\t\\N\t90\tDrama\textra\tmore",
            "",
            "   ",
            "#tt4\tmovie\tHash\tHash\t0\t\t\\N\t\t",
        ],
    )
    write_text(scratch, "b.tsv", [HEADER, "tt5\tmovie\tCR line\tCR line\t0\t2002\t\\N\t91\tComedy"], end="\r\n")
    rows = {r.tconst: r for r in read_delimited(spark, scratch, sep="\t", schema=title_text_schema()).collect()}
    assert set(rows) == {"tt1", "tt2", "tt3", "#tt4", "tt5"}
    assert rows["tt1"].primaryTitle == '"Open quote' and rows["tt1"].genres == "Drama"
    assert rows["tt2"].originalTitle is None and rows["tt2"].genres is None
    assert rows["tt3"].genres == "Drama"
    assert rows["#tt4"].startYear is None and rows["#tt4"].endYear == "\\N"
    assert rows["tt5"].genres == "Comedy"


def test_tsv_default_quote_swallows_fields(spark, scratch):
    write_text(scratch, "a.tsv", [HEADER, 'tt1\tmovie\t"Open quote\tOpen quote\t0\t2001\t\\N\t90\tDrama'])
    quoted = read_delimited(spark, scratch, sep="\t", schema=title_text_schema(), quote='"').first()
    assert quoted.genres is None


def test_infer_types(spark):
    df = spark.createDataFrame(
        [("1", "2147483648", "1.5", "7", None, "\\N"), ("-2", "3", "1e3", "x", None, "1")],
        "a string, b string, c string, d string, e string, f string",
    )
    got = [(r.column_name, r.data_type) for r in infer_types(df).collect()]
    assert got == [("a", "int"), ("b", "bigint"), ("c", "double"), ("d", "string"), ("e", "string"), ("f", "string")]


def test_infer_types_rejects_special_words(spark):
    df = spark.createDataFrame([("NaN",), ("Infinity",), ("1d",)], "a string")
    assert infer_types(df).first().data_type == "string"


def test_csv_round_trip_keeps_spaces_and_quotes(spark, scratch):
    schema = silver_titles_schema(2)
    rows = [
        ("tt1", " pad ", 'Say "hi", then', "日本語", 0, 2001, None, 90, "Drama", ""),
        ("tt2", "movie", "x" * 400, None, 1, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, schema=schema).collect()
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert_same_rows(back, expected)


def test_csv_inferred_types(spark, scratch):
    df = spark.createDataFrame([(" pad ", "", "007")], "a string, b string, c string")
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    typed = read_csv(spark, path, infer=True).first()
    assert typed.a == " pad " and typed.b is None and typed.c == 7


def test_parquet_tables_under_one_root(spark, scratch):
    a = spark.createDataFrame([("k", 1.5, 3), ("k", None, None)], "tconst string, averageRating double, numVotes int")
    b = spark.createDataFrame([("t",)], "tconst string")
    write_parquet(a, scratch, "ratings")
    write_parquet(b, scratch, "titles")
    write_parquet(a, scratch, "ratings")
    assert_same_rows(read_parquet(spark, scratch, "ratings").collect(), a.collect())
    assert read_parquet(spark, scratch, "titles").count() == 1


def test_documents_replace_collection(spark, scratch):
    schema = "tconst string, averageRating double, numVotes int"
    first = spark.createDataFrame([("k1", 1.0, 1), ("k2", None, 2)], schema)
    second = spark.createDataFrame([("k3", 3.0, None), ("k3", 3.0, None)], schema)
    write_documents(first, scratch, "db", "ratings", format="json")
    write_documents(first, scratch, "db", "titles", format="json")
    write_documents(second, scratch, "db", "ratings", format="json")
    back = read_documents(spark, scratch, "db", "ratings", first.schema, format="json").collect()
    assert_same_rows(back, second.collect())
    assert read_documents(spark, scratch, "db", "titles", first.schema, format="json").count() == 2


def test_silver_csv_inference_matches_rule(spark):
    import re

    from conftest import data_dir
    from refinery.plans.catalog import Tables
    from refinery.plans.files import scan_silver_csv_inferred

    root = os.path.join(data_dir(), "sf0.01")
    silver = Tables(spark, root).silver_titles()
    values = {c: [] for c in silver.columns}
    for row in silver.collect():
        for c in silver.columns:
            v = row[c]
            if v is not None and str(v) != "":
                values[c].append(str(v))

    def kind(vs):
        if not vs:
            return "string"
        if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31 for v in vs):
            return "int"
        if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in vs):
            return "bigint"
        if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vs):
            return "double"
        return "string"

    got = [(r.position, r.column_name, r.data_type) for r in scan_silver_csv_inferred(spark, root).collect()]
    assert got == [(i + 1, c, kind(values[c])) for i, c in enumerate(silver.columns)]


def test_schema_report_of_silver_titles(spark):
    from conftest import data_dir
    from refinery.plans.silver import schema_report_silver_titles

    rows = [tuple(r) for r in schema_report_silver_titles(spark, os.path.join(data_dir(), "sf0.01")).collect()]
    ints = {"isAdult", "startYear", "endYear", "runtimeMinutes"}
    names = ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear", "runtimeMinutes"]
    names += [f"genre_{i}" for i in range(1, 10)]
    assert rows == [(i + 1, n, "int" if n in ints else "string", True) for i, n in enumerate(names)]


@pytest.mark.parametrize("breaks", [False, True])
def test_csv_files_are_split_unless_a_value_holds_a_line_break(spark, scratch, breaks):
    title = 'He said "go"' + ("\nand left" if breaks else ", and left")
    rows = [(f"tt{i}", title, i) for i in range(3000)]
    schema = "tconst string, primaryTitle string, startYear int"
    write_csv(spark.createDataFrame(rows, schema).coalesce(1), scratch)
    before = {c: spark.conf.get(f"spark.sql.files.{c}") for c in ("maxPartitionBytes", "openCostInBytes")}
    try:
        for c in before:
            spark.conf.set(f"spark.sql.files.{c}", "16k")
        found = read_csv(spark, scratch, spark.createDataFrame([], schema).schema)
        assert (found.rdd.getNumPartitions() == 1) == breaks
        assert_same_rows(found.collect(), rows)
    finally:
        for c, value in before.items():
            spark.conf.set(f"spark.sql.files.{c}", value)


def test_csv_values_of_spaces_alone_survive_in_one_column(spark, scratch):
    write_csv(spark.createDataFrame([("  ",), ("a",)], "title string"), scratch)
    assert sorted(r.title for r in read_csv(spark, scratch).collect()) == ["  ", "a"]


def test_documents_repeat_field_names_at_little_cost(spark, scratch):
    rows = spark.range(5000, numPartitions=1).selectExpr("concat('tt', id) AS tconst", "'movie' AS titleType", "id % 90 AS runtimeMinutes")
    write_documents(rows, scratch, "db", "titles", format="json")
    folder = os.path.join(scratch, "db", "titles")
    assert sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder)) < 100_000  # over 250,000 as plain text
    assert_same_rows(read_documents(spark, scratch, "db", "titles", rows.schema, format="json").collect(), rows.collect())
