"""Command line: run raw deliveries through silver to gold.

    python -m refinery --titles T --ratings R --silver S --gold G --reports P [options]

or submit this file with ``spark-submit`` and the package on the Python path.
The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); nothing here changes session settings.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from refinery.plans.pipeline import DocumentStore, RunConfig, run


def parse_args(argv: list[str] | None = None) -> RunConfig:
    p = argparse.ArgumentParser(prog="refinery", description="Refine raw title and rating deliveries into silver and gold.")
    p.add_argument("--titles", required=True, help="raw title deliveries (folder or file)")
    p.add_argument("--ratings", required=True, help="raw rating deliveries (folder or file)")
    p.add_argument("--silver", required=True, help="silver root; tables go to <root>/titles and <root>/ratings")
    p.add_argument("--gold", required=True, help="gold folder, written as headered CSV")
    p.add_argument("--reports", required=True, help="folder for the report tables")
    p.add_argument("--format", choices=("parquet", "tsv"), default="parquet", help="format of the raw deliveries")
    p.add_argument("--genre-width", type=int, default=None, help="fixed number of genre columns")
    p.add_argument("--hot-keys", type=int, default=16, help="heaviest title keys to salt in the gold join")
    p.add_argument("--store-uri", help="document store address; documents are written only when given")
    p.add_argument("--store-database", default="catalogue")
    p.add_argument("--store-format", default="mongodb", help="document store format: mongodb or json")
    a = p.parse_args(argv)
    store = DocumentStore(a.store_uri, a.store_database, format=a.store_format) if a.store_uri else None
    return RunConfig(
        titles=a.titles,
        ratings=a.ratings,
        silver_root=a.silver,
        gold_path=a.gold,
        reports_root=a.reports,
        documents=store,
        bronze_format=a.format,
        genre_width=a.genre_width,
        hot_keys=a.hot_keys,
    )


def main(argv: list[str] | None = None) -> None:
    config = parse_args(argv)
    spark = SparkSession.builder.appName("refinery").getOrCreate()
    result = run(spark, config)
    audit = result.reports["join_row_audit"].first()
    print(f"silver titles and ratings written under {config.silver_root}; gold at {config.gold_path}")
    print(f"titles {audit.left_rows}, gold rows {audit.joined_rows}; reports under {config.reports_root}")


if __name__ == "__main__":
    main()
