"""From raw documents to token ids for training, one operator after another.

Texts without a recognisable language go, near-duplicates leave one document,
personal data is replaced by marks, sources are mixed to their target weights,
and what remains is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import language, mixing, personal, pieces, simhash
from refinery.llm.queries import piece_model
from refinery.llm.texts import table, written


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach."""
    return language.keep_identified(docs, language.learn(docs, F.lit(True), others=True))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most two bits from neighbour to neighbour."""
    return simhash.keep_first(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with marks in place of personal data."""
    return personal.redact(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or sampled so that each source reaches its target."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return pieces.encode_documents(docs, piece_model())


STAGES = [
    ("language identification", identified_language),
    ("near-duplicates", one_of_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
