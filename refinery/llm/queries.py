"""The operators of this package over tables stored as Parquet under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import codes, embeddings, fertility, language, mixing, negatives, neighbours, personal, pieces, secrets, simhash, substrings, toxicity
from refinery.llm.texts import bucket_of, table


def piece_model() -> str:
    """The public SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenizer_fertility(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, tokenizer measures and verdict of every document."""
    return fertility.judge(table(spark, root, "documents"), piece_model())


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number of ids, and digests of ids and of the decoded text, of every document."""
    return pieces.encoding_digests(table(spark, root, "documents"), piece_model())


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, root, "documents")
    held_out = bucket_of(F.col("doc_id"), 4) == 2
    found = language.identify(docs, language.learn(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = table(spark, root, "documents")
    held_out = bucket_of(F.col("doc_id"), 5) == 0
    scored = toxicity.score(docs, toxicity.learn(docs, table(spark, root, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of every document, each source being both repository and owner."""
    return secrets.digests(secrets.scan(table(spark, root, "documents")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted, with its source's size and target."""
    planned = mixing.plan(table(spark, root, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the strict spans and all spans."""
    return personal.digests(personal.find(table(spark, root, "documents")))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.group(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicates(table(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document as part of passages that repeat in the corpus."""
    return substrings.digests(table(spark, root, "documents"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as sixteen codebook numbers, with its error, its label's error and a digest of the codebooks."""
    coded, codebooks = codes.encode(table(spark, root, "embeddings"))
    code = F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    digest = F.lit(codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    return codes.with_label_errors(coded).select("vec_id", code.alias("code"), "error", "label_error", digest)


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh one is first given the next label."""
    vectors = table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
