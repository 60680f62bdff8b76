"""Quality rules from how a public tokenizer's vocabulary splits a text.

Ordinary prose of a language is cut into pieces of a typical length, rarely
falls back to single bytes, and uses pieces with a typical entropy. Text made
of shouting, symbols, tables or repeated phrases departs from that. The three
measures are compared with bands around the medians of texts of the same
language and similar length, so short texts aren't judged by the entropy of
long ones. Copies of a text count once there, so they don't set the norm.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.pieces import PieceModel
from refinery.llm.texts import map_texts, written

SYMBOLS = re.compile(r"[#*$%&|<>]")
WINDOW = 5
#: How far below and above its group's median each measure may lie, in robust deviations
#: (interquartile range / 1.35), and the least width of the band. Byte fallback and entropy fail on one side only.
BANDS = {"chars_per_token": (8.0, 8.0, 0.3), "byte_share": (None, 8.0, 0.2), "entropy": (4.0, None, 0.15)}
#: Groups of fewer distinct texts take their bands from a wider group.
LEAST_GROUP = 50
#: No two size classes lie further apart.
FURTHEST = 63

MEASURES = (
    "doc_id long, lang string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy double"
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that occur twice or more in the text, the first included."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), dtype=np.int64, count=len(words))
    # Number the distinct runs exactly, a word longer each time.
    runs = ids[:starts]
    for k in range(1, window):
        runs = np.unique(runs * len(codes) + ids[k : k + starts], return_inverse=True)[1]
    repeated = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, np.flatnonzero(repeated), 1)
    np.add.at(edges, np.flatnonzero(repeated) + window, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.encode().split()]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, model_file: str) -> DataFrame:
    """Counts and tokenizer measures of every whole text; a null text counts as empty.

    Texts without a token have zero in every measure, and a null language becomes an empty one.
    """

    def make():
        model = PieceModel(model_file)
        single_byte = np.zeros(len(model.names), dtype=bool)
        single_byte[[i for b, i in model.byte_ids.items() if chr(b) not in "\t\n\v\f\r"]] = True

        def work(key, lang, text, text_hash):
            words = text.encode().split()
            chars = len(b"".join(words).decode())
            ids = np.frombuffer(model.encode(text), dtype="<u4")
            n = len(ids)
            share = np.bincount(ids)
            share = share[share > 0] / max(n, 1)
            return (
                key, lang or "", text_hash, len(words), chars, len(SYMBOLS.findall(text)), repeated_lines(text), repeated_words(words),
                n, chars / max(n, 1), float(single_byte[ids].mean()) if n else 0.0, float(-(share * np.log2(share)).sum()) + 0.0,
            )

        return work

    text = F.coalesce("text", F.lit(""))
    return map_texts(docs, [F.col("doc_id").cast("long"), F.col("lang"), text, F.xxhash64(text)], make, MEASURES)


def norm_groups(texts: DataFrame) -> DataFrame:
    """For each ``lang`` and ``size_class`` the texts that give its bands: those of ``norm_lang`` at most ``reach`` classes away.

    The reach is the least that takes in ``LEAST_GROUP`` texts of the language.
    If the whole language has fewer, ``norm_lang`` is null and all languages
    count, again from the nearest sizes on; at last that is every text.
    """
    sizes = texts.groupBy("lang", "size_class").agg(F.count("*").alias("n"))
    classes = F.collect_list(F.struct("size_class", "n"))
    own = sizes.groupBy("lang").agg(classes.alias("own"))
    every = sizes.groupBy("size_class").agg(F.sum("n").alias("n")).agg(classes.alias("every"))

    def least_reach(held):
        near = lambda k: F.filter(held, lambda c: F.abs(c["size_class"] - F.col("size_class")) <= k)
        enough = lambda k: F.aggregate(near(k), F.lit(0).cast("long"), lambda total, c: total + c["n"]) >= LEAST_GROUP
        return F.get(F.filter(F.sequence(F.lit(0), F.lit(FURTHEST)), enough), F.lit(0))

    reached = sizes.join(own, "lang").crossJoin(F.broadcast(every)).withColumn("own_reach", least_reach(F.col("own")))
    return reached.select(
        "lang", "size_class", F.when(F.col("own_reach").isNotNull(), F.col("lang")).alias("norm_lang"),
        F.coalesce("own_reach", least_reach(F.col("every")), F.lit(FURTHEST)).alias("reach"),
    )


def judge(docs: DataFrame, model_file: str) -> DataFrame:
    """The measures of each document with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ten words or with over a fifth of
    repeated words. Others are kept if all three tokenizer measures lie within
    their group's bands; a null language is a group of its own. Groups of few
    texts are judged by the bands of the nearest sizes, or of all languages. One
    row per document; an empty table gives no rows.
    """
    measured = written(measure(docs, model_file), "fertility")
    measured = measured.withColumn("size_class", F.floor(F.log2(F.col("n_tokens") + 1)))
    texts = written(measured.dropDuplicates(["lang", "text_hash"]).select("lang", "size_class", *BANDS), "fertility-texts")
    groups = written(norm_groups(texts), "fertility-groups")
    # Groups with the same norm share its bands, so rare languages don't multiply the texts.
    norms = groups.select("norm_lang", F.col("size_class").alias("centre"), "reach").distinct()
    counted = texts.withColumn("counts_for", F.explode(F.array("lang", F.lit(None))))
    near = F.col("counts_for").eqNullSafe(F.col("norm_lang")) & (F.abs(F.col("size_class") - F.col("centre")) <= F.col("reach"))
    bands = counted.join(norms, near).groupBy("norm_lang", "centre").agg(
        *[F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_quartiles") for m in BANDS]
    )
    same_norm = groups["norm_lang"].eqNullSafe(bands["norm_lang"]) & (groups["size_class"] == bands["centre"])
    bands = groups.join(bands, same_norm).select("lang", "size_class", *[f"{m}_quartiles" for m in BANDS])
    inside = F.lit(True)
    for name, (below, above, least) in BANDS.items():
        q = F.col(f"{name}_quartiles")
        deviation, off = (q[2] - q[0]) / 1.35, F.col(name) - q[1]
        if below:
            inside = inside & (-off <= F.greatest(F.lit(least), deviation * below))
        if above:
            inside = inside & (off <= F.greatest(F.lit(least), deviation * above))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.join(written(bands, "fertility-bands"), ["lang", "size_class"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & inside).alias("kept"), "n_tokens", "chars_per_token", "byte_share", "entropy",
    )
