"""Mixing sources to target weights by repeating and sampling whole documents.

Each source's repetition rate is its target over its size. Every document is
taken floor(rate) times, and once more with a probability of the remaining
fraction, decided by a hash of its id, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.texts import WORD, written

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: All targets together, as a share of all sizes.
SHARE = 1.5
#: No source is repeated more often than this.
MOST_REPEATS = 2
#: Seeds tried for a source's draws; the one whose total lies nearest the target counts.
SEEDS = 16


def _draw(seed: Column) -> Column:
    """A repeatable number from 0 to 1 for a document and a seed."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / float(1 << 53)


def targets(sizes: DataFrame) -> DataFrame:
    """Target of each source: its share by weight, at most ``MOST_REPEATS`` times its size.

    What sources at their limit leave over is shared again by weight until no
    source is above its limit. ``sizes`` has one row per source, with
    ``source`` and ``source_size``; sources weigh by their order, null last.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    sources = written(sizes.select("source", "source_size", weight.alias("weight")), "mix-sources")
    limit = MOST_REPEATS * F.col("source_size")
    total = SHARE * (sources.agg(F.sum("source_size").alias("n")).first()["n"] or 0)
    level, full = 0.0, -1
    while True:
        # Sources whose share at this level passes the limit get the limit; the others share the rest.
        above = F.col("weight") * F.lit(level) > limit
        now = sources.agg(
            F.count_if(above).alias("full"), F.sum(F.when(above, limit)).alias("taken"), F.sum(F.when(~above, F.col("weight"))).alias("weights")
        ).first()
        if now["full"] == full or not now["weights"]:
            break
        full, level = now["full"], (total - (now["taken"] or 0)) / now["weights"]
    return sources.select("source", "source_size", F.least(F.col("weight") * F.lit(level), limit.cast("double")).alias("target"))


def rates(measured: DataFrame) -> DataFrame:
    """Per source its size, target, repetition rate and the seed of its draws, written as a small table."""
    aims = targets(measured.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    aims = written(aims.withColumn("rate", rate), "mix-targets")
    fraction = F.col("rate") - F.floor("rate")
    drawn = [F.sum(F.when(_draw(F.lit(s)) < fraction, F.col("size")).otherwise(0)).alias(f"drawn_{s}") for s in range(SEEDS)]
    trials = _with_source(measured, aims, ["rate"]).groupBy("source").agg(*drawn)
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    off = [F.struct(F.abs(F.col(f"drawn_{s}") - wanted).alias("off"), F.lit(s).alias("seed")) for s in range(SEEDS)]
    seeded = _with_source(trials, aims, ["source_size", "target", "rate"])
    return written(seeded.select("source", "source_size", "target", "rate", F.array_min(F.array(*off))["seed"].alias("seed")), "mix-rates")


def _with_source(rows: DataFrame, per_source: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with columns of their source; a null source matches the null source."""
    named = per_source.select(F.col("source").alias("_of_source"), *columns)
    return rows.join(named, F.col("source").eqNullSafe(F.col("_of_source"))).drop("_of_source")


def _copies() -> Column:
    return F.floor("rate") + (_draw(F.col("seed")) < F.col("rate") - F.floor("rate")).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of each document; a null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return written(docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")), "mix-sizes")


def plan(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies``, from 0 to ``MOST_REPEATS``. A null source is a source of its
    own. Repeated rows are documents of their own that draw alike.
    """
    measured = measure(docs)
    drawn = _with_source(measured, rates(measured), ["source_size", "target", "rate", "seed"])
    return drawn.select("doc_id", "source", "size", "source_size", "target", _copies().alias("copies"))


def mix(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``plan`` takes it, with the same columns.

    Texts aren't shuffled unless the table of sources is too large to broadcast.
    """
    inner = docs.select(F.struct("*").alias("row"), "doc_id", "source")
    drawn = _with_source(inner, rates(measure(docs)), ["rate", "seed"])
    repeated = drawn.select("row", F.explode(F.array_repeat(F.lit(1), _copies().cast("int"))).alias("copy"))
    return repeated.select("row.*")
