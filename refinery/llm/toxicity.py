"""Toxicity scores from gradient-boosted trees over dense features of a text.

A lexicon is learned first: words, and word beginnings for languages that build
compounds, found in toxic documents far more often than chance allows. The
features are densities of lexicon words, how many stand near a second-person
pronoun, and rates of capitals, punctuation and disguised spelling. Small
symmetric trees are boosted on the logistic loss, and isotonic regression on
rows that the trees didn't see turns their sum into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.texts import map_texts, written

#: At most about this many labelled documents of each class are learned from.
SAMPLE_PER_CLASS = 4000
#: A term joins the lexicon if its toxic documents times log(toxic share / usual share) reach this.
LEAST_EVIDENCE = 12.0
#: Every task holds the lexicon. No more than this many terms can enter it, those with most evidence first.
LARGEST_LEXICON = 5000
STEM = 4
NEAR = 5
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros".split())
#: Signs written in place of letters.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None, ".": None, "-": None})
LETTERS = re.compile(r"[^\W\d_]+")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
#: Matches start only where a run of letters starts, so a long run is read once.
DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[0-9@$*!.-]++[^\W\d_]++)++")
FEATURES = (
    "words per text (log)", "lexicon density", "stem density", "weight density", "heaviest term", "near second person",
    "capitals", "exclamations", "other punctuation", "disguised terms", "distinct terms",
)


@dataclass
class Model:
    """Lexicon weights, symmetric trees (features, thresholds, leaf values) and the calibration curve."""

    lexicon: dict[str, float]
    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    curve_x: np.ndarray
    curve_y: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of each row of features."""
        return np.interp(boosted(self, x), self.curve_x, self.curve_y)


def describe(text: str, lexicon: dict[str, float]) -> list[float]:
    """The dense features of a text, in the order of ``FEATURES``; stems stand in the lexicon with a final ``*``."""
    lower = text.lower()
    words = LETTERS.findall(lower)
    n = max(len(words), 1)
    found = {i: w for i, w in enumerate(words) if w in lexicon}
    stems = {i: w[:STEM] + "*" for i, w in enumerate(words) if w[:STEM] + "*" in lexicon}
    hits = {**stems, **found}
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    disguised = 0
    for match in DISGUISED.findall(lower):
        plain = match.translate(DISGUISES)
        disguised += plain in lexicon
    capitals = len(CAPITALS.findall(text))
    weights = [lexicon[h] for h in hits.values()]
    marks = sum(map(text.count, "?*#%&$|"))
    return [
        float(np.log(n)), len(found) / n, len(stems) / n, sum(weights) / n, max(weights, default=0.0), near / n,
        capitals / max(len(text), 1), text.count("!") / n, marks / n, disguised / n, float(len(set(hits.values()))),
    ]


def boosted(model: Model, x: np.ndarray) -> np.ndarray:
    """The trees' sum for each row: a symmetric tree's answers to its questions spell the leaf's number."""
    leaf = (x[:, model.features] > model.thresholds) @ (1 << np.arange(model.features.shape[1]))
    return model.start + model.leaves[np.arange(len(model.leaves)), leaf].sum(axis=1)


def boost(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, part: np.ndarray, lexicon: dict[str, float], trees: int = 60, depth: int = 3, rate: float = 0.15
) -> Model:
    """Fit trees to the rows outside ``part`` and the calibration to those inside; ``weight`` says how many rows each stands for."""
    fit_x, fit_y, fit_w = x[~part], y[~part], weight[~part] / weight[~part].mean()
    share = np.clip(np.average(fit_y, weights=fit_w), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 34)[1:-1])) for column in fit_x.T]
    binned = [np.searchsorted(c, column) for c, column in zip(cuts, fit_x.T, strict=True)]
    total, model = np.full(len(fit_y), start), ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = fit_w * (fit_y - p), fit_w * p * (1 - p)
        leaf, features, thresholds = np.zeros(len(fit_y), dtype=np.int64), [], []
        for level in range(depth):
            f, cut = _best_question(binned, cuts, leaf, 1 << level, gradient, curvature)
            features.append(f)
            thresholds.append(cuts[f][cut])
            leaf += (fit_x[:, f] > cuts[f][cut]).astype(np.int64) << level
        g = np.bincount(leaf, gradient, 1 << depth)
        values = rate * g / (np.bincount(leaf, curvature, 1 << depth) + 1.0)
        total += values[leaf]
        for store, v in zip(model, (features, thresholds, values), strict=True):
            store.append(v)
    raw = Model(lexicon, start, *map(np.array, model), np.zeros(1), np.zeros(1))
    raw.curve_x, raw.curve_y = isotonic(boosted(raw, x[part]), y[part], weight[part])
    return raw


def _best_question(binned, cuts, leaf, leaves, gradient, curvature) -> tuple[int, int]:
    """The feature and cut that, asked in every leaf at once, lower the loss most."""
    best = (-1.0, 0, 0)
    for f, (column, c) in enumerate(zip(binned, cuts, strict=True)):
        size = len(c) + 1
        g, h = (np.bincount(leaf * size + column, v, leaves * size).reshape(leaves, size) for v in (gradient, curvature))
        below_g, below_h = g.cumsum(axis=1)[:, :-1], h.cumsum(axis=1)[:, :-1]
        above_g, above_h = g.sum(axis=1, keepdims=True) - below_g, h.sum(axis=1, keepdims=True) - below_h
        gain = (below_g**2 / (below_h + 1) + above_g**2 / (above_h + 1)).sum(axis=0)
        if gain.max() > best[0]:
            best = (float(gain.max()), f, int(gain.argmax()))
    return best[1], best[2]


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to ``y`` in weighted squares.

    Rows with equal ``x`` are one level, with their mean; neighbouring levels out of
    order are averaged. Half a positive and half a negative row are added to each
    level of the result, so that no probability is exactly 0 or 1.
    """
    levels, place = np.unique(x, return_inverse=True)
    blocks: list[list[float]] = []
    for value, positive, count in zip(levels, np.bincount(place, weight * y), np.bincount(place, weight), strict=True):
        blocks.append([positive, count, value, value])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            positive, count, _, last = blocks.pop()
            blocks[-1][0] += positive
            blocks[-1][1] += count
            blocks[-1][3] = last
    points = [(v, (s + 0.5) / (n + 1)) for s, n, low, high in blocks for v in dict.fromkeys((low, high))]
    curve_x, curve_y = map(np.array, zip(*points, strict=True))
    return curve_x, np.maximum.accumulate(curve_y)


def learn(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = SAMPLE_PER_CLASS) -> Model | None:
    """Learn lexicon, trees and calibration from a bounded, repeatable sample of labelled documents.

    ``usable`` says which rows may be learned from. Rows without a text or label
    are left out, and one of repeated labels counts, toxic before clean. A sampled row
    stands for as many as its class has for each row drawn, so scores don't depend on the
    table's size. A third of the sample serves for calibration alone. None if either class is missing.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marked.where(usable)
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    hashed = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1_000_000)) / 1e6
    share = F.when(F.col("toxic") == 1, per_class / sizes[1]).otherwise(per_class / sizes[0])
    # The sample's ids are few whatever the table's size, so they go to the texts and not the texts to them.
    drawn = F.broadcast(written(chosen.where(hashed < share), "toxicity-drawn"))
    sample = written(docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(drawn, "doc_id"), "toxicity-sample")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("toxicity calibration")), F.lit(3)) == 0
    lexicon = learn_lexicon(sample.where(~calibrates))

    def make():
        return lambda toxic, part, text: (toxic, part, describe(text, lexicon))

    rows = map_texts(sample, [F.col("toxic").cast("long"), calibrates, F.col("text")], make, "toxic long, part boolean, x array<double>")
    rows = sorted((r["toxic"], r["part"], r["x"]) for r in rows.collect())
    y, part = np.array([r[0] for r in rows], dtype=float), np.array([r[1] for r in rows], dtype=bool)
    if not all(0 < y[p].sum() < p.sum() for p in (part, ~part)):
        return None
    weight = np.where(y == 1, sizes[1] / y.sum(), sizes[0] / (len(y) - y.sum()))
    return boost(np.array([r[2] for r in rows]), y, weight, part, lexicon)


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Words, and word beginnings marked by ``*``, with the log of how much likelier they make a text toxic."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    terms = sample.select("toxic", F.explode(F.array_distinct(F.concat(words, stems))).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("docs"))
    totals = sample.agg(F.avg("toxic").alias("usual")).first()
    if not totals["usual"]:
        return {}
    lift = F.log((F.col("toxic") + 0.1) / (F.col("docs") + 0.2) / F.lit(totals["usual"]))
    likelier = F.log((F.col("toxic") + 0.5) / (F.col("docs") - F.col("toxic") + 0.5))
    strong = counts.where((lift * F.col("toxic") >= LEAST_EVIDENCE) & (F.col("toxic") >= 0.9 * F.col("docs")))
    return {r["term"]: r["weight"] for r in strong.select("term", likelier.alias("weight"), (lift * F.col("toxic")).alias("evidence")).orderBy(F.desc("evidence"), "term").limit(LARGEST_LEXICON).collect()}


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """Toxicity of every whole text: ``doc_id``, ``score`` from 0 to 1, and ``predicted``, 1 from 0.5 on.

    A null text counts as empty; without a model every score is 0. No shuffle, and other columns are ignored.
    """

    def make():
        def work(key, text):
            value = float(model.score(np.array([describe(text or "", model.lexicon)]))[0]) if model else 0.0
            return key, value, int(value >= 0.5)

        return work

    return map_texts(docs, [F.col("doc_id").cast("long"), F.col("text")], make, "doc_id long, score double, predicted int")
