"""Language identification with a byte-level convolutional network trained in numpy.

Bytes are embedded, filters of several widths slide over a fixed-length window,
each filter's strongest answer in the window is kept, and a softmax over these
gives the language. Texts are cut into such windows from start to end, and the
windows' probabilities are averaged, so whole texts count.

A softmax always names some language. To tell that a text is in none of them,
the network can learn one more class from texts made unfamiliar: with other
letters, another script, or signs in no order.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.texts import map_texts

WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
WINDOW = 192
#: At most about this many labelled windows per language train the network.
SAMPLE_PER_LANGUAGE = 1500
#: Texts whose best language is less likely are rejected, as are those that are likelier in none of the languages.
LEAST_SCORE = 0.3
#: Windows that training goes through at least, repeats counted, where unfamiliar texts are to be told apart.
LEAST_EXAMPLES = 40_000
#: The code for texts without a letter, and for those in none of the learned languages.
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights of the network; ``filters[k]`` has the shape (width, embedding, filters)."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def tables(self) -> list[list[np.ndarray]]:
        """Each filter width's answers per byte pair (or last single byte), so that applying needs no products."""
        per_byte = [np.einsum("be,wef->wbf", self.embedding, f).astype(np.float32) for f in self.filters]
        joined = []
        for answers in per_byte:
            pairs = [(answers[i][:, None] + answers[i + 1][None]).reshape(65536, -1) for i in range(0, len(answers) - 1, 2)]
            joined.append(pairs + ([answers[-1]] if len(answers) % 2 else []))
        return joined


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows(text: bytes, size: int = WINDOW) -> np.ndarray:
    """A text's bytes as rows of ``size``; the last row overlaps the one before, a short text is padded with spaces."""
    data = np.frombuffer(text.ljust(size, b" "), dtype=np.uint8)
    rows = data[: len(data) // size * size].reshape(-1, size)
    return rows if len(data) % size == 0 else np.vstack([rows, data[-size:]])


def train(texts: list[bytes], labels: list[str], epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled windows by Adam; equal input gives equal weights."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    x = np.stack([windows(t)[0] for t in texts])
    y = np.searchsorted(languages, labels)
    n_out = len(WIDTHS) * FILTERS
    p = [rng.normal(0, 0.5, (256, EMBEDDING)), *[rng.normal(0, 0.3, (w, EMBEDDING, FILTERS)) for w in WIDTHS],
         np.zeros(n_out), rng.normal(0, 0.1, (n_out, len(languages))), np.zeros(len(languages))]
    first, second = [np.zeros_like(v) for v in p], [np.zeros_like(v) for v in p]
    weight = len(y) / (len(languages) * np.bincount(y, minlength=len(languages)))  # rare languages count as much
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), 64):
            at = order[start : start + 64]
            gradients = _gradients(p, x[at], y[at], weight)
            step += 1
            for v, g, a, b in zip(p, gradients, first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                v -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    k = len(WIDTHS)
    return ByteNetwork(languages, p[0], p[1 : 1 + k], p[1 + k], p[2 + k], p[3 + k])


def unfamiliar(piece: str, rng: random.Random) -> str:
    """A text that looks like a piece of writing, but in no known language.

    Vowels and consonants change places among themselves, or all letters do, or
    they come from another script; or the signs are shuffled or drawn at random.
    """
    letters = sorted({c for c in piece.lower() if c.isalpha()})
    way = rng.randrange(6)
    if way < 2:
        vowels, others = list("aeiouyäö"), list("bcdfghjklmnpqrstvwxzłšč")
        new = {c: rng.choice(vowels if c in "aeiouyàâäáéèêëíîïóôöúùûü" else others) for c in letters}
    elif way == 2:
        new = {c: rng.choice("abcdefghijklmnopqrstuvwxyz") for c in letters}
    elif way == 3:
        script = rng.choice((0x3B1, 0x430, 0x5D0, 0x627, 0x905, 0xE01, rng.randrange(0x4E00, 0x9F00), rng.randrange(0xAC00, 0xD700)))
        new = {c: chr(script + rng.randrange(26)) for c in letters}
    elif way == 4:
        return "".join(rng.sample(piece, len(piece)))
    else:
        signs = rng.sample([chr(c) for c in range(33, 127)], rng.randint(10, 94))
        signs = rng.choice((signs, list("0123456789abcdef"), list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")))
        return "".join(rng.choices(signs, k=len(piece)))
    return "".join(new.get(c) or new.get(c.lower(), c).upper() for c in piece)


def _gradients(p: list[np.ndarray], x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted cross-entropy for one batch, in the order of the parameters."""
    k, n = len(WIDTHS), len(x)
    embedding, filters, bias, out, out_bias = p[0], p[1 : 1 + k], p[1 + k], p[2 + k], p[3 + k]
    e = embedding[x]
    pooled, where = [], []
    for f in filters:
        width, steps = len(f), x.shape[1] - len(f) + 1
        answers = sum(e[:, i : i + steps] @ f[i] for i in range(width))
        best = answers.argmax(axis=1)
        where.append(best)
        pooled.append(np.take_along_axis(answers, best[:, None], axis=1)[:, 0])
    before = np.concatenate(pooled, axis=1) + bias
    hidden = np.maximum(before, 0)
    error = _softmax(hidden @ out + out_bias)
    error[np.arange(n), y] -= 1
    error *= weight[y][:, None] / n
    back = (error @ out.T) * (before > 0)
    d_embedding, d_filters, rows = np.zeros_like(embedding), [], np.arange(n)[:, None]
    for j, f in enumerate(filters):
        part = back[:, j * FILTERS : (j + 1) * FILTERS]
        grad = np.zeros_like(f)
        for i in range(len(f)):
            seen = x[rows, where[j] + i]  # the byte under place i of each filter's strongest answer
            grad[i] = np.einsum("nfe,nf->ef", embedding[seen], part)
            np.add.at(d_embedding, seen, part[:, :, None] * f[i].T[None])
        d_filters.append(grad)
    return [d_embedding, *d_filters, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def probabilities(network: ByteNetwork, tables: list[list[np.ndarray]], rows: np.ndarray) -> np.ndarray:
    """Language probabilities of each window."""
    pairs = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
    pooled = []
    for width, parts in zip(WIDTHS, tables, strict=True):
        steps = rows.shape[1] - width + 1
        answers = parts[0][pairs[:, :steps]]
        for i, part in enumerate(parts[1:], start=1):
            source = pairs if len(part) == 65536 else rows
            answers += part[source[:, 2 * i : 2 * i + steps]]
        pooled.append(answers.max(axis=1))
    hidden = np.maximum(np.concatenate(pooled, axis=1) + network.bias, 0)
    return _softmax(hidden @ network.out + network.out_bias)


def with_unfamiliar(pieces: list[str], labels: list[str], seed: int = 7) -> ByteNetwork:
    """Train on labelled pieces and, as undetermined, on an unfamiliar version of each; few pieces are gone through more often."""
    rng = random.Random(seed)
    texts = pieces + [unfamiliar(p, rng) for p in pieces]
    return train([t.encode()[:WINDOW] for t in texts], labels + [UNDETERMINED] * len(pieces), max(12, LEAST_EXAMPLES // len(texts)))


def learn(docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE, others: bool = False) -> ByteNetwork | None:
    """Train on one window from each of a bounded, repeatable sample of labelled documents.

    ``usable`` says which rows may be learned from; rows without a text or
    language are left out. Each language gives about ``per_language`` windows at
    most, drawn by a hash of the id from anywhere in the text. With ``others``
    the network also learns to tell texts in none of the languages. None if no
    row is left.
    """
    labelled = docs.where(usable & F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count")).limit(500).collect()}
    if not counts:
        return None
    hashed = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1e6
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("doc_id", F.lit("window")), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    sample = labelled.where(hashed < share[F.col("lang")]).select(
        "lang", F.substring(F.col("text"), (place + 1).cast("int"), F.lit(WINDOW)).alias("piece")
    ).orderBy("lang", "piece").collect()
    if not sample:
        return None
    pieces, labels = [r["piece"] for r in sample], [r["lang"] for r in sample]
    return with_unfamiliar(pieces, labels) if others else train([p.encode()[:WINDOW] for p in pieces], labels)


def predict(network: ByteNetwork, tables: list[list[np.ndarray]], text: str | None) -> tuple[str, float]:
    """Language and probability of a whole text; ``und`` and 0 if it has no letter or is likelier in none of the languages."""
    if not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    rows = windows(text.encode())
    total = np.zeros(len(network.languages))
    for start in range(0, len(rows), 256):  # bounded memory for very long texts
        total += probabilities(network, tables, rows[start : start + 256]).sum(axis=0)
    best = int(total.argmax())
    if network.languages[best] == UNDETERMINED:
        return UNDETERMINED, 0.0
    return network.languages[best], min(1.0, float(total[best] / len(rows)))


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Language and probability of every whole text, from its bytes alone.

    Returns ``doc_id``, ``lang_pred`` and ``score``. Texts that are null or have
    no letter, and all texts if there was nothing to learn from, are ``und`` with
    score 0. No shuffle; other columns are ignored.
    """

    def make():
        tables = network.tables() if network else []
        return lambda key, text: (key, *(predict(network, tables, text) if network else (UNDETERMINED, 0.0)))

    return map_texts(docs, [F.col("doc_id").cast("long"), F.col("text")], make, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, network: ByteNetwork | None, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text has a language of at least this probability, with all their columns.

    Without a network nothing can be rejected, and every row stays.
    """
    if network is None:
        return docs
    place = docs.columns.index("text")

    def run(batches):
        tables = network.tables()
        for batch in batches:
            scores = [predict(network, tables, text.as_py())[1] for text in batch.column(place)]
            yield batch.filter(pa.array([s >= least for s in scores], type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
