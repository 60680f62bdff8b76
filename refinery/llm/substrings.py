"""Removal of long passages that repeat anywhere in a corpus, by prefix-partitioned suffix trees.

A suffix is what follows a place in a document. Suffixes that begin with the
same 35 words mark a repeated passage; in a suffix tree they lie below one
internal node at least that deep. The tree is too large for one machine, so its
suffixes are split by a prefix into groups that fit in memory. Neighbouring
suffixes shall go to the same group, so that a stretch of text travels once and
not once per suffix: the group is named by the smallest hashed run of eight words
within the suffix's first 35. Equal beginnings have equal names. Where such a
group is too large, the prefix grows to all 35 words, and the suffixes of a
group are then equal as far as it matters and only have to be counted.

Hashes only name groups. Suffixes are compared by their words, and in the large
groups by a 128-bit digest of these.

Groups whose run of words occurs once in the whole corpus are dropped before any
text moves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.texts import map_texts, written

WINDOW = 35
RUN = 8
#: Suffix groups above this many occurrences of their run are split by the longest prefix.
CROWDED = 20_000
#: About so many occurrences of runs have their suffixes sorted together in one group of a task, however large the corpus.
GROUP_RUNS = 20_000
#: Suffixes of one stretch of text that travel together at most.
STRETCH = 256


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def rolled(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive words."""
    out = np.zeros(max(0, len(hashes) - length + 1), dtype=np.uint64)
    for i in range(length):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(out)]
    return out ^ (out >> np.uint64(32))


def group_names(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest run hash within each suffix's first ``window`` words, and all run hashes."""
    runs = rolled(hashes, min(RUN, window))
    span = window - min(RUN, window) + 1
    smallest, reach = runs, 1
    while reach < span:
        step = min(reach, span - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    return smallest, runs


def repeated_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Which suffixes lie below an internal node as deep as the rows of ``suffixes`` are wide.

    Suffixes are sorted, as the leaves of a suffix tree are. The words that two
    neighbours have in common give the depth of the node where they part.
    """
    rows = np.ascontiguousarray(suffixes)
    order = np.argsort(rows.view(np.dtype((np.void, rows.shape[1] * rows.itemsize))).ravel())
    same = (rows[order[1:]] == rows[order[:-1]]).all(axis=1)
    deep = np.zeros(len(rows), dtype=bool)
    deep[order[1:]] |= same
    deep[order[:-1]] |= same
    return deep


def repeated_spans(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Spans of ``window`` or more words whose windows repeat among stretches of text: ``doc_id``, ``start`` and ``words`` joined by spaces."""
    sizes = rows["words"].map(lambda w: w.count(b" ") + 1).to_numpy()
    numbers = pd.factorize(np.array(b" ".join(rows["words"]).split(b" "), dtype=object))[0].astype(np.uint32)
    first_word = np.cumsum(sizes) - sizes
    counts = sizes - window + 1
    owner = np.repeat(np.arange(len(rows)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(numbers, window)[first_word[owner] + place]
    deep = np.flatnonzero(repeated_suffixes(suffixes))
    if not len(deep):
        return pd.DataFrame({"doc_id": [], "start": [], "end": []}).astype("int64")
    first = np.flatnonzero(np.r_[True, np.diff(deep) != 1] | np.r_[True, np.diff(owner[deep]) != 0])
    last = np.r_[first[1:], len(deep)] - 1
    begin = rows["start"].to_numpy()[owner[deep]] + place[deep]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[owner[deep[first]]], "start": begin[first], "end": begin[last] + window})


def stretches(places: np.ndarray, names: np.ndarray) -> list[tuple[int, int]]:
    """First and last of neighbouring places with one group name, at most ``STRETCH`` long."""
    if not len(places):
        return []
    cut = np.flatnonzero((np.diff(places) != 1) | (np.diff(names[places]) != 0)) + 1
    out = []
    for part in np.split(places, cut):
        out += [(int(part[i]), int(part[min(i + STRETCH, len(part)) - 1])) for i in range(0, len(part), STRETCH)]
    return out


def remove_repeats(docs: DataFrame, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """Drop every word covered by a run of ``window`` words that also starts anywhere else.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by spaces. Runs are judged on the input. A null text has no
    words, and texts shorter than the window lose none. Rows without an id are
    searched like others. Ids must be unique: rows that share one count as
    separate texts but lose the passages found in any of them.
    """
    return _without_repeats(docs, window, crowded, lambda kept: kept.decode(), "kept string")


def digests(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """As ``remove_repeats``, with the SHA-256 of the remaining words in place of them."""
    return _without_repeats(docs, window, CROWDED, lambda kept: hashlib.sha256(kept).hexdigest(), "kept_sha256 string")


def _without_repeats(docs: DataFrame, window: int, crowded: int, finish, field: str) -> DataFrame:
    own_id = F.col("doc_id").cast("long")
    # Equal texts without an id may share a key, as they lose the same words.
    texts = docs.select(F.coalesce(own_id, F.xxhash64("text")).alias("doc_id"), own_id.isNull().alias("unnamed"), "text")
    wanted = _suffix_groups(texts, window, crowded)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both joins with texts name the same partitioning, so Spark moves the texts once and reads them twice.
    placed = texts.repartition(parts, "doc_id")
    found = placed.join(wanted.drop("n_small"), "doc_id", "left")
    occurrences = wanted.agg(F.sum("n_small")).first()[0] or 0
    groups = max(4 * parts, occurrences // GROUP_RUNS + 1)
    spans = _spans_in_trees(found, window, groups).union(_spans_in_crowds(found, window))
    by_doc = spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def make():
        def work(key, unnamed, text, starts, ends):
            key = None if unnamed else key
            words = (text or "").encode().split()
            if not starts:
                return key, len(words), 0, finish(b" ".join(words))
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(edges, np.minimum(starts, len(words)), 1)
            np.add.at(edges, np.minimum(ends, len(words)), -1)
            keep = np.cumsum(edges[:-1]) == 0
            kept = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
            return key, len(words), len(words) - len(kept), finish(b" ".join(kept))

        return work

    columns = [F.col(c) for c in ("doc_id", "unnamed", "text", "starts", "ends")]
    return map_texts(placed.join(by_doc, "doc_id", "left"), columns, make, f"doc_id long, n_words long, n_removed long, {field}")


def _suffix_groups(texts: DataFrame, window: int, crowded: int) -> DataFrame:
    """Per document the names of its suffix groups that hold a run occurring elsewhere: ``small`` and ``large`` groups.

    ``n_small`` counts the document's occurrences of the runs that name small groups.
    """

    def make():
        def work(key, text):
            hashes = word_hashes((text or "").encode().split())
            if len(hashes) < window:
                return key, [], []
            names, runs = group_names(hashes, window)
            values, counts = np.unique(runs, return_counts=True)
            names = np.unique(names)
            return key, names.view(np.int64).tolist(), counts[np.searchsorted(values, names)].tolist()

        return work

    named = map_texts(texts, [F.col("doc_id"), F.col("text")], make, "doc_id long, names array<long>, counts array<long>")
    named = named.select("doc_id", F.explode(F.arrays_zip("names", "counts")).alias("g")).select("doc_id", F.col("g.names").alias("name"), F.col("g.counts").alias("n"))
    named = written(named, "suffix-names")
    shared = written(named.groupBy("name").agg(F.sum("n").alias("all")).where(F.col("all") > 1), "shared-names")
    kept = named.join(shared, "name")
    pick = lambda large: F.collect_list(F.when((F.col("all") > crowded) == F.lit(large), F.col("name")))
    n_small = F.sum(F.when(F.col("all") <= crowded, F.col("n")))
    return written(kept.groupBy("doc_id").agg(pick(False).alias("small"), pick(True).alias("large"), n_small.alias("n_small")), "suffix-groups")


def _spans_in_trees(found: DataFrame, window: int, groups: int) -> DataFrame:
    """Repeated spans found by sorting the suffixes of all small groups, dealt over ``groups`` sorts."""

    def cut(batches):
        for rows in batches:
            out = []
            for key, text, small in zip(rows["doc_id"], rows["text"], rows["small"], strict=True):
                words = text.encode().split()
                names, _ = group_names(word_hashes(words), window)
                places = np.flatnonzero(np.isin(names, np.asarray(small, dtype=np.int64).view(np.uint64)))
                out += [(int(names[a].view(np.int64)), key, a, b" ".join(words[a : b + window])) for a, b in stretches(places, names)]
            yield pd.DataFrame(out, columns=["name", "doc_id", "start", "words"])

    cuts = found.where(F.size("small") > 0).select("doc_id", "text", "small").mapInPandas(cut, "name long, doc_id long, start long, words binary")

    return cuts.groupBy(F.pmod(F.xxhash64("name"), F.lit(groups)).alias("group")).applyInPandas(lambda rows: repeated_spans(rows, window), "doc_id long, start long, end long")


def _spans_in_crowds(found: DataFrame, window: int) -> DataFrame:
    """Repeated spans of the large groups, whose suffixes are counted by their whole first ``window`` words."""

    def make():
        def work(key, text, large):
            words = text.encode().split()
            names, _ = group_names(word_hashes(words), window)
            places = np.flatnonzero(np.isin(names, np.asarray(large, dtype=np.int64).view(np.uint64))).tolist()
            line = b" ".join(words)
            begins = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
            return key, places, [xxhash.xxh3_128_digest(line[begins[p] : begins[p + window] - 1]) for p in places]

        return work

    large = found.where(F.size("large") > 0)
    suffixes = map_texts(large, [F.col("doc_id"), F.col("text"), F.col("large")], make, "doc_id long, start array<long>, prefix array<binary>")
    suffixes = suffixes.select("doc_id", F.explode(F.arrays_zip("start", "prefix")).alias("s")).select("doc_id", "s.start", "s.prefix")
    # Stored, so that Spark knows its size and can split a very frequent prefix when it joins.
    repeated = written(suffixes.groupBy("prefix").count().where("count > 1").select("prefix"), "repeated-prefixes")
    return suffixes.join(repeated, "prefix").select("doc_id", "start", (F.col("start") + window).alias("end"))
