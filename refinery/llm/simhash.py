"""Near-duplicates by SimHash fingerprints, searched with Golay-code fuzzy hashing.

Two fingerprints that differ in at most two of 64 bits are cut into three
segments alike. One segment must be equal, and one of the others, in a fixed
turn, differs in at most one bit. That segment is decoded by the perfect binary
Golay code, whose words lie so that every 23-bit value is within three bits of
exactly one of them: the nearest codeword of one value is then within four bits
of the other. So each fingerprint asks with its nearest codewords, is found
under all within four bits (one or six), and every pair within reach meets.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.components import components
from refinery.llm.texts import map_texts, written

SHINGLE = 3
MAX_BITS = 2
SEED = 42
#: Offset and length of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Keys under which more fingerprints lie are searched by leaving out pairs of bits instead.
CROWDED = 4096
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) Golay code.
GENERATOR = 0b110001110101
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 if it has no word.

    A-Z are lower-cased. A bit is set if it is set in over half of the shingles' hashes.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = (b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[start : start + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit values by the generator; codewords have none."""
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def _error_table() -> np.ndarray:
    """For each remainder the bit errors, lightest first, that lead to codewords within four bits; -1 fills up."""
    patterns = [sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)]
    table, used = np.full((2048, 6), -1, dtype=np.int64), [0] * 2048
    for pattern, rest in zip(patterns, syndromes(np.array(patterns, dtype=np.int64)), strict=True):
        table[rest, used[rest]] = pattern
        used[rest] += 1
    return table


def search_keys(prints: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, three rows of six; the first of each six is the one to ask with, -1 fills up."""
    unsigned = prints.view(np.uint64)
    parts = [(unsigned >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    keys = []
    for turn in range(3):
        equal, near = parts[turn], parts[(turn + 1) % 3]
        patterns = errors[syndromes(near)]
        index = (near[:, None] ^ patterns) >> 11
        keys.append(np.where(patterns < 0, -1, (turn << 34) | (equal[:, None] << 12) | index))
    return np.stack(keys, axis=1)


def near_pairs(classes: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Pairs of ``id`` whose ``print``, distinct in ``classes``, differ in at most ``max_bits`` bits.

    Where over ``crowded`` fingerprints lie under one key, these are grouped by
    what is left without each pair of bits: such groups have four members at most
    and together hold every link, so no bucket is compared pair by pair.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the search keys reach {MAX_BITS} bits, not {max_bits}")

    def keyed(batches):
        errors = _error_table()
        for batch in batches:
            prints = batch.column("print").to_numpy(zero_copy_only=False)
            keys = search_keys(prints, errors)
            row, _, place = np.nonzero(keys >= 0)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(row)), "print": prints[row], "key": keys[keys >= 0], "asks": place == 0,
            })

    keys = written(classes.select("id", "print").mapInArrow(keyed, "id long, print long, key long, asks boolean"), "simhash-keys")
    full = written(keys.groupBy("key").count().where(F.col("count") > crowded).select("key"), "simhash-crowded")
    apart = keys.join(full, "key", "left_anti")
    asking = apart.where("asks").select("key", F.col("id").alias("a"), F.col("print").alias("print_a"))
    held = apart.select("key", F.col("id").alias("b"), F.col("print").alias("print_b"))
    differing = F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b")))
    met = asking.join(held, (asking["key"] == held["key"]) & (F.col("a") != F.col("b")) & (differing <= max_bits)).select("a", "b")
    if full.isEmpty() or max_bits == 0:
        return met
    masks = F.array(*[F.lit(_signed(1 << i | 1 << j)) for i in range(64) for j in range(i)])
    members = keys.join(full, "key", "left_semi").select("id", "print").distinct()
    left_out = members.select("id", "print", F.explode(masks).alias("mask"))
    rest = F.col("print").bitwiseAND(F.bitwise_not("mask"))
    groups = left_out.groupBy("mask", rest.alias("rest")).agg(F.collect_list(F.struct("id", "print")).alias("m")).where(F.size("m") > 1)
    pairs = groups.select("m", F.explode("m").alias("x")).select("x", F.explode("m").alias("y")).where("x.id < y.id")
    within = F.bit_count(F.col("x.print").bitwiseXOR(F.col("y.print"))) <= max_bits
    return met.union(pairs.where(within).select("x.id", "y.id").distinct())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def group(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Near-duplicate groups: ``doc_id``, ``print`` and ``component_id``, the smallest id reachable by links.

    Equal fingerprints are one class before the search, so copies never pair up.
    A null text counts as empty; texts without a word have fingerprint 0 and are
    linked like any other. Rows without an id are left out of groups: their
    component is null unless a row with an id has the same fingerprint.
    """
    prints = map_texts(docs, [F.col("doc_id").cast("long"), F.col("text")], lambda: lambda key, text: (key, fingerprint(text, shingle)), "doc_id long, print long")
    prints = written(prints, "simhash")
    classes = written(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "simhash-classes")
    reached = components(near_pairs(classes.where("id IS NOT NULL"), max_bits))
    named = classes.join(reached, F.col("id") == F.col("node"), "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def keep_first(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id; columns stay as they are."""
    copies = group(docs, shingle, max_bits).where("doc_id != component_id").select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies, docs["doc_id"] == F.col("copy_id"), "left_anti")
