"""Pattern matches with their places, as column expressions.

A span is a struct of ``start``, ``rank``, ``end``, ``kind``, ``value`` and ``before``, the
text just before it; places are code points with an exclusive end, and sorting spans orders
them by start, then by kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,before:string>"
#: Running totals restart at every so many elements, so that a long array costs little more than a pass over it.
PIECE = 64
#: How many characters before a match are kept with it.
REACH = 40


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and in whatever loops it is used."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an integer array, what ``combine`` makes of zero and all elements before it."""

    def totals(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(PIECE))
        heads = F.aggregate(firsts, F.array(F.lit(0)), lambda known, at: F.array_append(known, F.aggregate(F.slice(items, at, F.lit(PIECE)), F.element_at(known, -1), combine)))

        def total(known: Column) -> Column:
            return F.transform(items, lambda _, i: F.aggregate(F.slice(items, i - i % PIECE + 1, i % PIECE), F.get(known, F.floor(i / PIECE).cast("int")), combine))

        return bound(heads, total)

    return bound(numbers, totals)


def find_spans(text: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost non-overlapping matches of a pattern in a text; ``keep`` drops matches by their value.

    The text is split at the matches, so a match's place is the length of what
    lies before it; ``before`` holds its last ``REACH`` characters, though none
    beyond the fourth match before. The work grows with the text and its number
    of matches. Repeated groups in patterns must be possessive: others can
    exhaust the regular-expression engine's stack on very long matches.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value")), lambda p: p["value"].isNotNull())

    def spans(parts: Column, ends: Column) -> Column:
        def span(part: Column, i: Column) -> Column:
            earlier = [F.coalesce(F.concat(F.right(F.get(parts, i - k)["gap"], F.lit(REACH)), F.get(parts, i - k)["value"]), F.lit("")) for k in (4, 3, 2, 1)]
            begin = F.get(ends, i) + F.length(part["gap"])
            before = F.right(F.concat(*earlier, F.right(part["gap"], F.lit(REACH))), F.lit(REACH))
            return F.struct(
                begin.alias("start"), F.lit(rank).alias("rank"), (begin + F.length(part["value"])).alias("end"),
                F.lit(kind).alias("kind"), part["value"].alias("value"), before.alias("before"),
            )

        return F.transform(parts, span)

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["value"]))
        return bound(running(sizes, lambda total, size: total + size), lambda ends: spans(parts, ends))

    found = bound(parts, placed)
    return F.when(text.rlike(pattern), F.filter(found, lambda s: keep(s["value"])) if keep else found).otherwise(no_spans())


def in_order(*spans: Column) -> Column:
    """Several arrays of spans as one, by start and then kind."""
    return F.array_sort(F.concat(*spans))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlaps(spans: Column, span: Column) -> Column:
    """Whether a span shares a character with one of ``spans``, which are in order and don't overlap each other.

    Of those that start before the span ends, only the last can reach furthest; it is found by halving steps.
    """
    steps = F.array(*[F.lit(1 << k) for k in range(30, -1, -1)])
    before = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(spans, n + (step - 1))["start"] < span["end"], n + step).otherwise(n))
    return F.coalesce(F.get(spans, before - 1)["end"] > span["start"], F.lit(False))


def replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """A text with ``mark(span)`` in place of each span; of spans that overlap, which must be in order, the first leaves the mark."""
    block = 1024
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / block).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / block).cast("int") - first + 1), "")
        return F.substring(near, start % block + 1, end - start)

    def joined(blocks: Column, reached: Column) -> Column:
        piece = lambda s, i: F.when(s["start"] >= F.get(reached, i), F.concat(between(blocks, F.get(reached, i), s["start"]), mark(s))).otherwise("")
        rest = between(blocks, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    ends = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    return F.when(F.size(spans) > 0, bound(blocks, lambda b: bound(ends, lambda e: joined(b, e)))).otherwise(text)
