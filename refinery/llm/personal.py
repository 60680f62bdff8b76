"""Personal data found by weakly supervised labelers.

Strict patterns find most addresses, numbers and cards. Looser patterns propose
further spans, such as phone numbers without a country code, and labelers vote
on every candidate: its format, a gazetteer of known endings, prefixes and
codes, and cue words in its context. Expectation-maximisation estimates from
all votes how reliable each labeler is for each kind. A classifier trained on the
resulting probabilities decides about the looser candidates; besides the votes it
sees what no labeler votes on, such as how a candidate is introduced. Everything
runs as column expressions; only counts of patterns reach the driver.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.spans import bound, count_kind, find_spans, in_order, listed, no_spans, overlaps, replaced
from refinery.llm.texts import written

LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Looser candidates: addresses spelled out against harvesting, phone numbers without a country
#: code, and grouped account numbers that begin with a country.
SPELLED_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}+(?:\x20?[(\[]dot[)\]]\x20?[A-Za-z0-9-]{2,63}+){1,4}+"
LOCAL_PHONE = r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}){3,7}+(?:\x20[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
KINDS = ("email", "ip", "card", "phone", "spelled_email", "local_phone", "account")
STRICT = KINDS[:4]

BYTE_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: Known endings of host names, first digits of card issuers, calling and area codes, assigned host addresses, and countries with grouped accounts.
GAZETTEER = (
    r"(?i)(?:\.|dot[)\]]\x20?)(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|us|ch|at|nl)$"
    r"|^(?:3[47]|4|5[1-5]|6011|65)[0-9\x20-]{12,}$"
    r"|^\+(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
    r"|^\(?[2-9][0-9]{2}[)\x20.-]+[2-9]"
    r"|^(?:[1-9]|[1-9][0-9]|1[0-9]{2}|2[01][0-9]|22[0-3])(?:\.[0-9]+){3}$"
    r"|^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL|PT)[0-9]{2}\x20"
)
CONTEXT = r"(?i)(?:e-?mail|mail|contact|kontakt|contacto|phone|tel|call|mobile|fax|card|carte|karte|tarjeta|iban|konto|account|host|server|addr)"
#: What introduces a value, and what introduces a number that counts or names something else.
INTRODUCED = r"[:=(<]\s*$"
NUMBERED = r"(?i)(?:#|\b(?:no|nr|number|order|invoice|version|section|part|item|ref|isbn|id))\W*$"
LABELERS = 3
FEATURES = 3
ROUNDS = 30


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether 14 to 19 digits have a valid check digit."""
    digits = F.reverse(_digits(value))
    size = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(1), F.least(size, F.lit(20))), F.lit(0), add)
    return F.when(size.between(14, 19), total % 10 == 0).otherwise(F.lit(False))


def strict_spans(text: Column) -> dict[str, Column]:
    """Spans of each strict kind; those of one kind don't overlap, those of different kinds may."""
    return {
        "email": F.when(text.contains("@"), find_spans(text, EMAIL, "email", 0)).otherwise(no_spans()),
        "ip": find_spans(text, IP, "ip", 1, lambda v: v.rlike(BYTE_PARTS)),
        "card": find_spans(text, CARD, "card", 2, _luhn),
        "phone": F.when(text.contains("+"), find_spans(text, PHONE, "phone", 3, lambda v: F.length(_digits(v)).between(10, 15))).otherwise(no_spans()),
    }


def loose_spans(text: Column) -> Column:
    """Further candidates, to be judged by the labelers."""
    return F.concat(find_spans(text, SPELLED_EMAIL, "spelled_email", 4), find_spans(text, LOCAL_PHONE, "local_phone", 5), find_spans(text, ACCOUNT, "account", 6))


def _bits(*tests: Column) -> Column:
    return sum((F.when(t, 1 << i).otherwise(0) for i, t in enumerate(tests)), F.lit(0))


def _votes(span: Column) -> Column:
    """The labelers' votes on a span, one bit each: format, gazetteer, context."""
    varied = F.length(F.regexp_replace(_digits(span["value"]), r"^(.)\1*", "")) > 0
    form = F.when(span["kind"].isin("email", "spelled_email"), ~span["value"].rlike(r"\.\.|^[.-]")).otherwise(varied)
    return _bits(form, span["value"].rlike(GAZETTEER), span["before"].rlike(CONTEXT))


def _features(span: Column) -> Column:
    """What the classifier sees besides the votes, one bit each: many different characters, introduced as a value, numbered."""
    different = F.size(F.array_distinct(F.split(span["value"], "")))
    return _bits(different >= 8, span["before"].rlike(INTRODUCED), span["before"].rlike(NUMBERED))


def annotate(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``: ``strict`` spans, and ``loose`` candidates that overlap none, all with ``votes`` and ``features``.

    A null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    described = lambda s: s.withField("votes", _votes(s)).withField("features", _features(s)).dropFields("value", "before")

    def judged(spans: Column) -> Column:
        free = lambda s: ~(overlaps(spans["email"], s) | overlaps(spans["ip"], s) | overlaps(spans["card"], s) | overlaps(spans["phone"], s))
        strict = in_order(*[F.transform(spans[kind], described) for kind in STRICT])
        return F.struct(strict.alias("strict"), F.transform(F.filter(spans["loose"], free), described).alias("loose"))

    spans = F.struct(*[found.alias(kind) for kind, found in strict_spans(text).items()], loose_spans(text).alias("loose"))
    return docs.withColumn("found", bound(spans, judged))


def fit(annotated: DataFrame) -> dict[tuple[str, int, int], float]:
    """Probability that a candidate of a kind with given votes and features is personal data.

    Only counts per kind, votes and features, at most 448 rows, reach the driver.
    """
    spans = annotated.select(F.explode(F.concat("found.strict", "found.loose")).alias("s")).groupBy("s.kind", "s.votes", "s.features").count()
    return classify({(r["kind"], r["votes"], r["features"]): r["count"] for r in spans.collect()})


def classify(seen: dict[tuple[str, int, int], int]) -> dict[tuple[str, int, int], float]:
    """Estimate the labelers' reliabilities by expectation-maximisation, then train the final classifier.

    Each labeler votes yes with one rate for true and another for false spans of
    all kinds; each kind has its own share of true spans, strict kinds starting
    near one. The classifier is a logistic regression on kind, votes and
    features, fitted to the estimated probabilities by gradient steps.
    """
    labelers = LABELERS
    counts: dict[tuple[str, int], int] = {}
    for (kind, votes, _), n in sorted(seen.items()):
        counts[kind, votes] = counts.get((kind, votes), 0) + n
    prior = {k: 0.95 if k in STRICT else 0.3 for k in KINDS}
    hit, miss = [0.8] * labelers, [0.3] * labelers
    belief: dict[tuple[str, int], float] = {}
    for _ in range(ROUNDS):
        for kind, votes in counts:
            yes, no = prior[kind], 1 - prior[kind]
            for i in range(labelers):
                voted = votes >> i & 1
                yes *= hit[i] if voted else 1 - hit[i]
                no *= miss[i] if voted else 1 - miss[i]
            belief[kind, votes] = yes / (yes + no)
        true = sum(n * belief[k] for k, n in counts.items())
        false = sum(counts.values()) - true
        for i in range(labelers):
            # A few imagined votes keep rates off 0 and 1, and true spans the likelier ones to get votes.
            hit[i] = (8 + sum(n * belief[k] for k, n in counts.items() if k[1] >> i & 1)) / (10 + true)
            miss[i] = min(hit[i], (3 + sum(n * (1 - belief[k]) for k, n in counts.items() if k[1] >> i & 1)) / (10 + false))
        for kind in prior:
            own = [(n, belief[k]) for k, n in counts.items() if k[0] == kind]
            start = 0.95 if kind in STRICT else 0.3
            prior[kind] = (10 * start + sum(n * b for n, b in own)) / (10 + sum(n for n, _ in own))
    on = lambda name, bits, size: [(name, i) for i in range(size) if bits >> i & 1]
    active = lambda k: [k[0], *on("vote", k[1], labelers), *on("feature", k[2], FEATURES)]
    weights = dict.fromkeys([*KINDS, *on("vote", -1, labelers), *on("feature", -1, FEATURES)], 0.0)
    chance = lambda k: 1 / (1 + math.exp(-sum(weights[f] for f in active(k))))
    mass = {kind: sum(n for k, n in counts.items() if k[0] == kind) for kind in KINDS}
    for _ in range(400):
        for k, n in sorted(seen.items()):
            step = 0.5 * n / mass[k[0]] * (belief[k[:2]] - chance(k))
            for f in active(k):
                weights[f] += step
    return {k: chance(k) for k in product(KINDS, range(1 << labelers), range(1 << FEATURES))}


def decide(annotated: DataFrame, chances: dict[tuple[str, int, int], float], least: float = 0.5) -> DataFrame:
    """Replace ``found`` by ``spans``: all strict ones, and loose ones of at least ``least`` probability, in order."""
    accepted = [":".join(map(str, k)) for k, p in chances.items() if p >= least and k[0] not in STRICT]
    likely = F.filter("found.loose", lambda s: F.concat_ws(":", s["kind"], s["votes"], s["features"]).isin(accepted))
    return annotated.withColumn("spans", F.array_sort(F.concat("found.strict", likely))).drop("found")


def find(docs: DataFrame) -> DataFrame:
    """Personal data of every document: ``doc_id`` and ``spans``, in order. One row per row of ``docs``; no shuffle of texts."""
    found = written(annotate(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).drop("text"), "personal")
    return decide(found, fit(found))


def digests(found: DataFrame) -> DataFrame:
    """Counts, digest and list of each document's spans."""
    strict = F.filter("spans", lambda s: s["kind"].isin(*STRICT))
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in STRICT],
        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    Overlapping spans leave one mark, of the first. A null text stays null, and other columns stay as they are.
    Each text is searched once; rows and their spans are stored until the classifier is trained.
    """
    found = written(annotate(docs.select(F.struct("*").alias("row"), "text")).drop("text"), "personal")
    clean = replaced(F.col("row.text"), F.col("spans"), lambda s: F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))
    return decide(found, fit(found)).select(F.col("row").withField("text", clean).alias("row")).select("row.*")
