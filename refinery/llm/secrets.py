"""Secret scans with corpus-wide ownership frequency.

A credential that many owners have in their repositories is an example copied
from documentation, and so is one that its owners keep in very many repositories.
One that few have may be live, if it looks drawn at random and not typed as a
placeholder. Candidates are found by patterns, hashed, and counted by distinct
repositories and owners over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.spans import count_kind, find_spans, in_order, listed
from refinery.llm.texts import written

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Credentials with a provider's or format's own mark: forge and chat tokens, signed web tokens, key headers.
PROVIDER = (
    r"gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}"
    r"|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
)
#: A value held by this many owners is taken for a copied example.
EXAMPLE_OWNERS = 3
#: So is one held in this many repositories, whoever owns them: forks and copies of one tutorial.
EXAMPLE_REPOSITORIES = 20
#: A live credential has at least this many different characters, and no run of one character this long.
LEAST_DIFFERENT = 6
FILLER = r"(.)\1{4}"
#: Words that stand where a credential shall be filled in.
PLACEHOLDER = r"(?i)example|change_?me|placeholder|your[_-]|dummy|redacted|xxxx|^(?:none|null|true|false|required|optional)$"


def candidates(text: Column) -> Column:
    """Every candidate of a text as spans, ordered by start; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    return in_order(
        find_spans(text, ASSIGNMENT, "assign", 0, lambda value: F.length(F.regexp_extract(value, ASSIGNMENT, 1)) >= 6),
        find_spans(text, ACCESS_KEY, "access", 1),
        find_spans(text, HEX, "hex", 2),
        find_spans(text, PROVIDER, "provider", 3),
    )


def _credential(span: Column) -> Column:
    """The credential itself, without the name it is assigned to."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGNMENT, 1)).otherwise(span["value"])


def looks_random(value: Column) -> Column:
    """Whether a credential looks generated: varied characters, more than plain letters, and no placeholder's words."""
    varied = F.size(F.array_distinct(F.split(value, ""))) >= LEAST_DIFFERENT
    return varied & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(FILLER) & ~value.rlike(PLACEHOLDER)


def scan(
    docs: DataFrame, repository: str = "source", owner: str = "source",
    example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Secrets of every document, told apart by who else holds them and by their look.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans`` with a ``verdict``
    each, in order. It is ``example`` if at least ``example_owners`` owners or
    ``example_repositories`` repositories hold the same credential, else ``live`` if
    it looks random (key headers always do), else ``placeholder``. A null owner or
    repository counts as one more. Provider-marked credentials are listed only if
    live; the other kinds always. Texts leave no copy: only spans with hashed
    credentials are stored.
    """
    hidden = lambda s: s.withField("random", s["value"].startswith("-----BEGIN") | looks_random(_credential(s))).withField("value", F.sha2(_credential(s), 256)).dropFields("before")
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.transform(candidates(F.col("text")), hidden).alias("candidates"),
    )
    found = written(found, "secrets")
    each = found.where(F.size("candidates") > 0).select("row", "repository", "owner", F.explode("candidates").alias("span")).withColumn("value", F.col("span.value"))
    holders = each.select("value", "repository", "owner").distinct()
    spread = holders.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    widely = (F.col("owners") >= example_owners) | (F.col("repositories") >= example_repositories)
    examples = written(spread.where(widely).select("value", F.lit(True).alias("copied")), "secret-examples")
    verdict = F.when(F.col("copied"), "example").when(F.col("span.random"), "live").otherwise("placeholder")
    judged = each.join(examples, "value", "left").withColumn("span", F.col("span").dropFields("value", "random").withField("verdict", verdict))
    listed_ones = judged.where((F.col("span.kind") != "provider") | (F.col("span.verdict") == "live"))
    by_row = listed_ones.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    none = F.array().cast(by_row.schema["spans"].dataType)
    return found.join(by_row, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def digests(found: DataFrame) -> DataFrame:
    """Counts, digest and list of each document's spans, and how many have each verdict."""
    base = F.filter("spans", lambda s: s["kind"] != "provider")
    judged = lambda verdict: F.size(F.filter("spans", lambda s: s["verdict"] == verdict)).cast("long").alias(f"n_{verdict}")
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        *[judged(verdict) for verdict in ("live", "example", "placeholder")],
    )
