"""Scalar expressions that turn delivered text into typed values.

Every function returns a Spark ``Column`` built from built-in expressions, so
the work stays inside whole-stage code generation on the executors. None of
them raises on bad input, whether ANSI mode is on or off: junk becomes NULL.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two characters backslash and capital N: the delivery's marker for "missing".
MISSING = "\\N"

# Optional sign, digits, optional '.' and fraction: legacy integer text.
INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
# Optional sign, then '.' and an optional fraction: legacy integer text worth 0.
BARE_FRACTION_TEXT = r"^[+-]?\.[0-9]*$"


def as_column(c: Column | str) -> Column:
    """A column given by name or already a column."""
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str, marker: str = MISSING) -> Column:
    """The whole value equal to ``marker`` (case-sensitive, untrimmed) becomes NULL.

    The comparison is made on the text form, so a column that is already
    numeric passes through unchanged instead of failing an ANSI cast.
    """
    c = as_column(c)
    return F.when(c.cast("string") == F.lit(marker), F.lit(None)).otherwise(c)


def only_chars(t: Column, chars: str) -> Column:
    """True when ``t`` holds no character outside ``chars`` (no regex needed)."""
    return F.translate(t, chars, "") == ""


def parse_integral(c: Column | str, target: str = "int") -> Column:
    """Integer parse with truncation toward zero, as Spark's non-ANSI cast does.

    The text is trimmed of spaces. ``12.7`` gives 12, ``-3.9`` gives -3, ``.5`` and
    ``5.`` give 0 and 5, ``+30`` gives 30. Anything else (``1e3``, ``1,200``,
    ``n/a``) and values beyond the target's range give NULL.

    Plain signed digits take a cast; only text with a point is matched
    against the legacy patterns, so the common case runs no regular
    expression.
    """
    t = F.trim(as_column(c).cast("string"))
    whole = F.regexp_extract(t, INTEGER_TEXT, 1)
    legacy = F.when(t.rlike(BARE_FRACTION_TEXT), F.lit(0).cast(target)).otherwise(
        F.when(whole != "", whole.try_cast(target))
    )
    fast = F.when(only_chars(t, "0123456789+-"), t.try_cast(target))
    return F.coalesce(fast, F.when(t.contains("."), legacy))


def parse_decimal(c: Column | str, target: str = "double") -> Column:
    """Decimal parse: optional sign, digits, optional fraction, or a bare fraction.

    The text is trimmed of spaces. ``7,5``, ``NaN``, ``3e4`` and ``\\N`` give NULL;
    out-of-range values such as ``10.01`` are kept. Among texts made only of
    digits, signs and points, the number parser accepts exactly those of
    this form, so a character check stands in for a pattern match.
    """
    t = F.trim(as_column(c).cast("string"))
    return F.when(only_chars(t, "0123456789.+-") & (t != ""), t.try_cast(target))


def number_value(c: Column | str) -> Column:
    """The double value of text that, trimmed, is a decimal number with optional
    sign, fraction and exponent; NULL for anything else. Used for summary
    statistics of text columns."""
    t = F.trim(as_column(c).cast("string"))
    return F.when(only_chars(t, "0123456789.+-eE") & (t != ""), t.try_cast("double"))


def typed(c: Column | str, data_type: str, marker: str = MISSING) -> Column:
    """Clean one delivered column into ``data_type``.

    ``int``/``bigint``/``smallint``/``tinyint`` use :func:`parse_integral`,
    ``double``/``float`` use :func:`parse_decimal`, ``string`` only maps the
    missing marker to NULL, and any other type is a ``try_cast`` of the
    marker-cleaned value. Expressions for a column named by text are built
    once and reused: they are unresolved, so any DataFrame can take them.
    """
    if isinstance(c, str):
        return _typed_by_name(c, data_type.lower(), marker)
    return _typed(c, data_type.lower(), marker)


@functools.lru_cache(maxsize=4096)
def _typed_by_name(name: str, kind: str, marker: str) -> Column:
    return _typed(F.col(name), kind, marker)


def _typed(c: Column, kind: str, marker: str) -> Column:
    if kind in ("int", "integer", "bigint", "long", "smallint", "short", "tinyint", "byte"):
        return parse_integral(missing_to_null(c, marker), kind)
    if kind in ("double", "float"):
        return parse_decimal(missing_to_null(c, marker), kind)
    if kind == "string":
        return missing_to_null(c, marker).cast("string")
    return missing_to_null(c, marker).try_cast(kind)


def fold(c: Column | str) -> Column:
    """White space of any kind trimmed at both ends and letters lower-cased, for near-match checks."""
    return F.lower(F.regexp_replace(as_column(c), r"^\s+|\s+$", ""))


# Characters with a meaning in Java regular expressions.
_REGEX_META = frozenset("\\^$.|?*+()[]{}")


def literal_pattern(separator: str) -> str:
    """A Java regular expression that matches ``separator`` literally."""
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in separator)


def split_list(c: Column | str, separator: str = ",") -> Column:
    """Split text at every ``separator``, keeping order, spaces and empty tokens.

    NULL stays NULL; the separator is matched literally even when it is a
    regular-expression metacharacter.
    """
    return F.split(as_column(c), literal_pattern(separator), -1)


def double_text(c: Column | str) -> Column:
    """A double as text in plain positional form with at least one decimal
    (``10.0``, ``6.6``, ``99999999999.0``), never in scientific notation."""
    c = as_column(c)
    plain = c.cast("string")
    # Java renders large and tiny magnitudes as 1.0E10; rewrite those through a
    # decimal, whose text is positional, and trim the padding zeros.
    via_decimal = F.regexp_replace(
        F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    return F.when(plain.contains("E"), F.coalesce(via_decimal, plain)).otherwise(plain)
