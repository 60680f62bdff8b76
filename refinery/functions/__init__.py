"""Column expressions: missing markers, legacy number parsing, list splitting."""

from refinery.functions.values import (
    INTEGER_TEXT,
    MISSING,
    double_text,
    fold,
    literal_pattern,
    missing_to_null,
    number_value,
    only_chars,
    parse_decimal,
    parse_integral,
    split_list,
    typed,
)

__all__ = [
    "INTEGER_TEXT",
    "MISSING",
    "double_text",
    "fold",
    "literal_pattern",
    "missing_to_null",
    "number_value",
    "only_chars",
    "parse_decimal",
    "parse_integral",
    "split_list",
    "typed",
]
