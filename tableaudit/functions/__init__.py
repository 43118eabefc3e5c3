"""Value rules as native Spark column expressions."""

from tableaudit.functions.rules import (
    NUMERIC_PATTERN,
    column,
    has_length,
    integer_key,
    is_numeric_text,
    missing,
    not_numeric,
    null_safe_equal,
    text_length,
    utc_day,
    value_shape,
    wrong_length,
)

__all__ = [
    "NUMERIC_PATTERN",
    "column",
    "has_length",
    "integer_key",
    "is_numeric_text",
    "missing",
    "not_numeric",
    "null_safe_equal",
    "text_length",
    "utc_day",
    "value_shape",
    "wrong_length",
]
