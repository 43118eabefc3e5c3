"""Value rules.

Each function returns a ``Column`` so that it runs inside whole-stage
codegen; no Python is evaluated per row.

The numeric format is deliberately strict: a value passes when the *whole*
text is two or more ASCII digits, or ASCII digits, one dot and ASCII digits.
So ``7``, ``''``, ``' 12'``, ``'12\\n'``, ``'-12'``, ``'1e5'``, ``'1,000'``,
``'.5'`` and full-width digits all fail. ``\\z`` (not ``$``) anchors the end,
because ``$`` would accept a trailing line break.

Lengths are counted in UTF-16 code units by default (a character above
U+FFFF counts two), which is how spreadsheet tools and Java count them;
``unit="codepoint"`` counts Unicode code points instead. Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_PATTERN = r"\A(?:[0-9]{2,}|[0-9]+\.[0-9]+)\z"

# Integer keys written as text: optional sign and ASCII digits, after
# removing surrounding spaces.
INTEGER_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"

_DIGITS = "0123456789"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

MICROS_PER_DAY = 86_400_000_000


def column(name: str) -> Column:
    """The column called ``name``, quoted, so dots and spaces in spreadsheet headers are safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def _col(c: str | Column) -> Column:
    return column(c) if isinstance(c, str) else c


def is_numeric_text(c: str | Column, pattern: str = NUMERIC_PATTERN) -> Column:
    """True when the text is in the numeric format, NULL for NULL."""
    return _col(c).cast("string").rlike(pattern)


def text_length(c: str | Column, unit: str = "utf16") -> Column:
    """Length of the text in UTF-16 code units or in code points."""
    s = _col(c).cast("string")
    if unit == "utf16":
        return (F.octet_length(F.encode(s, "UTF-16BE")) / F.lit(2)).cast("int")
    if unit == "codepoint":
        return F.length(s)
    raise ValueError(f"unit must be 'utf16' or 'codepoint', not {unit!r}")


def has_length(c: str | Column, n: int, unit: str = "utf16") -> Column:
    """True when the text is exactly ``n`` long; false otherwise, NULL included."""
    if n is None or int(n) < 0:
        raise ValueError(f"length must be a non-negative integer, not {n!r}")
    return F.coalesce(text_length(c, unit) == F.lit(int(n)), F.lit(False))


def null_safe_equal(left: str | Column, right: str | Column) -> Column:
    """True when both values are equal or both NULL; never NULL."""
    return _col(left).eqNullSafe(_col(right))


def missing(c: str | Column) -> Column:
    """Violation of the missing-value rule: only SQL NULL counts."""
    return _col(c).isNull()


def not_numeric(c: str | Column, pattern: str = NUMERIC_PATTERN) -> Column:
    """Violation of the numeric rule: present and not in the numeric format."""
    return _col(c).isNotNull() & ~is_numeric_text(c, pattern)


def wrong_length(c: str | Column, n: int, unit: str = "utf16", nulls: str = "violation") -> Column:
    """Violation of the length rule.

    ``nulls="violation"`` counts a NULL as a violation; ``nulls="skip"``
    leaves NULLs out.
    """
    bad = ~has_length(c, n, unit)
    if nulls == "violation":
        return bad
    if nulls == "skip":
        return _col(c).isNotNull() & bad
    raise ValueError(f"nulls must be 'violation' or 'skip', not {nulls!r}")


def value_shape(c: str | Column) -> Column:
    """Shape of a text: ASCII digits become '9', ASCII letters 'A'.

    Every other character, full-width digits and spaces included, stays.
    """
    return F.translate(_col(c).cast("string"), _DIGITS + _LETTERS, "9" * 10 + "A" * 52)


def integer_key(c: str | Column) -> Column:
    """A text key read as an integer: surrounding spaces removed, then a
    decimal integer that fits a BIGINT. Anything else gives NULL, so it
    matches nothing in a join."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), t.try_cast("bigint"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
