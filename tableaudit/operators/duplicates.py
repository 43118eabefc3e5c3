"""Repeated keys and rows, conflicting versions and the latest version per key.

Every operator here is an aggregation, never a window over the key: a key
that holds a large share of the rows is reduced by the partial aggregate
before the shuffle instead of being sorted inside one task. Grouping treats
NULL as equal to NULL, which is what "rows equal in every column" means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.rules import column

_LONG_MAX = 9_223_372_036_854_775_807


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on two or more rows: ``row_count`` and ``distinct_rows`` (over all columns)."""
    distinct_rows = df.where(column(key).isNotNull()).groupBy(*[column(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return (
        distinct_rows.groupBy(column(key))
        .agg(F.sum("__n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


def exact_duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Each distinct row that occurs two or more times, with its number of copies."""
    return df.groupBy(*[column(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(copies)).where(column(copies) >= 2)


def _differs(c: str) -> Column:
    col = column(c)
    some_null = (F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))
    return some_null | (F.min(col) != F.max(col))


def conflicting_versions(df: DataFrame, key: str, content: Sequence[str]) -> DataFrame:
    """Keys whose rows hold two or more distinct contents.

    ``versions`` counts the distinct contents (NULL equal to NULL);
    ``differing_columns`` names the content columns holding more than one
    distinct value, in the order given. Each column is tested with
    count/min/max, so no group is ever collected into a list.
    """
    content = list(content)
    versions = df.where(column(key).isNotNull()).select(column(key), *[column(c) for c in content if c != key]).distinct()
    flags = [F.when(_differs(c), F.lit(c)) for c in content]
    return (
        versions.groupBy(column(key))
        .agg(F.count(F.lit(1)).alias("versions"), F.array_compact(F.array(*flags)).alias("differing_columns"))
        .where(F.col("versions") >= 2)
    )


def latest_rows(df: DataFrame, key: str, timestamp: str, tie_break: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the one with the greatest ``timestamp``.

    Rows tied on the timestamp are ordered by ``tie_break`` (ascending, NULL
    first, text in binary order) and the smallest wins. The choice is a
    ``min`` over a struct whose first field is the negated timestamp, so it
    aggregates partially and depends on values only, never on arrival order.
    """
    ts = column(timestamp)
    neg = F.when(ts.isNull(), F.lit(_LONG_MAX)).otherwise(-F.unix_micros(ts))
    others = [c for c in df.columns if c not in (timestamp,) and c not in tie_break]
    best = F.min(F.struct(neg.alias("__neg"), *[column(c) for c in tie_break], *[column(c) for c in others], ts.alias("__ts")))
    picked = df.where(column(key).isNotNull()).groupBy(column(key).alias("__key")).agg(best.alias("__b"))
    return picked.select(*[F.col("__b")[c].alias(c) if c != timestamp else F.col("__b")["__ts"].alias(c) for c in df.columns])
