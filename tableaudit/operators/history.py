"""Histories from repeated exports: versions of a record, and the periods in which a check failed.

Rows of a key are compared with the row before or after them in time. One key
may hold much of a table, so its rows are ordered one UTC day at a time, and
each day only looks up the nearest row of the days around it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.rules import column, utc_day
from tableaudit.session import materialize


def beside(rows: DataFrame, keys: Sequence[str], at: str, value: Column, name: str, later: bool = False) -> DataFrame:
    """Add ``name``: the ``value`` of the key's row before this one in ``at`` order, or ``later`` after it.

    No two rows share ``keys`` and ``at``, and none of these nor ``value`` is
    NULL; ``name`` is NULL where there is no such row. Rows are dealt out by
    key and day once, for the order within a day and for the nearest row of
    each day alike; only days with others beside them are joined back.
    """
    place = [*[column(k) for k in keys], F.col("__day")]
    # Without the filter, the two uses below would differ in one and be shuffled apart.
    dated = rows.withColumn("__day", utc_day(at)).where(reduce(and_, [c.isNotNull() for c in place])).repartition(*place)
    nearest = (F.min_by if later else F.max_by)(value, at)
    days = dated.groupBy(*keys, "__day").agg(nearest.alias("__nearest"))
    day, time = (F.desc("__day"), F.desc(at)) if later else (F.asc("__day"), F.asc(at))
    beyond = days.select(*keys, "__day", F.lag("__nearest").over(Window.partitionBy(*keys).orderBy(day)).alias("__beyond")).where("__beyond IS NOT NULL")
    within = F.lag(value).over(Window.partitionBy(*keys, "__day").orderBy(time))
    found = dated.withColumn("__within", within).join(beyond, [*keys, "__day"], "left")
    return found.select(*rows.columns, F.coalesce("__within", "__beyond").alias(name))


def versions(df: DataFrame, key: str, at: str, content: Sequence[str]) -> DataFrame:
    """``key``, ``content`` (a struct), ``valid_from``: one row per version of each key.

    Successive rows of a key with equal contents, NULL equal to NULL, are one
    version; content that comes back after a change is a new one. Of several
    rows at one time the smallest content counts (in column order, NULL
    first, text in binary order). Rows without a key or a time are left out.
    """
    known = df.where(column(key).isNotNull() & column(at).isNotNull())
    states = known.groupBy(column(key).alias(key), column(at).alias("valid_from")).agg(F.min(F.struct(*[column(c) for c in content])).alias("content"))
    compared = beside(materialize(states, "states"), [key], "valid_from", F.col("content"), "__before")
    return compared.where(F.col("__before").isNull() | ~F.col("content").eqNullSafe(F.col("__before"))).drop("__before")


def history(df: DataFrame, key: str, at: str, content: Sequence[str]) -> DataFrame:
    """Every version with its content, ``valid_from`` and ``valid_to`` (NULL for the key's last)."""
    found = materialize(versions(df, key, at, content), "versions")
    ended = beside(found, [key], "valid_from", F.col("valid_from"), "valid_to", later=True)
    return ended.select(column(key), "content.*", "valid_from", "valid_to")


def failure_periods(df: DataFrame, key: str, at: str, rules: Mapping[str, Column]) -> DataFrame:
    """``rule``, ``key``, ``opened_at`` and ``closed_at``: when each rule began to fail for a key, and when it passed again.

    A rule fails at a time if any of the key's rows of that time fails it.
    ``closed_at`` is NULL while it still fails.
    """
    known = df.where(column(key).isNotNull() & column(at).isNotNull())
    states = known.groupBy(column(key).alias(key), column(at).alias("opened_at")).agg(*[F.max(bad).alias(f"__{i}") for i, bad in enumerate(rules.values())])
    # All rules of a time stay in one row until it is known which of them changed.
    each = materialize(states.select(column(key), "opened_at", F.struct(*[f"__{i}" for i in range(len(rules))]).alias("__failed")), "rule-states")
    compared = beside(each, [key], "opened_at", F.col("__failed"), "__before")
    flags = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"__failed.__{i}").alias("failed"), F.col(f"__before.__{i}").alias("before")) for i, rule in enumerate(rules)])
    changed = compared.select(column(key), "opened_at", F.inline(flags)).where(F.col("failed") != F.coalesce("before", F.lit(False)))
    changes = materialize(changed.drop("before"), "rule-changes")
    closed = beside(changes, ["rule", key], "opened_at", F.col("opened_at"), "closed_at", later=True)
    return closed.where("failed").select("rule", column(key), "opened_at", "closed_at")
