"""Repair values that break a rule with the one valid value that another system has."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.rules import column
from tableaudit.operators.compare import match_keys


def repair_values(df: DataFrame, other: DataFrame, key: str, other_key: str, breaks: Mapping[str, Column]) -> DataFrame:
    """``df`` with breaking values replaced, ``repaired_columns`` and ``open_columns`` (still breaking).

    ``breaks`` says for a column when its value breaks a rule, in either
    table. A value is replaced if the rows of ``other`` with the same key hold
    exactly one distinct valid one; NULL and '' never are. The other table is
    reduced to one row per key, so no row of ``df`` is multiplied; rows
    without a key don't take part in the join.
    """
    names = [c for c in df.columns if c in breaks]
    my_key, their_key = match_keys(df, other, key, other_key)

    def valid(c: str) -> Column:
        value = F.when(~breaks[c] & (column(c) != F.lit("")), column(c))
        return F.struct(F.min(value).alias("low"), F.max(value).alias("high"))

    held = other.where(their_key.isNotNull()).groupBy(their_key.alias("__there"))
    offers = held.agg(F.struct(F.lit(0).alias("__none"), *[valid(c).alias(c) for c in names]).alias("__offer"))
    rows = df.withColumn("__key", my_key)
    keyed = rows.where("__key IS NOT NULL").join(offers, F.col("__key") == F.col("__there"), "left").drop("__there")
    rest = rows.where("__key IS NULL").withColumn("__offer", F.lit(None).cast(offers.schema["__offer"].dataType))
    both = keyed.unionByName(rest)

    def offered(c: str) -> Column:
        low, high = F.col("__offer")[c]["low"], F.col("__offer")[c]["high"]
        return F.when(breaks[c] & (low == high), low)

    def listed(flags: Sequence[Column]) -> Column:
        return F.array_compact(F.array(*[F.when(f, F.lit(c)) for f, c in zip(flags, names)]).cast("array<string>"))

    values = [F.coalesce(offered(c), column(c)).alias(c) if c in breaks else column(c) for c in df.columns]
    return both.select(
        *values,
        listed([offered(c).isNotNull() for c in names]).alias("repaired_columns"),
        listed([breaks[c] & offered(c).isNull() for c in names]).alias("open_columns"),
    )
