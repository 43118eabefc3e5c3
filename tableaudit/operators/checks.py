"""One-table checks and their summaries.

A check is a boolean ``Column`` that is true for an offending row and never
NULL. ``violations`` keeps the offending rows with every input column;
the summaries count them in one aggregate, so a whole check needs a single
scan of the input. Counts use ``count_if`` so an empty input gives zeros,
not NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions import rules as R


@dataclass(eq=False)
class Rule:
    """A named check on one column: ``violation`` is true for an offending row."""

    name: str
    column: str
    violation: Column

    @classmethod
    def missing(cls, name: str, column: str) -> Rule:
        return cls(name, column, R.missing(R.column(column)))

    @classmethod
    def not_numeric(cls, name: str, column: str, pattern: str = R.NUMERIC_PATTERN) -> Rule:
        return cls(name, column, R.not_numeric(R.column(column), pattern))

    @classmethod
    def wrong_length(
        cls, name: str, column: str, n: int, unit: str = "utf16", nulls: str = "violation"
    ) -> Rule:
        return cls(name, column, R.wrong_length(R.column(column), n, unit, nulls))


def _require(df: DataFrame, *columns: str) -> None:
    missing_cols = [c for c in columns if c not in df.columns]
    if missing_cols:
        raise ValueError(f"column(s) {missing_cols} not in {df.columns}")


def violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true, with every input column."""
    return df.where(predicate)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is SQL NULL; '' and blanks are values."""
    _require(df, column)
    return violations(df, R.missing(R.column(column)))


def non_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows that have a value in ``column`` ('' included)."""
    _require(df, column)
    return df.where(R.column(column).isNotNull())


def non_numeric_rows(df: DataFrame, column: str, pattern: str = R.NUMERIC_PATTERN) -> DataFrame:
    """Rows whose ``column`` is present and not in the numeric format."""
    _require(df, column)
    return violations(df, R.not_numeric(R.column(column), pattern))


def wrong_length_rows(
    df: DataFrame, column: str, n: int, unit: str = "utf16", nulls: str = "violation"
) -> DataFrame:
    """Rows whose ``column`` is not exactly ``n`` long (NULL counts unless skipped)."""
    _require(df, column)
    return violations(df, R.wrong_length(R.column(column), n, unit, nulls))


def null_summary(df: DataFrame, column: str) -> DataFrame:
    """One row: ``total_rows`` and ``violation_rows`` (NULL values)."""
    _require(df, column)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(R.missing(R.column(column))).alias("violation_rows"),
    )


def numeric_summary(df: DataFrame, column: str, pattern: str = R.NUMERIC_PATTERN) -> DataFrame:
    """One row: ``total_rows``, ``null_rows`` and ``violation_rows``."""
    _require(df, column)
    c = R.column(column)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(c.isNull()).alias("null_rows"),
        F.count_if(R.not_numeric(c, pattern)).alias("violation_rows"),
    )


def length_summary(
    df: DataFrame, column: str, n: int, unit: str = "utf16", nulls: str = "violation"
) -> DataFrame:
    """One row: ``violation_rows`` of the length rule."""
    _require(df, column)
    return df.agg(F.count_if(R.wrong_length(R.column(column), n, unit, nulls)).alias("violation_rows"))


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` and ``column_count``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the choice is repeatable.

    An ordered preview plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its best ``n`` rows, so there is no global sort.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def row_flags(df: DataFrame, rules: Iterable[Rule], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus one never-NULL flag per rule, in one projection."""
    return df.select(*[R.column(k) for k in keep], *[r.violation.alias(r.name) for r in rules])


def rule_failures(df: DataFrame, rules: Iterable[Rule], keep: Sequence[str]) -> DataFrame:
    """One row per input row and failed rule: ``rule``, ``keep`` columns and ``value``.

    All rules are evaluated in the same pass; the failures of a row are
    emitted with ``inline`` over a filtered array, so the input is read once.
    """
    rules = list(rules)
    tagged = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                r.violation.alias("failed"),
                R.column(r.column).cast("string").alias("value"),
            )
            for r in rules
        ]
    )
    failed = F.filter(tagged, lambda x: x["failed"])
    return df.select(*[R.column(k) for k in keep], F.inline(failed)).select(
        "rule", *[R.column(k) for k in keep], "value"
    )


def rule_counts(df: DataFrame, rules: Iterable[Rule], by: Sequence[Column]) -> DataFrame:
    """Rows and failures per rule for each group of ``by``.

    Grouped counting aggregates partially before the shuffle, so a hot group
    (one region holding a large share of rows) reaches the exchange as one
    partial row per task.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(r.violation).alias(f"{r.name}_rows") for r in rules],
    )
