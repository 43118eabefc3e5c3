"""Two-table operators: key differences, alignment and cell comparison.

Keys are one column per side; names may differ and uniqueness is not
required. A NULL key never matches, not even another NULL. When one key is
text and the other an integer, the text is read as an integer (surrounding
spaces removed, see ``functions.rules.integer_key``) so that malformed keys
come out unmatched instead of failing the job.

Plan shape, chosen for large inputs:

* rows whose match key is NULL cannot join, so they take a shuffle-free
  branch and are unioned back; a table where a third of the keys are NULL
  does not pile them onto one reducer;
* a key difference is a ``left_anti`` join against the *distinct* keys of
  the other side (never an outer join plus ``IS NULL``, which would expand
  duplicate matches);
* difference counts need no join at all: one aggregation over the tagged
  keys of both sides, partially aggregated before the shuffle;
* a cell comparison of any width is one join and one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions import rules as R
from tableaudit.operators.duplicates import latest_rows

JOIN_MODES = ("left", "inner", "right", "full")

Pair = tuple[str, str]


def _dtype(df: DataFrame, name: str) -> T.DataType:
    if name not in df.columns:
        raise ValueError(f"column {name!r} not in {df.columns}")
    return df.schema[name].dataType


def match_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> tuple[Column, Column]:
    """Expressions under which the two keys are compared for equality."""
    lt, rt = _dtype(left, left_key), _dtype(right, right_key)
    lk, rk = R.column(left_key), R.column(right_key)
    if lt == rt:
        return lk, rk
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(lt, T.StringType) and isinstance(rt, integral):
        return R.integer_key(lk), rk.cast("bigint")
    if isinstance(rt, T.StringType) and isinstance(lt, integral):
        return lk.cast("bigint"), R.integer_key(rk)
    if isinstance(lt, T.StringType) or isinstance(rt, T.StringType):
        return lk.cast("string"), rk.cast("string")
    return lk, rk


def _check_mode(how: str) -> None:
    if how not in JOIN_MODES:
        raise ValueError(f"join mode must be one of {JOIN_MODES}, not {how!r}")


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to ``prefix + name``, in input order."""
    return df.toDF(*[prefix + c for c in df.columns])


def _distinct_keys(df: DataFrame, key: Column) -> DataFrame:
    return df.select(key.alias("__k")).where(F.col("__k").isNotNull()).distinct()


def unmatched_rows(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key matches no key of ``right``, NULL keys included.

    Repeated rows stay repeated; each row appears once however often its
    key occurs on the other side.
    """
    lk, rk = match_keys(left, right, left_key, right_key)
    tagged = left.withColumn("__k", lk)
    no_key = tagged.where(F.col("__k").isNull())
    keyed = tagged.where(F.col("__k").isNotNull()).join(
        _distinct_keys(right, rk), "__k", "left_anti"
    )
    return no_key.unionByName(keyed).drop("__k")


def matched_rows(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``; each input row once."""
    lk, rk = match_keys(left, right, left_key, right_key)
    return (
        left.withColumn("__k", lk)
        .where(F.col("__k").isNotNull())
        .join(_distinct_keys(right, rk), "__k", "left_semi")
        .drop("__k")
    )


def key_difference(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    left_prefix: str = "DR1_",
    right_prefix: str = "DR2_",
) -> DataFrame:
    """Keys of ``left`` without a partner in ``right`` under a join mode.

    Output columns are ``<left_prefix><left_key>`` (the key as stored) and
    ``<right_prefix><right_key>``, which is always NULL. The modes follow the
    meaning of "join, then keep rows where the other side's key is NULL":

    * ``left``:  one row per unmatched ``left`` row, NULL keys included;
    * ``inner``: no rows;
    * ``right``: one all-NULL row per ``right`` row whose key is NULL;
    * ``full``:  the ``left`` rows followed by the ``right`` rows.
    """
    _check_mode(how)
    lname, rname = left_prefix + left_key, right_prefix + right_key
    ltype, rtype = _dtype(left, left_key), _dtype(right, right_key)

    def shape(df: DataFrame, lvalue: Column) -> DataFrame:
        return df.select(lvalue.cast(ltype).alias(lname), F.lit(None).cast(rtype).alias(rname))

    left_rows = shape(unmatched_rows(left, right, left_key, right_key), R.column(left_key))
    right_rows = shape(right.where(R.column(right_key).isNull()), F.lit(None))
    if how == "left":
        return left_rows
    if how == "inner":
        return left_rows.where(F.lit(False))
    if how == "right":
        return right_rows
    return left_rows.unionByName(right_rows)


def key_difference_counts(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """One row: ``only_left_rows`` and ``only_right_rows`` (rows, not keys).

    Computed with one aggregation over the tagged keys of both tables rather
    than two anti-joins: the partial aggregate collapses repeated and hot
    keys before the shuffle, and NULL keys form one group that counts as
    unmatched on both sides.
    """
    lk, rk = match_keys(left, right, left_key, right_key)
    tagged = left.select(lk.alias("__k"), F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionByName(
        right.select(rk.alias("__k"), F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    )
    per_key = tagged.groupBy("__k").agg(F.sum("__l").alias("nl"), F.sum("__r").alias("nr"))
    k_null = F.col("__k").isNull()
    return per_key.agg(
        F.coalesce(F.sum(F.when(k_null | (F.col("nr") == 0), F.col("nl"))), F.lit(0))
        .cast("bigint")
        .alias("only_left_rows"),
        F.coalesce(F.sum(F.when(k_null | (F.col("nl") == 0), F.col("nr"))), F.lit(0))
        .cast("bigint")
        .alias("only_right_rows"),
    )


def align_common_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> tuple[DataFrame, DataFrame]:
    """Cut both tables down to rows whose key occurs in the other table.

    Semi-joins keep each input row once, however often its key repeats on
    the other side; repeats within a table stay.
    """
    return (
        matched_rows(left, right, left_key, right_key),
        matched_rows(right, left, right_key, left_key),
    )


def _check_pairs(left: DataFrame, right: DataFrame, pairs: Sequence[Pair], suffix: str) -> list[Pair]:
    pairs = [tuple(p) for p in pairs]
    if not pairs:
        raise ValueError("at least one column pair is needed")
    for lc, rc in pairs:
        _dtype(left, lc)
        _dtype(right, rc)
    names = [lc + suffix for lc, _ in pairs]
    if len(set(names)) != len(names):
        raise ValueError(f"column pairs give repeated output names: {names}")
    return pairs


def _comparable(left: DataFrame, right: DataFrame, lc: str, rc: str) -> tuple[Column, Column]:
    """Compare natively, unless exactly one side is text: then both as text."""
    lt, rt = _dtype(left, lc), _dtype(right, rc)
    l, r = R.column(lc), R.column(rc)
    if lt != rt and (isinstance(lt, T.StringType) or isinstance(rt, T.StringType)):
        return l.cast("string"), r.cast("string")
    return l, r


def joined_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    pairs: Sequence[Pair],
    how: str = "left",
) -> DataFrame:
    """Rows of a keyed join carrying only what a comparison needs.

    Columns: ``__lp``/``__rp`` (side present), ``__lid``/``__rid`` (keys as
    stored) and ``__l{i}``/``__r{i}`` for each pair. Rows without a partner
    that ``how`` keeps are included; rows with a NULL match key bypass the
    shuffle.
    """
    _check_mode(how)
    lk, rk = match_keys(left, right, left_key, right_key)
    lcols, rcols = [], []
    for i, (lc, rc) in enumerate(pairs):
        lv, rv = _comparable(left, right, lc, rc)
        lcols.append(lv.alias(f"__l{i}"))
        rcols.append(rv.alias(f"__r{i}"))
    L = left.select(lk.alias("__k"), F.lit(True).alias("__lp"), R.column(left_key).alias("__lid"), *lcols)
    Rt = right.select(rk.alias("__k"), F.lit(True).alias("__rp"), R.column(right_key).alias("__rid"), *rcols)
    lnull_cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in L.schema.fields if f.name != "__k"]
    rnull_cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in Rt.schema.fields if f.name != "__k"]
    order = ["__lp", "__lid", *[f"__l{i}" for i in range(len(pairs))], "__rp", "__rid", *[f"__r{i}" for i in range(len(pairs))]]
    out = L.where(F.col("__k").isNotNull()).join(Rt.where(F.col("__k").isNotNull()), "__k", how).drop("__k")
    out = out.select(*order)
    if how in ("left", "full"):
        out = out.unionByName(L.where(F.col("__k").isNull()).drop("__k").select("*", *rnull_cols).select(*order))
    if how in ("right", "full"):
        out = out.unionByName(Rt.where(F.col("__k").isNull()).drop("__k").select(*lnull_cols, "*").select(*order))
    return out


def _output_key(left: DataFrame, left_key: str) -> Column:
    ltype = _dtype(left, left_key)
    return F.when(F.col("__lp"), F.col("__lid")).otherwise(F.col("__rid").cast(ltype))


def compare_cells(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    pairs: Sequence[Pair],
    how: str = "left",
    suffix: str = "_diff",
    key_name: str | None = None,
) -> DataFrame:
    """Compare mapped columns cell by cell, by key, in one join.

    One output row per joined pair of rows, plus one per row without a
    partner that ``how`` keeps. ``<left column><suffix>`` is **true when the
    two values are equal**: NULL equals NULL and differs from ''; case,
    spaces and '1' against '1.0' matter. A row without partner is compared
    with NULLs, so its flag is true exactly when its own value is NULL.
    The key is the left key, or the right key for a row only on the right.
    """
    pairs = _check_pairs(left, right, pairs, suffix)
    j = joined_pairs(left, right, left_key, right_key, pairs, how)
    flags = [
        R.null_safe_equal(F.col(f"__l{i}"), F.col(f"__r{i}")).alias(lc + suffix)
        for i, (lc, _) in enumerate(pairs)
    ]
    return j.select(_output_key(left, left_key).alias(key_name or left_key), *flags)


def compare_cells_by_mode(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, pairs: Sequence[Pair], suffix: str = "_diff", mode_name: str = "mode"
) -> DataFrame:
    """``compare_cells`` under every join mode, tagged by mode, from one full join.

    A row of the full join belongs to mode ``left`` if it has a left row, to
    ``right`` if it has a right one, and to ``inner`` if it has both.
    """
    pairs = _check_pairs(left, right, pairs, suffix)
    here, there = F.col("__lp").isNotNull(), F.col("__rp").isNotNull()
    modes = F.array_compact(F.array(F.when(here, "left"), F.when(here & there, "inner"), F.when(there, "right"), F.lit("full")))
    flags = [R.null_safe_equal(F.col(f"__l{i}"), F.col(f"__r{i}")).alias(lc + suffix) for i, (lc, _) in enumerate(pairs)]
    joined = joined_pairs(left, right, left_key, right_key, pairs, "full")
    return joined.select(F.explode(modes).alias(mode_name), _output_key(left, left_key).alias(left_key), *flags)


def rows_by_key(df: DataFrame, key: Column, columns: Sequence[str], key_name: str, name: str) -> DataFrame:
    """One row per non-NULL key, with what ``differs_from_any`` needs to know of the key's rows in the struct ``name``."""

    def held(c: str) -> Column:
        return F.struct(F.min(R.column(c)).alias("low"), F.max(R.column(c)).alias("high"), F.count_if(R.column(c).isNull()).alias("missing"), F.count(F.lit(1)).alias("rows"))

    return df.where(key.isNotNull()).groupBy(key.alias(key_name)).agg(F.struct(*[held(c).alias(c) for c in columns]).alias(name))


def differs_from_any(value: Column, held: Column) -> Column:
    """Whether any of the rows behind ``held`` has another value, NULL being equal to NULL."""
    return F.when(value.isNull(), held["missing"] < held["rows"]).otherwise((held["missing"] > 0) | (held["low"] != value) | (held["high"] != value))


def differing_rows(compared: DataFrame, flag_columns: Sequence[str]) -> DataFrame:
    """Rows of a comparison with at least one false flag."""
    cond = F.lit(False)
    for c in flag_columns:
        cond = cond | ~R.column(c)
    return compared.where(cond)


def mismatch_cells(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    pairs: Sequence[Pair],
    key_name: str | None = None,
) -> DataFrame:
    """One row per differing cell of matched rows: key, column and both values."""
    pairs = _check_pairs(left, right, pairs, "")
    j = joined_pairs(left, right, left_key, right_key, pairs, "inner")
    cells = F.array(
        *[
            F.struct(
                F.lit(lc).alias("column_name"),
                R.null_safe_equal(F.col(f"__l{i}"), F.col(f"__r{i}")).alias("equal"),
                F.col(f"__l{i}").cast("string").alias("master_value"),
                F.col(f"__r{i}").cast("string").alias("replica_value"),
            )
            for i, (lc, _) in enumerate(pairs)
        ]
    )
    out = j.select(F.col("__lid").alias(key_name or left_key), F.inline(F.filter(cells, lambda x: ~x["equal"])))
    return out.drop("equal")


def mismatch_counts(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, pairs: Sequence[Pair]
) -> DataFrame:
    """Per compared column: ``compared_pairs`` and ``unequal_pairs`` over matched rows.

    All columns are counted in one aggregate over one join; the single
    result row is then unpivoted.
    """
    pairs = _check_pairs(left, right, pairs, "")
    j = joined_pairs(left, right, left_key, right_key, pairs, "inner")
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count_if(~R.null_safe_equal(F.col(f"__l{i}"), F.col(f"__r{i}"))).alias(f"__u{i}")
        for i in range(len(pairs))
    ]
    totals = j.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(lc).alias("column_name"), F.col("__n").alias("compared_pairs"), F.col(f"__u{i}").alias("unequal_pairs"))
            for i, (lc, _) in enumerate(pairs)
        ]
    )
    return totals.select(F.inline(rows))


def reconcile(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    pairs: Sequence[Pair],
    suffix: str = "_diff",
    key_name: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Full reconciliation: (difference counts, matched rows whose values differ).

    The counts tell whether the key sets agree; the second frame holds one
    row per matched pair with at least one false flag.
    """
    counts = key_difference_counts(left, right, left_key, right_key)
    compared = compare_cells(left, right, left_key, right_key, pairs, "inner", suffix, key_name)
    pairs = _check_pairs(left, right, pairs, suffix)
    return counts, differing_rows(compared, [lc + suffix for lc, _ in pairs])


def sync_changes(
    source: DataFrame, target: DataFrame, source_key: str, target_key: str, timestamp: str, content: Sequence[str], tie_break: Sequence[str]
) -> DataFrame:
    """The inserts, updates and deletes that make ``target`` hold each key's latest ``source`` row.

    Keys match as in the other comparisons; rows whose key is NULL or can't match are left
    out. Columns: the ``target_key``, ``action``, ``changed_columns`` (for updates, in ``content``
    order) and the ``content`` to write, NULL for deletes. A key is updated if
    any of its target rows differs, NULL being equal to NULL. Each side is
    reduced to one row per key before the one full join, so repeated rows never multiply.
    """
    new_key, old_key = match_keys(source, target, source_key, target_key)
    current = latest_rows(source.withColumn("__key", new_key), "__key", timestamp, tie_break).select("__key", F.struct(*[R.column(c) for c in content]).alias("__new"))
    there = rows_by_key(target, old_key, content, "__there", "__old")
    both = current.join(there, F.col("__key") == F.col("__there"), "full")

    changed = F.array_compact(F.array(*[F.when(differs_from_any(F.col("__new")[c], F.col("__old")[c]), F.lit(c)) for c in content]))
    action = F.when(F.col("__there").isNull(), "insert").when(F.col("__key").isNull(), "delete").when(F.size(changed) > 0, "update")
    found = both.withColumn("action", action).where("action IS NOT NULL")
    return found.select(
        F.coalesce("__key", "__there").alias(target_key), "action", F.when(F.col("action") == "update", changed).alias("changed_columns"), *[F.col("__new")[c].alias(c) for c in content]
    )
