"""Column profiles, histograms, shapes and estimates.

Most profiles derive from one per-value frequency table: the text columns
are unpivoted and counted by (column, value). The partial aggregate runs
before the shuffle, so a value shared by most rows (``is_valid = '1'``)
crosses the network once per task, not once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions import rules as R
from tableaudit.session import materialize


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every row and listed column, values as text."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), R.column(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(cells))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, value_rows)``; NULL values form one group per column."""
    return unpivot_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_rows"))


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: ``total_rows``, ``null_rows`` and ``empty_rows`` (exactly '')."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(df.schema.fields):
        c = R.column(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"__z{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == F.lit("")).alias(f"__e{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"__e{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("__n").alias("total_rows"),
                F.col(f"__z{i}").alias("null_rows"),
                F.col(f"__e{i}").alias("empty_rows"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def column_profile(df: DataFrame, columns: Sequence[str] | None = None, pattern: str = R.NUMERIC_PATTERN) -> DataFrame:
    """Per text column: NULLs, numeric-format failures, distinct values and UTF-16 length range."""
    columns = list(columns or string_columns(df))
    vc = value_counts(df, columns)
    v = F.col("value")
    found = vc.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(v.isNull(), F.col("value_rows"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(R.not_numeric(v, pattern), F.col("value_rows"))), F.lit(0)).cast("bigint").alias("non_numeric_rows"),
        F.count(v).alias("distinct_values"),
        F.min(R.text_length(v)).alias("min_length"),
        F.max(R.text_length(v)).alias("max_length"),
    )
    # A table without rows has no values to group, yet each of its columns gets its row.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name STRING")
    return names.join(found, "column_name", "left").fillna(0, ["null_rows", "non_numeric_rows", "distinct_values"])


def value_length_histogram(df: DataFrame, columns: Sequence[str] | None = None, unit: str = "utf16") -> DataFrame:
    """Per column and length (NULL for NULL values): ``value_rows``."""
    columns = list(columns or string_columns(df))
    vc = value_counts(df, columns)
    return vc.groupBy("column_name", R.text_length(F.col("value"), unit).alias("length")).agg(
        F.sum("value_rows").cast("bigint").alias("value_rows")
    )


def value_shape_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column and value shape: ``value_rows`` and the smallest ``example``."""
    columns = list(columns or string_columns(df))
    vc = value_counts(df, columns)
    return vc.groupBy("column_name", R.value_shape(F.col("value")).alias("shape")).agg(
        F.sum("value_rows").cast("bigint").alias("value_rows"),
        F.min("value").alias("example"),
    )


def rare_shape_rows(df: DataFrame, column: str, share: float = 0.01, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose value has a shape that fewer than ``share`` of non-NULL values have.

    The shape counts are tiny next to the rows, so they are written once and
    joined as a table of known size: while that is small, the rows are
    filtered in place, without shuffling them by shape (the dominant shape
    would land on one task).
    """
    c = R.column(column)
    present = df.where(c.isNotNull()).withColumn("shape", R.value_shape(c))
    counts = present.groupBy("shape").agg(F.count(F.lit(1)).alias("n"))
    total = present.agg(F.count(F.lit(1))).scalar()
    rare = materialize(counts.where(F.col("n") < F.lit(share) * total).select("shape"))
    return present.join(rare, "shape", "left_semi").select(*[R.column(k) for k in keep], c, "shape")


def approx_distinct(df: DataFrame, columns: Sequence[str], lg_k: int = 14) -> DataFrame:
    """Per column: ``approx_distinct`` non-NULL values, from one pass of HLL sketches.

    Sketches skip the empty text, so every value gets a fixed prefix.
    ``lg_k = 14`` gives a relative standard error of about 0.8%. The
    sketches are mergeable, so the aggregate is partial per task and only
    one small sketch per column crosses the network.
    """
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), R.column(c).cast("string")), lg_k)).alias(f"__d{i}") for i, c in enumerate(columns)]
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").cast("bigint").alias("approx_distinct")) for i, c in enumerate(columns)]
    )
    return df.agg(*aggs).select(F.inline(rows))


def approx_quantiles(values: DataFrame, column: str, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """``(q, value)`` rows from one streaming-quantile sketch (relative error 1/accuracy)."""
    probs = [float(p) for p in probabilities]
    q = values.agg(F.percentile_approx(F.col(column), probs, accuracy).alias("__qs"))
    return q.select(F.posexplode("__qs").alias("__i", column)).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("__i") + 1).alias("q"), F.col(column)
    )


def sample_share(df: DataFrame, predicate, fraction: float, seed: int = 17) -> DataFrame:
    """Bernoulli sample of ``df``: ``sampled_rows`` and the share satisfying ``predicate``."""
    s = df.sample(withReplacement=False, fraction=min(1.0, fraction), seed=seed)
    return s.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.count_if(predicate) / F.greatest(F.count(F.lit(1)), F.lit(1))).cast("double").alias("violation_share"),
    )


def location_outliers(
    points: DataFrame, group: str, x: str, y: str, threshold: float = 6.0, min_points: int = 5
) -> DataFrame:
    """Score each point by its distance from its group's robust centre.

    The model of a group is the median of each coordinate and its spread,
    the interquartile range scaled to a standard deviation (with a small
    floor), learned with approximate quantiles that aggregate partially, so
    a group holding most points costs no more than any other. The score is
    the scaled distance from the median; a point is an outlier above
    ``threshold``. Groups with fewer than ``min_points`` points are judged by
    the model of all points together. The model, one row per group, is written once and
    joined back as a table of known size.
    """
    q = [0.25, 0.5, 0.75]
    measures = (
        F.count(F.lit(1)).alias("points"),
        F.percentile_approx(x, q, 10_000).alias("qx"),
        F.percentile_approx(y, q, 10_000).alias("qy"),
    )
    whole = points.agg(*measures).first()
    quartiles = lambda name: F.when(F.col("points") < min_points, F.array(*[F.lit(v) for v in whole[name] or (None,) * 3])).otherwise(F.col(name))
    model = points.groupBy(group).agg(*measures).withColumns({"qx": quartiles("qx"), "qy": quartiles("qy")}).select(
        F.col(group).alias("__g"),
        "points",
        F.col("qx")[1].alias("center_x"),
        F.col("qy")[1].alias("center_y"),
        F.greatest((F.col("qx")[2] - F.col("qx")[0]) / F.lit(1.349), F.lit(1e-3)).alias("spread_x"),
        F.greatest((F.col("qy")[2] - F.col("qy")[0]) / F.lit(1.349), F.lit(1e-3)).alias("spread_y"),
    )
    model = materialize(model)
    scored = points.join(model, points[group].eqNullSafe(model["__g"]), "left").drop("__g")
    score = F.sqrt(
        F.pow((F.col(x) - F.col("center_x")) / F.col("spread_x"), 2)
        + F.pow((F.col(y) - F.col("center_y")) / F.col("spread_y"), 2)
    )
    return scored.withColumn("score", score).withColumn("is_outlier", F.col("score") > F.lit(threshold)).drop("points", "spread_x", "spread_y")


def suggest_format_rules(df: DataFrame, columns: Sequence[str], table_name: str, support: float = 0.95) -> DataFrame:
    """Proposed ``length`` and ``numeric`` rules for text columns, shaped like catalog entries.

    Three grouped counts over the unpivoted cells (per column and length,
    per column and shape, per column), each aggregated before its shuffle:
    a ``length`` rule when one UTF-16 length covers at least ``support`` of
    the present values, a ``numeric`` rule when that share passes the
    numeric format. Each proposal carries its support and the column's
    dominant shape, so a reviewer can judge it.
    """
    cells = unpivot_values(df, columns).where(F.col("value").isNotNull())
    v = F.col("value")
    lengths = cells.groupBy("column_name", R.text_length(v).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    shapes = cells.groupBy("column_name", R.value_shape(v).alias("shape")).agg(F.count(F.lit(1)).alias("n"))
    per_col = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("present"), F.count_if(R.is_numeric_text(v)).alias("numeric")
    )
    top_len = lengths.groupBy("column_name").agg(F.max(F.struct("n", "length")).alias("t"))
    top_shape = shapes.groupBy("column_name").agg(F.max(F.struct("n", "shape")).alias("s"))
    stats = per_col.join(top_len, "column_name").join(top_shape, "column_name")
    common = [F.lit(table_name).alias("table_name"), "column_name"]
    length_rule = stats.select(
        *common,
        F.lit("length").alias("check_kind"),
        F.col("t.length").alias("length"),
        (F.col("t.n") / F.col("present")).alias("support"),
        F.col("s.shape").alias("dominant_shape"),
    )
    numeric_rule = stats.select(
        *common,
        F.lit("numeric").alias("check_kind"),
        F.lit(None).cast("int").alias("length"),
        (F.col("numeric") / F.col("present")).alias("support"),
        F.col("s.shape").alias("dominant_shape"),
    )
    return length_rule.unionByName(numeric_rule).where(F.col("support") >= support)
