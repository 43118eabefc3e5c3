"""Tables written once to the shared work folder, and gapless numbering of hot groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.session import materialize


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back: it runs once and has no lineage."""
    return materialize(df, name)


def numbered(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add the column ``name``: 0, 1, 2, ... within each group, without gaps.

    A group may hold most of the table, so its rows are dealt over many cells
    by a hash of ``order``. Cells are numbered on their own and start where
    the cells before them end. ``df`` should be a staged table, as it is read
    twice. Rows that repeat ``order`` are numbered in any order.
    """
    cells = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("__cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(*group).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*group, "__cell").count().select(
        *group, "__cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")
    )
    within: Column = F.row_number().over(Window.partitionBy(*group, "__cell").orderBy(*order))
    return (
        dealt.withColumn("__row", within)
        .join(starts, [*group, "__cell"])
        .withColumn(name, F.col("__start") + F.col("__row") - 1)
        .drop("__cell", "__start", "__row")
    )
