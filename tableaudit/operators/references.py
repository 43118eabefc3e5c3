"""Which columns hold values of which others, to find keys for two-table checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.rules import column


def column_references(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per ordered pair of different columns with a value in common, with exact counts.

    Columns: ``table_name``, ``column_name``, ``other_table``,
    ``other_column``, ``distinct_values`` of the first and ``shared_values``,
    how many of them the second has. Values are compared as text and NULL is
    none. Each value gets the set of columns that hold it; values are then
    counted per set, and only these few sets are opened into pairs of columns,
    so no column is joined with another. Columns are read one by one, each
    once, so that a task holds the values of a single column and not of all.
    """
    places = [(table, name) for table in tables for name in columns[table]]
    values = [tables[place[0]].select(F.lit(places.index(place)).alias("place"), column(place[1]).cast("string").alias("value")) for place in places]
    held = reduce(DataFrame.unionAll, values).where("value IS NOT NULL")
    sets = held.groupBy("value").agg(F.sort_array(F.collect_set("place")).alias("places")).groupBy("places").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("places", "n", F.explode("places").alias("place"))
    pairs = firsts.select("place", F.explode("places").alias("other"), "n").groupBy("place").pivot("other", list(range(len(places)))).agg(F.sum("n"))
    counts = F.array(*[F.struct(F.lit(i).alias("other"), F.col(str(i)).alias("shared_values")) for i in range(len(places))])
    names = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(c).alias("c")) for t, c in places])
    own = F.get(counts, F.col("place"))["shared_values"]
    found = pairs.select("place", own.alias("distinct_values"), F.inline(counts)).where("shared_values IS NOT NULL AND place <> other")
    first, second = F.get(names, F.col("place")), F.get(names, F.col("other"))
    return found.select(first["t"].alias("table_name"), first["c"].alias("column_name"), second["t"].alias("other_table"), second["c"].alias("other_column"), "distinct_values", "shared_values")
