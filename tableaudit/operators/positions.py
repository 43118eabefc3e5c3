"""Positions given as decimal text: bounding boxes of groups of sites, and nearest neighbours."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.rules import column
from tableaudit.session import materialize

COORDINATE_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def coordinate(name: str) -> Column:
    """The number in a text of ASCII digits, optionally with a leading '-' and decimals; NULL for any other text."""
    text = column(name)
    return F.when(text.rlike(COORDINATE_PATTERN), text.cast("double"))


def outside_box_of_others(df: DataFrame, group: str, site: str, x: str, y: str) -> DataFrame:
    """Rows whose position lies outside the bounding box of the other sites in their group.

    Adds ``min_x``, ``max_x``, ``min_y`` and ``max_y``, the box. A site is all
    rows of one id; each row without an id is a site of its own. Rows without
    a group or a position take no part, and there is no box without another
    site. Per group and side only the two outermost sites are kept, the second
    for rows of the first, so no two rows of a group are ever paired.
    """
    placed = df.withColumn("__x", coordinate(x)).withColumn("__y", coordinate(y)).where(column(group).isNotNull() & F.col("__x").isNotNull() & F.col("__y").isNotNull())
    rows = placed.select(column(group).alias("__group"), column(site).alias("__site"), "__x", "__y")
    ends = {"min_x": F.min("__x"), "max_x": -F.max("__x"), "min_y": F.min("__y"), "max_y": -F.max("__y")}
    sites = rows.where("__site IS NOT NULL").groupBy("__group", "__site").agg(*[v.alias(k) for k, v in ends.items()])
    alone = rows.where("__site IS NULL").select("__group", "__site", F.col("__x").alias("min_x"), (-F.col("__x")).alias("max_x"), F.col("__y").alias("min_y"), (-F.col("__y")).alias("max_y"))
    sides = F.array(*[F.struct(F.lit(k).alias("side"), F.col(k).alias("end")) for k in ends])
    place = F.row_number().over(Window.partitionBy("__group", "side").orderBy("end", "__site"))
    outer = sites.unionByName(alone).select("__group", "__site", F.inline(sides)).withColumn("place", place).where("place <= 2")

    def kept(side: str, n: int) -> Column:
        return F.max(F.when((F.col("side") == side) & (F.col("place") == n), F.struct("end", "__site"))).alias(f"__{side}{n}")

    boxes = materialize(outer.groupBy("__group").agg(*[kept(side, n) for side in ends for n in (1, 2)]), "boxes")

    def end(side: str) -> Column:
        first, second = F.col(f"__{side}1"), F.col(f"__{side}2")
        own = -F.col(f"__{side[-1]}") if side.startswith("max") else F.col(f"__{side[-1]}")
        # A row without an id may be any of the equal ones that stand first.
        mine = first["__site"].eqNullSafe(column(site)) & (column(site).isNotNull() | (first["end"] == own))
        found = F.when(mine, second["end"]).otherwise(first["end"])
        return -found if side.startswith("max") else found

    boxed = placed.join(boxes, column(group) == F.col("__group"))
    for side in ends:
        boxed = boxed.withColumn(side, end(side))
    outside = (F.col("__x") < F.col("min_x")) | (F.col("__x") > F.col("max_x")) | (F.col("__y") < F.col("min_y")) | (F.col("__y") > F.col("max_y"))
    return boxed.where(outside).select(*[column(c) for c in df.columns], *ends)


# Edge of the finest cells, as a power of two of the sphere's radius (50 m on Earth), and how much coarser each step is.
FINEST, STEP, COARSEST = 17, 3, -3


# Added to each number of a cell, which then takes 19 bits.
ORIGIN = 1 << 18


def _vector(x: str, y: str) -> list[Column]:
    """A position in degrees as a point of the unit sphere."""
    east, north = F.radians(x), F.radians(y)
    return [F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north)]


def _gap(a: list[Column], b: list[Column], sign: int = 1) -> Column:
    return F.sqrt(sum((m - sign * n) ** 2 for m, n in zip(a, b)))


def _cell(numbers: Sequence[Column]) -> Column:
    """The three numbers of a cell as one."""
    return reduce(lambda known, n: known * (2 * ORIGIN) + n + ORIGIN, numbers, F.lit(0).cast("long"))


def _other(site: Column, first: Column, last: Column) -> Column:
    """An id among the smallest and largest of a place that isn't ``site``; NULL if there is none."""
    return F.when(~first.eqNullSafe(site), first).when(~last.eqNullSafe(site), last)


def nearest_other_site(df: DataFrame, site: str, x: str, y: str, radius: float = 6371.0) -> DataFrame:
    """Add ``nearest_id`` and ``distance``, along a great circle, of the nearest other site to each row with a position.

    ``x`` is the longitude and ``y`` the latitude, as decimal text in degrees.
    A site is all rows of one id; each row without an id is a site of its own.
    Rows without a position are left out, as are all if there is no other site.

    Rows are first reduced to distinct places. A place of one site is looked up
    in cells of growing size until another site is nearer than the cells reach.
    Places still searching keep their distance from all other sites, so only a few
    of them share a cell, however many places the cell holds. Work does grow with
    the square of the places that a single site has close together.
    """
    lon, lat = coordinate(x), coordinate(y)
    placed = df.withColumn("__y", lat + 0.0).withColumn("__x", F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon + 0.0))
    placed = placed.where(lon.between(-180, 180) & lat.between(-90, 90))
    own = column(site)
    places = placed.groupBy("__x", "__y").agg(F.min(own).alias("first"), F.max(own).alias("last"), F.count(F.when(own.isNull(), 1)).alias("nameless"))
    # A place of several sites answers its own rows.
    single = F.when(F.col("nameless") == 0, F.col("first") == F.col("last")).otherwise((F.col("nameless") == 1) & F.col("first").isNull())
    places = materialize(places.select("__x", "__y", "first", F.when(~single, F.col("last")).alias("last"), single.alias("single")), "places")
    searching = places.where("single").select("__x", "__y", F.col("first").alias("site"))
    answers = []
    # Only degrees and the cell go over the network; points on the sphere are computed on both sides of it.
    here, there = _vector("__x", "__y"), _vector("px", "py")
    gap = _gap(there, here)
    for level in [*range(FINEST, COARSEST, -STEP), COARSEST]:
        edge = 2.0**-level
        low = [F.floor(q / edge - 0.5) for q in here]
        near = searching.withColumn("cell", F.explode(F.array(*[_cell([n + k for n, k in zip(low, corner)]) for corner in product((0, 1), repeat=3)])))
        cells = places.select(F.col("__x").alias("px"), F.col("__y").alias("py"), "first", "last", "single", _cell([F.floor(p / edge) for p in here]).alias("cell"))
        itself = (F.col("__x") == F.col("px")) & (F.col("__y") == F.col("py"))
        others = near.join(cells, "cell").where(~itself & ~(F.col("single") & F.coalesce(F.col("site") == F.col("first"), F.lit(False))))
        # Cells reach half an edge; a little less leaves room for rounding.
        found = others.where(gap < 0.49 * edge).select("__x", "__y", F.struct(gap.alias("gap"), (2 * radius * F.atan2(gap, _gap(there, here, -1))).alias("distance"), _other(F.col("site"), F.col("first"), F.col("last")).alias("id")).alias("near"))
        answers.append(materialize(found.groupBy("__x", "__y").agg(F.min("near").alias("near")), "nearest"))
        searching = materialize(searching.join(answers[-1], ["__x", "__y"], "left_anti"), "searching")
        if searching.isEmpty():
            break
    near = reduce(DataFrame.union, answers)
    known = places.select("__x", "__y", "first", "last", "single").join(near, ["__x", "__y"], "left").where("NOT single OR near IS NOT NULL")
    known = known.select("__x", "__y", F.struct("first", "last", "single", "near").alias("__known"))
    alone = F.col("__known.single")
    return placed.join(known, ["__x", "__y"]).select(
        *[column(c) for c in df.columns],
        F.when(alone, F.col("__known.near.id")).otherwise(_other(own, F.col("__known.first"), F.col("__known.last"))).alias("nearest_id"),
        F.when(alone, F.col("__known.near.distance")).otherwise(0.0).alias("distance"),
    )
