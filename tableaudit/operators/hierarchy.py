"""Parent-reference hierarchies: roots, depths, cycles and orphans.

A hierarchy is resolved by pointer doubling: every node keeps a pointer and
the number of steps it spans, and each round replaces the pointer by the
pointer's pointer with one self-join. Depth d is resolved after about
log2(d) rounds instead of d rounds, every round is a distributed join, and
each round's state is written once to the shared work folder (the previous
round's folder is then removed), so the lineage stays short and a lost
executor recomputes one round only.

Rounds stop when a round resolves no new node. Depths along a chain are
consecutive, so if no node of depth in (2^k, 2^(k+1)] exists, no deeper one
exists either: every node still unresolved then lies on a cycle or leads
into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.session import materialize, remove_stage, stage


def parent_links(df: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """``(id, parent)`` per distinct non-NULL id.

    When rows of one id disagree, the smallest non-NULL parent reference in
    binary order counts. ``parent`` is NULL for a root: a reference that is
    NULL, '' or names no id.
    """
    per_id = df.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min(parent_col).alias("ref")
    )
    ids = per_id.select(F.col("id").alias("ref"), F.lit(True).alias("__known"))
    linked = per_id.join(ids, "ref", "left")
    return linked.select(
        "id", F.when((F.col("ref") != F.lit("")) & F.col("__known"), F.col("ref")).alias("parent")
    )


def _double(state: DataFrame) -> DataFrame:
    """One pointer-doubling round over ``(id, ptr, dist, done)``."""
    nxt = state.select(
        F.col("id").alias("ptr"),
        F.col("ptr").alias("__ptr"),
        F.col("dist").alias("__dist"),
        F.col("done").alias("__done"),
    )
    open_rows = state.where(~F.col("done")).join(nxt, "ptr", "left")
    stepped = open_rows.select(
        "id",
        F.col("__ptr").alias("ptr"),
        (F.col("dist") + F.col("__dist")).alias("dist"),
        F.col("__done").alias("done"),
    )
    return state.where(F.col("done")).unionByName(stepped)


def _resolve(links: DataFrame) -> DataFrame:
    """Pointer-doubling state ``(id, ptr, dist, done)`` after the last useful round, staged."""
    spark = links.sparkSession
    state, path = stage(
        links.select(
            "id",
            F.coalesce("parent", "id").alias("ptr"),
            F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
            F.col("parent").isNull().alias("done"),
        ),
        "hierarchy",
    )
    done = state.where("done").count()
    while True:
        state, new_path = stage(_double(state), "hierarchy")
        remove_stage(spark, path)
        path = new_path
        now = state.where("done").count()
        if now == done:
            break
        done = now
    return state


def _paths(state: DataFrame) -> DataFrame:
    return state.select(
        "id",
        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        (~F.col("done")).alias("cyclic"),
    )


def resolve_roots(links: DataFrame) -> DataFrame:
    """``(id, root_id, depth, cyclic)`` for every node of ``parent_links``.

    A node whose chain of parents never ends (a cycle, or a path into one,
    self-parents included) gets NULL root and depth and ``cyclic`` true.
    """
    return _paths(_resolve(links))


def _repeat(start: DataFrame, step, rounds: int) -> DataFrame:
    """Apply ``step`` ``rounds`` times; every round is staged and the previous one removed."""
    spark = start.sparkSession
    state, path = stage(start, "cycles")
    for _ in range(rounds):
        state, new_path = stage(step(state), "cycles")
        remove_stage(spark, path)
        path = new_path
    return state


def cycles(links: DataFrame) -> DataFrame:
    """``(id, cycle_length, cycle_id)`` for every node that lies on a cycle.

    Only the n unresolved nodes can lie on a cycle, and among them the
    parent map is a function. Root resolution has already doubled their
    pointers k times; after ceil(log2(n)) doublings in all, every pointer
    has walked at least n steps, past any tail, so the pointer targets are
    exactly the cycle nodes. A second doubling, ceil(log2(c)) rounds for c
    cycle nodes, carries the smallest id seen along each cycle, which by
    then spans the whole cycle; the cycle's length is the number of nodes
    sharing that smallest id.
    """
    state = _resolve(links)
    # Unresolved pointers have all walked the same 2^k steps already.
    f0 = state.where(~F.col("done")).select("id", "ptr", "dist")
    first = f0.first()
    if first is None:
        return links.sparkSession.createDataFrame([], "id STRING, cycle_length INT, cycle_id STRING")
    n = f0.count()
    walked = int(first["dist"]).bit_length() - 1
    rounds = max(0, (n - 1).bit_length() - walked)
    f0 = f0.drop("dist")

    def jump(f: DataFrame) -> DataFrame:
        return f.alias("a").join(f.alias("b"), F.col("a.ptr") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.col("b.ptr").alias("ptr")
        )

    f = _repeat(f0, jump, rounds)
    on_cycle = f.select(F.col("ptr").alias("id")).distinct()
    g0 = links.join(on_cycle, "id", "left_semi").select("id", F.col("parent").alias("ptr"), F.col("id").alias("m"))

    def min_step(g: DataFrame) -> DataFrame:
        return g.alias("a").join(g.alias("b"), F.col("a.ptr") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.col("b.ptr").alias("ptr"), F.least(F.col("a.m"), F.col("b.m")).alias("m")
        )

    g = _repeat(g0, min_step, max(1, (on_cycle.count() - 1).bit_length()))
    sizes = g.groupBy(F.col("m").alias("cycle_id")).agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return g.select("id", F.col("m").alias("cycle_id")).join(sizes, "cycle_id").select("id", "cycle_length", "cycle_id")


def subtree_sums(links: DataFrame, amounts: DataFrame) -> DataFrame:
    """``id`` and, per numeric column of ``amounts``, its sum over the node and all nodes below it.

    ``amounts`` has one row per ``id``. Every cycle is first merged into one
    node, as its members are all below each other. Then sums climb by pointer
    doubling: after k rounds a node holds the sum of the nodes less than 2^k
    steps below, and adds those of the nodes exactly 2^k steps below. Pairs of
    a node and its ancestors are never written out.
    """
    names = [c for c in amounts.columns if c != "id"]
    merged = materialize(cycles(links).select("id", F.col("cycle_id").alias("node")), "merged-cycles")
    of_parent = merged.select(F.col("id").alias("parent"), F.col("node").alias("parent_node"))
    nodes = links.join(merged, "id", "left").join(of_parent, "parent", "left")
    nodes = materialize(nodes.select("id", F.coalesce("node", "id").alias("node"), F.when(F.col("node").isNull(), F.coalesce("parent_node", "parent")).alias("up")), "merged-nodes")
    start = nodes.join(amounts, "id", "left").groupBy("node").agg(F.max("up").alias("up"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    spark = links.sparkSession
    state, path = stage(start, "subtrees")
    while not state.where("up IS NOT NULL").isEmpty():
        below = state.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(*[F.sum(c).alias(f"__{c}") for c in names])
        onward = state.select(F.col("node").alias("up"), F.col("up").alias("__up"))
        climbed = state.join(below, "node", "left").join(onward, "up", "left")
        state, new_path = stage(climbed.select("node", F.col("__up").alias("up"), *[(F.col(c) + F.coalesce(f"__{c}", F.lit(0))).alias(c) for c in names]), "subtrees")
        remove_stage(spark, path)
        path = new_path
    return nodes.join(state, "node").select("id", *names)


def coverage(links: DataFrame) -> DataFrame:
    """``(id, area)`` for every node ``area`` and every node ``id`` that covers it: itself and all above it.

    Nodes on a cycle cover each other. Each round doubles the steps climbed.
    The result has as many rows as all chains have nodes, so it suits
    hierarchies of a few levels; sums need only ``subtree_sums``.
    """
    spark = links.sparkSession
    start = links.select(F.col("id").alias("area"), "id").union(links.where("parent IS NOT NULL").select("id", "parent")).distinct()
    state, path = stage(start, "coverage")
    size = state.count()
    while True:
        onward = state.select(F.col("area").alias("id"), F.col("id").alias("further"))
        state, new_path = stage(state.join(onward, "id").select("area", F.col("further").alias("id")).distinct(), "coverage")
        remove_stage(spark, path)
        path, before, size = new_path, size, state.count()
        if size == before:
            return state.select("id", "area")


def set_reference_orphans(
    rows: DataFrame, ref_col: str, targets: DataFrame, target_col: str
) -> DataFrame:
    """Rows whose reference is set (not NULL, not '') and names no target."""
    ref = F.col(ref_col)
    set_rows = rows.where(ref.isNotNull() & (ref != F.lit("")))
    keys = targets.select(F.col(target_col).alias("__t")).where(F.col("__t").isNotNull()).distinct()
    return set_rows.join(keys, ref == F.col("__t"), "left_anti")
