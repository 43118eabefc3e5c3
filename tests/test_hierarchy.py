"""Pointer-doubling hierarchy resolution against a plain walk of the parent chains."""

from __future__ import annotations

import os

from tableaudit.operators import hierarchy as H


def _walk(rows):
    """Brute force: parents per id, then follow each chain step by step."""
    parents: dict[str, str | None] = {}
    for i, p in rows:
        if i is None:
            continue
        if p is not None and (parents.get(i) is None or p < parents[i]):
            parents[i] = p
        else:
            parents.setdefault(i, None)
    link = {i: (p if p not in (None, "") and p in parents else None) for i, p in parents.items()}
    paths, on_cycle = {}, {}
    for i in link:
        seen, cur, d = [], i, 0
        while link[cur] is not None and cur not in seen:
            seen.append(cur)
            cur = link[cur]
            d += 1
        if link[cur] is None and cur not in seen:
            paths[i] = (cur, d, False)
        else:
            paths[i] = (None, None, True)
    for i in link:
        cur, steps = link[i], 1
        while cur is not None and cur != i and steps <= len(link):
            cur, steps = link[cur], steps + 1
        if cur == i:
            members, c = [i], link[i]
            while c != i:
                members.append(c)
                c = link[c]
            on_cycle[i] = (len(members), min(members))
    return paths, on_cycle


# A tree, a self-parent, a 2-cycle, a 3-cycle with a tail, an unknown parent,
# '' and '0' parents, a repeated id with two parents, and a NULL id.
ROWS = [
    ("r", None), ("a", "r"), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "d"), ("f", "e"), ("g", "f"), ("h", "g"),
    ("s", "s"),
    ("x", "y"), ("y", "x"),
    ("p", "q"), ("q", "t"), ("t", "p"), ("tail1", "p"), ("tail2", "tail1"),
    ("u", "nowhere"), ("v", ""), ("w", "0"), ("w2", "w"),
    ("m", "b"), ("m", "r"),
    (None, "r"),
]


def test_small_graph(spark):
    df = spark.createDataFrame(ROWS, "id string, parent_id string")
    links = H.parent_links(df)
    got = {r["id"]: (r["root_id"], r["depth"], r["cyclic"]) for r in H.resolve_roots(links).collect()}
    paths, on_cycle = _walk(ROWS)
    assert got == paths
    assert got["h"] == ("r", 8, False) and got["m"] == ("r", 3, False)
    cyc = {r["id"]: (r["cycle_length"], r["cycle_id"]) for r in H.cycles(links).collect()}
    assert cyc == on_cycle
    assert cyc["s"] == (1, "s") and cyc["q"] == (3, "p") and "tail1" not in cyc


def test_area_master_matches_walk(spark, tables_dir):
    df = spark.read.parquet(os.path.join(tables_dir, "area_master.parquet"))
    rows = [(r["id"], r["parent_id"]) for r in df.select("id", "parent_id").collect()]
    paths, on_cycle = _walk(rows)
    links = H.parent_links(df)
    got = {r["id"]: (r["root_id"], r["depth"], r["cyclic"]) for r in H.resolve_roots(links).collect()}
    assert got == paths
    cyc = {r["id"]: (r["cycle_length"], r["cycle_id"]) for r in H.cycles(links).collect()}
    assert cyc == on_cycle


def test_set_reference_orphans(spark):
    rows = spark.createDataFrame([("1", None), ("2", "1"), ("3", "9"), ("4", ""), ("5", "0"), ("5", "9")], "id string, parent_id string")
    got = sorted((r["id"], r["parent_id"]) for r in H.set_reference_orphans(rows, "parent_id", rows, "id").collect())
    assert got == [("3", "9"), ("5", "0"), ("5", "9")]
