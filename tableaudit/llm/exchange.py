"""Hashes of many texts brought together by value, and connected components.

Millions of small values cross the network as a few packed rows: each task
sorts its hashes into buckets and sends one row per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm import textbytes as tb
from tableaudit.llm.staging import staged

PACKED = "bucket int, owners binary, sizes binary, hashes binary"


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed(owners: np.ndarray, owner: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket: 64-bit ids of the owners with a hash there, how many each has, and the hashes.

    ``owner`` holds, in ascending order, the index in ``owners`` of each hash.
    """
    bucket = (hashes >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.uint64), kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    rows: tuple[list, ...] = ([], [], [], [])
    for number, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b > a:
            part = order[a:b]
            start = np.flatnonzero(np.diff(owner[part], prepend=-1))
            rows[0].append(number)
            rows[1].append(owners[owner[part[start]]].tobytes())
            rows[2].append(np.diff(start, append=b - a).astype(np.int32).tobytes())
            rows[3].append(hashes[part].tobytes())
    return pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), *(pa.array(r, pa.binary()) for r in rows[1:])], names=["bucket", "owners", "sizes", "hashes"])


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Owner id and hash of everything in one bucket."""
    join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    return np.repeat(join("owners", np.int64), join("sizes", np.int32)), join("hashes", np.uint64)


def regrouped(owner: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """Packed rows that bring the values of each owner to one bucket."""
    order = np.argsort(owner, kind="stable")
    owner, values = owner[order], values[order]
    bucket = tb.mix(owner.astype(np.int64).view(np.uint64) + tb.BASE) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    owner, values, bucket = owner[order], values[order], bucket[order]
    rows: tuple[list, ...] = ([], [], [], [])
    bounds = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1)).tolist()
    for a, b in zip(bounds, [*bounds[1:], len(owner)]):
        start = np.flatnonzero(np.concatenate([[True], owner[a + 1 : b] != owner[a : b - 1]]))
        rows[0].append(int(bucket[a]))
        rows[1].append(owner[a:b][start].tobytes())
        rows[2].append(np.diff(start, append=b - a).astype(np.int32).tobytes())
        rows[3].append(values[a:b].tobytes())
    return pa.table({"bucket": pa.array(rows[0], pa.int32()), **{name: pa.array(r, pa.binary()) for name, r in zip(("owners", "sizes", "hashes"), rows[1:])}})


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for both ends of all (a, b) edges: the smallest node that each one reaches.

    Every round points each node at the smallest root among its neighbours, then
    at that node's own root, so the rounds grow with the logarithm of the
    longest chain. A round is written out; nothing is kept on the driver.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = staged(both.distinct(), "links")
    roots = staged(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = links.join(roots, links["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        # A root takes over the smallest root that any of its nodes has met.
        met = roots.join(near, roots["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("new"))
        met = staged(met, "met")
        hooks = met.groupBy(F.col("root").alias("old")).agg(F.min("new").alias("hook"))
        hooked = staged(met.join(hooks, met["root"] == hooks["old"]).select("node", "root", F.least("new", "hook").alias("new")), "hooked")
        up = hooked.select(F.col("node").alias("parent"), F.col("new").alias("above"))
        after = staged(hooked.join(up, hooked["new"] == up["parent"]).select("node", "root", F.least("new", "above").alias("new")), "roots")
        if after.filter("new <> root").isEmpty():
            return after.select("node", "root")
        roots = after.select("node", F.col("new").alias("root"))
