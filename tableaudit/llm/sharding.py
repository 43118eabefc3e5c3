"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a key that starts with a hash of the text, so copies of
a text lie together. Each round counts the exact bytes between finer probes
around every wanted boundary, until all boundaries are close enough. Only then
are rows exchanged, once. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.staging import numbered, staged

# Key: 36 bits of the text's hash, then 26 bits of the row's own hash.
KEY_BITS, ROW_BITS = 62, 26
PROBE_BITS = 12


def splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... begin; bytes below each are within ``tolerance`` shards of its share.

    A round returns at most ``shards`` times 4,096 sums to the driver. A
    boundary goes inside a group of equal texts only if no boundary between
    groups is close enough.
    """
    found: dict[int, int] = {}
    # Cells to divide: the cell's number at this width, and the bytes below it.
    shift, cells, total = KEY_BITS, {0: 0}, None
    aims: dict[int, list[int]] = {0: list(range(1, shards))}
    while cells:
        finer = max(shift - PROBE_BITS, 0)
        rows = keyed if shift == KEY_BITS else keyed.filter(F.shiftright("__key", shift).isin(list(cells)))
        sums = rows.groupBy(F.shiftright("__key", finer).alias("cell")).agg(F.sum("size").alias("size")).collect()
        inside: dict[int, list[tuple[int, int]]] = {}
        for cell, size in sorted(sums):
            inside.setdefault(cell >> (shift - finer), []).append((cell, size))
        if total is None:
            total = sum(size for _, size in sums)
        nearer: dict[int, int] = {}
        nearer_aims: dict[int, list[int]] = {}
        for cell, below in cells.items():
            parts = inside.get(cell, [])
            for shard in aims[cell]:
                wanted, at = total * shard / shards, below
                for part, size in parts:
                    if at + size >= wanted:
                        break
                    at += size
                else:
                    found[shard] = (cell + 1) << shift
                    continue
                start_gap, end_gap = wanted - at, at + size - wanted
                if finer == 0 or min(start_gap, end_gap) <= tolerance * total / shards:
                    found[shard] = (part + (end_gap < start_gap)) << finer
                else:
                    nearer[part] = at
                    nearer_aims.setdefault(part, []).append(shard)
        shift, cells, aims = finer, nearer, nearer_aims
    return [found[shard] for shard in sorted(found)]


def byte_shards(rows: DataFrame, shards: int, text_hash: str, key: str, tolerance: float = 0.002) -> DataFrame:
    """Add shard (from 0) and slot (gapless from 0 in each shard) to rows with a ``size`` in bytes.

    ``rows`` should be a staged table, as it is read several times;
    ``text_hash`` is a 64-bit hash that equal texts share. Repeated rows get
    places of their own. With fewer rows than shards some shards stay empty.
    """
    high = F.shiftleft(F.shiftrightunsigned(text_hash, 64 - KEY_BITS + ROW_BITS), ROW_BITS)
    keyed = rows.withColumn("__key", high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(key), 64 - ROW_BITS)))
    shard = F.lit(0)
    for start in splitters(keyed, shards, tolerance):
        shard = shard + (F.col("__key") >= F.lit(start)).cast("int")
    return numbered(keyed.withColumn("shard", shard), ["shard"], ["__key", key], "slot").drop("__key")


def sharded_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of nearly equal bytes, a null text counting as empty."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    placed = byte_shards(staged(docs, "sizes"), 24, "text_hash", "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
