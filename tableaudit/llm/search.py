"""Exact top-k search by inner product, term at a time.

Candidates are scanned once for each block of queries. In a task, every term of a
query adds its weighted postings to a dense array of scores, one entry per
candidate; the best few are selected by partition and merged across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableaudit.llm.staging import numbered, staged
from tableaudit.session import ship_package

QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 4096
LIMIT = (1 << 63) - 1

Postings = list[tuple[int, slice | np.ndarray, np.ndarray]]


def postings(vectors: pa.Array) -> Postings:
    """(term, candidates, weights) for every position that is not zero somewhere."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    term = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.flatnonzero(flat)[np.argsort(term[flat != 0], kind="stable")]
    found, starts = np.unique(term[order], return_index=True)
    out: Postings = []
    for t, part in zip(found.tolist(), np.split(order, starts[1:])):
        rows = row[part]
        out.append((t, slice(None) if len(rows) == len(sizes) else rows, flat[part]))
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = scores >= least
        scores, ids = scores[kept], ids[kept]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def exact_scores(terms: list[int], weights: list[int], lists: dict[int, tuple[slice | np.ndarray, np.ndarray, int]], size: int) -> np.ndarray:
    """Scores of ``size`` candidates, added up in integers of any length if 64 bits could overflow; beyond 64 bits the nearest such number."""
    shared = [(weight, *lists[term]) for term, weight in zip(terms, weights) if term in lists]
    most = sum(abs(weight) * largest for weight, _, _, largest in shared)
    scores = np.zeros(size, np.int64 if most <= LIMIT else object)
    for weight, where, values, _ in shared:
        scores[where] += weight * (values if most <= LIMIT else values.astype(object))
    return scores if most <= LIMIT else np.clip(scores, -LIMIT - 1, LIMIT).astype(np.int64)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), id and score of each query's ``k`` best candidates.

    Both tables have ``id`` (long) and ``terms`` (array of long weights by
    position). Candidates with the query's own id do not count. The driver
    holds one block of ``QUERY_BLOCK`` queries at a time. Repeated query rows
    are answered one by one; positions beyond a shorter vector count as zero.
    An empty table on either side gives no rows.
    """
    spark = queries.sparkSession
    ship_package(spark)
    asked = staged(numbered(staged(queries.select("id", "terms", F.lit(0).alias("all")), "queries"), ["all"], ["id"], "number"), "numbered-queries")
    results = []
    for low in range(0, asked.count(), QUERY_BLOCK):
        block = asked.filter(F.col("number").between(low, low + QUERY_BLOCK - 1)).select("number", "id", "terms").toArrow()
        shared = spark.sparkContext.broadcast((block["number"].to_numpy(), block["id"].to_numpy(), postings_by_row(block["terms"])))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            numbers, own, rows = shared.value
            kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in rows]
            for batch in batches:
                for at in range(0, batch.num_rows, CANDIDATE_BLOCK):
                    part = batch.slice(at, CANDIDATE_BLOCK)
                    ids, lists = part.column(0).to_numpy(), {t: (r, w, max(-int(w.min()), int(w.max()))) for t, r, w in postings(part.column(1))}
                    for q, (terms, weights) in enumerate(rows):
                        scores = exact_scores(terms, weights, lists, len(ids))
                        others = ids != own[q]
                        new = best(scores[others], ids[others], k)
                        kept[q] = best(np.concatenate([kept[q][0], new[0]]), np.concatenate([kept[q][1], new[1]]), k)
            sizes = [len(s) for s, _ in kept]
            if sum(sizes):
                columns = [np.repeat(numbers, sizes), np.repeat(own, sizes), np.concatenate([i for _, i in kept]), np.concatenate([s for s, _ in kept])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["number", "query_id", "id", "score"])

        found = candidates.select("id", "terms").mapInArrow(search, "number long, query_id long, id long, score long")
        results.append(staged(found, "partial-top"))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    merged = results[0]
    for more in results[1:]:
        merged = merged.union(more)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    return merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def postings_by_row(vectors: pa.ChunkedArray) -> list[tuple[list[int], list[int]]]:
    """Positions and weights of each row's terms that are not zero."""
    out = []
    for row in vectors:
        weights = np.array(row.as_py(), np.int64)
        terms = np.flatnonzero(weights)
        out.append((terms.tolist(), weights[terms].tolist()))
    return out


def scaled(vectors: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """``id`` and ``terms``: each component times ``scale``, rounded down; beyond 64 bits, the nearest such number.

    Rows take no part if the id or the vector is null, or if a component is
    null or not finite.
    """
    terms = F.transform(F.col(f"`{vector}`").cast("array<double>"), lambda x: F.floor(x * scale))
    usable = F.forall(F.col(f"`{vector}`").cast("array<double>"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.filter(F.col(f"`{key}`").isNotNull() & usable).select(F.col(f"`{key}`").cast("long").alias("id"), terms.cast("array<long>").alias("terms"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best partners of every embedding whose id is divisible by 50, among all others."""
    vectors = scaled(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_k(vectors.filter(F.col("id") % 50 == 0), vectors, 5).withColumnRenamed("id", "vec_id")
