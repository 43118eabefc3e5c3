"""How far the word use of each source departs from that of the others in its language.

Terms and groups form a sparse matrix of counts. It is cut into blocks of
columns, and each block is indexed as a K-squared tree: a quadrant without any
count is not stored. Every pair of groups walks the tree together and goes on
only where both have counts. All that is left out has the count 0 in one group
or in both, so its price follows from how many terms have which count, without
a look at the terms.

Shares are integers, in parts of 10**9, so that sums don't depend on their order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableaudit.llm.staging import staged
from tableaudit.session import ship_package

# Bytes of UTF-8: ASCII letters in lower case, other ASCII as spaces, the rest as it is.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
PIECE = 1 << 22
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
KEPT_TERMS = 1 << 18
# Counts in one block of the matrix, and pairs of its cells compared at a time.
BLOCK_CELLS, WALKED = 1 << 16, 1 << 20


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    letters, start = text.translate(LETTERS), 0
    while start < len(letters):
        end = letters.find(b" ", start + PIECE)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, documents) for the texts of a task, a bounded number at a time."""
    occurrences: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)
    held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in occurrences.items():
            held_by = documents[lang, source]
            columns = [pa.array([v] * len(terms), pa.string()) for v in (lang, source)]
            columns += [pa.array(terms.keys(), pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64()), pa.array([held_by[t] for t in terms], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            terms, here = occurrences[lang, source], set()
            before = len(terms)
            for found in term_lists(text.as_buffer().to_pybytes()):
                terms.update(found)
                here.update(found)
            documents[lang, source].update(here)
            held += len(terms) - before
            if held > KEPT_TERMS:
                yield from counted()
                occurrences.clear()
                documents.clear()
                held = 0
    yield from counted()


def tree(row: np.ndarray, column: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Quadrants that hold a cell, from the leaves up, and the order of the cells as leaves.

    Level k lists four children for each node of side 2**(k+1), -1 where a
    quadrant is empty: child 2 * c + r lies in column half c and row half r.
    """
    height = max(int(row.max()).bit_length(), int(column.max()).bit_length(), 1)
    code = np.zeros(len(row), np.int64)
    for bit in range(height):
        code |= (row >> bit & 1) << 2 * bit | (column >> bit & 1) << 2 * bit + 1
    order = np.argsort(code)
    nodes, levels = code[order], []
    for _ in range(height):
        above, parent = np.unique(nodes >> 2, return_inverse=True)
        children = np.full((len(above), 4), -1)
        children[parent, nodes & 3] = np.arange(len(nodes))
        levels.append(children)
        nodes = above
    return levels, order


def shared_cells(levels: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of leaves in one column, each once; at most some ``WALKED`` pairs at a time."""
    waiting = [(len(levels), np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > WALKED:
            middle = len(a) // 2
            waiting += [(level, a[:middle], b[:middle]), (level, a[middle:], b[middle:])]
        elif level == 0:
            yield a[a != b], b[a != b]
        else:
            pairs = []
            for half in (0, 2):
                for up, down in ((0, 0), (0, 1), (1, 0), (1, 1)):
                    x, y = levels[level - 1][a, half + up], levels[level - 1][b, half + down]
                    both = (x >= 0) & (y >= 0)
                    if up > down:
                        both &= a != b
                    pairs.append((x[both], y[both]))
            waiting.append((level - 1, *map(np.concatenate, zip(*pairs))))


def departure(share: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (share - other) ** 2 // other


def compare_block(block: pa.Table) -> pa.Table:
    """What terms with counts in both groups add to the price that assumes a 0 in either, for every pair."""
    sources, terms = (block.column(c).combine_chunks().dictionary_encode() for c in ("source", "term"))
    levels, order = tree(sources.indices.to_numpy().astype(np.int64), terms.indices.to_numpy().astype(np.int64))
    row = sources.indices.to_numpy().astype(np.int64)[order]
    share, none = (block.column(c).to_numpy()[order] for c in ("share", "none"))
    width, keys, values = len(sources.dictionary), [], []
    for a, b in shared_cells(levels):
        for x, y in ((a, b), (b, a)):
            p, q, p0, q0 = share[x], share[y], none[x], none[y]
            more = departure(p, q) - departure(p, q0) - departure(p0, q) + departure(p0, q0)
            key = row[x] * width + row[y]
            at = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.diff(key[at], prepend=-1))
            if len(first):
                keys.append(key[at][first])
                values.append(np.add.reduceat(more[at], first))
    key, value = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, values))
    names = sources.dictionary
    lang = pa.array([block.column("lang")[0].as_py()] * len(key), pa.string())
    return pa.table([lang, names.take(pa.array(key // width)), names.take(pa.array(key % width)), pa.array(value, pa.int64())], ["lang", "source", "item", "value"])


def share_of(count: Column) -> Column:
    """1 + floor(10**9 * (count + 1) / total), exact for any counts."""
    scaled = (count.cast("decimal(20,0)") + 1) * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.col("total").cast("decimal(20,0)")) + 1


def priced(share: str, other: str) -> Column:
    return F.call_function("div", (F.col(share) - F.col(other)) * (F.col(share) - F.col(other)), F.col(other))


def counted_terms(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells with a count, and all groups, each with the shares of its counts.

    Cells: lang, source, term, n, share, none (the group's share of a count of
    0), overall (the term's share in the language). Groups: lang, source,
    terms (kept in the language), present (in the group), none.
    """
    ship_package(docs.sparkSession)
    counts = docs.mapInArrow(count_terms, "lang string, source string, term string, n long, documents long")
    counts = staged(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("everywhere")).filter(F.col("documents") >= LEAST_DOCUMENTS)
    cells = staged(counts.drop("documents").join(kept.drop("documents"), ["lang", "term"]), "kept-terms")
    whole = cells.groupBy("lang", "source").agg(F.sum("n").alias("count"), F.count("*").alias("present"))
    languages = cells.groupBy("lang", "term").agg(F.max("everywhere").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_count"))
    groups = docs.select("lang", "source").distinct().join(whole, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0)
    groups = groups.withColumn("total", F.col("count") + F.col("terms"))
    groups = staged(groups.withColumn("none", F.when(F.col("total") > 0, share_of(F.lit(0)))), "groups")
    shares = cells.join(groups.select("lang", "source", "total", "none", (F.col("lang_count") + F.col("terms")).alias("lang_total")), ["lang", "source"])
    shares = shares.withColumn("share", share_of(F.col("n"))).drop("total").withColumnRenamed("lang_total", "total")
    return staged(shares.select("lang", "source", "term", "n", "share", "none", share_of(F.col("everywhere")).alias("overall")), "shares"), groups


def departures(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each group departs from each other one of its language."""
    # As if no term had counts in both groups: priced by the number of terms with the same count.
    like = cells.groupBy("lang", "source", "share", "none").count()
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    apart = like.join(other, "lang").filter("source != item")
    one_sided = apart.select("lang", "source", "item", (priced("share", "other_none") * F.col("count")).alias("value"))
    other_sided = apart.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (priced("other_none", "share") * F.col("count")).alias("value"))
    pairs = groups.join(groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"), F.col("present").alias("other_present")), "lang").filter("source != item")
    neither = F.coalesce(priced("none", "other_none") * (F.col("terms") - F.col("present") - F.col("other_present")), F.lit(0))
    apart = one_sided.unionByName(other_sided).unionByName(pairs.select("lang", "source", "item", neither.alias("value")))

    blocks = cells.count() // BLOCK_CELLS + 1
    in_blocks = cells.select("lang", "source", "term", "share", "none", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    both = in_blocks.groupBy("lang", "block").applyInArrow(compare_block, "lang string, source string, item string, value long")
    return apart.unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per language and source: distances to the other sources, and the terms it uses most beyond the language's share.

    Columns: lang, source, part (``pair`` or ``term``), item (the other source,
    or the term), value and rank (from 1; largest value first, then item).
    Terms are runs of letters with A-Z lower-cased, kept in a language from
    three documents on. A null text, language or source counts as ''. Groups
    without terms have pairs too; a language without kept terms has distances
    of 0. Repeated rows count each time; an empty table gives an empty one, and
    other columns are not read. Texts are read whole, of any length.
    """
    docs = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    cells, groups = counted_terms(docs)
    terms = cells.filter("share > overall").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), priced("share", "overall").alias("value"))
    pairs = departures(cells, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(terms.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= TOP_TERMS))


def audited_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
