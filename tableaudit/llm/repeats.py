"""Repeated byte strings across a corpus, by suffix buckets of bounded size.

Equal strings of ``LENGTH`` bytes hold the same anchor: the position whose hash of
the next ``GRAM_BYTES`` bytes is the smallest. Anchors found only once rule out
most text. The rest is sorted one bucket of suffixes at a time, each with just
the text around its anchors. Ranks of sampled substrings are computed first;
suffixes that agree for long are then ordered by a few ranks instead of byte by
byte. The samples must cover every difference of position between suffixes that
can be equal. Distances are taken from the anchor, where that difference is
always 0, so one sample in ``STEP`` positions is a cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.llm import textbytes as tb
from tableaudit.llm.exchange import PACKED, bucket_count, packed, regrouped, unpacked
from tableaudit.llm.staging import staged
from tableaudit.session import remove_stage, ship_package, stage

LENGTH, GRAM_BYTES = 100, 40
WINDOW = LENGTH - GRAM_BYTES + 1
STEP = 16
# Every context gets a row of ROOM bytes with its anchor at MARGIN, both multiples of STEP.
MARGIN, ROOM = 64, 176
READ_BYTES = 1 << 19

CONTEXTS = "bucket int, hashes binary, owners binary, places binary, starts binary, backs binary, counts binary, texts binary"


def anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, anchor hash, first string, number of strings and distance to the anchor, for each run of strings with one anchor."""
    n = len(raw) - LENGTH + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none.astype(np.uint64), none, none, none
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(tb.EXACT[raw] * tb.powers(tb.BASE, len(raw)), out=sums[1:])
    hashes = tb.mix((sums[GRAM_BYTES:] - sums[:-GRAM_BYTES]) * tb.powers(tb.BASE_INVERSE, len(raw))[: len(raw) - GRAM_BYTES + 1])
    bits = np.uint64(max(int(len(raw)).bit_length(), 1))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width * 2 <= WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[WINDOW - width : WINDOW - width + n])
    at = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    whole = np.flatnonzero(offsets[text + 1] - np.arange(n) >= LENGTH)
    if not len(whole):
        return none, none.astype(np.uint64), none, none, none
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at[whole]) != 0) | (np.diff(text[whole]) != 0)]))
    start = whole[first]
    return text[start], hashes[at[start]], start, np.diff(first, append=len(whole)), at[start] - start


def shared_anchors(docs: DataFrame) -> DataFrame:
    """(owner, values): hashes of each document's anchors that occur at least twice in the corpus."""
    buckets = bucket_count(docs.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for first, _, raw, offsets in tb.chunks(batch.column(1), READ_BYTES):
                text, found, *_ = anchors(raw, offsets)
                owner.append(text + first)
                hashes.append(found)
            yield packed(batch.column(0).to_numpy(), np.concatenate(owner), np.concatenate(hashes), buckets)

    def keep(table: pa.Table) -> pa.Table:
        owner, hashes = unpacked(table)
        ordered = np.sort(hashes)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        hit = np.isin(hashes, twice)
        return regrouped(owner[hit], hashes[hit], buckets)

    return collected(docs.select("owner", "text").mapInArrow(send, PACKED).groupBy("bucket").applyInArrow(keep, PACKED))


def collected(rows: DataFrame) -> DataFrame:
    """One row (owner, values) for each owner in packed rows whose buckets are those of owners."""
    def gather(table: pa.Table) -> pa.Table:
        owner, values = unpacked(table)
        order = np.argsort(owner, kind="stable")
        start = np.flatnonzero(np.diff(owner[order], prepend=owner[order[0]] - 1)) if len(order) else np.zeros(0, np.int64)
        parts = np.split(values[order], start[1:]) if len(start) else []
        return pa.table({"owner": pa.array(owner[order][start], pa.int64()), "values": pa.array([p.tobytes() for p in parts], pa.binary())})

    return rows.groupBy("bucket").applyInArrow(gather, "owner long, values binary")


def contexts(texts: DataFrame) -> DataFrame:
    """The text around every shared anchor, packed by the anchor's bucket."""
    buckets = bucket_count(texts.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, places, shared = batch.column(0).to_numpy(), batch.column(3).to_numpy(), batch.column(2)
            for first, end, raw, offsets in tb.chunks(batch.column(1), READ_BYTES):
                text, hashes, start, count, back = anchors(raw, offsets)
                known = np.unique(np.frombuffer(b"".join(shared.slice(first, end - first).to_pylist()), np.uint64))
                hit = np.isin(hashes, known)
                text, hashes, start, count, back = (x[hit] for x in (text, hashes, start, count, back))
                bucket = (hashes >> np.uint64(20)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=np.uint64(buckets)))
                data, rows = raw.tobytes(), []
                for part in np.split(order, cuts[1:]) if len(order) else []:
                    body = b"".join([data[a : a + n] for a, n in zip(start[part].tolist(), (count[part] + LENGTH - 1).tolist())])
                    rows.append((int(bucket[part[0]]), hashes[part].tobytes(), owners[first + text[part]].tobytes(), places[first + text[part]].tobytes(), (start - offsets[text])[part].tobytes(), back[part].tobytes(), count[part].tobytes(), body))
                names = [x.split()[0] for x in CONTEXTS.split(", ")]
                columns = zip(*rows) if rows else [()] * 8
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k else pa.int32()) for k, c in enumerate(columns)], names=names)

    return texts.select("owner", "text", "values", "place").mapInArrow(send, CONTEXTS)


def ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows of keys, the first key leading."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def repeated(hashes: np.ndarray, places: np.ndarray, starts: np.ndarray, back: np.ndarray, count: np.ndarray, text: list[bytes]) -> np.ndarray:
    """One flag per string of each context, true if the same string has an earlier place and start."""
    board = np.zeros((len(text), ROOM), np.uint8)
    left = MARGIN - back
    size = count + LENGTH - 1
    row = np.repeat(np.arange(len(text)), size)
    column = np.arange(len(row)) - np.repeat(np.cumsum(size) - size - left, size)
    board[row, column] = np.frombuffer(b"".join(text), np.uint8)
    flat = np.concatenate([board.ravel(), np.zeros(8, np.uint8)])
    word = lambda at: np.ascontiguousarray(flat[at[:, None] + np.arange(8)]).view(">u8")[:, 0]
    # Ranks of 16, 32 and 64 bytes at every sampled position, each from two of the size before.
    samples = np.arange(0, len(text) * ROOM, STEP)
    rank = {STEP: ranks(word(samples), word(samples + 8))}
    for n in (STEP, 2 * STEP):
        after = np.concatenate([rank[n][n // STEP :], np.full(n // STEP, -1)])
        rank[2 * n] = ranks(rank[n], after)
    owner = np.repeat(np.arange(len(text)), count)
    column = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count - left, count)
    at = owner * ROOM + column
    sample = -(-at // STEP)
    order_keys = [hashes[owner], column, rank[4 * STEP][sample], word(at), word(at + 8), rank[STEP][sample + 4], word(at + 76), word(at + 84), word(at + 92)]
    place, start = places[owner], starts[owner] + column - left[owner]
    suffix = np.lexsort([start, place, *order_keys[::-1]])
    new = np.zeros(len(suffix), bool)
    new[:1] = True
    for key in order_keys:
        new[1:] |= key[suffix][1:] != key[suffix][:-1]
    earliest = suffix[np.maximum.accumulate(np.where(new, np.arange(len(suffix)), 0))]
    out = np.zeros(len(suffix), bool)
    out[suffix] = (place[suffix] != place[earliest]) | (start[suffix] != start[earliest])
    return out


def repeats(packed_contexts: DataFrame) -> DataFrame:
    """(owner, values): strings that also start earlier, as 256 times the first start plus how many follow on."""
    buckets = bucket_count(packed_contexts.sparkSession)

    def sort_bucket(table: pa.Table) -> pa.Table:
        join = lambda name, kind=np.int64: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        hashes, owners, places, starts, back, count = join("hashes", np.uint64), *(join(name) for name in ("owners", "places", "starts", "backs", "counts"))
        body = b"".join(table["texts"].to_pylist())
        ends = np.cumsum(count + LENGTH - 1)
        cut = lambda k: body[ends[k] - count[k] - LENGTH + 1 : ends[k]]
        order = np.lexsort((starts, places))
        seen: dict[tuple[int, bytes], int] = {}
        model = np.arange(len(order))
        for k, side in zip(order.tolist(), back[order].tolist()):
            model[k] = seen.setdefault((side, cut(k)), k)
        again = (places != places[model]) | (starts != starts[model])
        # Equal contexts at one place and start have the same repeats.
        twins = np.flatnonzero(~again & (model != np.arange(len(model))))
        # Whole contexts seen before hold nothing new; an anchor left with one context has no partner.
        first = order[model[order] == order]
        _, group, size = np.unique(hashes[first], return_inverse=True, return_counts=True)
        first = first[size[group] > 1]
        context, inside, number = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        first = first[np.argsort(hashes[first], kind="stable")]
        cuts = np.flatnonzero(np.diff(hashes[first], prepend=np.uint64(0)) != 0) if len(first) else []
        low = 0
        while low < len(first):
            # Whole anchors at a time, about 20,000 contexts.
            high = next((c for c in cuts[np.searchsorted(cuts, low + 20_000) :][:1]), len(first))
            part = first[low:high]
            flags = repeated(hashes[part], places[part], starts[part], back[part], count[part], [cut(k) for k in part.tolist()])
            row = np.repeat(np.arange(len(part)), count[part])
            inner = np.arange(len(row)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
            hit = np.flatnonzero(flags)
            head = hit[(np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0)]
            context.append(part[row[head]])
            inside.append(inner[head])
            number.append(np.diff(np.searchsorted(hit, head), append=len(hit)))
            low = high
        found = np.argsort(np.concatenate(context), kind="stable")
        context, inside, number = (np.concatenate(x)[found] for x in (context, inside, number))
        low, high = (np.searchsorted(context, model[twins], side) for side in ("left", "right"))
        copied = np.repeat(low - np.cumsum(high - low) + high - low, high - low) + np.arange((high - low).sum())
        owner = np.concatenate([owners[again], owners[context], np.repeat(owners[twins], high - low)])
        start = np.concatenate([starts[again], (starts[context] + inside), (starts[context] + inside)[copied]])
        values = (start << 8 | np.concatenate([count[again], number, number[copied]])).astype(np.uint64)
        return regrouped(owner, values, buckets)

    return collected(packed_contexts.groupBy("bucket").applyInArrow(sort_bucket, PACKED))


def covered(n: int, values: bytes | None) -> list[tuple[int, int]]:
    """Runs of bytes covered by the strings in ``values``."""
    runs: list[tuple[int, int]] = []
    for value in np.sort(np.frombuffer(values or b"", np.uint64)).tolist():
        start, end = value >> 8, min((value >> 8) + (value & 255) - 1 + LENGTH, n)
        if start >= n:
            break
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document's bytes that no earlier string of 100 bytes repeats.

    Columns: those named in ``keep`` (default: key), kept (the remaining bytes), n_bytes, and spans (start, end of
    each removed run). Strings are judged on the input, by document and start;
    ``key`` must be a whole number and a null key comes last. A null text counts
    as empty. Each row loses only bytes of its own text. Rows that repeat a key,
    or have none, share a place: at equal starts neither is earlier, so copies
    under one key stay.
    """
    ship_package(docs.sparkSession)
    place = F.coalesce(F.col(f"`{key}`").cast("long"), F.lit((1 << 63) - 1))
    row = F.struct(*[F.col(f"`{c}`") for c in keep or [key]])
    numbered = docs.select(row.alias("row"), F.monotonically_increasing_id().alias("owner"), place.alias("place"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    # Row numbers hold once they are written.
    source, source_at = stage(numbered, "numbered-texts")
    shared, shared_at = stage(shared_anchors(source), "shared-anchors")
    # A later copy of a whole text is removed whole and need not be sorted.
    same = [F.xxhash64("text").alias("a"), F.crc32(F.col("text").cast("binary")).alias("b"), F.octet_length("text").alias("n")]
    prints, prints_at = stage(source.filter(F.octet_length("text") >= LENGTH).select("owner", "place", *same), "text-prints")
    firsts = prints.groupBy("a", "b", "n").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first < last")
    copies = prints.join(firsts, ["a", "b", "n"]).filter("place > first").select("owner", F.lit(True).alias("copy"))
    texts = staged(source.join(shared.join(copies, "owner", "full"), "owner", "left"), "texts")
    for done in (source_at, shared_at, prints_at):
        remove_stage(docs.sparkSession, done)
    open_ = texts.filter("copy is null and values is not null")
    found = staged(repeats(contexts(open_)).withColumnRenamed("values", "strings"), "repeated-strings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            for body, copy, strings in zip(*(batch.column(k) for k in (1, 2, 3))):
                raw = body.as_py().encode()
                runs = [(0, len(raw))] if copy.as_py() else covered(len(raw), strings.as_py())
                edges = [0, *(x for run in runs for x in run), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(raw))
                spans.append([{"start": a, "end": b} for a, b in runs])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, span)], names=["row", "kept", "n_bytes", "spans"])

    schema = T.StructType([source.schema["row"], *T.StructType.fromDDL("kept binary, n_bytes long, spans array<struct<start: long, end: long>>")])
    return texts.join(found, "owner", "left").select("row", "text", "copy", "strings").mapInArrow(cut, schema).select("row.*", "kept", "n_bytes", "spans")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of what remains."""
    found = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
