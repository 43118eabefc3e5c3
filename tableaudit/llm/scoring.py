"""Probability of whole texts under an adaptive context-mixing model.

A byte is a path of yes-or-no decisions (a prefix code over bytes, short for
common ones). For every decision, hashed contexts of a few lengths each predict
the answer from counts over the training texts. Gated weights mix these
predictions on the logistic scale and keep learning while a text is read; a
small table then corrects the mixed prediction, learning as well. Every decision
of a segment teaches, and the next segment uses it, so every probability rests
on earlier text alone, and all texts start from the same state. Long texts are
read in blocks, so memory does not follow their length in decisions.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm import textbytes as tb
from tableaudit.llm.language import set_aside
from tableaudit.llm.staging import staged
from tableaudit.session import ship_package

# Counters in a packed row.
RANGE = 1 << 16
# Splits of the training texts that a task counts together, where there are enough to keep all cores busy.
SPLITS = 4
# Contexts: this many bytes before, and last the current word so far.
ORDERS = (3, 5)
CONTEXTS = len(ORDERS) + 1
SLOTS = 1 << 21
SEGMENT = 512
GATES, BINS = 4, 16
# Bytes read at once: the arrays of decisions take some hundred times as much.
READ_BYTES = 1 << 17
END = 255
# Symbols whose decisions are counted together.
COUNTED = 1 << 21
# Words whose counts every task holds; the counts of all others come by a join.
FREQUENT = 1 << 16

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Code(NamedTuple):
    """Paths of all bytes, end to end: hashed node and answer of each decision."""

    first: np.ndarray
    length: np.ndarray
    node: np.ndarray
    answer: np.ndarray


def prefix_code(counts: np.ndarray) -> Code:
    """Huffman code over the 256 byte values; every value gets a path."""
    heap = [(int(n) + 1, k, (k,)) for k, n in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in counts]
    node = len(counts)
    while len(heap) > 1:
        (n, _, left), (m, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        for answer, side in enumerate((left, right)):
            for value in side:
                paths[value].append((node, answer))
        heapq.heappush(heap, (n + m, node, left + right))
        node += 1
    flat = [step for path in paths for step in reversed(path)]
    length = np.array([len(path) for path in paths])
    hashes = slot_of(tb.mix(np.arange(node, dtype=np.uint64) * tb.BASE + tb.GRAM))
    return Code(np.cumsum(length) - length, length, hashes[[n for n, _ in flat]], np.array([a for _, a in flat]))


def slot_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).view(np.int64) & (SLOTS - 1)


class Carry(NamedTuple):
    """What a block of a text needs from the blocks before it: where it begins, the last bytes, and hash and length of the word so far."""

    place: int
    tail: np.ndarray
    word: np.uint64
    length: int


FRESH = Carry(0, np.full(max(ORDERS), END, np.uint8), np.uint64(0), 0)


def blocks(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], Carry]]:
    """(text, place, symbols, slots by context, what came before) for runs of symbols; every text gets an end mark.

    Short texts come as one block, and a long one in several of ``READ_BYTES``.
    """
    carry = FRESH
    for low in range(0, max(len(raw), 1), READ_BYTES) if len(offsets) == 2 else (0,):
        part = raw[low : low + READ_BYTES] if len(offsets) == 2 else raw
        last = len(offsets) > 2 or low + READ_BYTES >= len(raw)
        sizes = np.diff(offsets) + 1 if len(offsets) > 2 else np.array([len(part) + last])
        text, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
        symbols, inner = np.full(ends[-1], END, np.uint8), np.ones(ends[-1], bool)
        if last:
            inner[ends - 1] = False
        symbols[inner] = LOWER[part]
        place = np.arange(len(symbols)) - np.repeat(ends - sizes, sizes) + carry.place
        whole, reach = np.concatenate([carry.tail, symbols]), len(carry.tail)
        contexts, seen = [], np.zeros(len(symbols), np.uint64)
        for back in range(1, reach + 1):
            before = whole[reach - back : len(whole) - back].copy()
            before[place < back] = END
            seen *= tb.GRAM
            seen += before
            seen += np.uint64(1)
            if back in ORDERS:
                contexts.append(slot_of(tb.mix(seen)))
        word, after, length = word_so_far(symbols, place, carry)
        contexts.append(slot_of(word))
        yield text, place, symbols, contexts, carry
        carry = Carry(carry.place + len(symbols), whole[len(whole) - reach :], after, length)


def word_so_far(symbols: np.ndarray, place: np.ndarray, carry: Carry) -> tuple[np.ndarray, np.uint64, int]:
    """Hash of the bytes between the last white space, or the start of the text, and each symbol; then hash and length of the word left open."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(tb.FOLDED[symbols] * tb.powers(tb.BASE, len(symbols)), out=sums[1:])
    opens = np.append(place == 0, False)
    opens[1:] |= tb.IS_SPACE[symbols]
    opens[0] |= bool(tb.IS_SPACE[carry.tail[-1]])
    start = np.maximum.accumulate(np.where(opens, np.arange(len(opens)), 0))
    hashes = (sums - sums[start]) * tb.powers(tb.BASE_INVERSE, len(opens))[start]
    length = len(symbols) - int(start[-1])
    if not opens[0]:
        going_on = len(opens) if not opens.any() else int(opens.argmax())
        hashes[:going_on] = hashes[:going_on] * np.uint64(pow(int(tb.BASE), carry.length, 1 << 64)) + carry.word
        length += carry.length if going_on == len(opens) else 0
    return tb.mix(hashes[:-1]), hashes[-1], length


def pick(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``table[at]`` for places that are known to be inside, which need no check."""
    return np.take(table, at, mode="wrap")


def by_level(rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """``rows`` of values by symbol as rows by decision, and how many first, second, ... decisions there are.

    The symbols are in order of falling path length. The first decisions of all of them come first, then the second ones of those that have any, and so
    on. The last row must be where a symbol's path begins, and becomes the place of the decision in the code.
    """
    sizes = (len(lengths) - np.cumsum(np.bincount(lengths)[:-1])).tolist()
    spread = np.concatenate([rows[:, :size] for size in sizes], axis=1)
    spread[-1] += np.repeat(np.arange(len(sizes)), sizes)
    return spread, sizes


def length_rank(code: Code) -> np.ndarray:
    """For each byte value, how many distinct path lengths are longer than its own."""
    distinct, rank = np.unique(-code.length, return_inverse=True)
    return rank


class Predictors(NamedTuple):
    """Per context length and slot: log odds of a yes, and how well the slot is known (0 to 3)."""

    code: Code
    odds: np.ndarray
    gate: np.ndarray


def segment_of(place: np.ndarray) -> np.ndarray:
    """Segments end after 64, 128, 256 and 512 bytes of a text, and then every ``SEGMENT`` bytes."""
    segment = place // SEGMENT
    for limit in (SEGMENT // 8, SEGMENT // 4, SEGMENT // 2):
        segment += place >= limit
    return segment


def log2_probability(raw: np.ndarray, offsets: np.ndarray, known: Predictors, rate: float = 0.08) -> np.ndarray:
    """Each text's log2 probability, its end included. Every decision teaches the weights of its text."""
    n_texts = len(offsets) - 1
    weights = np.tile(np.array([[0.15], [0.25], [0.65]], np.float32), n_texts * GATES)
    weights[:, 0::GATES] = np.array([[0.3], [0.7], [0.0]])
    fix = np.zeros(n_texts * BINS, np.float32)
    out = np.zeros(n_texts)
    rank, sign = length_rank(known.code), known.code.answer.astype(np.float32) * 2 - 1
    for owner, place, symbols, contexts, _ in blocks(raw, offsets):
        segment = segment_of(place)
        segment -= segment.min()
        # Neighbours are of different texts where they can be, as sums over a run of one text are slow.
        order = np.argsort((place % SEGMENT).astype(np.uint16), kind="stable")
        order = order[np.argsort((segment * (rank.max() + 1) + rank[symbols]).astype(np.uint16)[order], kind="stable")]
        rows, lengths = np.stack([*contexts, owner, known.code.first[symbols]]), known.code.length[symbols]
        bounds = np.cumsum(np.bincount(segment)).tolist()
        for a, b in zip([0, *bounds[:-1]], bounds):
            part = order[a:b]
            (*slots, text, path), sizes = by_level(np.take(rows, part, axis=1), lengths[part])
            node, y = pick(known.code.node, path), pick(sign, path)
            for slot in slots:
                slot ^= node
            inputs = [pick(table, slot) for table, slot in zip(known.odds, slots)]
            at = text * GATES
            at += pick(known.gate, slots[-1])
            mixed = sum(pick(w, at) * x for w, x in zip(weights, inputs))
            spot = np.clip(mixed * np.float32(1.5) + np.float32(BINS / 2), 0, BINS - 1).astype(np.int64)
            spot += text * BINS
            mixed += pick(fix, spot)
            mixed *= -y
            odds = np.exp(np.minimum(mixed, 60, out=mixed), out=mixed)
            both = odds + 1
            wrong = y * odds / both
            cost, low = np.zeros(len(part)), 0
            np.log(both, out=both)
            for size in sizes:
                cost[:size] += both[low : low + size]
                low += size
            out += np.bincount(owner[part], cost, n_texts)
            seen = np.sqrt(np.bincount(at, minlength=len(weights[0])) + 1)
            for w, x in zip(weights, inputs):
                w += rate * np.bincount(at, wrong * x, len(w)) / seen
            fix += np.bincount(spot, wrong, len(fix)) / (np.bincount(spot, minlength=len(fix)) * 0.25 + 50)
    return -out / np.log(2)


def hashed_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and each text's offsets among them; a long text is read in blocks that end at white space."""
    if len(offsets) > 2 or len(raw) <= tb.CHUNK_BYTES:
        return tb.words(raw, offsets)
    found, low = [], 0
    while low < len(raw):
        high = low + tb.CHUNK_BYTES
        while high < len(raw) and not (space := tb.IS_SPACE[raw[high : high + tb.CHUNK_BYTES]]).any():
            high += tb.CHUNK_BYTES
        high = high + int(space.argmax()) if high < len(raw) else len(raw)
        found.append(tb.words(raw[low:high], np.array([0, high - low]))[0])
        low = high
    hashes = np.concatenate(found)
    return hashes, np.array([0, len(hashes)])


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """Rows (kind, value, n): how often each word (kind 0, by its hash) and each byte (kind 1) occurs."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, octets = [np.zeros(0, np.uint64)], np.zeros(256, np.int64)
            for _, _, raw, offsets in tb.chunks(batch.column(0)):
                words.append(hashed_words(raw, offsets)[0])
                octets += np.bincount(LOWER[raw], minlength=256)
            values, n = np.unique(np.concatenate(words), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([0, 1], [len(values), 256]), pa.int32()), pa.array(np.concatenate([values.view(np.int64), np.arange(256)])), pa.array(np.concatenate([n, octets]))],
                names=["kind", "value", "n"],
            )

    return docs.select(text).mapInArrow(count, "kind int, value long, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))


def add_counts(tables: np.ndarray, seen: list[np.ndarray], code: Code) -> None:
    """Add the decisions of symbols in contexts to ``tables``; ``seen`` has ``symbol * SLOTS + slot`` for each context.

    Equal pairs are counted first, and their decisions are added at once.
    """
    for table, pairs in zip(tables, seen):
        pairs = np.sort(pairs)
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        n, pairs = np.diff(first, append=len(pairs)), pairs[first].astype(np.int64)
        cuts = np.searchsorted(pairs, np.arange(257) * SLOTS).tolist()
        for symbol in np.flatnonzero(np.diff(cuts)).tolist():
            low, high = cuts[symbol : symbol + 2]
            slots, times = pairs[low:high] & (SLOTS - 1), n[low:high]
            for step in range(code.first[symbol], code.first[symbol] + code.length[symbol]):
                # Slots of one symbol differ, so none is lost.
                table[(slots ^ code.node[step]) * 2 + code.answer[step]] += times


def fit(docs: DataFrame, text: str, octets: np.ndarray) -> Predictors:
    """Counts of every decision in every context over all ``docs``; the driver holds tables of fixed size.

    A task sends its counts as one packed row for each range of slots.
    """
    code = prefix_code(octets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tb.keep_freed_memory()
        tables, seen, held = np.zeros((CONTEXTS, SLOTS * 2), np.int64), [], 0
        for batch in batches:
            for _, _, raw, offsets in tb.chunks(batch.column(0), READ_BYTES):
                for _, _, symbols, contexts, _ in blocks(raw, offsets):
                    base = symbols.astype(np.int32) * SLOTS
                    seen.append([base + slot.astype(np.int32) for slot in contexts])
                    held += len(symbols)
                    if held >= COUNTED:
                        add_counts(tables, [np.concatenate(pairs) for pairs in zip(*seen)], code)
                        seen, held = [], 0
        if seen:
            add_counts(tables, [np.concatenate(pairs) for pairs in zip(*seen)], code)
        for number, part in enumerate(tables.reshape(-1, RANGE)):
            if len(used := np.flatnonzero(part)):
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([used.astype(np.uint16).tobytes()], pa.binary()), pa.array([part[used].tobytes()], pa.binary())], names=["range", "slots", "counts"])

    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RANGE, np.int64)
        for batch in batches:
            for slots, counts in zip(batch["slots"], batch["counts"]):
                total[np.frombuffer(slots.as_buffer(), np.uint16)] += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["range", "counts"])

    # Every task sends counts of most slots, so a few of the table's splits share one.
    splits = docs.rdd.getNumPartitions()
    packed = docs.select(text).coalesce(max(splits // SPLITS, min(splits, docs.sparkSession.sparkContext.defaultParallelism))).mapInArrow(count, "range int, slots binary, counts binary")
    counts = np.zeros((CONTEXTS * SLOTS * 2 // RANGE, RANGE), np.float32)
    for number, total in packed.groupBy("range").applyInArrow(add_up, "range int, counts binary").toLocalIterator():
        counts[number] = np.frombuffer(total, np.int64)
    no, yes = counts.reshape(CONTEXTS, SLOTS, 2).transpose(2, 0, 1)
    return Predictors(code, np.log((yes + np.float32(0.05)) / (no + np.float32(0.05))), np.digitize(no[-1] + yes[-1], [1, 4, 32]).astype(np.int8))


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Word-count and model log10 probabilities of every row of ``docs``, learned from ``training``.

    Columns: key, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (add-one word probabilities), score
    (the model's log10 probability of the lower-cased text) and
    bits_per_byte. A null text counts as empty and has the end alone. Words are
    counted by 64-bit hashes. Repeated rows are scored one by one, and an empty
    table gives none. Very long texts are read in blocks, which changes no score.
    """
    spark = docs.sparkSession
    counts = staged(word_counts(training, text), "word-counts")
    words, octets = counts.filter("kind = 0"), np.zeros(256)
    for value, n in counts.filter("kind = 1").select("value", "n").collect():
        octets[value] = n
    texts = training.count()
    distinct, running = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, types = running + texts, distinct + (texts > 0)
    top = words.orderBy(F.desc("n"), "value").limit(FREQUENT).select("value", "n").toArrow()
    order = np.argsort(top["value"].to_numpy())
    shared = spark.sparkContext.broadcast((fit(training, text, octets), top["value"].to_numpy()[order], np.log10(top["n"].to_numpy()[order] + 1.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tb.keep_freed_memory()
        known, frequent, logs = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, end, raw, offsets in tb.chunks(batch.column(1), READ_BYTES):
                hashes, at = hashed_words(raw, offsets)
                values = hashes.view(np.int64)
                near = np.minimum(np.searchsorted(frequent, values), max(len(frequent) - 1, 0))
                hit = frequent[near] == values if len(frequent) else np.zeros(len(values), bool)
                owner = np.repeat(np.arange(end - first), np.diff(at))
                sums = np.bincount(owner[hit], logs[near[hit]], end - first)
                rest = np.concatenate([[0], np.cumsum(~hit)])[at]
                columns = [
                    pa.array(np.arange(row, row + end - first)), batch.column(0).slice(first, end - first), pa.array(np.diff(at) + 1), pa.array(np.bincount(owner[hit], minlength=end - first)),
                    pa.array(sums), pa.array(log2_probability(raw, offsets, known)), pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(rest.astype(np.int32)), pa.array(values[~hit])),
                ]
                row += end - first
                yield pa.RecordBatch.from_arrays(columns, names=["__row", key, "n_tokens", "__known", "__logs", "__bits", "__bytes", "__rest"])

    kind = docs.schema[key].dataType.simpleString()
    scored = staged(docs.select(key, text).mapInArrow(score, f"__row long, `{key}` {kind}, n_tokens long, __known long, __logs double, __bits double, __bytes long, __rest array<long>"), "scored")
    rare = scored.select("__row", F.explode("__rest").alias("value")).join(words, "value").groupBy("__row").agg(F.count("*").alias("__more"), F.sum(F.log10(F.col("n") + 1)).alias("__more_logs"))
    end_log = float(np.log10(texts + 1))
    return scored.join(rare, "__row", "left").select(
        key, "n_tokens",
        (F.col("__known") + F.coalesce("__more", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("__logs") + F.coalesce("__more_logs", F.lit(0.0)) + end_log - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("__bits") * float(np.log10(2))).alias("score"),
        (-F.col("__bits") / (F.col("__bytes") + 1)).alias("bits_per_byte"),
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of all documents, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = score_texts(docs, docs.filter(~set_aside("doc_id", 7, 2)))
    return found.withColumn("held_out", set_aside("doc_id", 7, 2))
