"""Packing token sequences: documents fill fixed windows with little padding.

Only lengths matter, so the plan is made on their histogram (as many numbers as
the window has tokens). Combinations of a few lengths that fill a window
exactly are enumerated, non-negative least squares finds how often each is
used, the counts are rounded down, and a greedy fill packs what is left.
Spark then hands every piece its place by its rank among pieces of its length.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm import textbytes as tb
from tableaudit.llm.staging import numbered, staged
from tableaudit.session import ship_package

WINDOW = 4096
END_ID = 2
DEPTH = 8
# Bytes of text whose distinct words are encoded together, words of letters in one line, and words remembered.
READ_BYTES, LINE_WORDS, MEMO_WORDS = 1 << 22, 256, 500_000


class WordTokenizer:
    """Token ids of texts from a lower-casing tokenizer, which encodes distinct words and remembers them.

    White space never joins or changes the tokens beside it, and neither does
    punctuation after a word of letters. The tokenizer marks the last token of
    a run of letters, so many words of letters are encoded as one line. Words
    are remembered for the life of the Python worker; beyond ``MEMO_WORDS``,
    only those of the latest texts are.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary, mark = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[k for token, k in vocabulary.items() if mark and token.endswith(mark)]] = True
        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def ids_of(self, lines: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]

    def learn(self, parts: pa.Array) -> pa.Array:
        """The token ids of distinct ``parts``, as bytes; only those that are not remembered are encoded."""
        found = pc.index_in(parts, self.known)
        place, unseen = found.fill_null(0).to_numpy().astype(np.int64), found.is_null().to_numpy(zero_copy_only=False)
        new = parts.filter(pa.array(unseen))
        place[unseen] = len(self.known) + np.arange(len(new))
        self.known, self.known_ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.known_ids, self.encode_parts(new)])
        ids = self.known_ids.take(pa.array(place))
        if len(self.known) > MEMO_WORDS:
            self.known, self.known_ids = parts, ids
        return ids

    def encode_parts(self, parts: pa.Array) -> pa.Array:
        letters = pc.utf8_is_alpha(parts).to_numpy(zero_copy_only=False)
        together, alone = np.flatnonzero(letters), [np.flatnonzero(~letters)]
        groups = [together[k : k + LINE_WORDS] for k in range(0, len(together), LINE_WORDS)]
        texts, order, sizes, found = parts.to_numpy(zero_copy_only=False), [], [], []
        for group, ids in zip(groups, self.ids_of([" ".join(texts[group]) for group in groups])):
            ends = np.flatnonzero(self.last[ids]) + 1
            # A letter may turn into several characters, not all of them letters; then the word has more than one end.
            if len(ends) == len(group):
                order.append(group)
                sizes.append(np.diff(ends, prepend=0))
                found.append(ids)
            else:
                alone.append(group)
        rest = np.concatenate(alone)
        own = self.ids_of(texts[rest].tolist())
        place = np.argsort(np.concatenate([*order, rest]))
        at = 4 * np.cumsum(np.concatenate([[0], *sizes, [len(ids) for ids in own]]).astype(np.int64))
        data = np.concatenate([np.zeros(0, "<u4"), *found, *own])
        return pa.Array.from_buffers(pa.large_binary(), len(parts), [None, pa.py_buffer(at), pa.py_buffer(data)]).take(pa.array(place))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text (null: none). The tokenizer ignores case, so A-Z may be lowered first."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        words = split.flatten().dictionary_encode()
        trimmed = pc.utf8_rtrim(words.dictionary, characters=string.punctuation)
        bodies = pc.if_else(pc.utf8_is_alpha(trimmed), trimmed, words.dictionary)
        pairs = zip(words.dictionary.to_numpy(zero_copy_only=False), pc.utf8_length(bodies).to_numpy().tolist())
        tails = pa.array([word[size:] for word, size in pairs], bodies.type)
        parts, nothing = pa.concat_arrays([bodies, tails]).dictionary_encode(), pa.scalar(b"", pa.large_binary())
        ids = self.learn(parts.dictionary).take(parts.indices)
        whole = pc.binary_join_element_wise(ids.slice(0, len(bodies)), ids.slice(len(bodies)), nothing)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, whole.take(words.indices)), nothing).to_pylist()


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Token ids of every text plus ``end_id``, cut only where a document is longer than ``window``.

    One row per piece: key, start, length, ids (little-endian 32-bit), doc_tokens.
    A null text counts as empty and has the end id alone.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end, step = np.array([end_id], "<u4").tobytes(), 4 * window

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition.value)
        for batch in batches:
            for first, last, _, _ in tb.chunks(batch.column(1), READ_BYTES):
                row, start, ids, total = [], [], [], []
                for k, body in enumerate(tokenizer.encode(batch.column(1).slice(first, last - first))):
                    whole = body + end
                    for at in range(0, len(whole), step):
                        row.append(first + k)
                        start.append(at // 4)
                        ids.append(whole[at : at + step])
                        total.append(len(whole) // 4)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                    names=[key, "start", "length", "ids", "doc_tokens"],
                )

    source = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(encode, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long")


def combinations(counts: np.ndarray, window: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and multiplicities (a once, b several times, c once) of fills of the window from lengths that occur."""
    there = np.flatnonzero(counts)
    lengths, times = [], []
    for middle in range(depth - 1):
        for part in (1, 2, 3, 4, 5, 6, 8, 12) if middle else (1,):
            rest = window - there
            aim = rest * part // (part * middle + 4) if middle else rest * 0
            b = there[np.minimum(np.searchsorted(there, aim), len(there) - 1)] if middle else aim
            c = rest - middle * b
            fits = (c >= 0) & (c <= there) & ((c == 0) | (counts[np.clip(c, 0, window)] > 0))
            lengths.append(np.stack([there, b, np.maximum(c, 0)], 1)[fits])
            times.append(np.stack([np.ones_like(b), np.full_like(b, middle), (c > 0).astype(b.dtype)], 1)[fits])
    return np.concatenate(lengths), np.concatenate(times)


def least_squares(lengths: np.ndarray, times: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeat counts x that bring the pieces used close to ``counts``, by multiplicative updates."""
    size = len(counts)
    back = lambda v: (times * v[lengths]).sum(1)
    forward = lambda x: np.bincount(lengths.ravel(), (times * x[:, None]).ravel(), size)
    target, x = back(counts.astype(float)), np.full(len(lengths), counts.sum() / max(times.sum(), 1))
    for _ in range(rounds):
        x *= target / np.maximum(back(forward(x)), 1e-12)
    return x


def plan(counts: np.ndarray, window: int = WINDOW, depth: int = DEPTH) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n.

    Rows (length, first rank, end rank, first sequence, times, offset): the
    pieces of a length with these ranks go, ``times`` to a sequence, side by
    side from ``offset`` on.
    """
    left, used, places, sequence = counts.copy(), np.zeros_like(counts), [], 0

    def place(pattern: list[tuple[int, int]], repeat: int) -> None:
        nonlocal sequence
        offset = 0
        for length, times in pattern:
            n = times * repeat
            places.append((length, int(used[length]), int(used[length]) + n, sequence, times, offset))
            used[length] += n
            left[length] -= n
            offset += length * times
        sequence += repeat

    if counts.any():
        lengths, times = combinations(counts, window, depth)
        x = least_squares(lengths, times, counts)
        for k in np.argsort(-x, kind="stable")[: int((x >= 1).sum())]:
            need: dict[int, int] = {}
            for length, t in zip(lengths[k].tolist(), times[k].tolist()):
                if t:
                    need[length] = need.get(length, 0) + t
            if repeat := min(int(x[k]), *(int(left[n]) // t for n, t in need.items())):
                place(list(need.items()), repeat)
    there = np.flatnonzero(left)
    while len(there):
        space, pattern, top = window, [], len(there)
        while top:
            length = int(there[top - 1])
            times = min(space // length, int(left[length]))
            pattern.append((length, times))
            space -= length * times
            top = min(top - 1, int(np.searchsorted(there, space, "right")))
        place(pattern, min(int(left[n]) // t for n, t in pattern))
        there = there[left[there] > 0]
    return places


def pack(pieces: DataFrame, order: list[str], window: int = WINDOW, depth: int = DEPTH) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``window``.

    ``pieces`` should be a staged table, as it is read several times. The
    driver holds the histogram and the plan, whose sizes depend on the window
    alone. Repeated rows are packed one by one; an empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places = spark.createDataFrame(plan(counts, window, depth), "length long, __from long, __to long, __sequence long, __times long, __offset long")
    ranked = numbered(pieces, ["length"], order, "__rank")
    nth = F.col("__rank") - F.col("__from")
    inside = [ranked["length"] == places["length"], F.col("__rank") >= F.col("__from"), F.col("__rank") < F.col("__to")]
    return ranked.join(F.broadcast(places), inside).select(
        *[ranked[f"`{c}`"] for c in pieces.columns],
        (F.col("__sequence") + F.floor(nth / F.col("__times"))).alias("sequence_id"),
        (F.col("__offset") + nth % F.col("__times") * ranked["length"]).alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Place and checksum of every piece of the given documents in sequences of at most 4,096 tokens."""
    pieces = token_pieces(docs, tokenizer_file).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(staged(pieces, "pieces"), ["doc_id", "start"])


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed for training with the tokenizer in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
