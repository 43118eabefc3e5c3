"""Sampled segmentations of texts into SentencePiece pieces, without replacement.

A text is a lattice of pieces, and a segmentation is a path through it, drawn
with a probability in proportion to its pieces' weights. Pieces never cross the
start of a word, so each word has a small lattice of its own. Every path gets
its log probability plus Gumbel noise, and the highest ones are an exact sample
of distinct paths. An A-star search finds them: the best value below a node is
known before its paths are, so only nodes that hold a winner are opened.

The lattices of many words are one table of arcs, and all words are drawn
together, one arc of each at a time. Words met before keep their lattices.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.llm import textbytes as tb
from tableaudit.session import ship_package

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Bytes of text read at once, characters whose lattices are built at once, and pieces decoded at once.
READ_BYTES, BLOCK, PIECES = 1 << 17, 1 << 18, 1 << 18
# Arcs that are kept of words met before.
KEPT = 1 << 20


class Paths(NamedTuple):
    """One path for each of some words: all piece ids, where each word's begin, and each word's log probability."""

    ids: np.ndarray
    at: np.ndarray
    logs: np.ndarray


class Arcs(NamedTuple):
    """Lattices of some words. Node ``n`` has the arcs ``first[n]`` to ``first[n + 1]``.

    An arc has a piece (below 0: a character spelled in bytes), the node it leads
    to (-1: the word ends), its log probability, and ``n`` plus the probability of
    the node's arcs before it. ``starts`` has the first node of each word.
    """

    starts: np.ndarray
    first: np.ndarray
    piece: np.ndarray
    next: np.ndarray
    log: np.ndarray
    bound: np.ndarray


class Lattice:
    """Builds lattices of words. A piece weighs the less, the later its rank in the vocabulary; pieces are found by 64-bit hashes."""

    def __init__(self, model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        self.texts = [pieces.id_to_piece(k) for k in range(size)]
        # First nodes of the words met before, and their lattices.
        self.met: dict[str, int] = {}
        self.nodes = 0
        self.kept = Arcs(np.zeros(0, np.int64), np.zeros(KEPT + 1, np.int64), np.empty(KEPT, np.int32), np.empty(KEPT, np.int64), np.empty(KEPT), np.empty(KEPT))
        self.bytes = {k for k in range(size) if pieces.is_byte(k)}
        self.byte_ids = np.array(sorted(self.bytes, key=lambda k: int(self.texts[k][1:-1], 16)), np.int32)
        self.spelling = pa.array([bytes([int(text[1:-1], 16)]) if k in self.bytes else text.replace(SPACE, " ").encode() for k, text in enumerate(self.texts)], pa.binary())
        by_length: dict[int, list[int]] = {}
        for k in range(size):
            if k not in self.bytes and not pieces.is_control(k) and not pieces.is_unknown(k):
                by_length.setdefault(len(self.texts[k]), []).append(k)
        self.weight = np.array([-math.log(2 + min(-pieces.get_score(k), size)) for k in range(size)])
        # By length: which hashes may be pieces, the hashes in order, and their pieces.
        self.known: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length, own in by_length.items():
            symbols, hashes = code_points("".join(self.texts[k] for k in own)).reshape(-1, length), np.zeros(len(own), np.uint64)
            for k in range(length):
                hashes = hashes * tb.GRAM + symbols[:, k]
            order, maybe = np.argsort(hashes), np.zeros(1 << 18, bool)
            maybe[hashes >> np.uint64(46)] = True
            self.known[length] = maybe, hashes[order], np.array(own, np.int32)[order]

    def arcs(self, words: list[str]) -> Arcs:
        symbols, sizes = code_points("".join(words)), np.array([len(w) for w in words])
        stop = np.repeat(np.cumsum(sizes), sizes)
        left = stop - np.arange(len(symbols))
        live, hashes, found = np.arange(len(symbols)), np.zeros(len(symbols), np.uint64), []
        arcs_of = np.zeros(len(symbols), np.int64)
        for length in range(1, min(max(self.known), int(sizes.max())) + 1):
            inside = left[live] >= length
            live, hashes = live[inside], hashes[inside]
            hashes = hashes * tb.GRAM + symbols[live + length - 1]
            if length in self.known:
                maybe, known, pieces = self.known[length]
                likely = np.flatnonzero(maybe[hashes >> np.uint64(46)])
                at = np.minimum(np.searchsorted(known, hashes[likely]), len(known) - 1)
                hit = known[at] == hashes[likely]
                place, piece = live[likely[hit]], pieces[at[hit]]
                found.append((place, np.full(len(place), length), piece, self.weight[piece], arcs_of[place]))
                arcs_of[place] += 1
            if length == 1:
                place = np.flatnonzero(arcs_of == 0)
                found.append((place, np.ones(len(place), np.int64), -1 - symbols[place].astype(np.int32), octets(symbols[place]) * -math.log(len(self.texts)), arcs_of[place]))
                arcs_of[place] += 1
        place, length, piece, log, rank = (np.concatenate(x) for x in zip(*found))
        # Nodes are numbered from the ends of the words, so that each one leads to lower numbers.
        order = np.argsort(left.astype(np.uint16) if left.max() < 1 << 16 else left, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        after = np.where(length == left[place], -1, number[np.minimum(place + length, len(order) - 1)])
        first = np.concatenate([[0], np.cumsum(arcs_of[order])])
        node = np.repeat(np.arange(len(symbols)), np.diff(first))
        order = np.empty(len(node), np.int64)
        order[first[number[place]] + rank] = np.arange(len(node))
        after, piece, log = after[order], piece[order], log[order]
        # The last entry is the end of a word.
        mass = np.zeros(len(symbols) + 1)
        levels = np.concatenate([[0], np.cumsum(np.bincount(left)[1:])]).tolist()
        for low, high in zip(levels[:-1], levels[1:]):
            a, b = first[low], first[high]
            log[a:b] += mass[after[a:b]]
            begin = first[low:high] - a
            top = np.maximum.reduceat(log[a:b], begin)
            mass[low:high] = top + np.log(np.add.reduceat(np.exp(log[a:b] - top[node[a:b] - low]), begin))
        log -= mass[node]
        sums = np.concatenate([[0], np.cumsum(np.exp(log))])
        bound = node + np.minimum(sums[:-1] - sums[first[node]], 1)
        return Arcs(number[np.cumsum(sizes) - sizes], first, piece, after, log, bound)

    def known_arcs(self, words: list[str]) -> tuple[Arcs, np.ndarray]:
        """Lattices that hold those of ``words``, and the first node of each. Words met before keep theirs, as far as ``KEPT`` arcs go."""
        new = [w for w in dict.fromkeys(words) if w not in self.met]
        if new:
            arcs = self.arcs(new)
            if self.kept.first[self.nodes] + len(arcs.piece) > KEPT:
                self.met, self.nodes = {}, 0
                new = list(dict.fromkeys(words))
                arcs = self.arcs(new)
                if len(arcs.piece) > KEPT:
                    number = dict(zip(new, arcs.starts.tolist()))
                    return arcs, np.array([number[w] for w in words])
            self.keep(new, arcs)
        return self.kept, np.array([self.met[w] for w in words])

    def keep(self, words: list[str], arcs: Arcs) -> None:
        nodes = self.nodes
        low = int(self.kept.first[nodes])
        self.met.update(zip(words, (arcs.starts + nodes).tolist()))
        self.nodes += len(arcs.first) - 1
        self.kept.first[nodes : self.nodes + 1] = arcs.first + low
        for kept, own in zip(self.kept[2:], (arcs.piece, np.where(arcs.next < 0, -1, arcs.next + nodes), arcs.log, arcs.bound + nodes)):
            kept[low : low + len(own)] = own

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """Piece ids with characters that have no piece as those of their bytes."""
        if not (ids < 0).any():
            return ids
        spelled = -1 - ids[ids < 0]
        sizes = np.ones(len(ids), np.int64)
        sizes[ids < 0] = octets(spelled)
        out = np.repeat(ids, sizes)
        out[out < 0] = self.byte_ids[np.frombuffer(spelled.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)]
        return out

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each segmentation: its pieces' bytes end to end, without the space put before every text."""
        texts = [pa.array([], pa.string())]
        # Spelled pieces take much more room than texts, so only about ``PIECES`` are spelled at once.
        for first, end in tb.runs(ids.offsets.to_numpy(), PIECES):
            part = ids.slice(first, end - first)
            whole = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(part.offsets, part.offsets[0]), self.spelling.take(part.flatten())), b"")
            texts.append(pc.if_else(part.is_valid(), pc.utf8_slice_codeunits(whole.cast(pa.string()), 1), None))
        return pa.concat_arrays(texts)


def octets(symbols: np.ndarray) -> np.ndarray:
    """UTF-8 bytes of each code point."""
    return 1 + sum((symbols >= limit).astype(np.int64) for limit in (0x80, 0x800, 0x10000))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def draw(arcs: Arcs, starts: np.ndarray, seeds: np.ndarray) -> Paths:
    """A path for each of the words whose first nodes are ``starts``, by its own seed."""
    logs, sizes, steps = np.zeros(len(starts)), np.zeros(len(starts), np.int64), []
    word, node = np.arange(len(starts)), starts
    while len(word):
        uniform = (tb.mix(seeds[word] + np.array([len(steps)], np.uint64) * tb.GRAM) >> np.uint64(11)) * 2.0**-53
        # Long pieces come last and are the likely ones, so the search starts there.
        arc, point = arcs.first[node + 1] - 1, node + uniform
        above = np.flatnonzero(arcs.bound[arc] > point)
        while len(above):
            arc[above] -= 1
            above = above[arcs.bound[arc[above]] > point[above]]
        steps.append((word, arcs.piece[arc]))
        logs[word] += arcs.log[arc]
        sizes[word] += 1
        node = arcs.next[arc]
        word, node = word[node >= 0], node[node >= 0]
    at = np.concatenate([[0], np.cumsum(sizes)])
    ids = np.empty(at[-1], np.int32)
    for n, (word, pieces) in enumerate(steps):
        ids[at[word] + n] = pieces
    return Paths(ids, at, logs)


def another(arcs: Arcs, start: int, used: list[tuple[int, ...]], uniform) -> tuple[list[int], float]:
    """A path of the word at node ``start`` outside ``used``: each arc loses the probability of the used paths through it."""
    first, piece, after, log = arcs.first, arcs.piece, arcs.next, arcs.log
    open_ = []
    for ids in used:
        node, path = start, []
        for k in ids:
            path.append(int(first[node]) + piece[first[node] : first[node + 1]].tolist().index(k))
            node = after[path[-1]]
        open_.append((path, np.cumsum([log[a] for a in path][::-1])[::-1].tolist()))
    node, ids, total = start, [], 0.0
    while node >= 0:
        own = range(int(first[node]), int(first[node + 1]))
        left = [math.exp(log[a]) - sum(math.exp(logs[len(ids)]) for path, logs in open_ if path[len(ids)] == a) for a in own]
        # Used up arcs may keep a rounding error.
        left = [x if x > 1e-15 else 0.0 for x in left]
        u, arc = uniform() * sum(left), own[left.index(max(left))]
        for a, x in zip(own, left):
            u -= x
            if x and u < 0:
                arc = a
                break
        open_ = [x for x in open_ if x[0][len(ids)] == arc]
        ids.append(int(piece[arc]))
        total += float(log[arc])
        node = after[arc]
    return ids, total


@lru_cache(maxsize=1)
def lattice_of(model: bytes) -> Lattice:
    return Lattice(model)


def search(lattice_at: Callable[[int], tuple[Arcs, int]], drawn: list[Paths], lattice: Lattice, seed: int) -> list[tuple[np.ndarray, float, float]]:
    """Up to as many distinct segmentations of one text as ``drawn`` has: piece ids, log probability, chance of being in such a sample.

    ``lattice_at`` gives the arcs and first node of a word. ``drawn`` has independent paths of the text's words; the n-th segmentation takes
    from the n-th of them the words after the one where it leaves an earlier segmentation.
    """
    noise = np.random.default_rng(seed)
    found: list[tuple[Paths, float]] = []
    # Nodes: best value below (negative, for the heap), path left, word where it is left, segmentations of that word used up and their share.
    nodes: list[tuple[float, int, int, list[tuple[int, ...]], float]] = [(math.log(noise.exponential()), -1, 0, [], 0.0)]
    while nodes and len(found) < len(drawn):
        least, parent, left, used, share = heapq.heappop(nodes)
        path = drawn[len(found)]
        if parent >= 0:
            before = found[parent][0]
            own, log = another(*lattice_at(left), used, noise.random)
            ids = np.concatenate([before.ids[: before.at[left]], np.array(own, np.int32), path.ids[path.at[left + 1] :]])
            at = np.concatenate([before.at[: left + 1], path.at[left + 1 :] - path.at[left + 1] + before.at[left] + len(own)])
            path = Paths(ids, at, np.concatenate([before.logs[:left], [log], path.logs[left + 1 :]]))
        # What other choices at each word hold, and the best perturbed value among them, below this one's.
        gone = np.exp(path.logs)
        gone[left] += share
        place = left + np.flatnonzero(gone[left:] < 1 - 1e-12)
        if len(place):
            mass = (np.cumsum(path.logs) - path.logs)[place] + np.log(1 - gone[place])
            best = -np.logaddexp(least, np.log(noise.exponential(size=len(place))) - mass)
            for n in np.argsort(-best)[: len(drawn) + 1].tolist():
                word = int(place[n])
                ids = tuple(path.ids[path.at[word] : path.at[word + 1]].tolist())
                heapq.heappush(nodes, (-float(best[n]), len(found), word, [*(used if word == left else []), ids], float(gone[word])))
        found.append((path, -least))
    out = []
    for path, _ in found:
        log = float(path.logs.sum())
        out.append((lattice.spell(path.ids), log, -math.expm1(-math.exp(min(log + nodes[0][0], 50))) if nodes else 1.0))
    return out


def joined(parts: list[Paths]) -> Paths:
    ends = np.cumsum([0, *(p.at[-1] for p in parts)])
    return Paths(np.concatenate([p.ids for p in parts]), np.concatenate([[0], *(p.at[1:] + end for p, end in zip(parts, ends))]), np.concatenate([p.logs for p in parts]))


def sample(texts: list[str], seeds: list[int], k: int, lattice: Lattice) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """The result of ``search`` for each text; a text's segmentations depend on its own seed only."""
    own = [re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)) for text in texts]
    words, sizes = [w for part in own for w in part], np.array([len(part) for part in own])
    at = np.concatenate([[0], np.cumsum(sizes)])
    number = (np.arange(at[-1]) - np.repeat(at[:-1], sizes)).astype(np.uint64)
    own_seed = np.repeat(np.array(seeds, np.uint64), sizes)
    word_seeds = [tb.mix(tb.mix(own_seed * tb.BASE + np.uint64(n)) + number) for n in range(k)]
    # Lattices take much more room than texts, so long texts have theirs in blocks.
    block = np.cumsum([len(w) for w in words]) // BLOCK
    cuts, parts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(words)], []
    for a, b in zip(cuts[:-1], cuts[1:]):
        arcs, starts = lattice.known_arcs(words[a:b])
        parts.append([draw(arcs, starts, s[a:b]) for s in word_seeds])
    drawn = [joined(list(p)) for p in zip(*parts)]

    def lattice_at(word: int) -> tuple[Arcs, int]:
        if len(parts) == 1:
            return arcs, int(starts[word])
        alone = lattice.arcs([words[word]])
        return alone, int(alone.starts[0])

    for n, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        yield search(lambda word: lattice_at(a + word), [Paths(d.ids[d.at[a] : d.at[b]], d.at[a : b + 1] - d.at[a], d.logs[a:b]) for d in drawn], lattice, seeds[n])


def sampled_segmentations(docs: DataFrame, model_file: str, k: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, rank, ids, log_prob, inclusion) of up to ``k`` distinct segmentations of every text.

    A row's key seeds its noise, so a run can be repeated. A null text counts as
    empty; it has one segmentation, as has any text with no choice of pieces.
    Repeated rows give the same samples again.
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tb.keep_freed_memory()
        lattice = lattice_of(model.value)
        for batch in batches:
            for first, end, raw, offsets in tb.chunks(batch.column(1), READ_BYTES):
                keys, data, row, out = batch.column(0).slice(first, end - first), raw.tobytes(), [], []
                texts = [data[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                for n, found in enumerate(sample(texts, [crc32(str(key).encode()) for key in keys], k, lattice)):
                    row += [n] * len(found)
                    out += [(rank, *one) for rank, one in enumerate(found, 1)]
                ranks, ids, logs, chances = zip(*out)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(row)), pa.array(ranks, pa.int32()), lists, pa.array(logs), pa.array(chances)], names=[key, "rank", "ids", "log_prob", "inclusion"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(draw, f"`{key}` {kind}, rank int, ids array<int>, log_prob double, inclusion double")


def decoded(segmentations: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace the column ``ids``, lists of piece ids, by ``text``, what they spell; null stays null.

    The pieces' mark for a space is read as a space, also where a text held
    that character itself. Other columns are kept; one named ``text`` is replaced.
    """
    ship_package(segmentations.sparkSession)
    with open(model_file, "rb") as f:
        model = segmentations.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in segmentations.columns if c not in (ids, text)]
    # Python tasks take no column names with dots, so columns go there by number.
    source = segmentations.select(*[F.col(f"`{c}`").alias(str(n)) for n, c in enumerate([*kept, ids])])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(model.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lattice.decode(batch.column(len(kept)))], names=batch.schema.names)

    return source.mapInArrow(decode, T.StructType([*source.schema[:-1], T.StructField(str(len(kept)), T.StringType())])).toDF(*kept, text)


def segmented_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document: a hash of their piece ids, and a checksum of the text decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = sampled_segmentations(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_file)
    measured = found.select("doc_id", "rank", F.size("ids").cast("long").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "log_prob", "inclusion", "ids")
    return decoded(measured, model_file).withColumn("text_crc32", F.crc32(F.col("text").cast("binary"))).drop("text")
