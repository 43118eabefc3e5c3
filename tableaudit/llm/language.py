"""Language identification from averaged hashed subword embeddings.

A text's vector is the average of learned vectors of its byte n-grams, picked by
hash; a linear softmax turns it into languages. Training is stochastic gradient
descent on a bounded sample of labelled texts. Its shares only compare the
learned languages, so a text must also look like the one it is given: its n-grams
must be usual there. Rows set aside from the sample calibrate the scores and what
is rejected; judged without their own language, they stand for unknown ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.llm import textbytes as tb
from tableaudit.session import ship_package

BUCKETS, WIDTH, SIZES = 4096, 16, (2, 3, 4)
# Texts whose n-gram shares are held at a time, 32 KB each.
TEXTS = 512
# Expected number of training texts for each language.
SAMPLE = 1000
# Share of rightly labelled texts that rejection may cost.
LOST = 0.001
# Rejecting a text of a learned language weighs as much as letting in this many others.
WEIGHT = 10
UNKNOWN = "und"

_spaced = tb.FOLDED.copy()
_spaced[tb.IS_SPACE] = tb.FOLDED[32]


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float
    usual: np.ndarray
    least_usual: float


def features(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each text's share of n-grams in every bucket; texts get a space at either end."""
    lengths = np.diff(offsets) + 2
    at = np.concatenate([[0], np.cumsum(lengths)])
    values = np.full(at[-1], _spaced[32], np.uint64)
    text = np.repeat(np.arange(len(lengths)), lengths)
    values[np.arange(len(raw)) + 1 + 2 * np.repeat(np.arange(len(lengths)), np.diff(offsets))] = _spaced[raw]
    total, rolled = np.zeros(len(lengths) * BUCKETS), values
    cell = text * BUCKETS
    for size in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] * tb.GRAM + values[size - 1 :]
        if size in SIZES:
            bucket = ((rolled ^ (rolled >> np.uint64(29))) * tb.BASE >> np.uint64(52)).astype(np.int64)
            whole = text[: len(rolled)] == text[size - 1 :]
            total += np.bincount((cell[: len(rolled)] + bucket)[whole], minlength=len(total))
    counts = total.reshape(len(lengths), BUCKETS)
    return (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def usual_grams(x: np.ndarray, y: np.ndarray, languages: int) -> np.ndarray:
    """For every bucket and language: log of its share of the language's n-grams over an even share."""
    shares = np.stack([x[y == k].sum(0) / max((y == k).sum(), 1) for k in range(languages)], 1)
    return np.log((shares * BUCKETS + 0.1) / 1.1).astype(np.float32)


def boundary(known: np.ndarray, foreign: np.ndarray) -> float:
    """The value that best parts known texts, at or above it, from foreign ones."""
    values = np.unique(np.concatenate([known, foreign]))
    lost = np.searchsorted(np.sort(known), values) / max(len(known), 1)
    let_in = 1 - np.searchsorted(np.sort(foreign), values) / max(len(foreign), 1)
    best = int(np.argmin(WEIGHT * lost + let_in))
    return float(values[max(best - 1, 0)] + values[best]) / 2


def train(x: np.ndarray, labels: list[str], steps: int = 1500, rate: float = 40.0, batch: int = 32) -> Model:
    """Embeddings and softmax by gradient descent; a fifth of the rows calibrates."""
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    random = np.random.default_rng(7)
    order = random.permutation(len(y))
    aside, used = order[: len(y) // 5], order[len(y) // 5 :]
    vectors = random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    out, bias = random.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    epochs = max(12, steps * batch // max(len(used), 1))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(random.permutation(used), max(1, len(used) // batch)):
            rows = x[part]
            hidden = rows @ vectors
            error = softmax(hidden @ out + bias)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            back = error @ out.T
            out -= 0.02 * step * (hidden.T @ error)
            bias -= 0.002 * step * error.sum(0)
            vectors -= step * (rows.T @ back)
    weights, usual = vectors @ out, usual_grams(x[used], y[used], len(languages))
    if not len(aside):
        return Model(languages, weights, bias, 1.0, 0.0, usual, -np.inf)
    scores, truth = x[aside] @ weights + bias, y[aside]
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    shares = softmax(scores / temperature)
    right = shares.argmax(1) == truth
    if not right.any():
        return Model(languages, weights, bias, temperature, 0.0, usual, -np.inf)
    least = float(np.quantile(shares.max(1)[right], LOST))
    alike = x[aside] @ usual
    known = alike[np.arange(len(truth)), truth][right]
    if len(languages) == 1:
        return Model(languages, weights, bias, temperature, least, usual, float(np.quantile(known, LOST)))
    alike[np.arange(len(truth)), truth] = -np.inf
    return Model(languages, weights, bias, temperature, least, usual, boundary(known, alike.max(1)))


def sampled(labelled: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each label (all, if fewer), chosen by a hash of the key."""
    counts = labelled.groupBy(label).count().collect()
    share: Column = reduce(lambda out, row: F.when(F.col(label) == row[0], F.lit(min(1.0, size / row[1]))).otherwise(out), counts, F.lit(0.0))
    return labelled.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)


def learn(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", size: int = SAMPLE) -> Model | None:
    """A model from about ``size`` texts of each language; None without labelled texts.

    The driver holds the sample's n-gram shares, 8 KB a text, not its texts.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, raw, offsets in tb.chunks(batch.column(1), most=TEXTS):
                rows = [row.tobytes() for row in features(raw, offsets).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(rows, pa.binary())], names=["label", "features"])

    ship_package(labelled.sparkSession)
    usable = labelled.filter(F.col(label).isNotNull() & (F.length(F.trim(F.coalesce(text, F.lit("")))) > 0))
    found = sampled(usable, key, label, size).select(label, text).mapInArrow(encode, "label string, features binary").toArrow()
    if not found.num_rows:
        return None
    rows, labels = found["features"].to_pylist(), found["label"].to_pylist()
    # Rows that tie are alike in features and label, so the model does not depend on how Spark returned them.
    order = sorted(range(len(rows)), key=lambda n: (blake2b(rows[n], digest_size=16).digest(), labels[n]))
    return train(np.stack([np.frombuffer(rows[n], np.float16) for n in order]).astype(np.float32), [labels[n] for n in order])


def identify(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add lang_pred, score (0 to 1) and rejected to every row.

    A null text, or one without a letter, gets ``und`` and score 0, and is
    rejected, as is everything when there is no model. Also rejected: texts between
    two languages, and those whose n-grams are unusual in the one predicted. Columns of ``docs`` with
    these names are replaced. Repeated rows are judged alike; an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    added = T.StructType.fromDDL("lang_pred string, score double, rejected boolean")
    source = docs.drop("lang_pred", "score", "rejected")
    place = source.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            names, scores, refused = [], [], []
            for _, _, raw, offsets in tb.chunks(batch.column(place), most=TEXTS):
                data = raw.tobytes()
                letters = np.array([any(map(str.isalpha, data[a:b].decode())) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
                if known is None:
                    names += [UNKNOWN] * len(letters)
                    scores += [0.0] * len(letters)
                    refused += [True] * len(letters)
                    continue
                found = features(raw, offsets)
                shares = softmax((found @ known.weights + known.bias) / known.temperature)
                names += [known.languages[k] if ok else UNKNOWN for k, ok in zip(shares.argmax(1), letters)]
                scores += np.where(letters, shares.max(1), 0.0).tolist()
                alike = (found @ known.usual)[np.arange(len(letters)), shares.argmax(1)]
                refused += (~letters | (shares.max(1) < known.least) | (alike < known.least_usual)).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(refused, pa.bool_())], names=[*batch.schema.names, "lang_pred", "score", "rejected"])

    return source.mapInArrow(predict, T.StructType([*source.schema, *added]))


def set_aside(key: str, parts: int, part: int) -> Column:
    """True for rows whose key, as text, has this remainder of its CRC-32."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts == part


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn(docs.filter(~set_aside("doc_id", 5, 0)))
    found = identify(docs.select("doc_id", "text"), model).drop("text")
    return found.select("doc_id", set_aside("doc_id", 5, 0).alias("held_out"), "lang_pred", "score", "rejected")
