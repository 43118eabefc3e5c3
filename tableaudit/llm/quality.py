"""Quality rules: compression bands over whole documents and fixed chunks.

Repetitive text compresses too well and noise too badly. What is normal
depends on length, so each band of lengths has its own lower and upper limit
for compressed size over size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableaudit.llm import textbytes as tb
from tableaudit.session import ship_package

# Text bytes from which a band holds, lowest and highest ratio of compressed to plain size.
# Base64 stays above 0.75 at any length, prose falls as it gets longer; each upper limit lies between.
WHOLE_BANDS = (
    (0, 0.0, 9.0), (200, 0.30, 0.90), (300, 0.30, 0.80), (500, 0.30, 0.75), (1000, 0.28, 0.70),
    (2000, 0.28, 0.65), (4000, 0.25, 0.60), (8000, 0.25, 0.58), (32000, 0.20, 0.56),
)
CHUNK_BYTES = 4096
CHUNK_BAND = (0.22, 0.62)
# A document fails when more than this share of its full chunks is outside the chunk band.
CHUNK_SHARE = 0.5

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COLUMNS = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, ratio double, bad_chunks double"""


def repeated_words(hashes: np.ndarray, at: np.ndarray, n: int = 8) -> np.ndarray:
    """Per text: words inside a run of ``n`` words that occurs at least twice in that text."""
    runs, first = tb.grams(hashes, at, n)
    text = np.searchsorted(at, first, "right").astype(np.uint64)
    keys = tb.mix(runs + text * tb.BASE)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(twice):
        near = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        hit = first[twice[near] == keys]
        np.add.at(covered, hit, 1)
        np.add.at(covered, hit + n, -1)
    sums = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return np.diff(sums[at])


def compression(raw: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Compressed over plain size of the whole text, and the share of full chunks outside their band."""
    if not raw:
        return 1.0, 0.0
    ratio = len(packer.compress(raw)) / len(raw)
    full = len(raw) // CHUNK_BYTES
    if not full:
        return ratio, 0.0
    low, high = CHUNK_BAND
    sizes = [len(packer.compress(raw[i * CHUNK_BYTES : (i + 1) * CHUNK_BYTES])) / CHUNK_BYTES for i in range(full)]
    return ratio, sum(not low <= x <= high for x in sizes) / full


def in_band(n_bytes: int, ratio: float) -> bool:
    _, low, high = next(band for band in reversed(WHOLE_BANDS) if n_bytes >= band[0])
    return low <= ratio <= high


def measures(column: pa.Array) -> dict[str, list]:
    out: dict[str, list] = {name.split()[0]: [] for name in COLUMNS.replace("\n", " ").split(",")}
    packer = zstandard.ZstdCompressor(level=1)
    for _, _, raw, offsets in tb.chunks(column):
        hashes, at = tb.words(raw, offsets, tb.EXACT)
        per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        n_words, repeats = np.diff(at), repeated_words(hashes, at)
        failed = (n_words < 20) | (100 * repeats > 30 * n_words)
        data, lines, ratios, chunks = raw.tobytes(), [], [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            text = data[a:b]
            real = [x for x in text.split(b"\n") if x.strip()]
            lines.append(len(real) - len(set(real)))
            ratio, bad = compression(text, packer)
            ratios.append(ratio)
            chunks.append(bad)
        fits = [in_band(n, r) and c <= CHUNK_SHARE for n, r, c in zip(np.diff(offsets).tolist(), ratios, chunks)]
        for name, values in zip(out, (n_words, per_text(~tb.IS_SPACE[raw] & ((raw & 0xC0) != 0x80)), per_text(SYMBOLS[raw]), lines, repeats, failed, ~failed & np.array(fits, bool), ratios, chunks)):
            out[name].extend(np.asarray(values).tolist())
    return out


def quality_rules(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every row's quality measures and verdict, next to the columns named in ``keep`` (default: all).

    Words stand between ASCII white space. ``base_failed``: under 20 words, or
    over 30% of words inside repeated 8-word runs. ``kept``: not failed, and
    compression within the bands. A null or empty text has no words and
    fails; repeated rows are judged alike; columns of ``docs`` named like a
    measure are replaced. An empty table gives an empty result.
    """
    names = [x.strip().split()[0] for x in COLUMNS.split(",")]
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    source = docs.select(*[f"`{c}`" for c in keep], docs[f"`{text}`"].cast("string").alias("__text"))
    fields = [f for f in source.schema if f.name != "__text"]
    ship_package(docs.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measures(batch.column(batch.num_columns - 1))
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
            columns = [*batch.columns[:-1], *(pa.array(v, k) for v, k in zip(found.values(), kinds))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], *found])

    return source.mapInArrow(judge, T.StructType([*fields, *T.StructType.fromDDL(COLUMNS)]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep=["doc_id"])
