"""Source distances against sums over every term and pair of groups."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tableaudit.llm import divergence


def expected(rows):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang in documents:
        kept = sorted(t for t, n in documents[lang].items() if n >= 3)
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        overall, of = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        price = lambda p, q: (p - q) ** 2 // q
        for s, p in of.items():
            pairs = [(-sum(price(p[t], q[t]) for t in kept), other) for other, q in of.items() if other != s]
            terms = [(-price(p[t], overall[t]), t) for t in kept if groups[s][t] and p[t] > overall[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def made_up_rows():
    random = np.random.default_rng(11)
    words = ["".join(random.choice(list("abcÉß"), random.integers(1, 5))) for _ in range(500)]
    rows = []
    for k in range(150):
        lang, source = ("en", "fr", None)[k % 3], f"s{min(k % 11, 6)}"
        start = int(source[1:]) * 40 if k % 2 else 0
        rows.append((" ".join(random.choice(words[start : start + 200], random.integers(1, 80))), lang, source))
    rows += [(None, "en", None), ("", "en", "silent"), ("Once, only once", "de", "a"), ("12 !!", "de", "b"), ("Aa aA " * 50_000, "fr", "s1")]
    return rows + rows[:5]


@pytest.mark.parametrize("block", [1 << 16, 64])
def test_divergence(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", block)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, share int")
    assert sorted(map(tuple, divergence.source_divergence(table).collect())) == expected(rows)
    assert divergence.source_divergence(table.limit(0)).collect() == []


def test_bounded_pieces(monkeypatch):
    """Long texts in pieces and many pairs in parts give what they give at once."""
    random = np.random.default_rng(4)
    cells = np.unique(random.integers(0, [9, 300], (900, 2)), axis=0)
    columns = [["en"] * len(cells), [f"s{r}" for r in cells[:, 0]], [f"t{c}" for c in cells[:, 1]], random.integers(2, 10**6, len(cells)), cells[:, 0] + 1]
    block = pa.table(columns, ["lang", "source", "term", "share", "none"])
    text = ("Ab É-c1 d " * 40 + "x" * 50).encode()

    def found():
        total = Counter()
        for row in divergence.compare_block(block).to_pylist():
            total[row["source"], row["item"]] += row["value"]
        return total, [t for part in divergence.term_lists(text) for t in part]

    whole = found()
    monkeypatch.setattr(divergence, "WALKED", 16)
    monkeypatch.setattr(divergence, "PIECE", 16)
    assert found() == whole and len(whole[0]) == 72 and len(whole[1]) == 161


def test_shares_of_very_large_counts(spark):
    row = spark.sql("SELECT 9000000000000000000L AS n, 9100000000000000000L AS total").select(divergence.share_of(divergence.F.col("n")))
    assert row.first()[0] == 1 + 10**9 * (9 * 10**18 + 1) // (91 * 10**17)
