"""Operators on small tables with odd rows, against brute force or exact round trips."""

import base64
import hashlib
import math
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tableaudit.llm import exchange, language, licenses, packing, quality, repeats, scoring, search, segmentation, sharding
from tableaudit.llm.staging import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, label string, rank int"
PHRASE = "the quick brown fox jumps over a lazy dog while seven wizards mix potions in the old tower near the sea and nobody sees them "


def made_up_texts():
    """Random words, copies, near copies, shared passages, and texts that are null, empty, long or of one letter."""
    random = np.random.default_rng(3)
    word = lambda: "".join(random.choice(list("abcdeéß"), random.integers(1, 7)))
    texts = [" ".join(word() for _ in range(random.integers(3, 200))) for _ in range(40)]
    words = texts[5].split()
    texts += [texts[3], texts[3], " ".join([*words[:-1], "other"]), texts[7] + " " + PHRASE, PHRASE + texts[8], PHRASE.upper() + PHRASE]
    return [*texts, None, None, "", " \n ", "x", "a" * 400, "ab " * 300, "MIT License, and the Apache license.\nGNU General Public License", " ".join(word() for _ in range(9000)), "Ünï cödé ☃ 𝄞 <|endoftext|> it's 12."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, ("en", "fr", None)[k % 3], "s", 1, "x", "y", 2) for k, t in enumerate(made_up_texts())]
    return staged(spark.createDataFrame(rows, SCHEMA), "made-up")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def test_components_of_long_chains(spark):
    edges = [(k, k + 1) for k in range(60) if k % 20 != 19] + [(100, 70), (70, 90), (5, 5)]
    found = {r.node: r.root for r in exchange.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: k // 20 * 20 for k in range(60)}, 70: 70, 90: 70, 100: 70}


def test_repeated_strings(docs):
    seen, expected = set(), {}
    for k, text in enumerate(made_up_texts()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(raw[i : i + 100])
        expected[k] = len(raw), hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest()
    found = {r.doc_id: (r.n_bytes, hashlib.sha256(r.kept).hexdigest()) for r in repeats.without_repeats(docs).collect()}
    assert found == expected


def test_repeated_strings_of_rows_that_share_a_key(spark):
    """Every row loses just its own bytes that an earlier key and start has; copies at one place stay."""
    texts = [t for t in made_up_texts() if t and len(t) > 150][:12]
    rows = [(7, texts[0]), (7, texts[0]), (1, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3] + PHRASE)]
    rows += [(None, "shift " + PHRASE + texts[4]), (5, texts[5] + PHRASE), (5, PHRASE + texts[6]), (8, texts[7][:130] + texts[0]), (9, texts[0][3:] + texts[8])]
    rows += [(None, texts[9] + texts[10]), (None, texts[10] + texts[11]), (None, texts[11] + texts[9])]
    first = {}
    place = lambda key, i: (key is None, key or 0, i)
    for key, text in rows:
        raw = text.encode()
        for i in range(len(raw) - 99):
            first[raw[i : i + 100]] = min(first.get(raw[i : i + 100], place(key, i)), place(key, i))
    expected = []
    for number, (key, text) in enumerate(rows):
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if first[raw[i : i + 100]] < place(key, i):
                gone[i : i + 100] = True
        expected.append((number, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
    table = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "n int, doc_id long, text string")
    found = repeats.without_repeats(table, keep=["n"]).orderBy("n").collect()
    assert [(r.n, bytes(r.kept)) for r in found] == expected
    assert all(found[k].kept for k in (0, 1, 4, 5)) and not found[3].kept


def test_base_score(docs):
    texts = made_up_texts()
    training = docs.filter(~language.set_aside("doc_id", 7, 2))
    counts = Counter(w for k, t in enumerate(texts) if zlib.crc32(str(k).encode()) % 7 != 2 for w in [*split(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in scoring.score_texts(docs, training).collect():
        tokens = [*split(texts[r.doc_id]), None]
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert -1e9 < r.score < 0


def test_model_is_a_distribution():
    code = scoring.prefix_code(np.arange(256))
    assert sum(2.0 ** -int(n) for n in code.length) == 1


def test_model_score_one_decision_at_a_time():
    """The score of a short text against a plain loop over its decisions, with one step of learning in between."""
    tb, code, random = scoring.tb, scoring.prefix_code(np.arange(256)), np.random.default_rng(4)
    known = scoring.Predictors(code, random.normal(0, 2, (3, scoring.SLOTS)).astype(np.float32), random.integers(0, 4, scoring.SLOTS, dtype=np.int32))
    body = b"The cat sat on THE mat, and so did the other cat that the mat was made for; both sat."
    symbols, wrap = [*body.lower(), scoring.END], (1 << 64) - 1
    weights = {gate: [0.15, 0.25, 0.65] if gate else [0.3, 0.7, 0.0] for gate in range(4)}
    fix, total, lessons = Counter(), 0.0, []
    for place, symbol in enumerate(symbols):
        if place == 64:
            for n in range(3):
                for gate in range(4):
                    own = [wrong * x[n] for g, _, wrong, x in lessons if g == gate]
                    weights[gate][n] += 0.08 * sum(own) / math.sqrt(len(own) + 1)
            for spot in {s for _, s, _, _ in lessons}:
                own = [wrong for _, s, wrong, _ in lessons if s == spot]
                fix[spot] += sum(own) / (len(own) * 0.25 + 50)
        before = [symbols[place - n] if n <= place else scoring.END for n in range(1, 6)]
        hashes = []
        for order in (3, 5):
            value = 0
            for byte in before[:order]:
                value = (value * int(tb.GRAM) + byte + 1) & wrap
            hashes.append(value)
        word = re.split(rb"\s", bytes(symbols[:place]))[-1]
        hashes.append(sum(int(tb.FOLDED[c]) * pow(int(tb.BASE), n, 1 << 64) for n, c in enumerate(word)) & wrap)
        contexts = scoring.slot_of(tb.mix(np.array(hashes, np.uint64)))
        for step in range(code.first[symbol], code.first[symbol] + code.length[symbol]):
            slots = contexts ^ code.node[step]
            x, gate, y = [float(known.odds[n, slots[n]]) for n in range(3)], int(known.gate[slots[2]]), 2 * int(code.answer[step]) - 1
            mixed = sum(w * v for w, v in zip(weights[gate], x))
            spot = int(min(max(mixed * 1.5 + 8, 0), 15))
            odds = math.exp(-y * (mixed + fix[spot]))
            total -= math.log2(1 + odds)
            lessons.append((gate, spot, y * odds / (1 + odds), x))
    assert scoring.log2_probability(np.frombuffer(body, np.uint8), np.array([0, len(body)]), known)[0] == pytest.approx(total, rel=1e-4)


def test_equal_pairs_are_counted_together():
    """Counts of few distinct symbols and slots, some of which share a decision's place, against a plain loop."""
    code, random = scoring.prefix_code(np.arange(256) ** 3), np.random.default_rng(5)
    symbols = random.choice([0, 97, 98, 250, 255], 3000)
    slots = random.choice(np.concatenate([[0, 1, scoring.SLOTS - 1], code.node[:4] ^ code.node[4:8]]), 3000)
    expected, found = np.zeros(scoring.SLOTS * 2, np.int64), np.zeros((1, scoring.SLOTS * 2), np.int64)
    for symbol, slot in zip(symbols.tolist(), slots.tolist()):
        for step in range(code.first[symbol], code.first[symbol] + code.length[symbol]):
            expected[(slot ^ code.node[step]) * 2 + code.answer[step]] += 1
    scoring.add_counts(found, [(symbols * scoring.SLOTS + slots).astype(np.int32)], code)
    assert np.array_equal(found[0], expected)


@pytest.mark.parametrize("block", [512, 1 << 10, 1 << 12])
def test_blocks_of_long_texts_change_no_context(monkeypatch, block):
    """Made-up texts: words with no white space for longer than a block, and one that ends with a block."""
    random = np.random.default_rng(3)
    for body in (b"ab c" * 1024, bytes(random.choice(list(b"ab \n"), 5000).tolist()), b"x " + b"y" * 3000 + b" zz" * 50, b""):
        raw, offsets = np.frombuffer(body, np.uint8), np.array([0, len(body)])
        monkeypatch.setattr(scoring, "READ_BYTES", 1 << 20)
        whole = list(scoring.blocks(raw, offsets))
        monkeypatch.setattr(scoring, "READ_BYTES", block)
        parts = list(scoring.blocks(raw, offsets))
        assert len(whole) == 1 and len(parts) == max(1, -(-len(body) // block))
        for n in (1, 2):
            assert np.array_equal(np.concatenate([p[n] for p in parts]), whole[0][n])
        for n in range(scoring.CONTEXTS):
            assert np.array_equal(np.concatenate([p[3][n] for p in parts]), whole[0][3][n])


def test_words_of_long_texts(monkeypatch):
    raw = np.frombuffer(b"one two  three" * 40 + b"x" * 300 + b" end ", np.uint8)
    offsets = np.array([0, len(raw)])
    whole = scoring.hashed_words(raw, offsets)
    monkeypatch.setattr(scoring.tb, "CHUNK_BYTES", 64)
    parts = scoring.hashed_words(raw, offsets)
    assert np.array_equal(whole[0], parts[0]) and np.array_equal(whole[1], parts[1])


def test_quality_measures(docs):
    texts = made_up_texts()
    for r in quality.quality_rules(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {i + j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_encoded_data_is_rejected(spark):
    """Base64 of made-up random bytes goes, alone or as most of a long text; prose of the same length stays."""
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("etaoinshrdlu"), random.integers(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(words[k] for k in (3000 * random.random(n // 3) ** 3).astype(int))[:n]
    encoded = lambda n: base64.encodebytes(random.bytes(n)).decode()[:n]
    sizes = (1600, 2500, 3900, 4096, 9000, 40_000)
    texts = [(prose(n), True) for n in sizes] + [(encoded(n), False) for n in sizes]
    texts += [(prose(16_000) + "\n" + encoded(24_000), False), (encoded(12_000) + prose(9000), False), (prose(36_000) + "\n" + encoded(1000), True)]
    table = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = quality.quality_rules(table).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in found] == [(False, kept) for _, kept in texts]


def test_packing(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    ids = {k: [] for k in range(len(made_up_texts()))}
    for r in packing.token_pieces(docs, file).orderBy("doc_id", "start").collect():
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for k, t in enumerate(made_up_texts())}
    places = packing.packed_documents(docs, file).orderBy("sequence_id", "offset").collect()
    end = {}
    for r in places:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 4096 and sum(r.length for r in places) == sum(map(len, ids.values()))


def test_words_are_encoded_in_lines():
    """New words go to the tokenizer many at a time and once only, and odd ones get its own ids too."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        words = packing.WordTokenizer(f.read())
    tokenizer, lines = words.tokenizer, []
    words.ids_of = lambda texts: lines.extend(texts) or packing.WordTokenizer.ids_of(words, texts)
    letters = "abcdefghijklmnop"
    # Made-up words, and letters whose normal or lower-case form has marks.
    texts = [" ".join(a + b + c for a in letters for b in letters for c in letters), None, "", " \tIt's we'LL, a's. 3a. x€. foo...\n</w> a</w> ", "İstanbul \u0958लम naïve e\u0301 ﬁn x\u00a0y", "<|endoftext|>"]
    expected = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert words.encode(pa.array(texts[:1])) == expected[:1] and len(lines) < 30
    assert words.encode(pa.array(texts)) == expected
    lines.clear()
    assert words.encode(pa.array(texts)) == expected and not lines


def test_shards(docs):
    sizes = docs.selectExpr("doc_id", "coalesce(octet_length(text), 0) + 8L as size", "xxhash64(text) as text_hash")
    rows = sharding.byte_shards(staged(sizes, "test-sizes"), 3, "text_hash", "doc_id").collect()
    assert len(rows) == len(made_up_texts())
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_licenses(docs, spark):
    found = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    named = found[made_up_texts().index("MIT License, and the Apache license.\nGNU General Public License")]
    assert (named.n_words, named.n_base, named.first_word, named.last_word, named.base_labels) == (10, 3, 0, 7, "apache,gpl,mit")
    notice = spark.createDataFrame([(1, "x y z " * 50 + licenses.TEMPLATES["bsd"].replace("source", "code") + " q" * 90), (2, "redistribution and use")], "doc_id long, text string")
    assert {r.doc_id: (r.labels, r.base_labels) for r in licenses.license_scan(notice).collect()} == {1: ("bsd", ""), 2: ("", "")}


def test_search(spark):
    random = np.random.default_rng(5)
    vectors = {k: random.integers(-3, 4, 6).tolist() for k in range(60)}
    rows = [(k, [x / 256 for x in v]) for k, v in vectors.items()] + [(100, None), (150, [1.0, None]), (200, [float("nan")]), (None, [1.0])]
    table = search.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    found = search.top_k(table.filter("id % 10 = 0"), table, 4).orderBy("query_id", "rank").collect()
    expected = [(q, s, k) for q in range(0, 60, 10) for s, k in sorted(((-int(np.dot(vectors[q], v)), k) for k, v in vectors.items() if k != q))[:4]]
    assert [(r.query_id, -r.score, r.id) for r in found] == expected


def test_search_of_large_numbers(spark):
    """Made-up vectors whose products pass 64 bits now and then; those scores count as the nearest 64-bit number."""
    vectors = {1: [1e6, 2.0], 2: [-3e5, 1e9], 3: [4e12, -4e12], 4: [1e13, 1e13], 5: [1e30, 0.0], 6: [0.5, -0.25]}
    table = search.scaled(spark.createDataFrame([*vectors.items(), (7, [float("inf"), 1.0])], "vec_id long, embedding array<double>"), "vec_id", "embedding")
    low, high = -(1 << 63), (1 << 63) - 1
    whole = {k: [min(max(math.floor(256 * x), low), high) for x in v] for k, v in vectors.items()}
    score = lambda a, b: min(max(sum(x * y for x, y in zip(whole[a], whole[b])), low), high)
    expected = [(q, -s, k) for q in vectors for s, k in sorted((-score(q, k), k) for k in vectors if k != q)]
    found = search.top_k(table, table, 9).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.score, r.id) for r in found] == expected


def test_language_model_does_not_depend_on_row_order(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    one, two = (language.learn(d, size=40) for d in (docs, docs.repartition(7, "text").sortWithinPartitions(F.desc("doc_id"))))
    assert one.languages == two.languages and np.array_equal(one.weights, two.weights) and one[3:5] == two[3:5] and one.least_usual == two.least_usual


def test_languages_held_out(spark, tables_dir):
    table = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = language.document_languages(spark, tables_dir).filter("held_out").join(table, "doc_id")
    assert found.filter("lang_pred = lang").count() >= 0.97 * found.count()


def test_languages_without_letters(docs):
    found = {r.doc_id: r for r in language.identify(docs, language.learn(docs)).collect()}
    for k, text in enumerate(made_up_texts()):
        assert (found[k].lang_pred == "und") == (not any(map(str.isalpha, text or "")))


def test_segmentations(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = staged(segmentation.sampled_segmentations(docs, file, 3), "segmentations")
    rows, texts = found.collect(), made_up_texts()
    spelled = segmentation.decoded(found.withColumn("text", F.lit(1)).withColumn("a.b", F.col("rank")), file).collect()
    assert len(spelled) == len(rows) and all(r.text == (texts[r.doc_id] or "") and r["a.b"] == r["rank"] for r in spelled)
    unknown = segmentation.decoded(found.limit(1).select("doc_id", F.lit(None).cast("array<int>").alias("ids")), file)
    assert [r.text for r in unknown.collect()] == [None]
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)


def test_decoding_spells_few_pieces_at_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        lattice = segmentation.Lattice(f.read())
    texts = ["one two", "", "three", "four five six"] * 20
    ids = pa.array([found[0][0] for found in segmentation.sample(texts, list(range(80)), 1, lattice)], pa.list_(pa.int32()))
    spelling, sizes = lattice.spelling, []

    class Spelling:
        def take(self, pieces):
            sizes.append(len(pieces))
            return spelling.take(pieces)

    lattice.spelling = Spelling()
    monkeypatch.setattr(segmentation, "PIECES", 40, raising=False)
    assert lattice.decode(ids).to_pylist() == texts
    assert max(sizes) <= 40


def test_words_met_before_keep_their_lattices(monkeypatch):
    """Words are built once while there is room, and segmentations are the same with much, little and no room."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    texts, results = ["one banana and one", "banana split", "", "one more banana, and an uncommonly long word"], []
    for room in (1 << 20, 60, 3):
        monkeypatch.setattr(segmentation, "KEPT", room, raising=False)
        lattice, built = segmentation.Lattice(model), []
        build = lattice.arcs
        monkeypatch.setattr(lattice, "arcs", lambda words: built.extend(words) or build(words))
        found = [one for text in texts * 2 for one in segmentation.sample([text], [7], 3, lattice)]
        results.append([[(ids.tolist(), log, pytest.approx(chance)) for ids, log, chance in one] for one in found])
        assert room < 1 << 20 or len(built) == len(set(built))
    assert results[0] == results[1] == results[2]


def test_segmentation_chances():
    """Segmentations of one word occur as often as their probabilities and inclusion scores say."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        lattice = segmentation.Lattice(f.read())
    runs, first, either, weighted = 20_000, {}, {}, {}
    for found in segmentation.sample(["banana"] * runs, list(range(runs)), 2, lattice):
        for rank, (ids, log, chance) in enumerate(found):
            path = tuple(ids.tolist())
            first[path] = first.get(path, 0) + (rank == 0) / runs
            either[path] = log
            weighted[path] = weighted.get(path, 0) + np.exp(log) / chance / runs
    assert len(either) > 5
    for path, log in either.items():
        assert abs(first[path] - np.exp(log)) < 0.015 and abs(weighted[path] - np.exp(log)) < 0.015


def test_pipeline_stages(spark, docs, empty):
    for table in (docs, docs.withColumn("doc_id", docs["doc_id"] * 0 + 1).limit(9), empty):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, "").columns == table.columns
            assert stage(spark, table, "").count() <= table.count()
        assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() >= table.count()


def test_pipeline_leaves_other_columns_alone(spark, docs):
    """Columns named like a measure or with a dot keep their values through every stage that returns documents."""
    names = ["score", "lang_pred", "rejected", "ratio", "n_words", "kept", "document", "__row", "row", "spans", "a.b c"]
    marked = docs.drop("score").select("*", *[F.concat_ws(":", F.lit(n), "doc_id").alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, marked, "")
        assert found.columns == marked.columns
        rows = found.collect()
        assert rows and all(r[n] == f"{n}:{r.doc_id}" for r in rows for n in names)


def test_workers_need_no_installed_package(tmp_path):
    """An operator runs where only the driver can import the package, from another working folder."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script = f"""
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", {str(tmp_path / "work")!r}).getOrCreate()
sys.path.append({root!r})
from tableaudit.llm import quality
print("rows", quality.quality_rules(spark.createDataFrame([("a b c",)], "text string")).count())
"""
    plain = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=plain, capture_output=True, text=True, timeout=300)
    assert "rows 1" in ran.stdout, ran.stderr[-2000:]
