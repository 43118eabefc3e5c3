"""URL parts and rules against plain Python; the trees by accuracy on URLs held out."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableaudit.llm import urls

# Made-up URLs, some of them malformed.
ODD = [
    None, "", "no scheme.net/", "HTTP://WWW.Example.NET/en/x", "http://example.net/EN/", "http://net/", "http://a.net", "http://a.net?x=/", "https://example.com/de/1?q=http://b.org/fr/",
    "ftp://x.example.com/de", "http://notexample.net/en/", "http://q.org/fr/#top", "http://Ö.Org/fr/", "x://y://z.net/a", "://", "http://a.net/\n/b?c", "http://long.org/" + "fr/" * 50_000,
]
HELD_OUT = "crc32(CAST(url AS BINARY)) % 3 = 0"


def parts(url):
    before, found, after = (url or "").partition("://")
    if not found:
        return "", ""
    end = min([i for i in map(after.find, "/?#") if i >= 0], default=len(after))
    path = after[end:].partition("?")[0].partition("#")[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in after[:end]), path


def rule(host, path):
    fits = [r for r in urls.RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits, key=len, default=None)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up URLs: bad hosts have digits and hyphens, and there are more of them under one suffix."""
    random = np.random.default_rng(2)
    rows = []
    for k in range(3000):
        bad = bool(random.random() < 0.3)
        name = "".join(random.choice(list("abcdefghij"), 8))
        name = f"{name[:4]}-{random.integers(10, 999)}-{name[4:]}" if bad else name
        rows.append((k, f"http://{name}.{random.choice(['zip', 'org'] if bad else ['org', 'com', 'org'])}/{random.choice(['a/b', 'c', ''])}?page={k}", bad))
    return spark.createDataFrame(rows, "page_id long, url string, bad boolean")


@pytest.fixture(scope="module")
def model(labelled):
    return urls.learn(labelled.filter(f"NOT {HELD_OUT}"))


def test_accuracy_on_held_out_urls(labelled, model):
    judged = urls.judged_urls(labelled.filter(HELD_OUT), model, rules={"none.example/": "allow"}).join(labelled, "page_id")
    assert judged.select(F.avg(((F.col("verdict") == "block") == F.col("bad")).cast("int"))).first()[0] > 0.95
    again = urls.learn(labelled.filter(f"NOT {HELD_OUT}").repartition(5, "bad", "url"))
    assert again.trees.toDebugString.split("\n")[1:] == model.trees.toDebugString.split("\n")[1:]


def test_parts_and_rules(spark, labelled, model):
    rows = [(k, u, "x", "y") for k, u in enumerate(ODD)] + [(3, ODD[3], "x", "y")]
    table = spark.createDataFrame(rows, "page_id long, url string, host string, __score string")
    for model in (model, urls.learn(labelled.limit(0)), urls.learn(labelled.filter("bad"))):
        found = urls.judged_urls(table, model).collect()
        assert sorted((r.page_id, r.host, r.path, r.rule) for r in found) == sorted((k, *parts(u), rule(*parts(u))) for k, u, *_ in rows)
        assert all(r.verdict == (urls.RULES[r.rule] if r.rule else "block" if r.score >= 0.5 else "allow") for r in found)
        assert urls.judged_urls(table.limit(0), model).collect() == []
