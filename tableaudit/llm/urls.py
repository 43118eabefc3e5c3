"""URL filters: listed places first, then gradient-boosted trees on how a URL looks.

The trees see lexical features only: lengths, depth, the shares of digits and
hyphens, entropy, parameters, and how many of the labelled URLs with the same
host suffix were bad. They learn from labelled URLs, of which at most
``TRAINING_ROWS`` are used, chosen by hash, so the model doesn't depend on how
the rows are dealt out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.staging import staged

# Host and path of places with a fixed verdict. The longest rule that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Words of a host that label its URLs as bad.
BAD_HOST_WORDS = ["adult", "bets", "casino", "farm", "pills", "porn", "spam", "viagra", "win"]
TRAINING_ROWS = 20_000
TREES, DEPTH = 20, 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this one or a domain above it, and whose path begins this one; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, start = rule.split("/", 1)
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def lexical_features(url: Column, host: Column, path: Column) -> Column:
    """Numbers that describe a URL's text, as one array of doubles."""
    length = F.length(url)
    letters = F.array_distinct(F.split(url, ""))
    # Bits a character: characters that take a share p of the URL add -p * log2(p).
    shares = F.transform(letters, lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length)
    entropy = F.when(length > 0, F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))).otherwise(0.0)
    query = F.substring_index(F.regexp_extract(url, r"(?s)\?(.*)$", 1), "#", 1)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    numbers = [
        length, F.length(host), F.length(path), count(path, "/[^/]"), count(host, r"\."), share(count(url, "[0-9]"), length), share(count(host, "[0-9]"), F.length(host)),
        count(host, "-"), share(count(host, "[aeiou]"), F.length(host)), entropy, F.when(query == "", 0).otherwise(count(query, "&") + 1), count(url, "[%@~=]"),
    ]
    return F.array(*[n.cast("double") for n in numbers])


def described(urls: DataFrame, url: str) -> DataFrame:
    """Add ``__host``, ``__path`` and ``__looks`` to rows with a URL; null counts as empty."""
    text = F.coalesce(F.col(url), F.lit(""))
    placed = urls.withColumn("__host", host_of(text)).withColumn("__path", path_of(text))
    return placed.withColumn("__looks", lexical_features(text, F.col("__host"), F.col("__path")))


class UrlModel:
    """Trees, and for each host suffix how many labelled URLs it has and how many of them are bad."""

    def __init__(self, trees, suffixes: dict[str, tuple[int, int]], constant: float):
        self.trees, self.suffixes, self.constant = trees, suffixes, constant

    def features(self, looks: Column, host: Column) -> Column:
        """Lexical features and the suffix's record, without the row's own label."""
        known = reduce(lambda out, s: F.when(suffix_of(host) == s, F.array(*[F.lit(float(n)) for n in self.suffixes[s]])).otherwise(out), self.suffixes, F.array(F.lit(0.0), F.lit(0.0)))
        rows, bad = known[0], known[1]
        return array_to_vector(F.concat(looks, F.array(F.log1p(rows), (bad + 1) / (rows + 2))))

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``__score``, the probability that the URL is bad, to ``described`` rows."""
        if self.trees is None:
            return urls.withColumn("__score", F.lit(self.constant))
        judged = self.trees.transform(urls.withColumn("__features", self.features(F.col("__looks"), F.col("__host"))))
        return judged.withColumn("__score", vector_to_array("__probability")[1]).drop("__features", "__raw", "__probability", "__verdict")


def learn(labelled: DataFrame, rows: int = TRAINING_ROWS, suffixes: int = 200) -> UrlModel:
    """A model from (url, bad), with ``bad`` boolean.

    Uses the ``rows`` distinct URLs with the smallest hashes, and records of
    the ``suffixes`` most common host suffixes among them. If all labels are
    the same, so is every score; without labelled URLs it is 0.
    """
    known = labelled.filter("url IS NOT NULL AND bad IS NOT NULL").groupBy("url").agg(F.max("bad").cast("double").alias("label"))
    sample = staged(described(known.orderBy(F.xxhash64("url"), "url").limit(rows), "url"), "labelled-urls").coalesce(1)
    records = sample.groupBy(suffix_of(F.col("__host")).alias("suffix")).agg(F.count("*").alias("rows"), F.sum("label").alias("bad")).orderBy(F.desc("rows"), "suffix").limit(suffixes).collect()
    classes = sorted(r.label for r in sample.select("label").distinct().collect())
    model = UrlModel(None, {r.suffix: (r.rows, r.bad) for r in records}, classes[0] if classes else 0.0)
    if len(classes) == 2:
        trees = GBTClassifier(labelCol="label", featuresCol="__features", predictionCol="__verdict", maxIter=TREES, maxDepth=DEPTH, seed=1)
        trees.setRawPredictionCol("__raw").setProbabilityCol("__probability")
        model.trees = trees.fit(sample.select("label", model.features(F.col("__looks"), F.col("__host")).alias("__features")))
    return model


def bad_host(host: Column) -> Column:
    """Whether a word of the host, between dots and hyphens, is a listed one."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, BAD_HOST_WORDS)))


def judged_urls(pages: DataFrame, model: UrlModel, key: str = "page_id", url: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """(key, host, path, rule, verdict, score) for every row.

    The rule that fits decides, else the model: ``block`` from a score of 0.5
    on. A null URL counts as an empty one, and a URL without ``://`` has an
    empty host and path, so no rule fits them. Repeated rows are judged alike,
    long URLs whole; an empty table gives an empty one. Other columns are left out.
    """
    rows = described(pages.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{url}`").cast("string").alias("__url")), "__url")
    rule = deciding_rule(F.col("__host"), F.col("__path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    scored = model.score(rows.withColumn("__rule", rule))
    learned = F.when(F.col("__score") >= 0.5, "block").otherwise("allow")
    return scored.select(F.col("__key").alias(key), F.col("__host").alias("host"), F.col("__path").alias("path"), F.col("__rule").alias("rule"), F.coalesce(verdicts[F.col("__rule")], learned).alias("verdict"), F.col("__score").alias("score"))


def filtered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages, by a model that learns from those with a listed word in the host."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    model = learn(pages.select("url", bad_host(host_of(F.col("url"))).alias("bad")))
    return judged_urls(pages, model)
