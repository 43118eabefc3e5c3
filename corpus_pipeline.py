"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again for the next one. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.rules import column
from tableaudit.llm import language, neardup, packing, quality, repeats
from tableaudit.llm.staging import staged


def set_aside(docs: DataFrame) -> DataFrame:
    """Each row's id and text, and its other columns in one that no operator reads or replaces."""
    others = F.struct(*[column(c) for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", others.alias("document"))


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` for the rows of ``found``."""
    return found.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    model = language.learn(docs)
    return restored(language.identify(set_aside(docs), model).filter(~F.col("rejected")), docs)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return restored(quality.quality_rules(set_aside(docs)).filter("kept"), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    return restored(neardup.first_of_each_group(set_aside(docs)), docs)


def repeats_removed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long strings that earlier ones already have; those left empty go.

    Where bytes go, a character that loses only some of its own is dropped whole.
    """
    found = repeats.without_repeats(set_aside(docs), keep=["document"]).filter(F.octet_length("kept") > 0)
    whole, holed = F.col("kept").cast("string"), F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.size("spans") == 0, whole).otherwise(F.replace(holed, F.lit("\N{REPLACEMENT CHARACTER}"), F.lit("")))
    cleaned = restored(found.withColumn("text", text), docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of at most 4,096 tokens."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated strings", repeats_removed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
