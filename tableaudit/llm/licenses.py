"""License notices in texts, by an exact set-similarity join with notice templates.

Texts are cut into overlapping blocks of words. A block matches a template when
it holds at least ``CONTAINMENT`` of the template's distinct words. Words are
ordered by how many documents hold them, rarest first, so a match must share one
of the template's few rarest words (prefix filter), have enough template words
(length filter) and enough of them left after the first shared one (positional
filter). Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.staging import staged

# Opening words of common license notices, with the label each one gives.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the software without restriction",
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License. If a copy of the MPL was not distributed with this file, you can obtain one at",
    "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "cc": "This work is licensed under a Creative Commons Attribution International License. To view a copy of this license, visit",
}
# Phrases that name a license outright: label, words.
PHRASES = {"mit": ("mit", "license"), "apache": ("apache", "license"), "gpl": ("general", "public", "license")}
CONTAINMENT = 0.8
# No template may have more words than STEP, so that some block holds all of it.
BLOCK, STEP = 128, 64

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """Lower-case words of a text. Beyond A-Z, ``lower`` changes letters only into other letters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def template_words(templates: dict[str, str]) -> dict[str, list[str]]:
    return {label: sorted(set(re.findall("[a-z0-9]+", text.lower()))) for label, text in templates.items()}


def needed(size: int, containment: float) -> int:
    return -int(-containment * size // 1)


def phrase_places(words: str) -> Column:
    """For every phrase that ends at some word: 4 times its first word's index, plus the phrase's number."""
    def code(word: Column, at: Column) -> Column:
        out = F.lit(-1)
        for number, phrase in enumerate(PHRASES.values()):
            same = word == phrase[-1]
            for back, other in enumerate(reversed(phrase[:-1]), 1):
                same = same & (F.get(F.col(words), at - back) == other)
            out = F.when(same, (at - len(phrase) + 1) * 4 + number).otherwise(out)
        return F.when(word == "license", out).otherwise(-1)

    return F.filter(F.transform(words, code), lambda x: x >= 0)


def matching_templates(texts: DataFrame, templates: dict[str, list[str]], key: str, containment: float) -> DataFrame:
    """(key, label, share) for every block in ``__blocks`` that reaches the containment.

    ``texts`` is staged: ``__found`` has each text's distinct template words.
    The driver holds one count for each word of the templates.
    """
    spark = texts.sparkSession
    counts = dict(texts.select(F.explode("__found").alias("word")).groupBy("word").count().collect())
    every = sorted({w for words in templates.values() for w in words}, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(every)}
    prefixes = []
    for label, words in templates.items():
        ordered, need = sorted(words, key=rank.get), needed(len(words), containment)
        prefixes += [(w, label, ordered, need, len(words) - i) for i, w in enumerate(ordered[: len(words) - need + 1])]
    prefixes = spark.createDataFrame(prefixes, "word string, label string, template array<string>, need int, template_left int")
    blocks = texts.select(key, F.explode("__blocks").alias("block")).select(key, F.array_intersect(F.array(*map(F.lit, every)), "block").alias("block"))
    probes = blocks.select(key, "block", F.posexplode("block").alias("at", "word"))
    enough = F.least("template_left", F.size("block") - F.col("at")) >= F.col("need")
    overlap = F.size(F.array_intersect("block", "template"))
    return (
        probes.join(F.broadcast(prefixes), "word").filter(enough).filter(overlap >= F.col("need"))
        .select(key, "label", (overlap / F.size("template")).alias("share"))
    )


def license_scan(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document: its words, the places that name a license, and all license labels.

    ``score`` is 1 where a phrase names a license, else the largest share of a
    template found in a block, else 0. A null or empty text has no words and no
    labels. Rows that share a key share the labels that templates add.
    """
    sets = template_words(templates)
    least = min(needed(len(words), containment) for words in sets.values())
    every = F.array(*[F.lit(w) for w in sorted({w for words in sets.values() for w in words})])
    starts = F.sequence(F.lit(1), F.greatest(F.size("__words"), F.lit(1)), F.lit(STEP))
    blocks = F.filter(F.transform(starts, lambda at: F.array_intersect(F.slice("__words", at, BLOCK), every)), lambda b: F.size(b) >= least)
    split = docs.select(F.col(f"`{key}`").alias(key), word_list(F.col(f"`{text}`").cast("string")).alias("__words"))
    found = split.select(key, F.size("__words").cast("long").alias("n_words"), phrase_places("__words").alias("__places"), F.array_intersect("__words", every).alias("__found"), "__words")
    texts = staged(found.select(key, "n_words", "__places", "__found", F.when(F.size("__found") >= least, blocks).alias("__blocks")), "license-words")
    extra = matching_templates(texts, sets, key, containment).groupBy(F.col(key).alias("__key")).agg(F.collect_set("label").alias("__extra"), F.max("share").alias("__share"))
    names = F.array(*map(F.lit, PHRASES))
    base = F.array_sort(F.array_distinct(F.transform("__places", lambda x: F.get(names, (x % 4).cast("int")))))
    at = F.transform("__places", lambda x: F.shiftright(x, 2).cast("long"))
    return texts.join(extra, texts[key].eqNullSafe(extra["__key"]), "left").select(
        key, "n_words", F.size("__places").cast("long").alias("n_base"), F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("__extra", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("__places") > 0, 1.0).otherwise(F.coalesce("__share", F.lit(0.0))).alias("score"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document."""
    return license_scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
