"""Licence notices in documents, by an exact set-similarity join.

A template is a notice's set of words. A block of text matches it if it contains
at least a given share of that set. Template words are ranked from the rarest in
the corpus to the most frequent, and so are the words that a block shares with any
template. A block that misses all of a template's rarest words, as many as a match
may lack plus one, can't match (prefix filter); nor can one with too few words
(length filter). Where a word stands in both lists tells how many words can at most
be common before and after it, which rules out further pairs (position filter).
What remains is counted in full, so every match is found and none is guessed.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.session import new_run_path
from formshift.sources.tables import load_table

# Label and wording of common licence notices.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Distributed on an AS IS basis, without warranties or conditions of any kind, either express or implied."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
NOTICE_SHARE = 0.9
# Notices are searched in windows of this many words. Each begins half a window
# after the one before, so every run of up to half a window lies in one of them;
# the longest notice has 19 words.
WINDOW = 60
# Phrases whose words must all occur, one after the other, and their labels.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

# Words are runs of anything but ASCII characters other than letters and digits.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words(text: Column) -> Column:
    """The words of a text in lower case; null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _GAP + "+"), "")


def _word_sets(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, set[str]]]:
    return [(label, {w for w in "".join(c if c.isalnum() else " " for c in text.lower()).split()}) for label, text in templates]


def candidates(blocks: DataFrame, sets: list[tuple[str, set[str]]], share: float) -> DataFrame:
    """Pairs of a block and a template with a common word among the template's rarest.

    ``blocks`` has ``common``, the block's words that some template knows. Each pair
    comes with ``need``, the common words that a match takes, and ``most``, how many
    it can have at most by the places of the word that they met at.
    """
    # One count for each template word.
    counts = {r.word: r["count"] for r in blocks.select(F.explode("common").alias("word")).groupBy("word").count().collect()}
    order = sorted(set().union(*(found for _, found in sets)), key=lambda w: (counts.get(w, 0), w))
    prefixes = []
    for label, found in sets:
        ranked = [w for w in order if w in found]
        need = ceil(share * len(ranked))
        prefixes += [(w, label, ranked, need, i) for i, w in enumerate(ranked[: len(ranked) - need + 1])]
    table = blocks.sparkSession.createDataFrame(prefixes, "word string, label string, template array<string>, need int, place int")
    after = F.least(F.size("template") - F.col("place"), F.size("common") - F.col("at"))
    return (
        blocks.withColumn("common", F.array_intersect(F.array(*map(F.lit, order)), "common"))
        .select("*", F.posexplode("common").alias("at", "word"))
        .join(F.broadcast(table), "word")
        .withColumn("most", F.least("place", "at") + after)
        .drop("word", "place", "at")
    )


def matching_blocks(blocks: DataFrame, templates: tuple[tuple[str, str], ...], share: float) -> DataFrame:
    """Find every block that contains at least ``share`` of a template's words.

    ``blocks`` has a column ``words`` (an array) and any other columns, which name
    the block. ``templates`` are pairs of label and text. Returns the naming
    columns with ``label`` and ``score``, the share of the template's words that
    the block contains, a row for each matching template. Blocks without words
    and templates without words match nothing.
    """
    spark = blocks.sparkSession
    names = [c for c in blocks.columns if c != "words"]
    sets = [(label, found) for label, found in _word_sets(templates) if found]
    known = sorted(set().union(*(found for _, found in sets)))
    shortest = min(ceil(share * len(found)) for _, found in sets)
    path = new_run_path(spark, "template-words")
    # Only the words that some template knows take part from here on.
    blocks.select(
        *names, F.array_intersect("words", F.array(*map(F.lit, known))).alias("common"),
    ).where(F.size("common") >= shortest).write.parquet(path)
    overlap = F.size(F.array_intersect("common", "template"))
    return (
        candidates(spark.read.parquet(path), sets, share)
        .where("most >= need")
        .where(overlap >= F.col("need"))
        .select(*names, "label", (overlap / F.size("template")).alias("score"))
        .distinct()
    )


def _texts(documents: DataFrame) -> DataFrame:
    """Each text's words under its id and its hash: rows without an id, or with a
    shared one, are told apart by their texts."""
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("all_words"))
    return texts.where(F.size("all_words") > 0)


def license_notices(documents: DataFrame) -> DataFrame:
    """Licence notices of ``documents(doc_id, text)``, also over line ends: rows
    ``(doc_id, text_key, first_word, label, score)``. A notice is a window, from its first
    word on, with at least 90 % of a template's words, so one notice can show in
    two windows; null and empty texts have none."""
    texts = _texts(documents)
    last = F.greatest(F.size("all_words") - WINDOW // 2 - 1, F.lit(0))
    windows = F.transform(F.sequence(F.lit(0), last, F.lit(WINDOW // 2)), lambda at: F.struct(
        at.alias("first_word"), F.slice("all_words", at + 1, WINDOW).alias("words")))
    return matching_blocks(texts.select("doc_id", "text_key", F.inline(windows)), NOTICES, NOTICE_SHARE)


def phrase_places(documents: DataFrame) -> DataFrame:
    """Where the words of :data:`PHRASES` stand one after the other, over line
    ends and punctuation: rows ``(doc_id, text_key, label, n_places, first_word,
    last_word)``, words counted from 0. The join finds the texts that contain all
    words of a phrase; only these are searched for their order."""
    texts = _texts(documents).withColumn("words", F.col("all_words"))
    places = F.sequence(F.lit(0), F.size("all_words") - 1)

    def starts(phrase: list[str]) -> Column:
        at = lambda i: [F.get("all_words", i + k) == word for k, word in enumerate(phrase)]
        return F.filter(places, lambda i: reduce(and_, at(i)))

    found = F.coalesce(*(F.when(F.col("label") == label, starts(text.split())) for label, text in PHRASES))
    return (
        # Texts without two words of the phrases are gone before the first write,
        # and the others' words come back from there.
        matching_blocks(texts, PHRASES, 1.0)
        .select("doc_id", "text_key", "label", found.alias("starts"))
        .where(F.size("starts") > 0)
        .select("doc_id", "text_key", "label", F.size("starts").cast("long").alias("n_places"),
                F.element_at("starts", 1).cast("long").alias("first_word"),
                F.element_at("starts", -1).cast("long").alias("last_word"))
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices of every row of ``documents(doc_id, text)``.

    Returns ``(doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score)``: the number of places of the phrases, the first and last
    word at which one begins (null without any), their labels, all labels with
    those of the notices, and the best notice's share of words (1 where a phrase
    stands). Each row is judged by its own text, also if it has no id or shares one.
    """
    row = ["doc_id", "text_key"]
    places = phrase_places(documents).select(*row, "n_places", "first_word", "last_word", F.col("label").alias("base"))
    notices = license_notices(documents).select(*row, F.col("label").alias("other"), "score")
    found = places.unionByName(notices, allowMissingColumns=True).groupBy(*row).agg(
        F.sum("n_places").alias("n_base"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
        F.collect_set("base").alias("base"), F.collect_set("other").alias("other"), F.max("score").alias("notice_score"))
    none = F.array().cast("array<string>")
    joined = lambda a: F.array_join(F.array_sort(a), ",")
    base, other = F.coalesce("base", none), F.coalesce("other", none)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    same = (F.col("t.text_key") == F.col("f.text_key")) & F.col("t.doc_id").eqNullSafe(F.col("f.doc_id"))
    return texts.alias("t").join(found.alias("f"), same, "left").select(
        "t.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        joined(base).alias("base_labels"), joined(F.array_union(base, other)).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("notice_score", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(load_table(spark, folder, "documents"))
