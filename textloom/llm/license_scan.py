"""Licence notices in texts: fixed phrases, and similar wording of templates.

A block of text matches a template if it holds at least ``threshold`` of the
template's distinct words.  Blocks are lines and, as notices are often wrapped,
all runs of as many words as the template has, across line breaks.  The join that finds all such pairs without
comparing each block with each template orders words by how many texts have
them, rarest first.  A block that matches must hold one of a template's first
few words in this order.  A line must also be long enough and, from that word
on, both must have enough words left.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import indexes, lower_ascii, plain_words

#: Phrases that name a licence wherever their words stand next to each other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Common notices of licences, and the labels they stand for.
TEMPLATES = [
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def _text_words(text: Column) -> Column:
    return plain_words(lower_ascii(text))


def phrase_starts(w: Column, phrase: str) -> Column:
    """Every place in the word list ``w`` where the phrase's words follow each other."""
    sought = phrase.split()

    def here(i: Column) -> Column:
        found = w[i] == sought[0]
        for k, word in enumerate(sought[1:], 1):
            found = found & (w[i + k] == word)
        return found

    return F.filter(indexes(F.size(w) - (len(sought) - 1)), here)


def template_matches(docs: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    """(doc_id, label, score) for each document and label of which a block
    reaches the threshold, with the highest share of a template's words.

    ``docs`` has doc_id, text and w, the text's words; ``templates`` has label
    and text.  Templates are a handful of notices and live on the driver.
    """
    noted = [(r.label, set(r.w), len(r.w)) for r in templates.select("label", _text_words(F.col("text")).alias("w")).collect()]
    vocabulary = sorted(set().union(*[w for _, w, _ in noted]))
    if not vocabulary:
        return docs.select("doc_id", F.lit("").alias("label"), F.lit(0.0).alias("score")).limit(0)
    held = docs.select(F.explode(F.array_intersect("w", F.lit(vocabulary))).alias("word"))
    spread = dict.fromkeys(vocabulary, 0) | {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    order = {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (spread[w], w)))}
    prefixes = []
    for k, (label, held, length) in enumerate(noted):
        ranked = sorted(held, key=order.get)
        needed = math.ceil(threshold * len(ranked) - 1e-9)
        prefixes += [(k, label, ranked, needed, length, i, w) for i, w in enumerate(ranked[: len(ranked) - needed + 1])]
    index = docs.sparkSession.createDataFrame(prefixes, "template int, label string, ranked array<string>, needed int, length int, place int, word string")
    first = sorted({p[-1] for p in prefixes})
    likely = docs.filter(F.arrays_overlap("w", F.lit(first)))
    lines = likely.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    # Words outside of all templates never match, so a line is its known words.
    known = F.array_intersect(F.lit(list(order)), _text_words(F.col("line")))
    held = lines.select("doc_id", known.alias("known")).select("doc_id", "known", F.posexplode("known").alias("at", "word"))
    left = F.least(F.size("ranked") - F.col("place"), F.size("known") - F.col("at"))
    # Words of the template that the line may have before this one.
    near = held.join(F.broadcast(index), "word").filter((F.size("known") >= F.col("needed")) & (left + F.least("place", "at") >= F.col("needed")))
    shared = F.size(F.array_intersect("known", "ranked"))
    in_lines = near.select("doc_id", "label", "ranked", "needed", shared.alias("shared"))
    in_runs = _shared_in_runs(likely, index, first, max(length for *_, length in noted))
    return (
        in_lines.union(in_runs)
        .filter("shared >= needed")
        .groupBy("doc_id", "label")
        .agg(F.max(F.col("shared") / F.size("ranked")).alias("score"))
    )


def _shared_in_runs(docs: DataFrame, index: DataFrame, first: list[str], longest: int) -> DataFrame:
    """(doc_id, label, ranked, needed, shared) for each place of a template's
    first words: the most of its words in a run of its length there."""
    w = F.col("w")
    places = F.filter(indexes(F.size(w)), lambda i: w[i].isin(first))
    start = lambda i: F.greatest(i - (longest - 1), F.lit(0))
    around = lambda i: F.struct(w[i].alias("word"), (i - start(i)).alias("at"), F.slice(w, start(i) + 1, F.lit(2 * longest - 1)).alias("around"))
    held = docs.select("doc_id", F.explode(F.transform(places, around)).alias("hit")).select("doc_id", "hit.*")
    near = held.join(F.broadcast(index), "word").filter(F.size(F.array_intersect("around", "ranked")) >= F.col("needed"))
    begins = F.sequence(F.greatest(F.col("at") - F.col("length") + 1, F.lit(0)), F.col("at"))
    shared = F.transform(begins, lambda i: F.size(F.array_intersect(F.slice("around", i + 1, F.col("length")), F.col("ranked"))))
    return near.select("doc_id", "label", "ranked", "needed", F.array_max(shared).alias("shared"))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    phrases: dict[str, str] = PHRASES,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score) for each document.

    ``n_base`` counts the places of ``phrases``; ``first_word`` and
    ``last_word`` are their smallest and largest start.  ``labels`` adds those
    whose template a block matches.  ``score`` is 1 with a phrase, else the
    highest share of a template's words in a matching block, else 0.  A null
    text is empty.  Rows that share an id share what their blocks match.
    """
    spark = docs.sparkSession
    templates = templates if templates is not None else spark.createDataFrame(TEMPLATES, "label string, text string")
    text = F.coalesce(F.col(text_col), F.lit(""))
    listed = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("w", _text_words(F.col("text")))
    found = F.array(*[F.struct(phrase_starts(F.col("w"), p).alias("at"), F.lit(label).alias("label")) for p, label in phrases.items()])
    based = listed.select("doc_id", F.size("w").cast("bigint").alias("n_words"), F.filter(found, lambda f: F.size(f.at) > 0).alias("base"))
    starts = F.flatten(F.col("base.at"))
    matched = template_matches(listed, templates, threshold).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("score").alias("score"))
    matched = matched.withColumnRenamed("doc_id", "matched_id")
    base_labels = F.col("base.label")
    return based.join(matched, F.col("doc_id").eqNullSafe(F.col("matched_id")), "left").select(
        "doc_id",
        "n_words",
        F.size(starts).cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"),
        F.array_max(starts).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )
