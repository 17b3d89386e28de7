"""Finding license notices in text by an exact set-similarity join.

Text blocks (lines or runs of words) and notice templates are sets of words.  A block matches if it
holds at least a given share of a template's words.  Words are ordered by how many
blocks hold them, rarest first.  Two sets that share enough words must share one among
the first few of this order (prefix filter), a block must have enough words at all
(length filter), and what follows a shared word must still be long enough on both sides
(positional filter).  Only pairs that pass are compared in full.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import WORD_PATTERN
from tripflow.sources.tables import TableStore

# Share of a template's words that a block must hold.
CONTAINMENT = 0.8

# Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual notices, with the label that each one gives.
NOTICES = [
    ("agpl", "Under the GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Released under the BSD License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
            " General Public License as published by the Free Software Foundation"),
    ("lgpl", "Under the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "Licensed under the Mozilla Public License, Version 2.0"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]

# What tells a notice from those of other licenses and from other text.  A notice that holds such
# words in a row is found only where they stand in a row too.
NAMES = ["affero general public license", "apache license", "bsd license", "cc by", "cc by nc", "cc by sa",
         "creative commons attribution", "gnu general public license", "lesser general public license", "mit license",
         "mozilla public license", "noncommercial", "sharealike"]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PLACES = "array<struct<word:int,label:string>>"


def word_list(text: Column) -> Column:
    """Words of a text in order."""
    return F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})"), F.lit(1))


def phrase_places(text: Column, phrases: dict[str, str]) -> Column:
    """Every place where a phrase's words stand in a row, as (word, label), in order."""
    def label_at(words: Column, i: Column) -> Column:
        label = F.lit(None).cast("string")
        for phrase, name in phrases.items():
            parts = phrase.split()
            here = [F.coalesce(F.get(words, i + k) == part, F.lit(False)) for k, part in enumerate(parts)]
            label = F.when(reduce(and_, here), F.lit(name)).otherwise(label)
        return label

    # The array around the words makes Spark split the text once, not once for each word.
    places = F.transform(F.array(word_list(F.translate(text, UPPER, LOWER))), lambda words: F.filter(
        F.transform(words, lambda _, i: F.struct(i.alias("word"), label_at(words, i).alias("label"))),
        lambda place: place["label"].isNotNull()))[0]
    # Most texts lack some word of every phrase; those are not split into words.
    possible = [reduce(and_, [F.contains(F.lower(text), F.lit(part)) for part in phrase.split()]) for phrase in phrases]
    return F.when(reduce(or_, possible, F.lit(False)), places).otherwise(F.array().cast(PLACES))


def word_runs(text: Column, lengths: Sequence[int]) -> Column:
    """Overlapping runs of words as (reach, words); any ``reach`` words in a row stand together in one, for each length."""
    def cut(words: Column, length: int) -> Column:
        last = F.greatest(F.ceil(F.size(words) / length) - 2, F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            F.lit(length).alias("reach"), F.slice(words, i * length + 1, F.lit(2 * length)).alias("words")))

    # The array around the words makes Spark split the text once, not once for each run.
    return F.transform(F.array(F.split(text, GAP)), lambda words: F.flatten(F.array(*(cut(words, n) for n in lengths))))[0]


def template_words(text: str) -> list[str]:
    """Distinct lower-cased words of a template."""
    return sorted({word.lower() for word in re.findall(WORD_PATTERN, text)})


def names_in(text: str, names: Sequence[str]) -> list[str]:
    """Those ``names`` whose words stand in a row in a template."""
    body = f" {' '.join(re.findall(WORD_PATTERN, text.lower()))} "
    return [name for name in names if f" {name} " in body]


def may_hold(text: Column, sets: Sequence[tuple[list[str], int, list[str]]]) -> Column:
    """A quick test that every text passes which holds ``need`` of a notice's words and all its names.

    Such a text holds at least one of any len(words) - need + 1 words; the longest are the rarest in prose.
    """
    def one(body: Column, words: list[str], need: int, names: list[str]) -> Column:
        some = sorted(words, key=len, reverse=True)[:len(words) - need + 1]
        has = lambda word: F.contains(body, F.lit(word))
        return reduce(or_, map(has, some)) & reduce(and_, [has(word) for name in names for word in name.split()], F.lit(True))

    return F.exists(F.array(F.lower(text)), lambda body: reduce(or_, [one(body, *notice) for notice in sets], F.lit(False)))


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None,
                 containment: float = CONTAINMENT, *, keys: list[str], text: str = "text",
                 names: Sequence[str] = (), across_lines: bool = False) -> DataFrame:
    """Every pair of line and notice in which the line holds enough of the notice's words.

    ``notices`` are pairs of label and text.  Returns ``keys``, ``line`` (from 0),
    ``notice`` (number in the list), ``label`` and ``score``, the share of the notice's
    words that the line holds, at least ``containment``.  Null texts and empty lines match
    nothing, nor do notices without words.  Rows with equal keys count as one document.
    Of ``names`` that a notice holds, a line must hold all, with their words in a row.
    With ``across_lines``, overlapping runs of words take the place of lines, long enough for
    the notice with about as many other words in between, wherever lines are broken.
    """
    spark = docs.sparkSession
    notices = NOTICES if notices is None else notices
    # Runs reach twice as far as the notice, rounded up to a power of two to keep their lengths few.
    reach = lambda body: 2 ** math.ceil(math.log2(2 * len(re.findall(WORD_PATTERN, body)))) if across_lines else 0
    sets = [(i, label, words, max(1, math.ceil(len(words) * containment - 1e-9)), names_in(body, names), reach(body))
            for i, (label, body) in enumerate(notices)
            if (words := template_words(body))]
    vocabulary = sorted({word for _, _, words, *_ in sets for word in words})
    least = min([one[3] for one in sets], default=1)
    as_array = lambda words: F.array(*map(F.lit, words)).cast("array<string>")

    # Only words of some notice can be shared, so lines keep no others.
    if across_lines:
        blocks = word_runs(F.lower(text), sorted({one[-1] for one in sets}) or [1])
    else:
        blocks = F.transform(F.split(F.lower(text), "\n"), lambda line: F.struct(
            F.lit(0).alias("reach"), F.split(line, GAP).alias("words")))
    likely = docs.where(may_hold(F.col(text), [(words, need, named) for _, _, words, need, named, _ in sets]))
    lines = likely.select(*keys, F.posexplode(blocks).alias("line", "_block"))
    named = F.transform(F.array(F.concat(F.lit(" "), F.array_join("_block.words", " "), F.lit(" "))), lambda body: F.filter(
        as_array(names), lambda name: F.contains(body, F.concat(F.lit(" "), name, F.lit(" ")))))[0]
    held = (lines.withColumn("held", F.array_intersect("_block.words", as_array(vocabulary)))
            .where(F.size("held") >= least)
            .select(*keys, "line", "held", F.col("_block.reach").alias("_reach"), named.alias("_named")))
    held = TableStore.for_job(spark, "notices").overwrite(held, "steps", "held")
    counts = dict(held.select(F.explode("held").alias("word")).groupBy("word").count().collect())
    rarest_first = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))

    rows = [(i, label, words, need, named, reach, at, word) for i, label, words, need, named, reach in sets
            for at, word in enumerate(sorted(words, key=rarest_first.index)[:len(words) - need + 1])]
    # Most blocks of plain text hold none of the rare words by which notices are found.
    held = (held.where(F.arrays_overlap("held", as_array(sorted({row[-1] for row in rows}))))
            .withColumn("held", F.array_intersect(as_array(rarest_first), "held")))
    heads = held.select("*", F.posexplode(F.slice("held", F.lit(1), F.size("held") - (least - 1))).alias("_at", "_word"))
    known = spark.createDataFrame(rows, "notice int, label string, words array<string>, need int, named array<string>,"
                                        " _reach int, _place int, _word string")
    rest = F.least(F.size("held") - F.col("_at"), F.size("words") - F.col("_place"))
    shared = F.size(F.array_intersect("held", "words"))
    return (heads.join(F.broadcast(known), ["_reach", "_word"])
            .where((F.size("held") >= F.col("need")) & (rest >= F.col("need")))
            .withColumn("_shared", shared).where(F.col("_shared") >= F.col("need"))
            .where(F.size(F.array_except("named", "_named")) == 0)
            .select(*keys, "line", "notice", "label", (F.col("_shared") / F.size("words")).alias("score"))
            .distinct())


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: list[tuple[str, str]] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """License labels of every document, from named phrases and from whole notices.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_base`` (places of ``phrases``), ``first_word`` and
    ``last_word`` (smallest and largest start of a place, in words from 0, or null),
    ``base_labels`` (of the phrases) and ``labels`` (of phrases and notices), both
    distinct, sorted and comma-joined, and ``score``: 1 if a phrase stands there, else
    the best share of a notice found, else 0.  A null text has no words.
    """
    body = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", body.alias("text"), F.xxhash64(body).alias("_text"))
    places = phrase_places(F.col("text"), PHRASES if phrases is None else phrases)
    based = docs.select("doc_id", "_text", F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words"),
                        places.alias("places"))
    # CC BY-NC holds all that names CC BY; where both match, only the notice that is named in full counts.
    notices = NOTICES if notices is None else notices
    named = [{word for name in names_in(notice, NAMES) for word in name.split()} for _, notice in notices]
    fuller = F.array(*(F.array(*(F.lit(i) for i, other in enumerate(named) if own and own < other)).cast("array<int>")
                       for own in named)).cast("array<array<int>>")
    outdone = lambda one, other: (other["score"] >= one["score"]) & F.array_contains(
        F.get(fuller, one["notice"]), other["notice"])
    found = (find_notices(docs, notices, containment, keys=["doc_id", "_text"], names=NAMES, across_lines=True)
             .groupBy("doc_id", "_text", "line").agg(F.collect_set(F.struct("notice", "label", "score")).alias("_all"))
             .select("doc_id", "_text", F.inline(F.filter("_all", lambda one: ~F.exists(
                 "_all", lambda other: outdone(one, other)))))
             .groupBy(F.col("doc_id").alias("_doc"), F.col("_text").alias("_body"))
             .agg(F.collect_set("label").alias("noticed"), F.max("score").alias("best")))
    starts = F.transform("places", lambda place: place["word"].cast("long"))
    phrased = F.transform("places", lambda place: place["label"])
    noticed = F.coalesce("noticed", F.array().cast("array<string>"))
    sorted_set = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (based.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_body")), "left")
            .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    sorted_set(phrased).alias("base_labels"), sorted_set(F.concat(phrased, noticed)).alias("labels"),
                    F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))
