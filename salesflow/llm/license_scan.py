"""Find licence statements in documents by an exact set-similarity join.

Text blocks are joined with licence templates, both as sets of words. A block is a run of
words, over line breaks too, since notices are mostly wrapped; runs overlap so that one of
them holds the whole notice. Words are ordered by how many documents hold them, rarest first. A block that holds enough
of a template must share one of its few rarest words, so only those are looked up
(prefix filter). Blocks with too few words (length filter), or whose shared word comes
too late in either order to reach the threshold (positional filter), are passed over.
Each remaining pair is compared in full, so none is missed.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import alnum_text, alnum_words

# Statements by which works name their licence.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
# Phrases that name a licence wherever their words follow each other.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def word_order(docs: DataFrame, words: list[str]) -> list[str]:
    """``words`` by the number of documents that hold them, rarest first."""
    own = F.array_intersect(F.split(alnum_text(F.col("text")), " "), _strings(words))
    counts = dict(docs.select(F.explode(own).alias("word")).groupBy("word").count().collect())
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def with_phrases(texts: DataFrame, phrases: list[tuple[str, str]]) -> DataFrame:
    """Adds ``words``, ``n_words`` and where ``phrases`` stand: ``n_base`` places, the smallest and
    largest start word, and the labels found."""
    def starts(phrase: str) -> Column:
        words = phrase.split()
        spots = F.filter(
            F.sequence(F.lit(0).cast("long"), F.col("n_words") - len(words)),
            lambda i: reduce(and_, (F.get("words", (i + k).cast("int")) == w
                                    for k, w in enumerate(words))))
        return F.when(F.contains(F.concat(F.lit(" "), "plain", F.lit(" ")), F.lit(f" {phrase} ")),
                      spots).otherwise(F.array().cast("array<long>"))

    found = (texts.withColumn("plain", alnum_text(F.col("text")))
             .withColumn("words", F.split("plain", " "))
             .withColumn("n_words", F.when(F.col("plain") == "", 0).otherwise(F.size("words"))
                         .cast("long"))
             .withColumns({f"at{i}": starts(p) for i, (p, _) in enumerate(phrases)})
             .withColumn("places", F.concat(*(f"at{i}" for i in range(len(phrases)))))
             .withColumn("base", F.array_compact(F.array(*(
                 F.when(F.size(f"at{i}") > 0, label) for i, (_, label) in enumerate(phrases))))))
    return found.select(*texts.columns, "words", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").alias("first_word"),
                        F.array_max("places").alias("last_word"), "base")


def text_blocks(order: list[str], longest: int) -> Column:
    """Runs of the text's ``words``: all of them as they follow each other (``run``) and
    those of ``order`` among them (``block``).

    Any ``longest`` words that follow each other are together in one run.
    """
    runs = F.transform(F.sequence(F.lit(1), F.size("words"), F.lit(longest)),
                       lambda start: F.slice("words", start, 2 * longest))
    return F.transform(runs, lambda run: F.struct(
        F.array_intersect(_strings(order), run).alias("block"), run.alias("run")))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  phrases: list[tuple[str, str]] = PHRASES, percent: int = 90) -> DataFrame:
    """Licence labels of every document.

    A template's label is given when at least ``percent`` of its distinct words stand, in
    any order, in a run of words as long as the template
    (longer by as much as ``percent`` lets it differ); a phrase's label when its words
    follow each other anywhere in the text. A-Z count as a-z. Returns ``doc_id, n_words,
    n_base, first_word, last_word`` (places where phrases start), ``base`` and
    ``labels`` (sorted arrays) and ``score``, the largest share of a template found,
    1 for a phrase, 0 without labels. Null texts count as empty; every row gives one
    result, equal rows equal ones; other columns are ignored.
    """
    spelt = [(label, [w.decode() for w in alnum_words(text.encode())]) for label, text in templates]
    order = word_order(docs, sorted({w for _, words in spelt for w in words}))
    sets = [(label, sorted(set(words), key=order.index), 100 * len(words) // percent,
             -(-percent * len(set(words)) // 100)) for label, words in spelt]
    index = [F.struct(F.lit(word).alias("rare"), F.lit(place).alias("place"),
                      F.lit(label).alias("label"), F.lit(need).alias("need"),
                      F.lit(reach).alias("reach"), _strings(words).alias("template"))
             for label, words, reach, need in sets
             for place, word in enumerate(words[:len(words) - need + 1])]
    rare = sorted({words[i] for _, words, _, need in sets for i in range(len(words) - need + 1)})
    least = min(need for *_, need in sets)
    index = docs.sparkSession.range(1).select(F.inline(F.array(*index)))

    blocks = F.filter(
        text_blocks(order, max(reach for *_, reach, _ in sets)),
        lambda x: (F.size(x.block) >= least) & F.arrays_overlap(x.block, _strings(rare)))
    texts = with_phrases(docs.select(F.col("doc_id").cast("long"), "text")
                         .withColumn("row", F.monotonically_increasing_id()), phrases)
    keys = [c for c in texts.columns if c not in ("text", "words")]
    tokens = (texts.select(*keys, F.explode_outer(blocks).alias("found"))
              .select(*keys, "found.block", "found.run")
              .select(*keys, "block", "run", F.explode_outer(F.array_intersect("block", _strings(rare)))
                      .alias("token")))
    left = F.size("block") - F.array_position("block", F.col("token"))
    pairs = tokens.join(F.broadcast(index), (F.col("token") == F.col("rare"))
                        & (F.size("block") >= F.col("need"))
                        & (1 + F.least(left, F.size("template") - F.col("place") - 1)
                           >= F.col("need")), "left")
    held = F.size(F.array_intersect("block", "template"))
    nearby = F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("run") - F.col("reach") + 1, F.lit(1))),
        lambda start: F.size(F.array_intersect(F.slice("run", start, F.col("reach")), "template"))))
    shared = F.when(held < F.col("need"), held).otherwise(nearby)
    hit = shared >= F.col("need")
    return (pairs.groupBy(*keys)
            .agg(F.collect_set(F.when(hit, F.col("label"))).alias("found"),
                 F.max(F.when(hit, shared / F.size("template"))).alias("share"))
            .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                    F.array_sort("base").alias("base"),
                    F.array_sort(F.array_union("base", "found")).alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
                    .alias("score")))
