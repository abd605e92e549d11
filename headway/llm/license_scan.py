"""License notices in documents, found by votes of word pairs on offset diagonals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.tables import read_table

# A word is a run of ASCII letters, digits and any characters beyond ASCII.
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())

# Phrases that name a license; every place where their words stand together counts.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

# Opening sentences of common license notices, by label.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files, to deal in the Software without restriction",
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in "
              "compliance with the License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms "
           "of the GNU General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "cc-by": "Licensed under CC BY",
    "cc-by-nc": "Licensed under CC BY-NC",
    "cc-by-nc-nd": "Licensed under CC BY-NC-ND",
    "cc-by-nc-sa": "Licensed under CC BY-NC-SA",
    "cc-by-nd": "Licensed under CC BY-ND",
    "cc-by-sa": "Licensed under CC BY-SA",
    "all-rights-reserved": "All rights reserved",
}

GRAM_WORDS = 2
SHIFT = 3
LEAST_SHARE = 0.7
# Shorter notices need all their words.
SHORT_NOTICE = 8


def _words(text: Column) -> Column:
    spaced = F.translate(F.coalesce(text, F.lit("")), CAPITALS + SEPARATORS,
                         CAPITALS.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def _grams(words: Column) -> Column:
    """Hashes of all rolling runs of GRAM_WORDS words, by position of their first word."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (GRAM_WORDS - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, GRAM_WORDS))))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per template: template, label, exact, words, telling.

    ``telling`` lists the places of the words that must not be missing: all those
    of a short notice, and those that tell a notice from another one made of its
    other words.
    """
    lower = str.maketrans(CAPITALS + SEPARATORS, CAPITALS.lower() + " " * len(SEPARATORS))
    rows = [(label, exact, [w for w in text.translate(lower).split(" ") if w])
            for exact, texts in ((True, phrases), (False, notices)) for label, text in texts.items()]
    shorter = [set(words) for _, exact, words in rows if not exact]
    return spark.createDataFrame(
        [(n, label, exact, words, [] if exact else
          [k for k, w in enumerate(words)
           if len(words) < SHORT_NOTICE or any(s < set(words) and w not in s for s in shorter)])
         for n, (label, exact, words) in enumerate(rows)],
        "template int, label string, exact boolean, words array<string>, telling array<int>")


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """License phrases and notices of each document, one row per row of ``docs``.

    Every rolling word pair of every text is joined to the positions of the
    same pair in the templates. Pairs vote for the offset between text and
    template; neighbouring offsets, as an added or dropped word leaves them,
    are merged to spans. Phrases need all their words in place, one after another.

    The span of a notice is verified by its words: those that text and notice
    share, in place, must make up ``least_share`` of both. All words of a short
    notice must be among them, and those that tell a notice from one that it
    contains. A notice within the span of a longer one does not count, so CC
    BY-NC is not CC BY as well.

    Columns: the id; ``n_words``; ``n_base``, ``first_word`` and ``last_word``,
    the number of phrase places with the smallest and largest start (words from
    0, null if none); ``base_labels`` of the phrases and ``labels`` of phrases
    and notices, distinct, sorted and joined by commas; ``score``, the largest
    share of common words (0 if none). Null and empty texts have 0 words.
    Rows with null or repeated ids are scanned each on its own.
    """
    spark = docs.sparkSession
    templates = _templates(spark, phrases or PHRASES, notices or NOTICES)
    # Each document brings one gram of its own at the end, which keeps documents
    # without any match and carries their word count through the join.
    end = F.xxhash64(F.lit("end of document"), F.lit(0))
    grams = (templates.select("template", F.posexplode(_grams(F.col("words"))).alias("at", "gram"))
             .unionByName(spark.range(1).select(F.lit(-1).alias("template"), F.lit(0).alias("at"), end.alias("gram"))))
    hits = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("key_id"),
                        _words(F.col(text)).alias("words"))
            .select("row", "key_id", F.size("words").alias("n_words"),
                    F.posexplode(F.concat(_grams(F.col("words")), F.array(end))).alias("place", "gram"))
            .join(F.broadcast(grams), "gram"))
    known = templates.select("template", "label", "exact", "telling", F.size("words").alias("length"))
    diagonals = (hits.groupBy("row", "key_id", "n_words", "template", (F.col("place") - F.col("at")).alias("offset"))
                 .agg(F.collect_set("at").alias("votes"))
                 .join(F.broadcast(known), "template", "left"))
    # Phrases must match on one diagonal, so each keeps its own group there. Short
    # notices allow smaller shifts, which keeps repeated ones apart.
    along = Window.partitionBy("row", "template").orderBy("offset")
    shift = F.least(F.lit(SHIFT), F.floor(F.col("length") / 4))
    new_span = F.col("exact") | F.lag("offset").over(along).isNull() | (
        F.col("offset") - F.lag("offset").over(along) > shift)
    held = F.array_distinct(F.flatten(F.transform(
        F.flatten(F.collect_list("votes")), lambda at: F.sequence(at, at + (GRAM_WORDS - 1)))))
    spans = (diagonals.withColumn("span", F.sum(F.coalesce(new_span, F.lit(True)).cast("int")).over(along))
             .groupBy("row", "key_id", "n_words", "template", "span")
             .agg(F.first("label").alias("label"), F.first("exact").alias("exact"), F.first("length").alias("length"),
                  F.first("telling").alias("telling"), held.alias("held"),
                  F.min(F.col("offset") + F.array_min("votes")).alias("start"),
                  F.max(F.col("offset") + F.array_max("votes") + GRAM_WORDS).alias("stop"))
             .withColumn("share", F.size("held") / F.greatest("length", F.col("stop") - F.col("start"))))
    base = F.col("exact") & (F.size("held") == F.col("length"))
    verified = ~F.col("exact") & (F.col("share") >= least_share) & (
        F.size(F.array_except("telling", "held")) == 0)
    # In the order of their starts, longest first, a span lies within an earlier one that ends no sooner.
    before = (Window.partitionBy("row").orderBy("start", F.col("stop").desc(), F.col("length").desc(), "template")
              .rowsBetween(Window.unboundedPreceding, -1))
    within = F.max(F.when(F.col("verified"), F.col("stop"))).over(before) >= F.col("stop")
    spans = (spans.select("row", "key_id", "n_words", "template", "label", "length", "start", "stop", "share",
                          F.coalesce(base, F.lit(False)).alias("base"),
                          F.coalesce(verified, F.lit(False)).alias("verified"))
             .withColumn("good", F.col("base") | F.col("verified") & ~F.coalesce(within, F.lit(False))))

    def joined(condition: str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(F.col(condition), F.col("label")))), ",")

    return (spans.groupBy("row", "key_id", "n_words")
            .agg(F.count(F.when(F.col("base"), 1)).alias("n_base"),
                 F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"),
                 joined("base").alias("base_labels"), joined("good").alias("labels"),
                 F.coalesce(F.max(F.when(F.col("good"), F.col("share"))), F.lit(0.0)).alias("score"))
            .select(F.col("key_id").alias(doc_id), F.col("n_words").cast("long").alias("n_words"), "n_base",
                    "first_word", "last_word", "base_labels", "labels", "score"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document of the corpus."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
