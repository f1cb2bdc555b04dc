"""License notices in documents: named phrases, and blocks that hold a notice's wording.

Notices are found by an exact set-similarity join. Words are put in one order for the
whole corpus, rarest first. A block that holds the least share of a notice's words has one
of the notice's few rarest words among its own first ones, so only such pairs are made;
the number of words and the places of the shared one rule out more before the sets are
compared. All of it is DataFrame functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wording of public license notices, by label.
NOTICES = [
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, "
            "or (at your option) any later version."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License. You may obtain a copy of the License at"),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
]
MIN_CONTAINMENT = 0.9
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spaced(text: Column) -> Column:
    """A text's words, A-Z in lower case, each between single spaces."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), SEPARATORS, " ")


def spaces(text: Column) -> Column:
    """Number of spaces, which is that of words but for the closing one."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def places(words: Column, n_words: Column, phrase: str) -> Column:
    """Where a phrase's words stand in ``spaced`` text: how often, first and last start (words from 0)."""
    pieces = F.split(words, f" (?={re.escape(phrase)} )", -1)
    found = F.struct(
        (F.size(pieces) - 1).cast("long").alias("n"),
        spaces(pieces[0]).alias("first"),
        (n_words - spaces(F.element_at(pieces, -1))).alias("last"),
    )
    return F.when(F.contains(words, F.lit(f" {phrase} ")), found)


def notice_sets(notices: list[tuple[str, str]], containment: float) -> list[dict]:
    """Each notice's distinct words, how many of them a block must hold, and the width of its blocks.

    Blocks overlap by half, so each run of words as long as the notice lies in one of them.
    """
    found = []
    for notice, (label, text) in enumerate(notices):
        words = re.sub(SEPARATORS, " ", text.lower()).split()
        kept = sorted(set(words))
        found.append({
            "notice": notice, "label": label, "words": kept, "needed": math.ceil(containment * len(kept) - 1e-9),
            "width": 2 ** math.ceil(math.log2(2 * len(words))),
        })
    return found


def notice_blocks(rows: DataFrame, notices: list[dict]) -> DataFrame:
    """Per ``row`` of ``rows(row, words, held)``: the notices its blocks hold, and the best containment.

    ``held`` has the notices' words that a text holds anywhere; ``words`` may be null where
    they are too few for any notice.
    """
    spark = rows.sparkSession
    counted = rows.select(F.explode("held").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per word of the notices.
    frequency = {row.word: row.n for row in counted.collect()}
    order = sorted({word for x in notices for word in x["words"]}, key=lambda word: (frequency.get(word, 0), word))
    templates = spark.createDataFrame(
        [
            (x["label"], own, x["needed"], x["width"], i, word)
            for x in notices
            for own in [[word for word in order if word in x["words"]]]
            for i, word in enumerate(own[: len(own) - x["needed"] + 1])
        ],
        "label string, wanted array<string>, needed int, notice_width int, i int, notice_word string",
    )
    widths = sorted({x["width"] for x in notices})
    half = (F.col("width") / 2).cast("int")
    blocks = (
        rows.where("words is not null").select("row", F.split(F.trim("words"), " ").alias("all"))
        .select("row", "all", F.explode(F.array(*map(F.lit, widths))).alias("width"))
        .select("row", "all", "width", F.explode(F.sequence(F.lit(1), F.greatest(F.size("all"), F.lit(1)), half)).alias("start"))
        .select("row", "width", F.array_intersect(F.array(*map(F.lit, order)), F.slice("all", F.col("start"), F.col("width"))).alias("words"))
        .select("row", "width", "words", F.posexplode("words").alias("j", "word"))
    )
    # The notices' few words are sent to the blocks, never the blocks shuffled to a frequent word.
    pairs = blocks.join(
        F.broadcast(templates),
        (F.col("word") == F.col("notice_word")) & (F.col("width") == F.col("notice_width"))
        & (F.size("words") >= F.col("needed"))
        & (F.col("j") <= F.size("words") - F.col("needed"))
        & (F.least(F.size("words") - F.col("j"), F.size("wanted") - F.col("i")) + F.least("i", "j") >= F.col("needed")),
    )
    shared = F.size(F.array_intersect("words", "wanted"))
    return (
        pairs.where(shared >= F.col("needed"))
        .groupBy("row").agg(F.collect_set("label").alias("found"), F.max(shared / F.size("wanted")).alias("containment"))
    )


def license_scan(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with the licenses that its whole text names or words.

    ``n_base``, ``first_word`` and ``last_word`` tell of the phrases' places, ``base_labels``
    of their labels; ``labels`` adds those of notices whose words a block holds to the given
    share. ``score`` is 1 where a phrase stands, else the best such share, else 0. A null
    text counts as empty.
    """
    sets = notice_sets(notices, containment)
    vocabulary = sorted({word for x in sets for word in x["words"]})
    near = [F.size(F.array_intersect("held", F.array(*map(F.lit, x["words"])))) >= x["needed"] for x in sets]
    names = list(phrases)
    words = docs.select("doc_id", spaced(F.col("text")).alias("words")).withColumn("n_words", spaces(F.col("words")) - 1)
    rows = (
        words.select(
            "*",
            F.array_intersect(F.array(*map(F.lit, vocabulary)), F.split("words", " ")).alias("held"),
            *(places(F.col("words"), F.col("n_words"), x).alias(f"place{i}") for i, x in enumerate(names)),
        )
        .withColumn("words", F.when(F.exists(F.array(*near), lambda x: x), F.col("words")))
        .checkpoint().withColumn("row", F.monotonically_increasing_id())
    )
    found = notice_blocks(rows.select("row", "words", "held"), sets).withColumnRenamed("row", "found_row")
    every = [F.col(f"place{i}") for i in range(len(names))]
    base = F.array_compact(F.array(*(F.when(x.isNotNull(), F.lit(phrases[n])) for x, n in zip(every, names))))
    least = F.array_min(F.array(*(x["first"] for x in every)))
    most = F.array_max(F.array(*(x["last"] for x in every)))
    return rows.join(found, F.col("row") == F.col("found_row"), "left").select(
        "doc_id", "n_words",
        sum((F.coalesce(x["n"], F.lit(0)) for x in every), F.lit(0)).cast("long").alias("n_base"),
        least.alias("first_word"), most.alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
