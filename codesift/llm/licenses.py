"""License scan: which notices of known licenses stand in a text.

Two ways are combined. Phrases that name a license are found word for word anywhere in a text. And blocks of text
are compared with license notices as sets of words, by an exact similarity join: words are ordered from rare to
frequent over all blocks, and a block is compared with a notice only if one of the notice's rarest words, the
lengths and the places of the shared word allow the wanted containment. A block is a line and the words that follow
it, as notices are often wrapped.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesift.llm.common import saved

#: Phrases that name a license, as words in lower case, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Sentences of license notices and their labels.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License Version 2.0"),
    ("apache-2", "You may not use this file except in compliance with the License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    ("gpl-3", "This work is licensed under the GNU General Public License version 3"),
    ("gpl-3", "This program is free software you can redistribute it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms with or without modification are permitted"),
]

#: Everything but digits, ASCII letters in lower case and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: The same without line breaks.
BETWEEN_WORDS_OF_LINE = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+"


def spelled_words(text: Column) -> Column:
    """The words of a text in lower case with one space around each."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), BETWEEN_WORDS, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def find_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words`` and ``places``: the word number (from 0) and label of each phrase in each text.

    Null and empty texts have no words and no places.
    """
    either = "|".join(PHRASES)
    spelled = docs.select(F.col(id_col), spelled_words(F.coalesce(F.col(text_col), F.lit(""))).alias("__spelled"))
    named = F.create_map(*[F.lit(part) for pair in PHRASES.items() for part in pair])
    nothing = F.expr("cast(array() as array<struct<word:bigint,label:string>>)")

    def note(done: Column, piece: Column) -> Column:
        """Passes the words before a phrase, notes where it starts, and passes the phrase."""
        word = done["word"] + _spaces(piece["before"]) - 1
        found = F.array(F.struct(word.cast("long").alias("word"), named[piece["phrase"]].alias("label")))
        return F.struct((word + _spaces(piece["phrase"]) + 1).cast("long").alias("word"), F.concat(done["places"], found).alias("places"))

    # The text is cut at each phrase; the spaces around a phrase stay with its neighbours.
    pieces = F.arrays_zip(
        F.slice(F.split("__spelled", f"(?<= )(?:{either})(?= )"), 1, F.size(F.col("__phrases"))).alias("before"),
        F.col("__phrases").alias("phrase"),
    )
    counted = spelled.select(
        id_col,
        F.when(F.col("__spelled") == "  ", 0).otherwise(_spaces(F.col("__spelled")) - 1).cast("long").alias("n_words"),
        F.when(
            F.greatest(*[F.contains("__spelled", F.lit(f" {phrase} ")) for phrase in PHRASES]), F.col("__spelled")
        ).alias("__spelled"),
    )
    phrases = F.regexp_extract_all("__spelled", F.lit(f"(?<= )(?:{either})(?= )"), F.lit(0))
    start = F.struct(F.lit(0).cast("long").alias("word"), nothing.alias("places"))
    places = F.aggregate(pieces, start, note, lambda done: done["places"])
    return counted.withColumn("__phrases", phrases).select(
        id_col, "n_words", F.when(F.col("__spelled").isNotNull(), places).otherwise(nothing).alias("places")
    )


def _words(text: Column) -> Column:
    return F.split(F.trim(spelled_words(text)), " ")


def _blocks(text: Column, reach: int) -> Column:
    """For each line its words and, after a line break, up to ``reach`` words that follow; nothing for empty lines."""
    plain = F.regexp_replace(F.lower(text), BETWEEN_WORDS_OF_LINE, " ")
    block = rf"(?<![^\n])(?=( *+[^ \n][^\n]*+(?:[ \n]++[^ \n]++){{0,{reach}}})|)"
    return F.regexp_extract_all(plain, F.lit(block), F.lit(1))


def match_notices(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    threshold: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``line``, ``label`` and ``containment`` of every notice and the line on which it begins.

    Containment is the share of the notice's distinct words that stand on the line or among the words that follow
    it, up to twice as many as the notice has. Each pair that reaches ``threshold`` is returned once, unless the
    following lines reach it as early without this one; lines are numbered from 0. Null and empty texts match
    nothing.
    """
    spark = docs.sparkSession
    spelled = spark.createDataFrame(notices, "label string, text string").select("label", _words(F.col("text")).alias("words"))
    wanted = [(row.label, sorted(set(row.words)), 2 * len(row.words)) for row in spelled.collect()]
    known = sorted(set().union(*[words for _, words, _ in wanted]))

    def needed_of(words: list[str]) -> int:
        return ceil(threshold * len(words) - 1e-9)

    def may_match(held: Column) -> Column:
        return reduce(or_, [F.size(F.array_intersect(held, F.lit(words))) >= needed_of(words) for _, words, _ in wanted])

    # What a whole text lacks, none of its blocks can hold. The array of one makes Spark split the text only once.
    text = F.col(text_col)
    texts = docs.where(F.exists(F.array(F.array_intersect(_words(text), F.lit(known))), may_match))
    blocks = texts.select(F.col(id_col), F.posexplode(_blocks(text, max(row[2] for row in wanted))).alias("line", "__text"))
    own = F.substring_index("__text", "\n", 1)
    after = F.split(F.trim(F.expr("substring(__text, char_length(substring_index(__text, '\n', 1)) + 1)"), F.lit(" \n")), "[ \n]+")
    # Other words can't be shared, so only those of the notices are kept; what follows keeps its distances.
    blocks = blocks.select(
        id_col,
        "line",
        F.array_intersect(F.split(own, " "), F.lit(known)).alias("own"),
        F.transform(after, lambda word: F.when(word.isin(known), word)).alias("after"),
    )
    blocks = saved(blocks.where(F.size("own") > 0), "license-blocks")
    blocks = blocks.withColumn("words", F.array_union("own", F.array_compact("after")))

    counted = blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    frequency = {row.word: row["count"] for row in counted}
    ordered = sorted(known, key=lambda word: (frequency.get(word, 0), word))
    index = []
    for notice, (label, words_of_notice, reach) in enumerate(wanted):
        ranks = sorted(ordered.index(word) for word in words_of_notice)
        needed = needed_of(words_of_notice)
        # A block that shares ``needed`` words must hold one of the rarest len - needed + 1.
        for place, rank in enumerate(ranks[: len(ranks) - needed + 1]):
            index.append((rank, notice, label, words_of_notice, reach, needed, place))
    prefixes = spark.createDataFrame(
        index, "rank int, notice int, label string, wanted array<string>, reach int, needed int, place int"
    )
    ranks = F.array_sort(F.transform("words", lambda word: F.array_position(F.lit(ordered), word).cast("int") - 1))
    here = F.array_intersect("own", "wanted")
    follows = F.array_intersect(F.slice("after", F.lit(1), F.col("reach")), F.col("wanted"))
    # The following lines alone reach the containment with their word number ``needed``; this line must spare that one.
    begins = F.size(F.array_union(here, F.slice(follows, F.lit(1), F.col("needed") - 1))) >= F.col("needed")
    return (
        blocks.where(F.size("words") >= min(row[5] for row in index))
        .select(id_col, "line", "own", "after", ranks.alias("ranks"))
        .select(id_col, "line", "own", "after", F.size("ranks").alias("__size"), F.posexplode("ranks").alias("__place", "rank"))
        .join(F.broadcast(prefixes), "rank")
        # If this is the first shared word, no more can be shared than what follows it on either side.
        .where(F.col("__size") - F.col("__place") >= F.col("needed"))
        .where(F.size("wanted") - F.col("place") >= F.col("needed"))
        .where(begins)
        .select(id_col, "line", "notice", "label", (F.size(F.array_union(here, follows)) / F.size("wanted")).alias("containment"))
        .distinct()
        .drop("notice")
    )
