"""Benchmark decontamination: which documents hold a benchmark item, word for word or nearly so.

Windows as long as an item are laid over a text wherever it shares a five-word shingle with one; elsewhere the
similarity is zero, so a window only needs to be compared with that item. Each window gets a 64-bit SimHash. The fingerprints of the items are indexed by blocks of bits
with all values up to two bits away, so every pair within the radius meets in a block. Such pairs are then
compared exactly by their shingles, weighted by how often they occur.

Fingerprints are an estimate: of windows whose similarity is just 0.75, about one in ten thousand lies outside the
radius and is missed. Word-for-word copies have equal fingerprints and are always found.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesift.llm.common import join_details, saved
from codesift.llm.licenses import spelled_words

RADIUS = 23  # bits in which two fingerprints may differ; 8 blocks leave one with at most 2 of them
BLOCKS = [(first, 8) for first in range(0, 64, 8)]  # first bit and number of bits


def _words(text: Column) -> Column:
    spelled = F.trim(spelled_words(F.coalesce(text, F.lit(""))))
    return F.when(spelled != "", F.split(spelled, " ")).otherwise(F.expr("cast(array() as array<string>)"))


def _shingles(words: Column) -> Column:
    """The hash of every five consecutive words; fewer words make one shingle. ``words`` must be a plain column."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 5, F.lit(0)))
    return F.transform(starts, lambda start: F.xxhash64(*[F.get(words, start + i) for i in range(5)]))


def _simhash(shingles: Column) -> Column:
    """For each bit, whether most shingles have it set."""

    def bit(i: Column) -> Column:
        votes = F.filter(shingles, lambda h: F.getbit(h, i) == 1)
        return F.when(F.size(votes) * 2 > F.size(shingles), F.lit("1")).otherwise(F.lit("0"))

    bits = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), "")
    return F.conv(bits, 2, -10).cast("long")


def _block(fingerprint: Column, first: int, n_bits: int) -> Column:
    return F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << n_bits) - 1).cast("long"))


def _near_values(n_bits: int) -> list[int]:
    """All patterns with at most two of ``n_bits`` bits set."""
    return [sum(1 << bit for bit in bits) for size in range(3) for bits in combinations(range(n_bits), size)]


def _similarity(one: Column, other: Column) -> Column:
    """Shared over total weight, a shingle's weight being the number of times it occurs."""

    def add(sums: Column, shingle: Column) -> Column:
        n_one, n_other = (F.size(F.filter(side, lambda h: h == shingle)) for side in (one, other))
        return F.struct((sums["low"] + F.least(n_one, n_other)).alias("low"), (sums["high"] + F.greatest(n_one, n_other)).alias("high"))

    nothing = F.struct(F.lit(0).alias("low"), F.lit(0).alias("high"))
    return F.aggregate(F.array_union(one, other), nothing, add, lambda sums: sums["low"] / sums["high"])


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = 0.75,
) -> DataFrame:
    """``id_col``, ``item_id_col``, ``first_word`` (from 0) and ``similarity`` of each item found in a document.

    Words are runs of letters and digits in lower case. Of several places the most similar is returned, of equal
    ones the first. Null and empty texts and items match nothing; items of under five words match only texts of
    exactly those words. Repeated items are each reported.
    """
    items = items.select(F.col(item_id_col).alias("item"), _words(F.col(item_text_col)).alias("words")).where(F.size("words") > 0)
    items = items.select("item", F.size("words").alias("n"), _shingles(F.col("words")).alias("wanted"))
    items = items.select("item", "n", "wanted", F.xxhash64("wanted").alias("phrase"), _simhash(F.col("wanted")).alias("wanted_print"))
    items = saved(items, "benchmark-items")

    docs = docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    places = items.select("n", "phrase", F.posexplode("wanted").alias("at", "shingle")).distinct()
    shared = docs.select("id", _shingles(F.col("words")).alias("shingles"))
    # The outer form keeps Spark from testing the size of the array first, which would compute it twice over.
    shared = shared.select("id", F.posexplode_outer("shingles").alias("place", "shingle"))
    shared = join_details(shared, saved(places, "benchmark-shingles"), "shingle", "inner", F.lit(1))
    starts = shared.select("id", F.struct(F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "n", "phrase").alias("window"))
    windows = saved(starts.groupBy("id").agg(F.collect_set("window").alias("windows")), "benchmark-windows")

    laid = join_details(docs, windows, "id", "inner", F.size("windows"))
    laid = laid.select("id", "words", F.explode("windows").alias("window"))
    laid = laid.select("id", "window", F.slice("words", F.col("window.start") + 1, F.col("window.n")).alias("words"))
    laid = laid.select("id", "window.start", "window.phrase", _shingles(F.col("words")).alias("held"))
    laid = saved(laid.select("id", "start", "phrase", "held", _simhash(F.col("held")).alias("print")), "benchmark-prints")

    def keyed(rows: DataFrame, fingerprint: str, near: bool) -> DataFrame:
        """``rows`` once for each block value, with the values near it if asked for."""

        def key_of(number: int, value: Column) -> Callable[[Column], Column]:
            return lambda flip: F.struct(F.lit(number).alias("block"), value.bitwiseXOR(flip.cast("long")).alias("value"))

        keys = [
            F.transform(F.lit(_near_values(n_bits) if near else [0]), key_of(number, _block(F.col(fingerprint), first, n_bits)))
            for number, (first, n_bits) in enumerate(BLOCKS)
        ]
        return rows.select("*", F.inline(F.flatten(F.array(*keys))))

    pairs = keyed(laid, "print", False).join(keyed(items, "wanted_print", True), ["phrase", "block", "value"])
    pairs = pairs.where(F.bit_count(F.col("print").bitwiseXOR(F.col("wanted_print"))) <= RADIUS)
    pairs = pairs.dropDuplicates(["id", "start", "item", "phrase"])
    judged = pairs.select("id", "item", "start", _similarity(F.col("held"), F.col("wanted")).alias("similarity"))
    best = judged.where(F.col("similarity") >= threshold).groupBy("id", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best")
    )
    return best.select(
        F.col("id").alias(id_col), F.col("item").alias(item_id_col), (-F.col("best.start")).alias("first_word"), "best.similarity"
    )
