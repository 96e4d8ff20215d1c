"""Periodic runs: stretches of a text in which the same few words repeat over and over.

Periods are treated by octave (1, 2-3, 4-7, ...). For each octave a text falls into tiles a few times as long as its
periods, which overlap and are solved on their own. Within a tile, a run of period ``p`` makes ``words[i]`` equal
``words[i + p]`` for at least ``p`` places in a row, so a boundary in every half octave cannot miss it. Where the words
behind a boundary agree with those ``p`` later, the Z-values of the boundary (how far both places agree forwards and
backwards) give the run as far as the tile sees it. Spark brings the fragments of a text and period together and
joins those that touch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from codesift.llm.common import join_details, map_texts, saved, text_slices
from codesift.llm.hashing import PrefixHashes, word_hashes
from codesift.session import ship_package

TILE = 1 << 14  # words of a tile, or eight of its longest periods if that is more
GROUP = 1 << 18  # words of the tiles that are solved in one go


def tiles(n: int, octave: int, least: int, size: int = TILE) -> Iterator[tuple[int, int]]:
    """First word and end of the overlapping tiles of a text of ``n`` words.

    Each place has a tile that sees it together with a whole period and the shortest run on both sides.
    """
    longest = 2 << octave
    edge = max(longest, least)
    size = max(size, 8 * longest)
    for start in range(0, max(n - least, 0) + 1, size):
        yield max(start - edge, 0), min(start + size + edge + longest, n)
        if start + size + edge + longest >= n:
            break


@lru_cache(maxsize=1 << 16)
def _parts(period: int) -> tuple[int, ...]:
    """``period`` divided by each of its prime factors."""
    found, rest, factor = [], period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            found.append(period // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return (*found, period // rest) if rest > 1 else tuple(found)


def solve(parts: Sequence[np.ndarray], octave: int, least: int) -> np.ndarray:
    """Rows of part, period, first place and place after the last one that agree with the words a period later.

    Only the smallest period of a run is given, and only runs of ``least`` words and two periods.
    """
    low, high = 1 << octave, 2 << octave
    step = (max(low, least - high + 1) + 1) // 2  # the shortest run leaves a whole step between two boundaries
    walls = np.random.default_rng(octave).integers(1 << 62, 1 << 63, len(parts), dtype=np.uint64)  # equal to no word
    words = np.concatenate([piece for part, wall in zip(parts, walls, strict=True) for piece in (part, wall[None])])
    n = len(words)
    hashes = PrefixHashes(words)
    count = n - step + 1
    if count <= high:
        return np.empty((0, 4), np.int64)
    at = np.arange(count)
    windows = hashes.of(at, at + step)
    boundaries = np.arange(0, count - low, step)
    later = boundaries[:, None] + np.arange(low, high)
    same = (windows[np.minimum(later, count - 1)] == windows[boundaries][:, None]) & (later < count)
    row, column = np.nonzero(same)
    start, period = boundaries[row], column + low

    def agreed(sign: int) -> np.ndarray:
        """The Z-values: how many words from the boundary on, or before it, agree with those a period away."""
        length = np.zeros(len(start), np.int64)
        most = n - start - period if sign > 0 else start
        for bit in reversed(range(n.bit_length())):
            longer = length + (1 << bit)
            fits = np.flatnonzero(longer <= most)
            a = start[fits] + (length[fits] if sign > 0 else -longer[fits])
            b = a + (1 << bit)
            equal = hashes.of(a, b) == hashes.of(a + period[fits], b + period[fits])
            length[fits[equal]] = longer[fits[equal]]
        return length

    first, stop = start - agreed(-1), start + agreed(1)
    long_ = stop - first >= np.maximum(period, least - period)
    found = np.unique(np.stack([period[long_], first[long_], stop[long_]], axis=1), axis=0)
    smallest = np.ones(len(found), bool)
    shorter = [(i, q) for i, p in enumerate(found[:, 0].tolist()) for q in _parts(p)]
    if shorter:
        i, q = np.array(shorter).T
        begin, end = found[i, 1], found[i, 2] + found[i, 0]
        smallest[i[hashes.of(begin, end - q) == hashes.of(begin + q, end)]] = False
    found = found[smallest]
    kept = [i for i, (p, a, b) in enumerate(found.tolist()) if np.array_equal(words[a:b], words[a + p : b + p])]
    ends = np.cumsum([len(part) + 1 for part in parts])
    part = np.searchsorted(ends, found[kept, 1], side="right")
    offset = (ends - [len(part) + 1 for part in parts])[part]
    return np.stack([part, found[kept, 0], found[kept, 1] - offset, found[kept, 2] - offset], axis=1)


def fragments(texts: Sequence[np.ndarray], least: int, tile: int = TILE) -> np.ndarray:
    """Rows of text, period, first place and place after the last one, from all tiles of all octaves."""
    found = [np.empty((0, 4), np.int64)]
    longest = max(map(len, texts), default=0)
    for octave in range(max(longest // 2, 1).bit_length()):
        held: list[tuple[int, int, np.ndarray]] = []
        size = 0

        def done() -> None:
            rows = solve([words for _, _, words in held], octave, least)
            text, start = (np.array([one[i] for one in held], np.int64)[rows[:, 0]] for i in (0, 1))
            found.append(np.stack([text, rows[:, 1], rows[:, 2] + start, rows[:, 3] + start], axis=1))

        for text, words in enumerate(texts):
            if len(words) < max(least, 2 << octave):
                continue
            for first, last in tiles(len(words), octave, least, tile):
                held.append((text, first, words[first:last]))
                size += last - first
                if size > GROUP:
                    done()
                    held, size = [], 0
        if held:
            done()
    return np.concatenate(found)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12, tile: int = TILE) -> DataFrame:
    """``id_col``, ``start``, ``length`` and ``period`` (in words, from 0) of every periodic run.

    A run repeats its first ``period`` words at least twice in full, has at least ``least`` words, and cannot be made
    longer or described by a smaller period. Words are what stands between ASCII white space; null and empty texts
    have none. Rows that share an id must share their text, and count once.
    """

    def run(texts: list[str]) -> list[pa.Array]:
        rows = fragments(word_hashes(texts), least, tile)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        offsets = np.searchsorted(rows[:, 0], np.arange(len(texts) + 1))
        columns = [pa.array(rows[:, i]) for i in (1, 2, 3)]
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, ["period", "first", "stop"]))]

    found = map_texts(docs, id_col, text_col, "fragments array<struct<period:bigint,first:bigint,stop:bigint>>", run)
    found = found.select(F.col(id_col).alias("id"), F.inline("fragments"))
    order = Window.partitionBy("id", "period").orderBy("first")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = found.withColumn("opens", (before.isNull() | (F.col("first") > before)).cast("int"))
    numbered = opens.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("id", "period", "run").agg(F.min("first").alias("start"), F.max("stop").alias("stop"))
    return runs.select(F.col("id").alias(id_col), "start", (F.col("stop") - F.col("start") + F.col("period")).alias("length"), "period")


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """``id_col``, ``runs`` (start, length, period, in this order) and ``collapsed`` of every document.

    In ``collapsed`` every run keeps its first period only, and single spaces part the words.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    runs = find_runs(rows, "id", "text", least).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    joined = join_details(rows, saved(runs, "periodic-runs"), "id", "left", 3 * F.size("runs")).select("id", "text", "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for ids, texts in text_slices([batch]):
                found = batch.column(2).slice(row, len(texts))
                row += len(texts)
                kept = []
                for text, runs in zip(texts, found.to_pylist(), strict=True):
                    words = text.encode().split()
                    if runs:
                        edge = np.zeros(len(words) + 1, np.int64)
                        for one in runs:
                            edge[one["start"] + one["period"]] += 1
                            edge[one["start"] + one["length"]] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([ids, found, pa.array(kept, pa.string())], names=schema.names)

    kind = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
    schema = StructType([StructField(id_col, rows.schema["id"].dataType), StructField("runs", ArrayType(kind)), StructField("collapsed", StringType())])
    return joined.mapInArrow(run, schema).withColumn("runs", F.coalesce("runs", F.array().cast(ArrayType(kind))))
