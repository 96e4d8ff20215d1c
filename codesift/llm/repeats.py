"""Removal of passages that occur more than once, by sorting suffixes.

A string of ``length`` bytes that starts at a place is repeated if it also starts anywhere else. Not all places are
sorted together: each belongs to the smallest hash among the shorter strings inside its own, so equal strings
belong to the same hash, and hashes that occur once need no further look. For each other hash, the surroundings
of its places are brought together and their suffixes sorted. To compare two suffixes, a binary search over
prefix hashes finds how far they agree. Neighbours that agree far enough are compared byte by byte.

A hash with very many places, as of a notice on millions of pages, is not sorted: Spark counts equal surroundings, and
then the strings in these by their digests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from codesift.llm.common import in_blocks, map_groups, map_texts, saved
from codesift.llm.hashing import PrefixHashes

GROUP = 16_384  # places of a hash that a task sorts together; more are cut into blocks, of which every two meet
BLOCKS = 16  # with more blocks, copying each place's surroundings to all of them costs more than digests of its strings
TEXT = 1 << 20  # bytes whose hashes are held at a time


def owned_places(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Runs of places that belong to the same hash: hash, first place, number of places, and of occurrences."""
    found = [[np.empty(0, np.int64)] * 4]
    for at in range(0, max(len(data) - length + 1, 0), TEXT):
        part = data[at : at + TEXT + length - 1]
        inner = length // 2
        first = np.arange(len(part) - inner + 1)
        hashes = PrefixHashes(part).of(first, first + inner)
        width = length - inner + 1
        least, covered = hashes, 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[: len(least) - step], least[step:])
            covered += step
        changed = np.concatenate([[True], least[1:] != least[:-1]])
        moved = changed | np.concatenate([[True], hashes[: len(least) - 1] == least[:-1]])  # to its next occurrence
        since = np.arange(len(least)) - np.maximum.accumulate(np.where(changed, np.arange(len(least)), 0))
        begins = np.flatnonzero(since % width == 0)
        times = np.add.reduceat(moved.astype(np.int64), begins) + ~moved[begins]
        found.append([least[begins].view(np.int64), begins + at, np.diff(np.append(begins, len(least))), times])
    return [np.concatenate(columns) for columns in zip(*found, strict=True)]


class Suffixes:
    """Compares suffixes of ``data`` by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.data, self.length, self.hashes = data, length, PrefixHashes(data)
        self.steps = [1 << i for i in reversed(range(length.bit_length()))]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``length``."""
        agreed = np.zeros(len(a), np.int64)
        for step in self.steps:
            longer = np.minimum(agreed + step, self.length)
            same = self.hashes.of(a + agreed, a + longer) == self.hashes.of(b + agreed, b + longer)
            agreed = np.where(same, longer, agreed)
        return agreed

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the suffix at ``a`` comes before, with or after the one at ``b``."""
        agreed = self.common(a, b)
        last = np.minimum(agreed, self.length - 1)
        order = np.sign(self.data[a + last].astype(np.int16) - self.data[b + last])
        return np.where(agreed == self.length, 0, order)

    def sort(self, places: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in the order of their group and suffix, and for each whether it ties with the one before."""
        opening = np.lib.stride_tricks.as_strided(self.data[: len(self.data) - 7].view(), (len(self.data) - 7, 8), (1, 1))
        opening = opening[places].copy().view(">u8").ravel()
        order = np.lexsort((opening, group))
        places, group, opening = places[order], group[order], opening[order]
        run = np.cumsum(np.concatenate([[True], (opening[1:] != opening[:-1]) | (group[1:] != group[:-1])])) - 1
        sizes = np.bincount(run)
        firsts = np.cumsum(sizes) - sizes
        # Merge sort of all runs at once: blocks of 1, 2, 4 ... places are merged with their neighbours.
        width = 1
        while width < sizes.max():
            at = np.flatnonzero(sizes[run] > width)
            first, size = firsts[run[at]], sizes[run[at]]
            number = at - first
            block = number // width
            left = block % 2 == 0
            other = np.minimum((block ^ 1) * width, size)
            low, high = np.zeros(len(at), np.int64), np.minimum(other + width, size) - other
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                order = self.before(places[first[open_] + other[open_] + middle], places[at[open_]])
                passed = np.where(left[open_], order < 0, order <= 0)
                low[open_] = np.where(passed, middle + 1, low[open_])
                high[open_] = np.where(passed, high[open_], middle)
            target = first + block // 2 * 2 * width + number % width + low
            places[target] = places[at].copy()
            width *= 2
        tied = np.zeros(len(places), bool)
        inside = np.flatnonzero(run[1:] == run[:-1]) + 1
        a, b = places[inside - 1], places[inside]
        same = self.common(a, b) == self.length
        rows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        for part in np.array_split(np.flatnonzero(same), int(same.sum()) // 4096 + 1):
            same[part] = (rows[a[part]] == rows[b[part]]).all(axis=1)  # equal hashes are not yet equal bytes
        tied[inside] = same
        return places, tied


def repeated_places(contexts: list[bytes], group: np.ndarray, length: int) -> list[np.ndarray]:
    """For each context, which of its places start a string that also starts elsewhere in its group."""
    raw = {}
    number = np.array([raw.setdefault((int(g), context), len(raw)) for g, context in zip(group, contexts, strict=True)])
    copies = np.bincount(number)
    texts = [context for _, context in raw]
    groups = np.array([g for g, _ in raw])
    # A context that occurs twice is repeated throughout; it is sorted only if its group holds others.
    alone = np.bincount(groups)[groups] == 1
    chosen = np.flatnonzero(~(alone & (copies > 1)))
    found = [np.full(len(text) - length + 1, copies[i] > 1) for i, text in enumerate(texts)]
    if len(chosen):
        sizes = np.array([len(texts[i]) for i in chosen])
        places = sizes - length + 1
        starts = np.cumsum(sizes) - sizes
        each = np.repeat(starts - (np.cumsum(places) - places), places) + np.arange(int(places.sum()))
        data = np.frombuffer(b"".join(texts[i] for i in chosen) + bytes(8), np.uint8)
        ordered, tied = Suffixes(data, length).sort(each, np.repeat(groups[chosen], places))
        repeated = np.zeros(len(data), bool)
        repeated[ordered[tied | np.append(tied[1:], False)]] = True
        for i, start, count in zip(chosen.tolist(), starts.tolist(), places.tolist(), strict=True):
            found[i] |= repeated[start : start + count]
    return [found[i] for i in number]


def _owned(length: int) -> Callable[[list[str]], list[pa.Array]]:
    def run(texts: list[str]) -> list[pa.Array]:
        runs = [owned_places(np.frombuffer(text.encode(), np.uint8), length) for text in texts]
        offsets = pa.array(np.cumsum([0, *[len(run[0]) for run in runs]]), pa.int32())
        key, start, places, times = (np.concatenate([run[i] for run in runs]) for i in range(4))
        columns = [pa.array(key), *(pa.array(column.astype(np.int32)) for column in (start, places, times))]
        items = pa.StructArray.from_arrays(columns, ["key", "start", "places", "times"])
        return [pa.ListArray.from_arrays(offsets, items)]

    return run


def _digest(data: Column) -> Column:
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def frequent_spans(contexts: DataFrame, length: int) -> DataFrame:
    """``id``, ``first`` and ``last`` of what is repeated in ``contexts`` (``id``, ``start``, ``context``).

    All places of a string must be there. The work grows with the number of contexts, not of their pairs: equal ones are
    counted together, then the strings in what is left, and only strings that stand alone go back to their context. The
    places of a context lie so close together that their strings cover a single span.
    """
    contexts = saved(contexts.withColumn("whole", _digest(F.col("context"))), "frequent-places")
    kinds = contexts.groupBy("whole").agg(F.count("*").alias("copies"), F.first("context").alias("context"))
    places = (F.length("context") - length + 1).alias("places")
    kinds = saved(kinds.select(F.monotonically_increasing_id().alias("number"), "*", places), "frequent-contexts")
    each = kinds.select("number", "copies", "context", F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("at"))
    strings = each.select(
        _digest(F.substring("context", F.col("at") + 1, F.lit(length))).alias("string"),
        "copies", (F.col("number") * length + F.col("at")).alias("place"),
    )
    alone = strings.groupBy("string").agg(F.sum("copies").alias("n"), F.min("place").alias("place")).where("n = 1")
    alone = alone.groupBy(F.expr(f"place div {length}").alias("number")).agg(
        F.collect_list((F.col("place") % length).cast("int")).alias("alone")
    )
    every = F.sequence(F.lit(0), F.col("places") - 1)
    shared = F.array_except(every, F.coalesce("alone", F.array().cast("array<int>")))
    parts = kinds.select("number", "whole", "places").join(alone, "number", "left").select(
        "whole", F.array_min(shared).alias("low"), F.array_max(shared).alias("high")
    )
    return contexts.select("id", "start", "whole").join(parts.where("low is not null").hint("merge"), "whole").select(
        "id", (F.col("start") + F.col("low")).alias("first"), (F.col("start") + F.col("high") + length).alias("last")
    )


def repeated_spans(docs: DataFrame, length: int = 200, group: int = GROUP, blocks: int = BLOCKS) -> DataFrame:
    """``id`` and ``spans`` (first byte, byte after the last; they may overlap) of what is repeated in ``docs``."""
    owned = map_texts(docs, "id", "text", "owned array<struct<key:bigint,start:int,places:int,times:int>>", _owned(length))
    owned = saved(owned, "owned-places").select("id", F.inline("owned"))
    shared = saved(owned.groupBy("key").agg(F.sum("times").alias("n")).where("n > 1"), "shared-hashes")
    places = owned.join(shared, "key").groupBy("id").agg(F.collect_list(F.struct("key", "n", "start", "places")).alias("owned"))
    places = saved(places, "shared-places")
    texts = docs.select("id", F.encode("text", "UTF-8").alias("text")).join(places.hint("merge"), "id")
    context = F.substring(F.col("text"), F.col("start") + 1, F.col("places") + length - 1)
    contexts = texts.select("id", "text", F.inline("owned")).select("key", "n", "id", "start", context.alias("context"))
    frequent = F.col("n") > group * blocks
    in_order = contexts.where(~frequent).withColumn("place", F.xxhash64("id", "start"))
    in_order = in_blocks(in_order, "key", F.ceil(F.col("n") / group), "place").select("key", "id", "start", "context")

    def spans(rows: pa.RecordBatch, cuts: np.ndarray) -> pa.RecordBatch:
        number = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        flags = repeated_places(rows.column(3).to_pylist(), number, length)
        row, first, last = [], [], []
        for i, (start, flag) in enumerate(zip(rows.column(2).to_pylist(), flags, strict=True)):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], flag, [False]]).astype(np.int8)))
            row += [i] * (len(edges) // 2)
            first += (edges[::2] + start).tolist()
            last += (edges[1::2] + start + length - 1).tolist()
        ids = rows.column(1).take(pa.array(row, pa.int64()))
        return pa.RecordBatch.from_arrays([ids, pa.array(first, pa.int32()), pa.array(last, pa.int32())], names=["id", "first", "last"])

    kind = docs.schema["id"].dataType.simpleString()
    found = map_groups(in_order, f"id {kind}, first int, last int", spans)
    if not shared.where(frequent).isEmpty():
        found = found.union(frequent_spans(contexts.where(frequent).select("id", "start", "context"), length))
    return saved(found.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "repeated-spans")


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 200,
    carried: Sequence[str] = (),
    whole_characters: bool = False,
    group: int = GROUP,
    blocks: int = BLOCKS,
) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) of every document.

    Each byte goes that lies in a string of ``length`` bytes which also starts anywhere else, in the same text or
    another, overlaps included. Null and empty texts stay empty. Ids must be distinct, unless whole rows are repeated. The columns named in
    ``carried`` come along in a struct of that name. With ``whole_characters``, a character goes as a whole if any of
    its bytes does, so that ``kept`` is text again. A task sorts about ``group`` places of a
    hash at a time; those in more than ``blocks`` such groups are counted instead.
    """
    others = F.struct(*carried) if carried else F.lit(0)
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"), others.alias("carried"))
    joined = docs.join(repeated_spans(docs.select("id", "text"), length, group, blocks).hint("merge"), "id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True):
                data = text.encode()
                edge = np.zeros(len(data) + 1, np.int32)
                for span in spans or []:
                    edge[span["first"]] += 1
                    edge[span["last"]] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                if whole_characters and spans:
                    character = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1
                    cut = np.zeros(character[-1] + 1, bool)
                    cut[character[gone]] = True
                    gone = cut[character]
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if spans else data
                out.append((len(data), len(data) - len(kept), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
            columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate([pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(2)], names=names)

    kinds = {"n_bytes": LongType(), "n_removed": LongType(), "n_spans": LongType(), "kept": BinaryType(), "carried": docs.schema["carried"].dataType}
    schema = StructType([StructField(id_col, docs.schema["id"].dataType), *(StructField(*item) for item in kinds.items())])
    names = schema.names
    out = joined.mapInArrow(run, schema)
    return out if carried else out.drop("carried")
