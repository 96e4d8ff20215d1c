"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Every document follows several random trees. At the root it goes to the node named by its smallest shingle under
the tree's hash function, so two documents meet there with a probability equal to their similarity. Large nodes
send each document on to several child nodes, again by smallest shingles; small ones compare all their documents
by sketches. That leaves clusters of documents that may be similar, in which links are confirmed on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesift.llm.common import in_blocks, map_groups, map_texts, saved
from codesift.llm.components import smallest_reachable
from codesift.llm.hashing import mix, shingles

SKETCH = 48  # hash functions, each with its smallest shingle in the sketch
HOPEFUL = 21  # sketches of similar documents agree in fewer places once in a million times
TREES = 10  # a pair at the threshold of 0.75 misses all roots once in a million times
SMALL = 4096  # documents in a node that are compared with each other
BRANCHES = 3  # child nodes that each document of a larger node goes to
LEVELS = 4  # after so many, nodes that did not fall apart are compared in blocks
CLUSTER = 2_000_000  # shingles of a cluster that a task holds at a time

_SALTS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64))


def _sketch(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest shingle of each set under each hash function, in 32 bits. The sets may not be empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    every = np.concatenate(sets)
    out = np.empty((len(sets), SKETCH), np.int32)
    for i, salt in enumerate(_SALTS):
        least = np.minimum.reduceat((every ^ salt) * np.uint64(0x9E3779B97F4A7C15), starts)
        out[:, i] = (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out


def _describe(texts: list[str]) -> list[pa.Array]:
    counts, keys, sketches, held, size = [], [], [], [], 0

    def flush() -> None:
        sketches.extend(_sketch(held))
        held.clear()

    for hashes in shingles(texts):
        counts.append(len(hashes))
        keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
        if len(hashes):
            held.append(hashes)
            size += len(hashes)
            if size > 1 << 16:
                flush()
                size = 0
    if held:
        flush()
    lengths = np.where(np.array(counts) > 0, SKETCH, 0)
    flat = np.concatenate(sketches) if sketches else np.empty(0, np.int32)
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return [
        pa.array(counts, pa.int64()),
        pa.array(keys, pa.binary()),
        pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32())),
    ]


def _full_sets(texts: list[str]) -> list[pa.Array]:
    sets = [hashes.view(np.int64) for hashes in shingles(texts)]
    return [pa.array(sets, pa.list_(pa.int64()))]


def _in_groups(rows: DataFrame, key: str, value: str, tie: Callable[[np.ndarray, list], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links (``a``, ``b``) that ``tie`` finds among the ids and values of all rows with the same ``key``."""

    def links_of(table: pa.RecordBatch, cuts: np.ndarray) -> pa.RecordBatch:
        ids, values = table.column(1).to_numpy(), table.column(2)
        flat, offsets = values.values.to_numpy(), values.offsets.to_numpy()
        found = []
        for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if last - first > 1:
                found += tie(ids[first:last], [flat[offsets[i] : offsets[i + 1]] for i in range(first, last)])
        a, b = (np.array([link[i] for link in found], np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return map_groups(rows.select(key, "id", value), "a bigint, b bigint", links_of)


def _grown(ids: np.ndarray, partners: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all that ``partners`` (of one, among the others) connects; each is asked for once."""
    left = np.arange(len(ids))
    while len(left):
        waiting, left = [left[0]], left[1:]
        root = ids[waiting[0]]
        while waiting and len(left):
            near = partners(waiting.pop(), left)
            joined = left[near]
            yield from ((int(root), int(i)) for i in ids[joined])
            waiting.extend(joined)
            left = left[~near]


def _alike(ids: np.ndarray, sketches: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Ties documents whose sketches leave it possible that they are similar."""
    sketch = np.stack(sketches)
    return _grown(ids, lambda one, others: (sketch[others] == sketch[one]).sum(axis=1) >= HOPEFUL)


def _similar(percent: int) -> Callable[[np.ndarray, list[np.ndarray]], Iterator[tuple[int, int]]]:
    """Ties documents whose full shingle sets are similar."""

    def tie(ids: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        sizes = np.array([len(one) for one in sets])
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        every, holder = every[order], np.repeat(np.arange(len(sets)), sizes)[order]

        def partners(one: int, others: np.ndarray) -> np.ndarray:
            first, last = np.searchsorted(every, sets[one]), np.searchsorted(every, sets[one], side="right")
            count = last - first
            at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
            shared = np.bincount(holder[at], minlength=len(sets))[others]
            return 100 * shared >= percent * (sizes[one] + sizes[others] - shared)

        return _grown(ids, partners)

    return tie


def _candidates(sketches: DataFrame) -> DataFrame:
    """Links between documents in ``sketches`` (``id``, ``sketch``) that meet in a node and may be similar."""
    roots = F.array(*[F.xxhash64(F.lit(tree), F.get("sketch", F.lit(tree))) for tree in range(TREES)])
    nodes = sketches.select("id", F.explode(roots).alias("node"))
    found: list[DataFrame] = []
    for level in range(LEVELS):
        sizes = saved(nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "nodes")
        members = nodes.join(sizes, "node").join(sketches, "id")
        ends = F.col("n") <= SMALL if level < LEVELS - 1 else F.lit(True)
        blocks = F.ceil(F.col("n") / SMALL)
        found.append(saved(_in_groups(in_blocks(members.where(ends), "node", blocks), "node", "sketch", _alike), "alike"))
        if level == LEVELS - 1 or sizes.where(~ends).isEmpty():
            break
        at = [F.pmod(F.xxhash64("node", F.lit(i)), F.lit(SKETCH)).cast("int") for i in range(BRANCHES)]
        children = F.array_distinct(F.array(*[F.xxhash64("node", place, F.get("sketch", place)) for place in at]))
        nodes = saved(members.where(~ends).select("id", F.explode(children).alias("node")), "children")
    return reduce(DataFrame.union, found)


def _links(docs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Enough links to connect all documents in ``sketches`` that similar ones connect."""
    clusters = smallest_reachable(_candidates(sketches))
    texts = docs.join(clusters, "id", "left_semi")
    sets = map_texts(texts, "id", "text", "shingles array<bigint>", _full_sets)
    sets = saved(sets.join(clusters, "id"), "sets")
    sizes = sets.groupBy("component").agg(F.ceil(F.sum(F.size("shingles")) / CLUSTER).alias("blocks"))
    grouped = in_blocks(sets.join(sizes, "component"), "component", F.col("blocks"))
    return _in_groups(grouped, "component", "shingles", _similar(percent))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if ``percent`` of the distinct five-word shingles of both together are shared; a text
    with fewer words is one shingle. ``component_id`` is the smallest id that links lead to, the document's own
    included; ids must be whole numbers. Null and empty texts have no shingles and no links. Repeated rows are returned as they come.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = saved(
        map_texts(docs, "id", "text", "n_shingles bigint, key binary, sketch array<int>", _describe), "sketches"
    )
    # Documents with equal sets form a class; its smallest id stands for it in the join.
    classes = described.where("n_shingles > 0").groupBy("key").agg(F.min("id").alias("first"), F.any_value("sketch").alias("sketch"))
    classes = saved(classes, "classes")
    links = _links(docs, classes.select(F.col("first").alias("id"), "sketch"), percent)
    components = smallest_reachable(links).select(F.col("id").alias("first"), "component")
    named = classes.select("key", "first").join(components, "first", "left")
    named = named.select("key", F.coalesce("component", "first").alias("component"))
    return described.join(named, "key", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )
