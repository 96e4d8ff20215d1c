"""Exact top-k search by inner product, pruned block by block.

Vectors with alike signs are laid in ranges, and each range in blocks that know their greatest and smallest value
in every dimension. For each query these add up to a bound on the scores of a block. Blocks are scored from the
highest bound down until the bound falls below the query's k-th score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codesift.llm.common import saved
from codesift.session import ship_package

BLOCK = 256  # vectors in a block
RANGE = 16_384  # vectors that a task holds at a time
QUERIES = 2_048  # queries that a task answers at a time
SIGNS = 12  # leading dimensions whose signs order the vectors

PACK = "dim int, ids binary, vectors binary"


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component, null for vectors that are null, empty or not finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs consecutive vectors of one length into rows of at most ``rows`` vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def flush(dim: int) -> pa.RecordBatch:
            parts = held.pop(dim)
            ids, vectors = (np.concatenate([part[i] for part in parts]).tobytes() for i in (0, 1))
            return pa.RecordBatch.from_arrays(
                [pa.array([dim], pa.int32()), pa.array([ids], pa.binary()), pa.array([vectors], pa.binary())],
                names=["dim", "ids", "vectors"],
            )

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            dims = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i8")
            starts = np.cumsum(dims) - dims
            for dim in np.unique(dims).tolist():
                at = np.flatnonzero(dims == dim)
                vectors = flat[starts[at][:, None] + np.arange(dim)]
                for cut in range(0, len(at), rows):
                    held.setdefault(dim, []).append((ids[at[cut : cut + rows]], vectors[cut : cut + rows]))
                    if sum(len(part[0]) for part in held[dim]) >= rows:
                        yield flush(dim)
        for dim in list(held):
            yield flush(dim)

    return run


def _unpacked(dim: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "<i8"), np.frombuffer(vectors, "<i8").reshape(-1, dim)


def top_of_range(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a range for each query: query number, id and score. Ties go to smaller ids."""
    starts = np.arange(0, len(ids), BLOCK)
    greatest, smallest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    largest = max(int(np.abs(queries).max()), 1) * max(int(np.abs(vectors).max()), 1) * vectors.shape[1]
    kind = np.float64 if largest < 1 << 53 else np.int64  # products of doubles are faster and exact up to there
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    bounds = np.maximum(queries, 0) @ greatest.astype(kind).T + np.minimum(queries, 0) @ smallest.astype(kind).T
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.iinfo(np.int64).min + 1  # its negative is a number too
    scores = np.full((len(queries), k), none)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        blocks = order[active, turn]
        # A block whose bound equals the k-th score may still hold a smaller id.
        open_ = (scores[active, -1] == none) | (bounds[active, blocks] >= scores[active, -1])
        active, blocks = active[open_], blocks[open_]
        if not len(active):
            break
        for block in np.unique(blocks):
            who = active[blocks == block]
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            got = (queries[who] @ vectors[part].T).astype(np.int64)
            got[query_ids[who][:, None] == ids[part]] = none
            all_scores = np.concatenate([scores[who], got], axis=1)
            all_ids = np.concatenate([found[who], np.broadcast_to(ids[part], got.shape)], axis=1)
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[who] = np.take_along_axis(all_scores, best, axis=1)
            found[who] = np.take_along_axis(all_ids, best, axis=1)
    row, place = np.nonzero(scores != none)
    return row, found[row, place], scores[row, place]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of the ``k`` best other rows for each query.

    ``vector_col`` holds arrays of whole numbers, as ``quantised`` returns; rows where it is null take no part.
    Only vectors of one length are compared. Ties go to the smaller id. Scores beyond 64 bits are not supported.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.where(F.col(vector_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")
    )
    rows = saved(rows, "search-vectors")
    ranges = max(ceil(rows.count() / RANGE), 1)
    signs = F.concat_ws("", *[(F.coalesce(F.get("vector", F.lit(i)), F.lit(0)) > 0).cast("int") for i in range(SIGNS)])
    laid = rows.select("id", "vector", signs.alias("signs")).repartitionByRange(ranges, "signs", "id")
    laid = laid.sortWithinPartitions("signs", "id").select("id", "vector").mapInArrow(_packed(RANGE), PACK)
    laid = saved(laid.withColumn("slot", F.spark_partition_id() % ranges), "search-ranges")
    asked = rows.where("asks").select("id", "vector")
    asked = asked.repartition(max(ceil(asked.count() / QUERIES), 1)).mapInArrow(_packed(QUERIES), PACK)
    # Every block of queries goes to every slot, where it meets the ranges laid there.
    asked = asked.select(
        "dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("slot"),
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                dim, ids, packed, query_ids, queries = (column[pair].as_py() for column in batch.columns)
                query_ids, queries = _unpacked(dim, query_ids, queries)
                row, found, scores = top_of_range(query_ids, queries, *_unpacked(dim, ids, packed), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[row]), pa.array(found), pa.array(scores)], names=["query_id", "id", "score"]
                )

    # Packed vectors take many times the room of their files, by which Spark would choose to broadcast them through the
    # driver. Both sides are dealt by range instead, into as many tasks as there are ranges.
    laid, asked = (side.repartition(ranges, "slot", "dim") for side in (laid, asked))
    pairs = laid.join(asked.hint("merge"), ["slot", "dim"]).select("dim", "ids", "vectors", "query_ids", "queries")
    best = pairs.mapInArrow(answer, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
