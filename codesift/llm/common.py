"""What the text operations share: pieces of text for numpy code, bounded samples, and saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codesift.session import ship_package
from codesift.sources.tables import saved as saved

#: Bytes of text that a task turns into Python strings at a time.
SLICE = 1 << 22
#: Characters that numpy code handles at a time; keeps its arrays in the processor's cache.
GROUP_CHARS = 1 << 18


def column_slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The first two columns, of rows with up to ``size`` bytes in the second, or of one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            held = ends[first - 1] if first else 0
            count = max(int(np.searchsorted(ends, held + size, side="right")) - first, 1)
            yield batch.column(0).slice(first, count), batch.column(1).slice(first, count)
            first += count


def text_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE) -> Iterator[tuple[pa.Array, list[str]]]:
    """The first column and the texts in the second, of rows with up to ``size`` bytes of text, or of one row."""
    for ids, texts in column_slices(batches, size):
        yield ids, [text or "" for text in texts.to_pylist()]


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, columns: str, work: Callable[[list[str]], Sequence[pa.Array]]
) -> DataFrame:
    """One row per document: its id and the ``columns`` that ``work`` returns for some texts at a time.

    Only the two named columns are read; a null text counts as an empty one.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"))
    kind = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([ids, *work(texts)], names=names)

    names = [id_col, *(part.split()[0] for part in columns.split(", "))]
    return rows.mapInArrow(run, f"`{id_col}` {kind}, {columns}")


def text_groups(
    texts: Sequence[str], overlap: int = 0, chars: int = GROUP_CHARS
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Groups of pieces of about ``chars`` characters, each with the row numbers that its pieces come from.

    A text longer than that is cut, and each piece then runs ``overlap`` characters into the next one.
    """
    rows: list[int] = []
    parts: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        for start in range(0, max(len(text), 1), chars):
            part = text[start : start + chars + overlap]
            if held and held + len(part) > chars:
                yield np.array(rows), parts
                rows, parts, held = [], [], 0
            rows.append(row)
            parts.append(part)
            held += len(part)
    if rows:
        yield np.array(rows), parts


def code_points(parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased code points of all parts in a row, and where each part ends."""
    lowered = [part.lower() for part in parts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), dtype="<u4")
    return codes, np.cumsum([len(part) for part in lowered], dtype=np.int64)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows_per_label: int, chars: int
) -> tuple[list[str], list]:
    """Texts and labels of at most ``rows_per_label`` documents of each label, chosen by a hash of the id.

    Of a text longer than ``chars`` an excerpt of that length is taken, from a place that the hash also sets.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("__id"), F.col(label_col).alias("__label"), F.xxhash64(F.lit("sample"), id_col).alias("__at")
    )
    # A share of about four times the wanted rows is chosen first, so that few rows of a label meet in one task.
    # There are as few shares as labels.
    shares = known.groupBy("__label").agg((4_000_000.0 * rows_per_label / F.count("*")).alias("__share"))
    known = known.join(F.broadcast(shares), "__label").where(F.pmod("__at", F.lit(1_000_000)) < F.col("__share"))
    order = Window.partitionBy("__label").orderBy("__at", "__id")
    chosen = known.drop("__share").withColumn("__n", F.row_number().over(order)).where(F.col("__n") <= rows_per_label).drop("__n")
    text = F.col(text_col).cast("string")
    start = F.pmod(F.col("__at"), F.greatest(F.length(text) - chars + 1, F.lit(1)).cast("long")).cast("int") + 1
    found = (
        docs.where(text.isNotNull())
        .join(F.broadcast(chosen), docs[id_col] == chosen["__id"])
        .select("__at", "__label", F.substring(text, start, F.lit(chars)).alias("__text"))
        .toArrow()
        .sort_by([("__at", "ascending"), ("__text", "ascending")])
    )
    return found.column("__text").to_pylist(), found.column("__label").to_pylist()


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number from 0 to ``folds`` - 1 for each id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting beats ``np.unique``'s hash table on long arrays."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def map_groups(
    rows: DataFrame, columns: str, work: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]
) -> DataFrame:
    """What ``work`` returns for batches of whole groups: rows with the same value in the first column.

    ``work`` gets the rows in the order of their groups, and where each group begins and the last one ends.
    """
    ship_package(rows.sparkSession)
    key = rows.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            whole = pa.concat_batches(parts)
            keys = whole.column(0).to_numpy()
            return work(whole, np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]]))

        held: list[pa.RecordBatch] = []  # the last group may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held and held[-1].column(0)[-1].as_py() != keys[0]):
                yield done([*held, batch.slice(0, cut)] if cut else held)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield done(held)

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, columns)


def in_blocks(rows: DataFrame, key: str, blocks: Column, id_col: str = "id") -> DataFrame:
    """``rows`` with groups too large for a task cut into ``blocks``, of which every two meet under their own key."""
    own = F.pmod(F.xxhash64(id_col), F.greatest(blocks, F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(blocks, F.lit(1)) - 1))
    rows = rows.withColumn("__own", own).withColumn("__other", other)
    return rows.withColumn(key, F.xxhash64(key, F.least("__own", "__other"), F.greatest("__own", "__other")))


def join_details(docs: DataFrame, details: DataFrame, on: str, how: str, size: Column, limit: int = 3_000_000) -> DataFrame:
    """``docs`` joined with a saved table: broadcast if the ``size`` of all its rows is within ``limit``, else shuffled.

    ``size`` counts the values of some tens of bytes that a row holds.
    """
    total = details.agg(F.sum(size + 1)).first()[0] or 0
    return docs.join(F.broadcast(details) if total <= limit else details.hint("merge"), on, how)
