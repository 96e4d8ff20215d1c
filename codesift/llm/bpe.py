"""Byte-level BPE: encode whole texts by a file of ranks, and decode the ids.

Merges never cross the words that a text is split into, so they are replayed over the distinct words of the corpus.
Texts are split in packs of some megabytes, each of which names a word once; the words of all packs meet in
buckets by their hash, where each distinct one is encoded once, and the ids go back to the packs.

In a bucket, an index leads from each pair of neighbouring tokens to the places where it stands; the merges are
replayed in the order of their rank, each over all its places at once, and only the neighbours of a merged pair are
looked up anew.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from codesift.llm.common import column_slices, distinct
from codesift.session import ship_package

#: How the rank files expect a text to be split into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACK = 1 << 24  # bytes of the texts that share one list of words

_NONE = np.iinfo(np.int32).max


class MergeTable:
    """The tokens of a rank file, and for each pair of tokens the id of the token that they make."""

    def __init__(self, ranks: bytes) -> None:
        entries = (line.split() for line in ranks.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.size = max(self.ids.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in self.ids.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ids[bytes([byte])] for byte in range(256)], dtype=np.int32)
        pairs = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.made = np.array([pairs[pair] for pair in self.pairs.tolist()], dtype=np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or a number above all ids."""
        if not len(self.pairs):
            return np.full(len(left), _NONE, np.int32)
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.made[at], _NONE).astype(np.int32)

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each."""
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        whole = [self.ids.get(word) for word in words]
        spelled = b"".join(word if token is None else b"\0" for word, token in zip(words, whole, strict=True))
        lengths = np.array([len(word) if token is None else 1 for word, token in zip(words, whole, strict=True)])
        tokens = self.byte_ids[np.frombuffer(spelled, np.uint8)]
        starts = np.cumsum(lengths) - lengths
        given = np.array([token is not None for token in whole], dtype=bool)
        tokens[starts[given]] = [token for token in whole if token is not None]
        alive = self._replay(tokens, starts + lengths - 1)
        return tokens[alive], np.add.reduceat(alive.astype(np.int64), starts)

    def _replay(self, tokens: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Merge in place, never across the ``last`` token of a word; returns which places still hold a token."""
        n = len(tokens)
        alive = np.ones(n, dtype=bool)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        makes = np.full(n + 1, _NONE, np.int32)  # what the pair that starts at a place makes
        makes[: n - 1] = self.merged(tokens[:-1], tokens[1:])
        makes[last] = _NONE
        closes = np.zeros(n + 1, dtype=bool)  # whether a place ends its word
        closes[last] = True
        places: dict[int, list[np.ndarray]] = defaultdict(list)

        def index(at: np.ndarray) -> None:
            at = at[makes[at] != _NONE]
            at = at[np.argsort(makes[at], kind="stable")]
            cuts = np.flatnonzero(np.diff(makes[at])) + 1
            for group in np.split(at, cuts) if len(at) else []:
                rank = int(makes[group[0]])
                if rank not in places:
                    heapq.heappush(queue, rank)
                places[rank].append(group)

        queue: list[int] = []
        index(np.arange(n))
        while queue:
            rank = heapq.heappop(queue)
            groups = places.pop(rank)
            at = groups[0] if len(groups) == 1 else np.concatenate(groups)
            at = np.sort(at[makes[at] == rank])
            if len(at) > 1:
                # In a run like "aaa" the pairs overlap: the first merges, its follower does not.
                fresh = np.concatenate([[True], (after[at[:-1]] != at[1:]) | closes[at[:-1]]])
                if not fresh.all():
                    number = np.arange(len(at))
                    at = at[(number - np.maximum.accumulate(np.where(fresh, number, 0))) % 2 == 0]
                    at = at[np.concatenate([[True], at[1:] != at[:-1]])]
            if not len(at):
                continue
            gone = after[at]
            tokens[at] = rank
            alive[gone] = False
            makes[gone] = _NONE
            following = after[gone]
            after[at] = following
            closes[at] = closes[gone]
            inner = following < n
            before[following[inner]] = at[inner]
            left = before[at]
            left = left[(left >= 0) & ~closes[left]]
            right = at[~closes[at]]
            makes[at] = _NONE
            changed = np.concatenate([left, right])
            if len(changed):
                changed = distinct(changed)
                makes[changed] = self.merged(tokens[changed], tokens[after[changed]])
                index(changed)
        return alive


@lru_cache(maxsize=4)
def _table(ranks: bytes) -> MergeTable:
    return MergeTable(ranks)


def read_ranks(path: str) -> bytes:
    """The contents of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return file.read()


def _squeezed(*arrays: np.ndarray, data: bytes = b"") -> bytes:
    """Whole numbers, and bytes that follow them, in compressed form. Bytes of equal weight stand together."""
    parts = [len(arrays).to_bytes(8, "little")]
    for values in arrays:
        parts += [len(values).to_bytes(8, "little"), np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()]
    return zstandard.ZstdCompressor(1).compress(b"".join([*parts, data]))


def _restored(packed: bytes) -> tuple[list[np.ndarray], bytes]:
    raw = zstandard.ZstdDecompressor().decompress(packed)
    arrays, at = [], 8
    for _ in range(int.from_bytes(raw[:8], "little")):
        size = int.from_bytes(raw[at : at + 8], "little")
        planes = np.frombuffer(raw, np.uint8, 4 * size, at + 8).reshape(4, size)
        arrays.append(np.ascontiguousarray(planes.T).view("<u4").ravel())
        at += 8 + 4 * size
    return arrays, raw[at:]


def _pieces(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the pieces that begin at ``starts``, one piece after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


def _pack(texts: Iterable[str], pattern: str, buckets: int) -> tuple[bytes, list[tuple[int, bytes]]]:
    """The texts as numbers of words, and the list of words of each bucket.

    Frequent words have small numbers. The first part also tells how many words each text has, and the bucket of each
    word; the lists keep the order of the numbers.
    """
    split = regex.compile(pattern).findall
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    spelled = [np.fromiter(map(numbers.__getitem__, split(text)), np.int32) for text in texts]
    numbers.default_factory = None  # it refers to the numbers themselves, which would outlive their pack
    counts, found = np.array([len(row) for row in spelled]), np.concatenate(spelled)
    del spelled
    order = np.argsort(-np.bincount(found, minlength=len(numbers)), kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    words = [word.encode() for word in numbers]
    words = [words[i] for i in order.tolist()]
    bucket = np.fromiter((zlib.crc32(word) % buckets for word in words), np.int64, len(words))
    lists = []
    order = np.argsort(bucket, kind="stable")
    for held in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
        named = [words[i] for i in held.tolist()]
        lists.append((int(bucket[held[0]]), _squeezed(np.array([len(word) for word in named]), data=b"".join(named))))
    return _squeezed(counts, bucket, rank[found]), lists


class _Dictionary:
    """The ids of all words of a bucket so far; each is encoded when it comes up first."""

    def __init__(self, table: MergeTable) -> None:
        self.table, self.places = table, {}
        self.ids, self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each."""
        fresh = [word for word in dict.fromkeys(words) if word not in self.places]
        if fresh:
            self.places.update(zip(fresh, range(len(self.places), len(self.places) + len(fresh)), strict=True))
            ids, lengths = self.table.encode_words(fresh)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        return self.ids[_pieces(self.starts[at], self.lengths[at])], self.lengths[at]


def _packed_texts(docs: DataFrame, pattern: str, buckets: int) -> DataFrame:
    """For each pack of texts a row of its ``ids`` and words by number (bucket -1), and the words of each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = TaskContext.get().partitionId() << 32
        for ids, texts in column_slices(batches, PACK):
            # Texts become strings one at a time: a worker would keep the room that all of them take together.
            numbered, lists = _pack((text.as_py() or "" for text in texts), pattern, buckets)
            rows = [(-1, numbered), *lists]
            owners = pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(rows), pa.int32()), ids)
            columns = [pa.array([pack] * len(rows)), pa.array([row[0] for row in rows], pa.int32()), pa.array([row[1] for row in rows]), owners]
            yield pa.RecordBatch.from_arrays(columns, names=["pack", "bucket", "data", "ids"])
            pack += 1

    return docs.mapInArrow(run, _schema(docs))


def _schema(docs: DataFrame) -> StructType:
    kinds = {"pack": LongType(), "bucket": IntegerType(), "data": BinaryType(), "ids": ArrayType(docs.schema[0].dataType)}
    return StructType([StructField(name, kind) for name, kind in kinds.items()])


def _with_encoded_lists(packs: DataFrame, ranks: bytes) -> DataFrame:
    """``packs`` with the ids of the words in place of their letters."""
    names = packs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            ids, counts = dictionary.encode([word for _, _, words in held for word in words])
            lasts = np.cumsum(counts)
            data, first = [], 0
            for _, _, words in held:
                last = first + len(words)
                data.append(_squeezed(counts[first:last], ids[lasts[first] - counts[first] : lasts[last - 1]]))
                first = last
            columns = [pa.array([row[0] for row in held]), pa.array([row[1] for row in held], pa.int32()), pa.array(data)]
            return pa.RecordBatch.from_arrays([*columns, pa.nulls(len(held), kind)], names=names)

        dictionary = _Dictionary(_table(ranks))
        held, size = [], 0
        for batch in batches:
            kind = batch.schema.field(3).type
            for row, bucket in enumerate(batch.column(1).to_pylist()):
                if bucket < 0:  # texts by numbers of words stay as they are
                    yield batch.slice(row, 1)
                    continue
                (lengths,), letters = _restored(batch.column(2)[row].as_py())
                ends = np.cumsum(lengths, dtype=np.int64).tolist()
                words = [letters[first:last] for first, last in zip([0, *ends], ends, strict=False)]
                held.append((batch.column(0)[row].as_py(), bucket, words))
                size += len(letters)
                if size > PACK:  # words are encoded many at a time: every merge is then looked at once
                    yield done()
                    held, size = [], 0
        if held:
            yield done()

    at = F.when(F.col("bucket") < 0, F.col("pack")).otherwise(F.col("bucket"))
    return packs.repartition(at).mapInArrow(run, packs.schema)


def decode(table: MergeTable, packed: bytes | None) -> bytes:
    """The bytes that ids (little-endian unsigned 32-bit numbers) stand for."""
    return b"".join(map(table.tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def encode_texts(
    docs: DataFrame,
    ranks: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_decoded: bool = False,
    pattern: str = SPLIT_PATTERN,
    buckets: int | None = None,
) -> DataFrame:
    """``id_col``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit numbers) of every whole text.

    Null and empty texts have no tokens. Strings that look like special tokens are ordinary text. Repeated rows are
    returned as they come. With ``with_decoded``, a column ``decoded`` holds the bytes that the ids stand for.
    A task holds the distinct words of one of the ``buckets``, which by default are as many as shuffle partitions.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = _with_encoded_lists(_packed_texts(docs, pattern, buckets), ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            counts, bucket, words = numbers
            ids = np.concatenate([part[1] for part in found] or [np.empty(0, "<u4")])
            lengths = np.empty(len(bucket), np.int64)
            starts = lengths.copy()
            order = np.argsort(bucket, kind="stable")
            lengths[order] = np.concatenate([part[0] for part in found] or [lengths])
            starts[order] = np.cumsum(lengths[order]) - lengths[order]
            tokens = []
            for last, count in zip(np.cumsum(counts, dtype=np.int64).tolist(), counts.tolist(), strict=True):
                of_text = words[last - count : last]
                tokens.append(ids[_pieces(starts[of_text], lengths[of_text])].tobytes())
            columns = [owners, pa.array([len(row) // 4 for row in tokens], pa.int64()), pa.array(tokens, pa.binary())]
            if with_decoded:
                columns.append(pa.array([decode(_table(ranks), row) for row in tokens], pa.binary()))
            return pa.RecordBatch.from_arrays(columns, names=[field.name for field in schema])

        owners = None
        for batch in batches:
            for row, bucket in enumerate(batch.column(1).to_pylist()):
                values, _ = _restored(batch.column(2)[row].as_py())
                if bucket < 0:  # the first row of a pack; its lists of words follow in their order
                    if owners is not None:
                        yield done()
                    owners, numbers, found = batch.column(3)[row].values, values, []
                else:
                    found.append(values)
        if owners is not None:
            yield done()

    kinds = {id_col: docs.schema[0].dataType, "n_tokens": LongType(), "token_ids": BinaryType()}
    schema = StructType([StructField(name, kind) for name, kind in kinds.items()])
    if with_decoded:
        schema = schema.add("decoded", BinaryType())
    return rows.repartition("pack").sortWithinPartitions("pack", "bucket").mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, ranks: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that the ids in ``ids_col`` stand for. Null ids give none."""
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column(batch.schema.get_field_index(ids_col)).to_pylist()
            decoded = pa.array([decode(_table(ranks), row) for row in packed], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=names)

    kept = encoded.drop("decoded")
    names = [*kept.columns, "decoded"]
    return kept.mapInArrow(run, StructType([*kept.schema, StructField("decoded", BinaryType())]))
