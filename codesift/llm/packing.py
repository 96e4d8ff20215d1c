"""Packing of documents into training sequences of equal length and similar cost.

A model's work on a piece of a document grows with its length, and its attention with the square of that. Documents
are assigned from the longest to the shortest, each to the sequence with the lowest cost so far that still has room.
One that fits nowhere is cut. The room of all sequences of a group is as large as its tokens, so nothing is padded.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from codesift.llm.common import text_slices
from codesift.session import ship_package

GROUP = 1 << 21  # tokens that are packed together
WORDS = 3 << 19  # words whose ids a task remembers
EVEN = 4096  # tokens of a document at which attention costs as much as everything else


_CLOSING = frozenset(b".,;:!?)")


class WordTokens:
    """Encodes texts by a tokenizer in lower case whose tokens never span white space or part letters from signs.

    Each word is encoded once as long as it is remembered, and a word with a closing sign by its two parts.
    """

    def __init__(self, tokenizer: str, end: int | None = None) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        self.tokenizer, self.known = Tokenizer.from_str(tokenizer), {}
        self.end = b"" if end is None else end.to_bytes(4, "little")

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers, and the id that ends a document."""
        words = text.encode().split()  # at ASCII white space only
        fresh = set(words).difference(self.known)
        if len(self.known) + len(fresh) > WORDS:
            self.known, fresh = {}, set(words)
        parts = {word: self._parts(word) for word in fresh}
        named = list({part for two in parts.values() for part in two}.difference(self.known))
        found = self.tokenizer.encode_batch_fast([word.decode() for word in named], add_special_tokens=False)
        self.known.update(zip(named, (array("I", one.ids).tobytes() for one in found), strict=True))
        self.known.update((word, b"".join(map(self.known.__getitem__, two))) for word, two in parts.items())
        return b"".join([*map(self.known.__getitem__, words), self.end])

    @staticmethod
    def _parts(word: bytes) -> tuple[bytes, ...]:
        if not word.isascii() or b"<|" in word:  # special tokens depend on upper and lower case
            return (word,)
        word = word.lower()
        return (word[:-1], word[-1:]) if word[-1] in _CLOSING and word[-2:-1].isalnum() else (word,)


@lru_cache(maxsize=2)
def _word_tokens(tokenizer: str, end: int | None) -> WordTokens:
    """Kept by a worker from one task to the next."""
    return WordTokens(tokenizer, end)


def cost(length: float | np.ndarray, even: int = EVEN) -> float | np.ndarray:
    """What a piece costs a model, in tokens: linear work, and attention within the piece."""
    return length + length * length / even


def assign(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of documents of these lengths: document, start, length, sequence and offset there.

    All sequences are filled: ``capacity`` tokens each, and what is left over in sequences whose lengths are powers
    of two.
    """
    full, rest = divmod(sum(lengths), capacity)
    room = np.array([capacity] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1], np.int64)
    size, spent = room.copy(), np.zeros(len(room))
    pieces = [(doc, start, min(capacity, length - start)) for doc, length in enumerate(lengths) for start in range(0, length, capacity)]
    for doc, start, length in sorted(pieces, key=lambda piece: -piece[2]):
        while length:
            open_ = np.where(room >= length, spent, np.inf)
            at = int(open_.argmin())
            if open_[at] == np.inf:
                at = int(room.argmax())
            taken = min(length, int(room[at]))
            yield doc, start, taken, at, int(size[at] - room[at])
            room[at] -= taken
            spent[at] += cost(taken)
            start, length = start + taken, length - taken


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end: int | None = 1
) -> DataFrame:
    """One row for each piece of a document: ``id_col``, its ``start`` and ``length`` in the document's ids, its
    ``token_ids`` (little-endian unsigned 32-bit numbers), all ``doc_tokens``, its ``sequence_id`` and ``offset`` there.

    ``tokenizer`` is the contents of a tokenizer file for text in lower case whose tokens never span white space or mix
    letters and signs. Every document closes with
    the id ``end``, so null and empty texts have one token; without ``end`` they have no row. Every row of ``docs`` is
    packed, repeated ones too. Each task packs its own rows, some million tokens at a time; no rows are shuffled. The
    order of the rows in a partition decides who shares a sequence, so read ``docs`` from a table, not from a shuffle.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            lengths = [len(ids) // 4 for ids in tokens]
            doc, start, length, sequence, offset = np.array(list(assign(lengths, capacity)), np.int64).reshape(-1, 5).T
            parts = [tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
            columns = [start, length, parts, np.array(lengths, np.int64)[doc], sequence + number, offset]
            ids = pa.concat_arrays(owners).take(pa.array(doc))
            return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], schema=None, names=schema.names)

        words = _word_tokens(tokenizer, end)
        number = TaskContext.get().partitionId() << 40
        owners, tokens, held = [], [], 0
        for ids, texts in text_slices(batches):
            owners.append(ids)
            tokens += map(words.encode, texts)
            held = sum(map(len, tokens)) // 4
            if held >= GROUP:
                yield done()
                number += held // capacity + capacity.bit_length()
                owners, tokens = [], []
        if any(tokens):
            yield done()

    kinds = [LongType(), LongType(), BinaryType(), LongType(), LongType(), LongType()]
    names = ["start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([StructField(id_col, docs.schema[0].dataType), *map(StructField, names, kinds)])
    return docs.mapInArrow(run, schema)
