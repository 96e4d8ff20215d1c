"""Fill-in-the-middle training texts, cut from documents that are kept as seekable compressed frames.

A text is stored as independent zstandard frames, each with the number of units (words with the white space before
them) that end before it. To cut a text after so many units, only the frames that hold the cuts are unpacked; all
others move to their new place as they are. Frames in order form one zstandard stream, so a text of any length can be
read or digested frame by frame.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from codesift.llm.common import map_texts, saved
from codesift.session import ship_package

FRAME = 1 << 16  # bytes of text in a frame
MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle

_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_FRAME_KIND = "array<struct<units_before:bigint,chars_before:bigint,units:bigint,data:binary>>"


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Where units end inside ``data``: after each word that white space follows. The end of ``data`` is left out."""
    blank = _BLANK[data]
    return np.flatnonzero(~blank[:-1] & blank[1:]) + 1


def _starts_character(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def split_frames(text: str, size: int = FRAME) -> list[tuple[int, int, int, bytes]]:
    """The frames of a text: units and characters before each one, units that end in it, and its compressed bytes."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    frames, first, units, chars = [], 0, 0, 0
    press = _compressor().compress
    while first < len(raw):
        last = min(first + size, len(raw))
        while last < len(raw) and not _starts_character(data[last]):
            last -= 1
        part = data[first : last + 1]  # with the next byte, which tells whether a unit ends with the frame
        count = len(unit_ends(part)) + (last == len(raw))
        frames.append((units, chars, count, press(raw[first:last])))
        chars += int(_starts_character(data[first:last]).sum())
        units += count
        first = last
    return frames


def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


def _unpack(frame: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(frame)


def frame_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = FRAME) -> DataFrame:
    """``id_col``, ``n_units`` and ``frames`` of every whole text, and whether it is ``marked``: holds a mark itself.

    Null and empty texts have no frames. Repeated rows are returned as they come.
    """

    def run(texts: list[str]) -> list[pa.Array]:
        framed = [split_frames(text, size) for text in texts]
        flat = [frame for frames in framed for frame in frames]
        names = ["units_before", "chars_before", "units", "data"]
        columns = [pa.array([frame[i] for frame in flat], pa.int64() if i < 3 else pa.binary()) for i in range(4)]
        offsets = pa.array(np.cumsum([0, *map(len, framed)]), pa.int32())
        return [
            pa.array([frames[-1][0] + frames[-1][2] if frames else 0 for frames in framed], pa.int64()),
            pa.array([any(mark in text for mark in MARKS) for text in texts], pa.bool_()),
            pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names)),
        ]

    return map_texts(docs, id_col, text_col, f"n_units bigint, marked boolean, frames {_FRAME_KIND}", run)


def planned_cuts(framed: DataFrame, id_col: str = "doc_id", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """``framed`` with the ``form`` of each text and the units after which its prefix and its middle end.

    Of 100 texts, ``rate`` are rearranged, and of those ``suffix_first`` put the suffix first (``spm``), the others
    the prefix (``psm``). The choice and the two cuts come from a hash of the seed and the id alone. Empty and
    marked texts stay ``plain``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)

    def number(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    one, other = (number(i) % (F.col("n_units") + 1) for i in (0, 1))
    plain = (F.col("n_units") == 0) | F.col("marked") | (number(2) % 100 >= rate)
    form = F.when(plain, "plain").when(number(3) % 100 < suffix_first, "spm").otherwise("psm")
    return framed.select("*", form.alias("form"), F.least(one, other).alias("prefix_end"), F.greatest(one, other).alias("middle_end"))


def _cut(frames: Sequence[dict], units: int) -> tuple[int, int, int]:
    """The frame that holds the end of the unit with that number, the byte in it, and the characters before."""
    if not units:
        return 0, 0, 0
    low, high = 0, len(frames) - 1
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if frames[middle]["units_before"] < units else (low, middle - 1)
    data = np.frombuffer(_unpack(frames[low]["data"]), np.uint8)
    ends = unit_ends(data)
    number = units - frames[low]["units_before"]
    at = int(ends[number - 1]) if number <= len(ends) else len(data)
    return low, at, frames[low]["chars_before"] + int(_starts_character(data[:at]).sum())


def _between(frames: Sequence[dict], start: tuple[int, int, int], stop: tuple[int, int, int] | None) -> list[bytes]:
    """The frames of what lies between two cuts: whole ones as they are, cut ones packed anew."""
    last, end = (stop[0], stop[1]) if stop else (len(frames) - 1, None)
    out = []
    for i in range(start[0], last + 1):
        begin, until = (start[1] if i == start[0] else 0), (end if i == last else None)
        if not begin and until is None:
            out.append(frames[i]["data"])
        elif part := _unpack(frames[i]["data"])[begin:until]:
            out.append(_compressor().compress(part))
    return out


def fill_in_middle(planned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every planned text.

    ``output`` is a list of frames; one after the other they are a zstandard stream of the training text. Its parts
    stand behind their marks, each mark in a frame of its own. Plain texts are unchanged and have no part lengths.
    """
    ship_package(planned.sparkSession)
    rows = planned.select(id_col, "n_units", "form", "prefix_end", "middle_end", "frames")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [_compressor().compress(mark.encode()) for mark in MARKS]
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                form, first, last, frames = (batch.column(i)[row].as_py() for i in range(2, 6))
                if form == "plain":
                    found.append((None, None, [frame["data"] for frame in frames]))
                    continue
                start, stop = _cut(frames, first), _cut(frames, last)
                prefix = [marks[0], *_between(frames, (0, 0, 0), start)]
                suffix = [marks[1], *_between(frames, stop, None)]
                middle = [marks[2], *_between(frames, start, stop)]
                whole = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
                found.append((start[2], stop[2] - start[2], whole))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.binary())]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names=schema.names)

    kinds = {"n_units": LongType(), "form": StringType(), "prefix_chars": LongType(), "middle_chars": LongType()}
    schema = StructType([StructField(id_col, rows.schema[0].dataType), *(StructField(*item) for item in kinds.items())])
    schema = schema.add("output", ArrayType(BinaryType()))
    return rows.mapInArrow(run, schema)


def restored_frames(output: Sequence[bytes], form: str) -> list[bytes]:
    """The frames of the document that ``output`` was made from, in their first order and without marks."""
    if form == "plain":
        return list(output)
    marks = [_compressor().compress(mark.encode()) for mark in MARKS]
    at = {mark: output.index(mark) for mark in marks}
    bounds = sorted(at.values()) + [len(output)]
    parts = {mark: output[place + 1 : bounds[bounds.index(place) + 1]] for mark, place in at.items()}
    return [*parts[marks[0]], *parts[marks[2]], *parts[marks[1]]]


def stream(frames: Sequence[bytes]) -> Iterator[bytes]:
    """The text of the frames in order, one frame at a time."""
    return map(_unpack, frames)


def training_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> DataFrame:
    """What ``fill_in_middle`` makes of ``docs``; their frames are saved first, so that lost executors cost little."""
    framed = saved(frame_texts(docs, id_col, text_col), "text-frames")
    return fill_in_middle(planned_cuts(framed, id_col, seed), id_col)
