"""Column expressions shared by the operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Line breaks that end a physical line: \r\n, \r and \n.
LINE_BREAK = r"\r\n|\r|\n"

# White space as Python's str.strip() sees it: Unicode white space plus the separators U+001C..U+001F.
BLANK_LINE = r"(?U)^[\s\x1c-\x1f]*$"


def round_half_even(col: Column | str, places: int) -> Column:
    """Round the binary value to ``places`` decimals, ties to even, as Python's ``round`` does.

    ``rint`` works on the binary double, so 2.675 (stored just below) gives 2.67; ``bround`` would give 2.68.
    """
    scale = float(10 ** places)
    return F.rint(F.col(col) * scale if isinstance(col, str) else col * scale) / scale


def physical_lines(code: Column) -> Column:
    """Array of physical lines; a final line break adds no line, and empty text has none."""
    parts = F.split(code, LINE_BREAK, -1)
    return F.when(code == "", F.array().cast("array<string>")).when(
        F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def line_count(code: Column) -> Column:
    return F.size(physical_lines(code)).cast("bigint")


def blank_line_count(code: Column) -> Column:
    return F.size(F.filter(physical_lines(code), lambda ln: ln.rlike(BLANK_LINE))).cast("bigint")


@F.arrow_udf(T.StringType())
def _drop_invalid_utf8(content: pa.Array) -> pa.Array:
    return pa.array(
        [None if v is None else v.decode("utf-8", "ignore") for v in content.to_pylist()], type=pa.string()
    )


def decode_dropping(content: Column) -> Column:
    """UTF-8 text with every invalid byte sequence dropped.

    Valid content is cast on the JVM and reaches Python as null; Python drops the bad bytes of the rest.
    A byte-order mark stays as U+FEFF and line endings are unchanged.
    """
    from pyspark.sql import SparkSession

    from codesift.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    valid = is_valid_utf8(content)
    return F.when(valid, content.cast("string")).otherwise(_drop_invalid_utf8(F.when(~valid, content)))


def decode_replacing(content: Column) -> Column:
    """UTF-8 text with U+FFFD for each maximal invalid subpart, as the upload path decodes."""
    return F.make_valid_utf8(content.cast("string"))


def is_valid_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def deviation(value: Column) -> Column:
    """Population standard deviation; exactly 0 for a constant, which merged partial sums can miss by a rounding."""
    return F.when(F.min(value) == F.max(value), F.lit(0.0)).otherwise(F.stddev_pop(value))
