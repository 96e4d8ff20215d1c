"""Chat formatting: conversations as training text, with the spans that the loss covers.

A message opens with ``<|role|>`` and a line break and ends with ``</s>``; adjacent turns of one role share a
message, with ``<|also|>`` between them. Control strings inside a text, also those of other common templates,
are broken by an escape sign, so no text can open or close a turn, and ``read_chats`` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>"
ALSO = "<|also|>"
#: The escape sign, written ``␛``: followed by e it stands for itself, by c it breaks a control string, by n
#: it is a line break in a role, and by b a bar before the end of a role's mark.
SIGN = "␛"
#: Starts of control strings: of this template and of other common ones.
CONTROL = r"([<\[])(?=/?s>|\||/?INST\]|</?SYS>>|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit(SIGN), F.lit(SIGN + "e")), CONTROL, "$1" + SIGN + "c")


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(SIGN + "c"), F.lit("")), F.lit(SIGN + "e"), F.lit(SIGN))


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("\n"), F.lit(SIGN + "n")), F.lit("|>"), F.lit(SIGN + "b>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit(SIGN + "b>"), F.lit("|>")), F.lit(SIGN + "n"), F.lit("\n")))


def format_chats(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted`` and ``loss_spans``.

    Turns stand in the order of ``turn_col``, null first, ties by role and text; repeated rows stay. A null role
    or text counts as empty. ``loss_spans`` gives the start (from 1) and length in characters of each text of
    ``learned_role`` in ``formatted``. Other columns are ignored.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy(F.col(conv_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get(F.col("turns"), i - 1)["role"] != turn["role"])
        mark = F.concat(F.lit("<|"), _escape_role(turn["role"]), F.lit("|>\n"))
        before = F.when(~opens, F.lit(ALSO)).when(i == 0, mark).otherwise(F.concat(F.lit(END), mark))
        learned = turn["role"] == learned_role
        return F.struct(before.alias("mark"), escape(turn["text"]).alias("text"), learned.alias("learned"))

    def span(done: Column, piece: Column) -> Column:
        """Moves past a piece and notes where its text stands if it is learned."""
        start = done["at"] + F.char_length(piece["mark"])
        length = F.char_length(piece["text"])
        found = F.array(F.struct(start.alias("start"), length.alias("length")))
        spans = F.when(piece["learned"], F.concat(done["spans"], found)).otherwise(done["spans"])
        return F.struct((start + length).alias("at"), spans.alias("spans"))

    nothing = F.struct(F.lit(1).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))
    pieces = sorted_turns.select(conv_col, F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        conv_col,
        F.concat(
            F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(END)
        ).alias("formatted"),
        F.aggregate("pieces", nothing, span, lambda done: done["spans"]).alias("loss_spans"),
    )


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text`` as they were before formatting."""

    def turns_of(message: Column) -> Column:
        role = _unescape_role(F.regexp_extract(message, r"(?s)^<\|(.*?)\|>\n", 1))
        body = F.regexp_replace(message, r"(?s)^<\|.*?\|>\n", "")
        return F.transform(
            F.split(body, r"<\|also\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text"))
        )

    messages = F.filter(F.split(formatted, END), lambda message: message != "")
    return F.flatten(F.transform(messages, turns_of))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, as it was before formatting."""
    texts = F.transform(loss_spans, lambda span: unescape(F.substring(formatted, span["start"], span["length"])))
    return F.array_join(texts, "")
