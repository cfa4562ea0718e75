"""Chat formatting: turns to one training string with a loss mask, and back.

A conversation becomes blocks of turns by the same role::

    <|start|>role<|text|>first turn<|text|>next turn of the same role<|end|>

Control strings inside roles and texts are escaped, so the output parses back
to the very turns, and no text can forge a turn. The loss mask is a list of
spans over the assistant's texts, without the markers. All of it is built-in
Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"

#: What begins a control string here or in other common templates; its first character is escaped.
CONTROL = {"<": r"<(?=\||/?s>|/?SYS>|<SYS>)", "[": r"\[(?=/?INST\])"}
ESCAPES = {"<": "&lt;", "[": "&lsqb;"}


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back exactly."""
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for char, pattern in CONTROL.items():
        text = F.regexp_replace(text, pattern, ESCAPES[char])
    return text


def unescape(text: Column) -> Column:
    for char, code in ESCAPES.items():
        text = F.replace(text, F.lit(code), F.lit(char))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    A span has start and length in characters, and first_byte and n_bytes in
    the UTF-8 text, by which it is cut without counting characters.

    ``turns`` has conv_id, turn, role and text; further columns are ignored.
    Turns are ordered by turn, then role, then text, nulls first, so ties have
    one result; repeated rows are repeated turns. Null roles and texts count as
    empty. Rows without a conv_id form one conversation.

    Each turn finds its neighbours and its place by windows before the turns are
    collected, so the work grows in proportion to the turns of a conversation.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    series = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role = F.col("role")
    first = F.coalesce(F.lag("role").over(series) != role, F.lit(True))
    last = F.coalesce(F.lead("role").over(series) != role, F.lit(True))
    # neighbours of one role share a block
    pieces = turns.select("conv_id", "turn", empty("role"), empty("text")).select(
        "*",
        F.when(first, F.concat(F.lit(START), escape(role), F.lit(TEXT))).otherwise(TEXT).alias("head"),
        escape(F.col("text")).alias("body"),
        F.when(last, END).otherwise("").alias("tail"),
    )

    def place(size: Callable[[str], Column]) -> Column:
        """Where the text of each turn begins, by a running sum of sizes."""
        so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(size("head") + size("body") + size("tail")).over(so_far) - size("body") - size("tail")

    span = F.struct(
        place(F.length).cast("int").alias("start"),
        F.length("body").alias("length"),
        place(F.octet_length).cast("int").alias("first_byte"),
        F.octet_length("body").alias("n_bytes"),
    )
    placed = pieces.select("conv_id", span.alias("span"), F.concat("head", "body", "tail").alias("piece"), (role == ASSISTANT).alias("loss"))
    # every piece has marks before its text, so no two texts begin at one place
    ordered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("span", "piece", "loss"))).alias("pieces"))
    under_loss = F.filter("pieces", lambda x: x.getField("loss"))
    return ordered.select(
        "conv_id",
        F.array_join(F.col("pieces.piece"), "").alias("formatted"),
        F.transform(under_loss, lambda x: x.getField("span")).alias("loss_spans"),
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Reads ``formatted`` back: adds ``turns`` (role, text) and ``loss_text``, both unescaped."""

    def block_turns(block: Column) -> Column:
        parts = F.split(F.substring_index(block, END, 1), r"<\|text\|>")
        role = unescape(F.element_at(parts, 1))
        return F.transform(
            F.slice(parts, 2, F.size(parts)), lambda text: F.struct(role.alias("role"), unescape(text).alias("text"))
        )

    def loss_text(whole: Column) -> Column:
        cut = lambda span: F.substring(whole, span.getField("first_byte") + 1, span.getField("n_bytes")).cast("string")
        return F.array_join(F.transform("loss_spans", lambda span: unescape(cut(span))), "")

    blocks = F.split("formatted", r"<\|start\|>")
    # bound once as the variable of a one-element array: spans are cut from the same bytes, which are not copied for each
    whole = F.array(F.col("formatted").cast("binary"))
    return formatted.withColumns(
        {
            "turns": F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block_turns)),
            "loss_text": F.element_at(F.transform(whole, loss_text), 1),
        }
    )


def round_trip_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: counts and digests of the turns and of the text under the loss."""
    parsed = parse_conversations(format_conversations(turns))
    line = lambda turn: F.concat(turn.getField("role"), F.lit("\n"), turn.getField("text"), F.lit("\n"))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
