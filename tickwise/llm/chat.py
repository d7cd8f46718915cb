r"""Conversations as one training text each, with the spans that carry loss marked.

A turn reads ``### role: text</turn>`` and a newline; texts of adjacent turns of
one role share the header and are joined by ``<and>``.  Inside roles and texts
``\``, ``#``, ``<`` and (in roles) ``:`` are written as ``\b``, ``\h``, ``\l`` and
``\c``, so no text can imitate a marker and every turn can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import written

END = "</turn>\n"
AND = "<and>"
ESCAPES = {"\\": "\\b", "#": "\\h", "<": "\\l", ":": "\\c"}


def escape(text: Column, role: bool = False) -> Column:
    for plain, code in ESCAPES.items():
        if role or plain != ":":
            text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES.items()):  # the backslash last
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: ``segments``, an array of (text, loss), whose texts
    joined are the formatted conversation; assistant texts carry loss.

    Reads conv_id, turn, role and text.  Turns are ordered by turn, then role and
    text, nulls first; repeated rows are turns of their own; a null role or text
    is empty.  A conversation is one row of the result, so it must fit in memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role = lambda i: F.get("turns", i)["role"]
    firsts = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1))
    )
    merged = sorted_turns.withColumn("firsts", firsts).select(
        "conv_id",
        F.transform(
            "firsts",
            lambda first, k: F.struct(
                role(first).alias("role"),
                F.slice(
                    F.col("turns")["text"],
                    first + 1,
                    F.coalesce(F.get("firsts", k + 1), F.size("turns")) - first,
                ).alias("texts"),
            ),
        ).alias("blocks"),
    )
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = lambda block: F.concat(
        F.array(part(F.concat(F.lit("### "), escape(block["role"], role=True), F.lit(": ")), F.lit(False))),
        F.flatten(
            F.transform(
                block["texts"],
                lambda text, i: F.array(
                    part(F.when(i > 0, AND).otherwise(""), F.lit(False)),
                    part(escape(text), block["role"] == "assistant"),
                ),
            )
        ),
        F.array(part(F.lit(END), F.lit(False))),
    )
    return merged.select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Formatted conversations taken apart again: ``text`` as a model sees it, the
    ``turns`` (role, text) read from it, and ``loss``, the unescaped texts with loss."""
    text = formatted.select("conv_id", "segments", F.array_join("segments.text", "").alias("text"))
    turns = lambda block: F.transform(
        F.split(F.substr(block, F.instr(block, ": ") + 2), AND, -1),
        lambda t: F.struct(
            unescape(F.substr(block, F.lit(5), F.instr(block, ": ") - 5)).alias("role"), unescape(t).alias("text")
        ),
    )
    blocks = F.split("text", END, -1)
    return text.select(
        "conv_id",
        "text",
        F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns)).alias("turns"),
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])).alias("loss"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and write conversations, then read them back: turns, loss text and length of each."""
    read = read_conversations(written(format_conversations(turns), "chat"))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    loss = F.array_join("loss", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
