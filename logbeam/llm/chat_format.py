"""Chats as training text, checked by reading them back.

A turn reads ``### <role>``, a new line, its text, a new line, ``</turn>`` and a
new line.  A parser splits at control strings that no backslash precedes, and
takes one backslash from those that have some.  Each turn is rendered plainly
and parsed; where that doesn't give back the turn, every control string in its
text gets one more backslash, which always does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = "### |</turn>"
ESCAPE = rf"(\\*)({CONTROL})"
UNESCAPE = rf"\\(\\*(?:{CONTROL}))"


def render_turn(role: Column, text: Column) -> Column:
    """The role is URL-encoded, so that no role can look like a control string or a new line."""
    return F.concat(F.lit("### "), F.url_encode(role), F.lit("\n"), text, F.lit("\n</turn>\n"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(ESCAPE), F.lit(r"\\$1$2"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(UNESCAPE), F.lit("$1"))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted chat."""
    ends = F.split(formatted, r"(?<!\\)</turn>")
    turns = F.slice(ends, 1, F.greatest(F.size(ends) - 1, F.lit(0)))

    def turn(chunk: Column) -> Column:
        body = F.get(F.split(chunk, r"(?<!\\)### "), F.lit(1))
        head = F.instr(body, "\n")
        return F.struct(
            F.try_url_decode(F.substring(body, F.lit(1), head - 1)).alias("role"),
            unescape(F.substring(body, head + 1, F.length(body) - head - 1)).alias("text"),
        )

    return F.transform(turns, turn)


def format_chats(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans``, its parts to learn from.

    ``messages`` has a row per turn: ``conv_id``, ``turn``, ``role``, ``text``.
    Turns stand by number, a missing number first, then by role and text, so
    repeated rows stay, side by side.  A null role or text is empty.  Spans are
    (start, length) in characters and cover the text of ``learn_from`` turns,
    escapes included.  A chat is one value, so it must fit into one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = parse_turns(render_turn(role, text))
    same = (F.size(plain) == 1) & F.get(plain, F.lit(0)).eqNullSafe(F.struct(role.alias("role"), text.alias("text")))
    turns = (
        messages.select("conv_id", "turn", role.alias("role"), text.alias("text"), same.alias("same"))
        .withColumn("text", F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))))
        .withColumn("rendered", render_turn(F.col("role"), F.col("text")))
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumns({
        "at": F.row_number().over(order),
        "end": F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, 0)),
    })
    start = F.col("end") - F.length("text") - F.length(F.lit("\n</turn>\n"))
    span = F.struct(start.cast("int").alias("start"), F.length("text").alias("length"))
    chats = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "rendered"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learn_from, span))).alias("loss_spans"),
    )
    return chats.select("conv_id", F.array_join("turns.rendered", "").alias("formatted"), "loss_spans")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read formatted chats back: hashes of their turns and of the text to learn from."""
    turns = parse_turns(F.col("formatted"))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return chats.select("conv_id", turns.alias("turns"), learned.alias("learned"), "formatted").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                            ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
