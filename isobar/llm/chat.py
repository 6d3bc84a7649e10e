"""Format chat logs as training text by replaying their events.

A conversation is a log of events: whole messages, streamed deltas, edits and
regenerations. Replaying the log in sequence leaves the final messages, which
are rendered with turn marks and a loss mask over the assistant's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>"
#: A backslash, or the first sign of a string that this or another common chat template gives a meaning.
MARKS = r"(\\|<(?=\|)|<(?=/?s>)|<(?=</?SYS>>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    """Put a backslash behind every backslash and behind the first sign of every control string."""
    return F.regexp_replace(text, MARKS, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text``: what is left of each conversation after all its events.

    ``events`` has ``conv_id``, ``seq`` (order in the log), ``kind``, ``message``
    (number of the message in its conversation), ``role`` and ``text``:

    * ``message`` sets a message's text, ``delta`` adds to it, ``edit`` replaces it;
    * ``regenerate`` begins a message anew with its text and drops all later
      messages that were there at that time.

    A null text is empty. Events with equal ``seq`` follow each other by text.
    Events of another kind, or with a null ``seq``, ``kind`` or ``message``, are ignored.
    The role is that of a message's last event that names one, else empty.
    """
    events = events.select("conv_id", "seq", "kind", "message", "role", F.coalesce("text", F.lit("")).alias("text"))
    known = events.where(F.col("kind").isin("message", "delta", "edit", "regenerate") & F.col("seq").isNotNull() & F.col("message").isNotNull())
    earlier = Window.partitionBy("conv_id").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("conv_id", "message")
    redone = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(earlier)
    begun = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(own)
    named = F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).over(own)["role"]
    live = known.select("*", redone.alias("redone"), begun.alias("begun"), named.alias("named")).where(
        (F.col("redone").isNull() | (F.col("seq") > F.col("redone"))) & (F.col("begun").isNull() | (F.col("seq") >= F.col("begun")))
    )
    parts = F.array_sort(F.collect_list(F.struct("seq", (F.col("kind") == "delta").alias("adds"), "text")))
    return (
        live.groupBy("conv_id", "message")
        .agg(F.coalesce(F.first("named"), F.lit("")).alias("role"), parts.alias("parts"))
        .select("conv_id", "message", "role", F.array_join("parts.text", "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss``: each conversation as one text with its loss mask.

    A turn is the start mark, the escaped role, a line feed, the escaped text
    and the end mark. ``loss`` has a ``start`` and a ``length`` for every turn,
    in characters from the turn's own start; the length is 0 unless the role is
    ``assistant``.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit("\n"))
    body = escape(F.col("text"))
    turn = F.struct(
        "message",
        F.concat(head, body, F.lit(END)).alias("text"),
        F.length(head).alias("start"),
        F.when(F.col("role") == "assistant", F.length(body)).otherwise(F.lit(0)).alias("length"),
    )
    turns = F.array_sort(F.collect_list(turn))
    return (
        messages.groupBy("conv_id")
        .agg(turns.alias("turns"))
        .select(
            "conv_id",
            F.array_join("turns.text", "").alias("formatted"),
            F.transform("turns", lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
        )
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, loss_text, formatted_chars`` from rendered conversations.

    ``turns`` holds the ``role`` and ``text`` of every turn, and ``loss_text`` what
    lies under the loss mask, both without escapes.
    """
    pieces = F.split("formatted", r"(?<=<\|end\|>)(?=<\|start\|>)")
    inner = lambda t: F.substr(t, F.lit(len(START) + 1), F.length(t) - len(START) - len(END))
    turn = lambda t: F.struct(
        unescape(F.substring_index(inner(t), "\n", 1)).alias("role"),
        unescape(F.substr(inner(t), F.locate("\n", inner(t)) + F.lit(1))).alias("text"),
    )
    masked = F.zip_with("pieces", "loss", lambda t, m: unescape(F.substr(t, m["start"] + 1, m["length"])))
    return formatted.select("conv_id", "loss", pieces.alias("pieces"), F.length("formatted").alias("formatted_chars")).select(
        "conv_id", F.transform("pieces", turn).alias("turns"), F.array_join(masked, "").alias("loss_text"), F.col("formatted_chars").cast("long")
    )


def turn_events(turns: DataFrame) -> DataFrame:
    """Finished turns (``conv_id, turn, role, text``) as a log of one whole message each, ordered by turn, nulls first."""
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", number.alias("seq"), F.lit("message").alias("kind"), number.alias("message"), "role", "text")
