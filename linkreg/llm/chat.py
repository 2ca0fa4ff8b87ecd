"""Chat formatting: one training text per conversation, with a loss mask over the replies.

Turns are collected per conversation as structs, sorted, and adjacent turns of one role become
one message. Everything is a Spark expression over arrays, and every step is linear in the
conversation's length.

The template is::

    <|im_start|>role
    text<|im_sep|>next text of the same role<|im_end|>

Control strings inside texts are escaped by one backslash after the ``<`` and can be restored
exactly, so a text can never open or close a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, NEWLINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|nl|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|`` wherever they meet, backslashes included."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as one row per conversation.

    Returns ``conv_id``, ``formatted`` and ``segments``: the same text cut into pieces, each with
    ``learn`` true where the loss applies, which is exactly the assistant's texts.

    Rows are ordered by turn; ties by role, then text. Repeated rows are repeated turns. A null
    role or text is empty, a null turn comes first, and rows with a null conv_id form one
    conversation. An empty table gives no rows.
    """
    text = escape(F.coalesce("text", F.lit("")))
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(NEWLINE))
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("turn"), role.alias("role"), text.alias("text")))).alias("turns")
    )
    turn, size = F.col("turns"), F.size("turns")
    starts = F.filter(
        F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | (turn[i]["role"] != turn[F.greatest(i - 1, F.lit(0))]["role"])
    )
    bounds = conversations.withColumn("starts", starts).withColumn(
        "ends", F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(size))
    )
    messages = bounds.select(
        "conv_id",
        F.transform(
            F.arrays_zip("starts", "ends"),
            lambda m: F.struct(
                turn[m["starts"]]["role"].alias("role"),
                F.slice(turn, m["starts"] + 1, m["ends"] - m["starts"])["text"].alias("texts"),
            ),
        ).alias("messages"),
    )

    def piece(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def pieces(message: Column) -> Column:
        opening = F.concat(F.lit(START), message["role"], F.lit("\n"))
        body = F.transform(
            message["texts"],
            lambda text, i: F.array(
                piece(F.when(i == 0, opening).otherwise(F.lit(SEPARATOR)), F.lit(False)),
                piece(text, message["role"] == LEARNED_ROLE),
            ),
        )
        return F.concat(F.flatten(body), F.array(piece(F.lit(END), F.lit(False))))

    cut = messages.select("conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"))
    return cut.select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``formatted``, ``turns`` (role, text), ``learned``.

    The turns come from the formatted text alone; ``learned`` joins the segments under the loss mask.
    """

    def turns(message: Column) -> Column:
        body = F.substring(message, len(START) + 1, 2**31 - 1)
        role = F.substring_index(body, "\n", 1)
        texts = F.split(F.substring(body, F.length(role) + 2, F.lit(2**31 - 1)), r"<\|im_sep\|>", -1)
        plain_role = unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n")))
        return F.transform(texts, lambda text: F.struct(plain_role.alias("role"), unescape(text).alias("text")))

    messages = F.split("formatted", r"<\|im_end\|>\n", -1)
    split = formatted.select("conv_id", "formatted", "segments", messages.alias("messages"))
    return split.select(
        "conv_id", "formatted",
        F.flatten(F.transform(F.slice("messages", F.lit(1), F.size("messages") - 1), turns)).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])), ""
        ).alias("learned"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what ``read_conversations`` finds, to compare with the source."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
