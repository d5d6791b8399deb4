"""Conversations in reply order from messages that quote each other.

Replies carry the text they answer behind ">" marks, one more mark for each
step back. Quoted passages are parsed by level, normalised and hashed; the hash
of the nearest level leads to the quoted message, which becomes the parent.
Replies that quote only parts of a message are linked by the hashes of single
lines. Following the parents gives every message its place in the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import WORD_GAP, ascii_lower, stored

_MARKS = r"^(?:[\x20\x09]?>)*"


def level_text(text: Column, level: int) -> Column:
    """The lines behind exactly ``level`` quotation marks, without the marks."""
    marks = lambda line: F.regexp_extract(line, _MARKS, 0)
    depth = lambda line: F.length(F.regexp_replace(marks(line), "[^>]", ""))
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: depth(line) == level)
    plain = F.transform(lines, lambda line: F.regexp_replace(line, _MARKS + r"\x20?", "")) if level else lines
    return F.array_join(plain, "\n")


def passage(text: Column) -> Column:
    """Hash of a passage without regard to white space and A-Z case; null if it is blank."""
    words = F.btrim(F.regexp_replace(ascii_lower(text), WORD_GAP, " "))
    return F.when(words != "", F.xxhash64(words))


def line_hashes(text: Column) -> Column:
    """The ``passage`` of each different line that isn't blank."""
    return F.array_distinct(F.filter(F.transform(F.split(text, "\n", -1), passage), lambda h: h.isNotNull()))


def replies_to_parts(parsed: DataFrame, linked: DataFrame) -> DataFrame:
    """(conv_id, message_id, reply_to) of messages that quote lines of another one, but are not ``linked`` yet.

    The message in which most of the quoted lines stand is answered, of equal
    ones that with the smallest id. A line stands for the first and the last
    message that has it, so frequent lines make no pairs.
    """
    own = parsed.where("message_id is not null").select("conv_id", "message_id", F.explode(line_hashes(F.col("text"))).alias("line"))
    places = own.groupBy("conv_id", "line").agg(F.min("message_id").alias("first"), F.max("message_id").alias("last"))
    open_ = parsed.where("quoted is not null and message_id is not null").join(linked, ["conv_id", "message_id"], "left_anti")
    quoted = open_.select("conv_id", "message_id", F.explode("quoted_lines").alias("line"))
    reply_to = F.when(F.col("first") != F.col("message_id"), F.col("first")).otherwise(F.col("last"))
    votes = (quoted.join(places, ["conv_id", "line"]).withColumn("reply_to", reply_to).where("reply_to != message_id")
             .groupBy("conv_id", "message_id", "reply_to").agg(F.count("*").alias("lines")))
    return votes.groupBy("conv_id", "message_id").agg(F.min(F.struct(-F.col("lines"), "reply_to"))["reply_to"].alias("reply_to"))


def reply_order(messages: DataFrame) -> DataFrame:
    """Messages (conv_id, message_id, role, text) without quotes, in reply order.

    Returns conv_id, depth (0 for a message that answers none), message_id,
    reply_to, role and text. Of several messages with the quoted text, the one
    that itself quotes the next level wins, then the smallest id. If no message
    has the whole quoted text, the one with most of its lines counts. Messages
    whose quote is not found, that have a null id or conversation, or that
    answer each other in a circle have depth 0. Repeated rows count once.
    """
    parsed = stored(messages.select("conv_id", "message_id", "role", "text").distinct().select(
        "conv_id", "message_id", "role", level_text(F.col("text"), 0).alias("text"),
        passage(level_text(F.col("text"), 0)).alias("own"), passage(level_text(F.col("text"), 1)).alias("quoted"),
        line_hashes(level_text(F.col("text"), 1)).alias("quoted_lines"), passage(level_text(F.col("text"), 2)).alias("before")), "parsed-messages")

    # One row for each text of a conversation, however often it was sent.
    ids = [F.min("message_id").alias("first"), F.max("message_id").alias("last")]
    named = parsed.where("own is not null and message_id is not null")
    close = named.groupBy("conv_id", F.col("own").alias("quoted"), F.col("quoted").alias("before")).agg(F.struct(*ids).alias("close"))
    any_ = named.groupBy("conv_id", F.col("own").alias("quoted")).agg(F.struct(*ids).alias("any"))
    other = lambda found: F.when(F.col(f"{found}.first") != F.col("message_id"), F.col(f"{found}.first")).when(
        F.col(f"{found}.last") != F.col("message_id"), F.col(f"{found}.last"))
    linked = stored(parsed.where("quoted is not null").select("conv_id", "message_id", "quoted", "before")
                    .join(close, ["conv_id", "quoted", "before"], "left").join(any_, ["conv_id", "quoted"], "left")
                    .groupBy("conv_id", "message_id").agg(F.min(F.coalesce(other("close"), other("any"))).alias("reply_to"))
                    .where("reply_to is not null and message_id is not null"), "whole-replies")
    linked = stored(linked.unionByName(replies_to_parts(parsed, linked)), "replies")

    # Each round doubles how far back "up" points; a message is done when it points to a start.
    steps = linked.select("conv_id", "message_id", F.col("reply_to").alias("up"), F.lit(1).cast("long").alias("depth"))
    open_before = None
    while True:
        ahead = steps.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        steps = stored(steps.join(ahead, ["conv_id", "up"], "left").select(
            "conv_id", "message_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "reply-steps")
        still_open = steps.where("up is not null").count()
        if not still_open or still_open == open_before:
            break
        open_before = still_open
    placed = steps.where("up is null").select("conv_id", "message_id", "depth").join(linked, ["conv_id", "message_id"])
    return (parsed.join(placed, ["conv_id", "message_id"], "left")
            .select("conv_id", F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "reply_to", "role", "text")
            .orderBy("conv_id", "depth", "message_id"))
