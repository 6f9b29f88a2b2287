"""Conversations from messages that quote each other.

Lines that start with ``>`` quote an earlier message, one ``>`` for each level.
Quotes are often trimmed, so texts are compared by their units: lines, pairs of
neighbouring lines, paragraphs and the whole. A message answers the earlier one
whose own text shares most with its first quoted level; between equals, the
one that quotes the same deeper levels itself. Following the answers up gives
each message's conversation and its depth in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import SPACE_CHARS, text_or_empty, written

MARK = rf"^[{SPACE_CHARS}>]*> ?"
# An original shares at least this part of the quoted text; a greeting alone tells nothing.
LEAST_SHARED = 0.25


def _plain(text: Column) -> Column:
    """A text without regard to case and white space."""
    return F.trim(F.regexp_replace(F.lower(text), f"[{SPACE_CHARS}]+", " "))


def _units(text: Column) -> Column:
    """``digest, length`` of the units of a text that are not blank, each once."""
    lines = F.filter(F.transform(F.split(text, "\n"), _plain), lambda line: line != "")
    following = F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1)))
    pairs = F.filter(F.zip_with(lines, following, lambda a, b: F.concat(a, F.lit(" "), b)), lambda pair: pair.isNotNull())
    paragraphs = F.transform(F.split(text, rf"\n[{SPACE_CHARS}]*\n"), _plain)
    every = F.array_distinct(F.concat(lines, pairs, paragraphs, F.array(_plain(text))))
    return F.transform(F.filter(every, lambda unit: unit != ""), lambda unit: F.struct(F.xxhash64(unit).alias("digest"), F.length(unit).alias("length")))


def parsed(messages: DataFrame) -> DataFrame:
    """``message_id, sent_at, own_text``, the units of the own text and the first quoted level, and the digests of all quoted levels."""
    marks = lambda line: F.regexp_extract(line, MARK, 0)
    line = lambda line: F.struct(F.length(F.regexp_replace(marks(line), "[^>]", "")).alias("level"), F.regexp_replace(line, MARK, "").alias("text"))
    rows = messages.select("message_id", "sent_at", F.explode(F.array(F.transform(F.split(text_or_empty("text"), "\n"), line))).alias("lines"))
    text = lambda level: F.array_join(F.transform(F.filter("lines", lambda line: line["level"] == level), lambda line: line["text"]), "\n")
    deeper = F.array_sort(F.array_distinct(F.filter(F.transform("lines", lambda line: line["level"]), lambda level: level > 1)))
    levels = rows.select("message_id", "sent_at", F.explode(F.array(F.transform(F.concat(F.array(F.lit(0), F.lit(1)), deeper), text))).alias("levels"))
    first = F.col("levels")[1]
    return levels.select(
        "message_id", "sent_at", F.btrim(F.col("levels")[0], F.lit(" \t\r\n")).alias("own_text"), _units(F.col("levels")[0]).alias("own"),
        _units(first).alias("quoted"), F.length(_plain(first)).alias("quoted_length"),
        F.transform(F.filter(F.transform(F.slice("levels", 2, F.size("levels")), _plain), lambda level: level != ""), lambda level: F.xxhash64(level)).alias("context"),
    )


def _keys(units: str, context: Column) -> Column:
    """Each unit with the levels below it: all of them and their end, and every smaller number down to none."""
    some = F.transform(F.sequence(F.lit(0), F.size(context)), lambda n: F.xxhash64(F.slice(context, 1, n)))
    below = F.array_append(some, F.xxhash64(context, F.lit("end")))
    return F.flatten(F.transform(units, lambda unit: F.transform(below, lambda levels: F.struct(unit["digest"].alias("unit"), levels.alias("below")))))


def answered(rows: DataFrame) -> DataFrame:
    """``message_id, parent_id`` of the :func:`parsed` messages that quote an earlier one.

    Of the messages with the same unit above the same levels only the earliest
    can be the original, so frequent lines give no more candidates than others.
    """
    deeper = F.slice("context", 2, F.greatest(F.size("context"), F.lit(1)))
    first = rows.select(F.explode(_keys("own", F.col("context"))).alias("key"), F.struct("sent_at", "message_id").alias("sent")).groupBy("key").agg(F.min("sent").alias("original"))
    asked = rows.where("size(quoted) > 0").select("message_id", "sent_at", F.explode(_keys("quoted", deeper)).alias("key"))
    candidates = asked.join(first, "key").where("original.sent_at < sent_at").select("message_id", F.col("original.message_id").alias("parent_id")).distinct()
    originals = rows.select(F.col("message_id").alias("parent_id"), F.col("sent_at").alias("parent_sent"), "own", F.col("context").alias("parent_context"))
    pairs = candidates.join(rows.select("message_id", "quoted", "quoted_length", deeper.alias("deeper")), "message_id").join(originals, "parent_id")
    shared = F.aggregate(F.array_intersect("quoted", "own"), F.lit(0), lambda total, unit: total + unit["length"])
    same = F.aggregate(F.zip_with("deeper", "parent_context", lambda a, b: a.eqNullSafe(b)), F.struct(F.lit(0).alias("n"), F.lit(True).alias("on")),
                       lambda seen, equal: F.struct((seen["n"] + (seen["on"] & equal).cast("int")).alias("n"), (seen["on"] & equal).alias("on")), lambda seen: seen["n"])
    compared = pairs.select("message_id", "quoted_length", shared.alias("shared"), F.struct(
        (-shared).alias("shared"), (-same).alias("same"), (F.col("deeper") != F.col("parent_context")).alias("other"), "parent_sent", "parent_id"
    ).alias("rank"))
    return compared.where(F.col("shared") >= LEAST_SHARED * F.col("quoted_length")).groupBy("message_id").agg(F.min("rank")["parent_id"].alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, depth, message_id, parent_id, text`` for ``message_id, sent_at, text``.

    ``text`` is the message without its quotes. In reply order a conversation
    reads by depth, then ``message_id``; its id is that of its first message.
    A message that quotes nothing known starts a conversation. Of equal
    originals the earliest counts, by ``sent_at`` and then id, and only if it
    is earlier than the answer. Rows without an id or time are left out, and of
    rows that repeat an id one stays. Null text is empty.
    """
    rows = written(parsed(messages.where("message_id is not null and sent_at is not null")).dropDuplicates(["message_id"]))
    linked = written(rows.select("message_id").join(answered(rows), "message_id", "left"))
    # Each round doubles how far up a message sees; those that see their first message are done.
    above = written(linked.select(
        "message_id", F.coalesce("parent_id", "message_id").alias("top"), F.col("parent_id").isNotNull().cast("int").alias("depth"),
        F.col("parent_id").isNull().alias("done"),
    ))
    while not above.where("not done").isEmpty():
        higher = above.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("done").alias("seen"))
        moved = above.where("not done").drop("done").join(higher, "top").select(
            "message_id", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("seen").alias("done")
        )
        above = written(above.where("done").unionByName(moved))
    return (
        rows.select("message_id", F.col("own_text").alias("text")).join(linked, "message_id").join(above, "message_id")
        .select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
    )
