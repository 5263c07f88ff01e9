"""Conversations rebuilt from messages that quote each other.

Replies repeat what they answer behind ``>`` marks, one per level. Here each
message is parsed into its own lines and the quoted ones; passages are hashed
after normalisation, together with what they quote themselves, and joined to the
messages that wrote them. The links order the messages into conversations, quotes left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import ascii_lower, checkpointed

MARKS = r"^[ \t]*(>[> \t]*)"
#: The line mail programs put above a quotation.
ATTRIBUTION = r"^(On .{1,200} wrote:|Am .{1,200} schrieb.{0,100}:|Le .{1,200} a écrit.?:|El .{1,200} escribió:)$"


def quote_level(line: Column) -> Column:
    """Number of ``>`` marks before the line's text."""
    marks = F.regexp_extract(line, MARKS, 1)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def quoted_text(line: Column) -> Column:
    """The line without its quotation marks."""
    return F.regexp_replace(line, MARKS, "")


def passage_hash(line: Column) -> Column:
    """Hash of a line in which case of A-Z, white space and wrapping marks do not count."""
    return F.xxhash64(ascii_lower(F.regexp_replace(line, r"[\s>]+", "")))


def _passages(messages: DataFrame, least_length: int) -> DataFrame:
    """The passages of ``messages`` (message_id, lines): one row per message and level, 0 for its own words.

    ``whole`` is the hash of the passage with the one it quotes; ``pieces`` has length
    and hash of the passage and of its lines of at least ``least_length`` characters.
    """
    parts = F.transform("lines", lambda line: F.struct(quote_level(line).alias("level"), F.trim(quoted_text(line)).alias("text")))
    parts = F.filter(parts, lambda part: (part["text"] != "") & ~part["text"].rlike(ATTRIBUTION))
    at = lambda level: F.transform(F.filter("parts", lambda part: part["level"] == level), lambda part: part["text"])
    piece = lambda text: F.struct(F.length(text).alias("length"), passage_hash(text).alias("hash"))
    joined = F.array_join("texts", "")
    pieces = F.array_distinct(F.transform(F.filter(F.array_append("texts", joined), lambda text: F.length(text) >= least_length), piece))
    return (messages.select("message_id", parts.alias("parts"))
            .select("message_id", "parts", F.explode(F.array_distinct(F.transform("parts", lambda part: part["level"]))).alias("level"))
            .select("message_id", "level", at(F.col("level")).alias("texts"), at(F.col("level") + 1).alias("quoted"))
            .select("message_id", "level", pieces.alias("pieces"),
                    F.xxhash64(passage_hash(joined), passage_hash(F.array_join("quoted", ""))).alias("whole")))


def _last_writers(passages: DataFrame) -> DataFrame:
    """Every quoted passage of ``passages`` (whole, message_id, level) with ``parent_id``, its latest earlier writer, if any.

    Passages are cut into ranges sorted by hash and id, so that a very common one
    ("Thanks!") is spread over many tasks. Each range finds its own writers; where a passage
    goes on from earlier ranges, their latest writer is carried over. The ranges are
    stored once, because their borders are sampled.
    """
    ranged = checkpointed(passages.select("whole", "message_id", "level").repartitionByRange("whole", "message_id")
                          .withColumn("range", F.spark_partition_id()))
    writer = F.when(F.col("level") == 0, F.col("message_id"))
    before = F.max("last").over(Window.partitionBy("whole").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    carried = (ranged.groupBy("whole", "range").agg(F.max(writer).alias("last"))
               .select("whole", "range", before.alias("before")).where("before is not null"))
    earlier = Window.partitionBy("whole", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("inside", F.max(writer).over(earlier)).where("level > 0").join(carried, ["whole", "range"], "left")
            .select("message_id", "level", F.coalesce("inside", "before").alias("parent_id")).where("parent_id is not null"))


def _first_messages(parents: DataFrame) -> DataFrame:
    """``message_id`` and ``first``, the message at the upper end of its line of parents.

    Takes one earlier parent_id per message_id. Each pass doubles how far up a
    message looks; messages that have reached their first one rest, so only long
    conversations take part in later passes.
    """
    ended, waiting = None, parents.select("message_id", F.col("parent_id").alias("first"), F.lit(False).alias("done"))
    while True:
        known = ended.union(waiting) if ended else waiting
        above = known.select(F.col("message_id").alias("first"), F.col("first").alias("further"), "done")
        moved = checkpointed(waiting.drop("done").join(above, "first", "left").select(
            "message_id", F.coalesce("further", "first").alias("first"), F.coalesce("done", F.lit(True)).alias("done")))
        ended = ended.union(moved.where("done")) if ended else moved.where("done")
        waiting = moved.where("not done")
        if waiting.isEmpty():
            return ended.drop("done")


def link_quotations(messages: DataFrame, least_length: int = 12) -> DataFrame:
    """One row per row of ``messages`` (message_id, text): where it belongs and what it adds.

    Ids must grow with time. Returns message_id, conversation_id (the first message
    of the conversation), parent_id (the message answered, or the nearest known one
    before it, null if none), depth of quotation and text without quotes and
    attribution lines. Sorting by conversation_id and message_id gives each
    conversation in reply order.

    A message is linked to the writer of the passage it quotes at the first level,
    or at the next level whose writer is known. All lines of that level, however
    short, and what they quote one level deeper must equal the writer's; of several
    such messages the latest before the reply counts. Where none fits, as in
    shortened quotations, the longest passage or line of at least ``least_length``
    characters decides that only one message wrote.
    Rows without an id stay without links; null texts are empty; rows repeating an
    id get the same links.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\r?\n")
    own = F.filter(lines, lambda line: (quote_level(line) == 0) & ~F.trim(line).rlike(ATTRIBUTION))
    parsed = messages.select(
        "message_id", F.trim(F.array_join(own, "\n"), F.lit(" \t\r\n")).alias("text"),
        F.coalesce(F.array_max(F.transform(lines, quote_level)), F.lit(0)).alias("depth"))
    passages = checkpointed(_passages(messages.where("message_id is not null").select("message_id", lines.alias("lines")), least_length))

    # Passages are equal if they also quote the same.
    answered = _last_writers(passages).select("message_id", "parent_id", "level", F.lit(0).alias("kind"), F.lit(0).alias("length"))
    pieces = passages.select("message_id", "level", F.inline("pieces"))
    wrote = (pieces.where("level = 0").groupBy("hash").agg(F.min("message_id").alias("parent_id"), F.max("message_id").alias("last"))
             .where("parent_id = last").drop("last"))
    shared = (pieces.where("level > 0").join(wrote, "hash").where("parent_id < message_id")
              .select("message_id", "parent_id", "level", F.lit(1).alias("kind"), "length"))
    best = F.struct("level", "kind", -F.col("length"), -F.col("parent_id"))
    parents = checkpointed(answered.union(shared).groupBy("message_id").agg(F.min_by("parent_id", best).alias("parent_id")))
    return (parsed.join(parents, "message_id", "left")
            .join(_first_messages(parents).withColumnRenamed("first", "conversation_id"), "message_id", "left")
            .select(F.coalesce("conversation_id", "message_id").alias("conversation_id"), "message_id", "parent_id", "depth", "text"))
