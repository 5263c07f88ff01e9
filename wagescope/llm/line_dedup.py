"""Removal of lines that many documents share, such as menus, notices and licence texts.

Lines are reduced to hashes. The hashes are range-partitioned together with the
document, so that even a line found in every document is spread over many
tasks, and each range is sorted by line, document (largest id first) and position.
Reading a range in this order shows the first occurrence of every line in it; of a line
that crosses into further ranges, the first range has the occurrence that stays. The
result holds a compressed bitmap of the lines to keep for each document, never its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import ascii_lower, checkpointed

SPACES = " \t\n\x0b\f\r"


def split_lines(text: Column) -> Column:
    """The text's lines; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Bitmaps of the lines to keep, for the documents (doc_id, text) that lose any.

    Two lines are the same if they agree after stripping white space at both ends
    and lower-casing A-Z. A line of at least ``min_length`` code points found in
    at least ``min_documents`` documents stays in the largest doc_id that holds
    it, as often as it stands there, and goes elsewhere.

    Returns doc_id, version (a hash of the text: repeated ids with different
    texts have a bitmap each), n_dropped and ``keep``: 64-bit words, in which bit
    ``i % 64`` of word ``i / 64`` is set if line ``i`` stays. Lines beyond the last
    word all stay. Rows without a doc_id neither count nor lose lines.
    """
    lines = (documents.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(split_lines(F.col("text"))).alias("line", "raw"))
             .withColumn("key", F.trim("raw", F.lit(SPACES)))
             .where(F.length("key") >= min_length)
             .withColumn("key", ascii_lower(F.col("key")))
             .select("doc_id", "version", "line", F.xxhash64("key").alias("key"), F.hash("key").alias("check")))
    lines = checkpointed(lines)

    order = [F.col("key"), F.col("check"), F.col("doc_id").desc()]
    ranged = lines.select("key", "check", "doc_id", "line").repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    sorted_range = Window.partitionBy("range").orderBy(*order, "line")
    before = F.lag(F.struct("key", "check", "doc_id")).over(sorted_range)
    first = ranged.select("key", "check", "doc_id", "range", before.alias("before"))
    new_line = F.col("before").isNull() | (F.col("before.key") != F.col("key")) | (F.col("before.check") != F.col("check"))
    # A document's equal lines stand in one range, so each document is counted once.
    firsts = (first.where(new_line | (F.col("before.doc_id") != F.col("doc_id"))).groupBy("key", "check", "range")
              .agg(F.count("*").alias("documents"), F.max(F.when(new_line, F.col("doc_id"))).alias("first")))
    common = (firsts.groupBy("key", "check").agg(F.sum("documents").alias("documents"), F.min_by("first", "range").alias("keeper"))
              .where(F.col("documents") >= min_documents))

    one = F.lit(1).cast("bigint")
    word = (lines.join(common, ["key", "check"]).where("doc_id < keeper")
            .groupBy("doc_id", "version", F.expr("cast(line div 64 as int)").alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", one, F.col("line") % 64)).alias("dropped"),
                 F.count_distinct("line").alias("lines")))
    dense = F.aggregate(
        F.array_sort(F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("keep")))),
        F.array().cast("array<bigint>"),
        lambda done, w: F.concat(done, F.array_repeat(F.lit(-1).cast("bigint"), w["word"] - F.size(done)), F.array(w["keep"])))
    return word.groupBy("doc_id", "version").agg(F.sum("lines").alias("n_dropped"), dense.alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of ``text`` whose bit in ``keep`` is set."""
    place = lambda i: F.get(keep, F.floor(i / 64).cast("int"))
    return F.filter(split_lines(text), lambda _, i: F.coalesce(
        F.call_function("shiftright", place(i), i % 64).bitwiseAND(F.lit(1)) == 1, F.lit(True)))


def drop_repeated_lines(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """``documents`` with the lines that :func:`repeated_lines` finds taken out of ``text``.

    All rows and columns stay; the columns ``n_lines`` (before) and ``n_dropped``
    are added, or replaced if present. Texts that lose nothing are unchanged,
    but null becomes an empty text.
    """
    found = repeated_lines(documents, min_length, min_documents).select(
        F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"),
        F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep"))
    text = F.coalesce("text", F.lit(""))
    same = (documents["doc_id"] == found["_doc_id"]) & (F.xxhash64(documents["text"]) == found["_version"])
    return (documents.join(found.hint("shuffle_hash"), same, "left")
            .withColumn("n_lines", F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + F.lit(1).cast("bigint"))
            .withColumn("n_dropped", F.coalesce("_dropped", F.lit(0).cast("bigint")))
            .withColumn("text", F.when(F.col("_keep").isNull(), text)
                        .otherwise(F.array_join(kept_lines(F.col("text"), F.col("_keep")), "\n")))
            .drop("_doc_id", "_version", "_dropped", "_keep"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped for every document, with a digest of the text that stays."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
