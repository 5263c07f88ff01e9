"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written before the next stage reads it, so a stage never repeats earlier work.
All but the last return the columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagescope.llm import byte_pairs, decontamination, importance, line_dedup, near_duplicates
from wagescope.session import job_dir


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``unwanted``."""
    ids = unwanted.select(F.col("doc_id").alias("_unwanted")).distinct()
    return docs.join(ids.hint("shuffle_hash"), docs["doc_id"] == ids["_unwanted"], "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that do not resemble text labelled as good."""
    judged = importance.draw_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    rejected = judged.where("not drawn").select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version")).distinct()
    same = (docs["doc_id"] == rejected["_doc_id"]) & (F.xxhash64(docs["text"]) == rejected["_version"])
    return docs.join(rejected.hint("shuffle_hash"), same, "left_anti")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text"),
                        byte_pairs.encode_and_decode(F.col("text"), byte_pairs.default_vocabulary()).alias("coded"))
    return coded.select("doc_id", "coded.ids", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        (F.sha2("coded.decoded", 256) == F.col("text")).alias("intact"))


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked_tests),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each result is kept in a folder of this run."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = job_dir(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
