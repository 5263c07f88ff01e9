"""Selection of the documents that resemble good text.

Two generative models over hashed n-grams, one of texts labelled good and one of
the whole corpus, give each document a log likelihood ratio. Documents are then
drawn without replacement with probability proportional to that ratio: Gumbel
noise is added to the logarithm and the k highest stay.

N-grams are taken over words and over word shapes (case, digits and punctuation
without the letters), so that broken text is recognised in any language.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import word_hashes
from .common import checkpointed, labelled_sample

BUCKETS = 1 << 14
#: Bins per pass when the k-th highest value is sought, and rows that may be ranked together at the end.
BINS, FEW = 2048, 10_000

_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[65:91], _SHAPES[97:123], _SHAPES[128:] = ord("A"), ord("a"), ord("a")
_SHAPES[48:58] = ord("0")


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of the text's word n-grams (1-2), shape n-grams (1-3) and immediate word repeats."""
    words = word_hashes.words(text)
    if not len(words):
        return np.empty(0, np.int64)
    shape = _SHAPES[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    shape = shape[np.concatenate(([True], shape[1:] != shape[:-1]))]
    shapes = word_hashes.words(shape.tobytes())
    repeats = (words[1:] == words[:-1]).astype(np.uint64)
    parts = [words, word_hashes.sequences(words, 2), shapes * np.uint64(3), word_hashes.sequences(shapes, 2) * np.uint64(5),
             word_hashes.sequences(shapes, 3) * np.uint64(7), repeats]
    return (np.concatenate(parts) % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches):
    """Bucket counts of a task's texts: of all, and of those labelled good."""
    every, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts = np.bincount(ngram_buckets(text), minlength=BUCKETS)
            every += counts
            if label == 1:
                good += counts
    yield pd.DataFrame({"bucket": np.arange(BUCKETS), "every": every, "good": good})


def log_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Per bucket the log of its share in good texts over its share in all texts."""
    marked = documents.select("doc_id", "text").join(F.broadcast(labels.select("doc_id", "label")), "doc_id", "left")
    counts = (marked.select("text", "label").mapInPandas(_count, "bucket int, every long, good long")
              .groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("good").alias("good")))
    table = np.zeros((BUCKETS, 2))
    for row in counts.collect():
        table[row["bucket"]] = row["every"], row["good"]
    shares = (table + 1) / (table.sum(axis=0) + BUCKETS)
    return np.log(shares[:, 1] / shares[:, 0])


def best_cut(scored: DataFrame, cost_of_loss: int = 20) -> float:
    """The log ratio that best parts good from bad among ``scored`` (log_ratio, label).

    Losing a good text weighs as much as keeping ``cost_of_loss`` bad ones; of
    equally good cuts, the middle one counts. ``scored`` is a bounded sample.
    """
    rows = scored.select("log_ratio", "label").toPandas().sort_values("log_ratio")
    if rows["label"].nunique() < 2:
        return -np.inf
    good = rows["label"].to_numpy() == 1
    cost = np.concatenate(([0], np.cumsum(good))) * cost_of_loss + (~good).sum() - np.concatenate(([0], np.cumsum(~good)))
    places = np.flatnonzero(cost == cost.min())
    ends = np.concatenate(([-np.inf], rows["log_ratio"], [np.inf]))
    low, high = ends[places[0]], ends[places[-1] + 1]
    return float((low + high) / 2) if np.isfinite(low) and np.isfinite(high) else float(low if np.isfinite(low) else high)


def kth_highest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th highest value of a column of finite numbers; -inf if there are no more than ``k``.

    It is narrowed down by counting in bins, so no task sorts the table.
    """
    values = values.select(F.col(column).alias("v"))
    low, high, count = values.agg(F.min("v"), F.max("v"), F.count("*")).first()
    if k >= count:
        return -np.inf
    if k <= 0:
        return np.inf
    left = k
    while count > FEW and low < high:
        place = F.least(F.floor((F.col("v") - low) / ((high - low) / BINS)), F.lit(BINS - 1)).cast("int")
        bins = values.where(F.col("v").between(low, high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if row["n"] >= left:
                low, high, count = row["low"], row["high"], row["n"]
                break
            left -= row["n"]
    if low < high:
        low = values.where(F.col("v").between(low, high)).orderBy(F.desc("v")).limit(left).agg(F.min("v")).first()[0]
    return low


def draw_good(documents: DataFrame, labels: DataFrame, k: int | None = None, most_labels: int = 40_000,
                seed: int = 11) -> DataFrame:
    """Which rows of ``documents`` (doc_id, text) are drawn for their likeness to good text.

    ``labels`` (doc_id, quality 0/1) marks good texts; about ``most_labels`` of them are
    used. ``k`` is the number of rows to draw. By default it is the number of rows
    whose ratio lies above the value that best parts good from bad labels.

    Returns every row's doc_id, version (a hash of the text), log_ratio, ``key`` (the
    noisy value the choice is made by) and ``drawn``; rows that tie with the last one
    are drawn too. Null and empty texts have ratio 0. Without labels of both kinds
    all rows are drawn.
    """
    chosen = labelled_sample(labels, "quality", most_labels, seed)
    ratios = log_ratios(documents, chosen)

    @F.pandas_udf("double")
    def log_ratio(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: float(ratios[ngram_buckets(t)].sum())).astype(float)

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    scored = checkpointed(documents.select("doc_id", F.xxhash64("text").alias("version"), log_ratio("text").alias("log_ratio"))
                          .withColumn("key", F.col("log_ratio") - F.log(-F.log(uniform))))
    if k is None:
        cut = best_cut(scored.join(F.broadcast(chosen), "doc_id"))
        k = scored.where(F.col("log_ratio") > cut).count()
    return scored.withColumn("drawn", F.col("key") >= F.lit(kth_highest(scored, "key", k)))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the corpus that resemble those labelled as good."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return draw_good(documents, spark.read.parquet(f"{data_dir}/labels.parquet")).where("drawn").select("doc_id", "log_ratio", "key")
