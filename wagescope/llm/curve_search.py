"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected at random to a few dimensions and laid out along a Hilbert
curve, on which neighbours in space tend to stay neighbours; several projections,
each with its own shift, make up for the places where one curve tears
neighbours apart. Each curve is range-partitioned and cut into blocks of consecutive
keys. A query is compared with the blocks around its own key, on every curve, and
the best of all comparisons are merged.

How far it has to look is measured, not guessed: for a few queries the true
neighbours are found by comparing all vectors, and the window is made wide enough to
hold the wanted share of them. Clustered vectors need narrow windows. Vectors without
any structure, which no index can sort, need windows over much of the curve.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import checkpointed

CURVES = 4
#: A curve's key has DIMENSIONS * BITS bits.
DIMENSIONS, BITS = 6, 8
#: Vectors from which the spread of each projection is estimated, and queries that measure the window.
FIT_ROWS, MEASURED_QUERIES = 10_000, 100
#: Vectors in a block of a curve.
BLOCK = 8192


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along a Hilbert curve of points with whole coordinates under 2^bits, one row each."""
    x = cells.T.astype(np.int64).copy()
    # Undo the turns and reflections of each level, from the coarsest (Skilling's method).
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for axis in x:
            high = (axis & level) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            axis ^= swap
        level >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn, level = np.zeros(x.shape[1], np.int64), 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= turn
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


class Curves:
    """Random projections with shifts, scaled to the spread of some of the vectors."""

    def __init__(self, sample: np.ndarray, curves: int = CURVES, seed: int = 11):
        random = np.random.default_rng(seed)
        dimensions = min(DIMENSIONS, sample.shape[1])
        self.axes = [np.linalg.qr(random.standard_normal((sample.shape[1], dimensions)))[0] for _ in range(curves)]
        spread = [sample @ a for a in self.axes]
        self.middle, self.width = [s.mean(0) for s in spread], [6 * s.std(0) + 1e-300 for s in spread]
        self.shifts = random.uniform(-0.1, 0.1, (curves, dimensions))

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        found = []
        for axes, middle, width, shift in zip(self.axes, self.middle, self.width, self.shifts):
            with np.errstate(over="ignore", invalid="ignore"):
                place = np.nan_to_num((vectors @ axes - middle) / width + 0.5 + shift)
            found.append(hilbert_keys((np.clip(place, 0, 1 - 1e-9) * (1 << BITS)).astype(np.int64), BITS))
        return found


def nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, distance) of each query's ``k`` nearest vectors and of all that tie with the last."""
    if not len(queries) or not len(vectors):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    lengths = (vectors ** 2).sum(1)
    rough = lengths - 2 * queries @ vectors.T
    # Rounding of the quick formula must not drop a vector; the distances below are exact.
    slack = 1e-9 * (lengths.max() + (queries ** 2).sum(1))
    last = np.partition(rough, k - 1, axis=1)[:, k - 1] if k < len(vectors) else np.full(len(queries), np.inf)
    q, v = np.nonzero(rough <= (last + slack)[:, None])
    return q, v, np.sqrt(((queries[q] - vectors[v]) ** 2).sum(1))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64, copy=False)


def _compare(k: int):
    """Nearest vectors within each block. Its vectors come first; queries then stream past them."""
    def compare(batches):
        block, held, ids, ready = None, [], [], None
        for batch in batches:
            for key, rows in batch.groupby(["curve", "block"], sort=False):
                if key != block:
                    block, held, ids, ready = key, [], [], None
                offered, asked = rows[rows["query"].isna()], rows[rows["query"].notna()]
                if len(offered):
                    held.append(_matrix(offered["vector"]))
                    ids.append(offered["row"].to_numpy(np.int64))
                if not len(asked) or not held:
                    continue
                if ready is None:
                    ready = np.concatenate(held), np.concatenate(ids)
                for start in range(0, len(asked), 256):
                    part = asked[start:start + 256]
                    q, v, distance = nearest(_matrix(part["vector"]), ready[0], k)
                    yield pd.DataFrame({"query": part["query"].to_numpy(np.int64)[q], "row": ready[1][v], "score": distance})
    return compare


def _along_curves(vectors: DataFrame, curves: Curves) -> DataFrame:
    """Every row's position (from 0) on every curve: curve, row and position."""
    def lay(batches):
        for batch in batches:
            if len(batch):
                for number, keys in enumerate(curves.keys(_matrix(batch["vector"]))):
                    yield pd.DataFrame({"curve": number, "key": keys, "row": batch["row"]})

    laid = vectors.select("row", "vector").mapInPandas(lay, "curve int, key long, row long")
    # The generated ids count up within each range, so a range needs only the number of rows before it.
    sorted_rows = checkpointed(laid.repartitionByRange("curve", "key", "row").sortWithinPartitions("curve", "key", "row")
                               .select("curve", "row", F.monotonically_increasing_id().alias("id"))
                               .select("curve", "row", F.shiftright("id", 33).alias("range"), F.col("id").bitwiseAND((1 << 33) - 1).alias("place")))
    ranges = sorted_rows.groupBy("range", "curve").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = ranges.select("range", "curve", (F.sum("rows").over(Window.partitionBy("curve").orderBy("range")) - F.col("rows") - F.col("first")).alias("before"))
    return sorted_rows.join(before, ["range", "curve"]).select("curve", "row", (F.col("place") + F.col("before")).alias("position"))


def _window(vectors: DataFrame, positions: DataFrame, asked: DataFrame, k: int, recall: float) -> int:
    """Positions to look at on either side so that the share ``recall`` of true neighbours is met on some curve."""
    some = asked.orderBy(F.xxhash64("row")).limit(MEASURED_QUERIES).select("row", "vector").toPandas()
    queries, own = _matrix(some["vector"]), some["row"].to_numpy(np.int64)

    def closest(batches):
        for batch in batches:
            if len(batch):
                q, v, distance = nearest(queries, _matrix(batch["vector"]), k + 1)
                yield pd.DataFrame({"query": own[q], "row": batch["row"].to_numpy(np.int64)[v], "score": distance})

    best = Window.partitionBy("query").orderBy("score", "row")
    true = (vectors.select("row", "vector").mapInPandas(closest, "query long, row long, score double").where("query <> row")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "row"))
    there = positions.join(F.broadcast(true.select("row").union(true.select("query")).distinct()), "row")
    apart = (true.join(there, "row").join(there.select("curve", F.col("row").alias("query"), F.col("position").alias("from")), ["curve", "query"])
             .groupBy("query", "row").agg(F.min(F.abs(F.col("position") - F.col("from"))).alias("apart")))
    return int(apart.agg(F.coalesce(F.percentile("apart", F.lit(recall)), F.lit(0.0))).first()[0]) + 1


def near_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95) -> DataFrame:
    """About the ``k`` nearest rows of ``vectors`` for every row of ``queries``, by Euclidean distance.

    Both have vec_id and vector (array<double> of one length, finite), and queries
    are rows of ``vectors``; a vec_id stands for one row, and further rows that repeat it
    with another vector are different candidates of the same id. A query's own id is never
    among its results. Equal vectors are compared once, however many rows hold them. The
    window is set to find the share ``recall`` of the true neighbours. Returns query_id, rank
    (from 1), vec_id and score, the exact distance; ties go to the smaller vec_id. Empty frames have no results.
    """
    # The k + 1 smallest ids of a vector are all that can ever be returned.
    same = Window.partitionBy("vector").orderBy("vec_id")
    few = (vectors.select("vec_id", "vector").distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
           .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    rows = checkpointed(few.withColumn("row", F.monotonically_increasing_id()))
    asked = queries.select("vec_id", "vector").distinct().join(rows.select("vector", "row"), "vector")
    asked = checkpointed(asked.select(F.col("vec_id").alias("query_id"), "row", "vector"))
    sample = rows.orderBy(F.xxhash64("row")).limit(FIT_ROWS).select("vector").toPandas()
    wanted = asked.select("row", "vector").dropDuplicates(["row"])
    if not len(sample) or wanted.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    curves = Curves(_matrix(sample["vector"]))
    positions = checkpointed(_along_curves(rows, curves))
    window = _window(rows, positions, wanted, k, recall)

    blocks = positions.groupBy("curve").agg(F.max("position").alias("last"))
    block = lambda position: F.floor(position / BLOCK).cast("int")
    placed = positions.withColumn("block", block(F.col("position")))
    offered = placed.join(rows.select("row", "vector"), "row").select("curve", "block", F.lit(None).cast("long").alias("query"), "row", "vector")
    around = F.sequence(block(F.greatest(F.col("position") - window, F.lit(0))), block(F.least(F.col("position") + window, F.col("last"))))
    looking = (positions.join(wanted, "row").join(F.broadcast(blocks), "curve")
               .select("curve", F.explode(around).alias("block"), F.col("row").alias("query"), "row", "vector"))
    met = (offered.union(looking).repartition("curve", "block").sortWithinPartitions("curve", "block", F.col("query").asc_nulls_first())
           .mapInPandas(_compare(k + 1), "query long, row long, score double"))
    # A vector met on several curves has the same distance each time.
    nearest_rows = (met.groupBy("query", "row").agg(F.min("score").alias("score")).join(rows.select("row", "ids"), "row")
                    .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("score", F.col("ids")[0]))).where(F.col("place") <= k + 1))
    found = (asked.select("query_id", F.col("row").alias("query")).join(nearest_rows.drop("row"), "query")
             .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector (double) of the rows whose embedding is neither null nor zero and has only finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))
            .select("vec_id", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector")))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return near_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
