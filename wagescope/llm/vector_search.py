"""Exact search for the vectors with the highest inner products.

Queries and candidates are dealt into blocks of bounded size and every pair of
blocks is one task group. Inside, vectors are compared coarse to fine: each is
split into segments whose means and deviations give a lower bound of the
distance between two vectors, hence an upper bound of their inner product
(``2 q.x = |q|^2 + |x|^2 - distance^2``). Only pairs whose bound reaches the
query's current k-th best score go to the next resolution, and only the
survivors of the finest are scored in full.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Segments per vector at each resolution.
RESOLUTIONS = (4, 16)
QUERY_BLOCK, CANDIDATE_BLOCK, STEP = 4096, 8192, 1024
#: Share of surviving pairs above which a whole block is multiplied rather than single pairs.
DENSE = 0.05
_LONGEST = np.iinfo(np.int64).max


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment its mean and standard deviation, times the root of its length.

    The product of two such rows is at least the inner product of the vectors.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.hstack([np.stack([p.mean(1), p.std(1)], 1) * math.sqrt(p.shape[1]) for p in parts])


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products, candidates by queries."""
    if np.abs(queries).max() * np.abs(candidates).max() * queries.shape[1] < 2.0**53:
        return candidates @ queries.T
    whole = [np.array([[int(x) for x in row] for row in side], object) for side in (candidates, queries)]
    return np.clip(whole[0] @ whole[1].T, -_LONGEST, _LONGEST)


def best_products(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best candidates of every query as (query row, id, score), ties to the smaller id."""
    levels = [(segment_statistics(queries, n), segment_statistics(candidates, n)) for n in RESOLUTIONS]
    # Rounding must never lower a bound below the true product.
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1) * np.linalg.norm(candidates, axis=1).max())
    rows, found, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, object if _big(queries, candidates) else np.float64)
    least = np.full(len(queries), -np.inf)
    # Short first steps give every query a threshold before many candidates are looked at.
    starts = [0, STEP // 16, STEP // 4, *range(STEP, len(candidates), STEP)]
    for part in map(slice, starts, [*starts[1:], None]):
        alive = None
        for of_queries, of_candidates in levels:
            bound = of_candidates[part] @ of_queries.T + slack
            alive = bound >= least if alive is None else alive & (bound >= least)
        if not alive.size or not alive.any():
            continue
        if alive.mean() > DENSE or scores.dtype == object:
            exact = _products(queries, candidates[part])
            c, q = np.nonzero(alive & (exact >= least))
            value = exact[c, q]
        else:
            c, q = np.nonzero(alive)
            value = np.einsum("ij,ij->i", candidates[part][c], queries[q])
        rows, found, scores = np.append(rows, q), np.append(found, ids[part][c]), np.append(scores, value)
        order = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        first = np.searchsorted(rows, np.arange(len(queries)))
        keep = np.arange(len(rows)) - first[rows] < k
        rows, found, scores = rows[keep], found[keep], scores[keep]
        full = np.bincount(rows, minlength=len(queries)) == k
        last = np.searchsorted(rows, np.arange(len(queries)), side="right") - 1
        least[full] = scores[last[full]].astype(np.float64)
    return rows, found, scores


def _big(queries: np.ndarray, candidates: np.ndarray) -> bool:
    return np.abs(queries).max() * np.abs(candidates).max() * queries.shape[1] >= 2.0**53


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For every row of ``queries`` the ``k`` rows of ``candidates`` with the highest inner product.

    Both frames have vec_id (long) and vector (array<double> of whole numbers,
    finite, no nulls). Vectors are only compared with those of their own length.
    Where ``queries`` are rows of ``candidates``, a query's own row is left out once;
    other rows that repeat its id take part. Repeated query rows each get their
    own results. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id, and fewer than ``k`` rows come back if there are no more.
    """
    asked = (queries.groupBy("vec_id", "vector").agg(F.count("*").cast("int").alias("copies"))
             .withColumn("query", F.xxhash64("vec_id", "vector")))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    parts = max(1, math.ceil(candidates.count() / CANDIDATE_BLOCK))
    size, mixed = F.size("vector").alias("size"), F.xxhash64("vector", "vec_id", F.lit(1))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("query", "vec_id", "vector", size, F.pmod("query", F.lit(blocks)).cast("int").alias("block"), each(parts).alias("part"))
    right = candidates.select("vec_id", "vector", size, each(blocks).alias("block"), F.pmod(mixed, F.lit(parts)).cast("int").alias("part"))

    def compare(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(offered) or not len(asked["vector"][0]):
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        rows, found, scores = best_products(np.stack(asked["vector"]), np.stack(offered["vector"]),
                                            offered["vec_id"].to_numpy(np.int64), k + 1)
        return pd.DataFrame({"query": asked["query"].to_numpy()[rows], "vec_id": found, "score": scores.astype(np.int64)})

    keys = ["size", "block", "part"]
    scored = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query long, vec_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    closest = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)

    itself = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x).cast("long")
    about = asked.select("query", F.col("vec_id").alias("query_id"), itself.alias("itself"), "copies")
    own = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("itself"))
    own_rank = F.min(F.when(own, F.col("rank"))).over(Window.partitionBy("query"))
    return (closest.join(about, "query").withColumn("own", own_rank)
            .where("own is null or rank <> own")
            .withColumn("rank", F.col("rank") - F.when(F.col("rank") > F.col("own"), 1).otherwise(0))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
            .drop("copy"))


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and vector: each component times ``scale``, rounded down.

    Rows without an id, without a vector or with a null or non-finite component are left out.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", bad))
            .select("vec_id", F.transform("embedding", lambda x: F.rint(F.floor(x.cast("double") * scale))).alias("vector")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 closest embeddings of every twentieth one, by integer inner product."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
