"""Benchmark employer offers as they are submitted.

The market is a snapshot of curated postings, written once when the job
starts: market statistics and the market's salary value counts. Each
micro-batch of offers is benchmarked against it with the batch operator and
written to its own ``source=S/batch_id=N`` folder, replacing that folder, so a
batch replayed after a restart overwrites its own output. The source belongs to
the checkpoint: a new checkpoint adds folders and never replaces earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators import benchmarking as bench
from ..plans import inputs
from ..session import checkpoint_source, data_job_dir
from ..sources import raw as rawsrc
from .sources import read_stream

OUTPUT_COLUMNS = ["offer_id", "role", "location", "salary_offer", *bench.MARKET_COLUMNS,
                  "Gap", "GapPct", "MarketPercentile"]


def write_market_snapshot(spark: SparkSession, data_dir: str, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    postings = inputs.postings(spark, data_dir)
    stats_path, counts_path = os.path.join(snapshot_dir, "market"), os.path.join(snapshot_dir, "values")
    bench.market_stats(postings).write.mode("overwrite").parquet(stats_path)
    bench.market_value_counts(postings).write.mode("overwrite").parquet(counts_path)
    return spark.read.parquet(stats_path), spark.read.parquet(counts_path)


def run_offer_stream(spark: SparkSession, data_dir: str, output_dir: str, checkpoint_dir: str,
                     snapshot_dir: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    market, counts = write_market_snapshot(spark, data_dir, snapshot_dir)
    offers = read_stream(spark, rawsrc.table_path(data_dir, "offer_submissions"),
                         schemas.OFFER_SUBMISSIONS, max_files_per_trigger)

    source = checkpoint_source(spark, checkpoint_dir)

    def benchmark_batch(batch: DataFrame, batch_id: int) -> None:
        result = bench.benchmark_offer_submissions(batch, market=market, value_counts=counts)
        result.write.mode("overwrite").parquet(os.path.join(output_dir, f"source={source}", f"batch_id={batch_id}"))

    query = (offers.writeStream.foreachBatch(benchmark_batch)
             .option("checkpointLocation", checkpoint_dir))
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


def benchmarked_offers(spark: SparkSession, output_dir: str) -> DataFrame:
    """All benchmarked offers; of an offer read under several checkpoints, the latest results."""
    newest = F.max("source").over(Window.partitionBy("offer_id"))
    return (spark.read.parquet(output_dir).withColumn("_newest", newest)
            .where(F.col("source") == F.col("_newest")).select(OUTPUT_COLUMNS))


def stream_offer_benchmarks(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            checkpoint_dir: str | None = None) -> DataFrame:
    """Benchmark every submitted offer that has arrived; returns all benchmarked offers."""
    out = output_dir or data_job_dir(spark, data_dir, "stream", "offer_benchmarks")
    ckpt = checkpoint_dir or data_job_dir(spark, data_dir, "stream", "offer_benchmarks_checkpoint")
    run_offer_stream(spark, data_dir, out, ckpt, data_job_dir(spark, data_dir, "stream", "offer_market_snapshot"))
    return benchmarked_offers(spark, out)
