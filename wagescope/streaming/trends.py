"""Monthly salary trends kept exact while adverts arrive.

The streaming state is the number of curated postings per (posting month,
SalaryMid), not the postings themselves: exact medians are recovered from
these counts with a frequency-weighted ``percentile``. There is no watermark,
so a late advert, however late, still counts in its posting month. Each
micro-batch replaces the counts table whole (complete output), so replaying
a batch after a restart writes the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.salaries import year_month
from ..session import data_job_dir
from .curation import curated_stream


def monthly_value_counts(curated: DataFrame) -> DataFrame:
    """Rows per (YearMonth, SalaryMid); works on batch and streaming frames."""
    return curated.groupBy(year_month().alias("YearMonth"), "SalaryMid").agg(
        F.count(F.lit(1)).alias("postings"))


def trends_from_counts(counts: DataFrame) -> DataFrame:
    """Median, mean and count of SalaryMid per month from value counts."""
    return (counts.groupBy("YearMonth")
            .agg(F.percentile("SalaryMid", F.lit(0.5), F.col("postings")).alias("median"),
                 (F.sum(F.col("SalaryMid") * F.col("postings")) / F.sum("postings")).alias("average"),
                 F.sum("postings").alias("count"))
            .orderBy("YearMonth"))


def run_trends_stream(spark: SparkSession, data_dir: str, counts_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    counts = monthly_value_counts(curated_stream(spark, data_dir,
                                                 max_files_per_trigger=max_files_per_trigger))

    def replace_counts(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_dir)

    query = (counts.writeStream.outputMode("complete").foreachBatch(replace_counts)
             .option("checkpointLocation", checkpoint_dir))
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


def stream_salary_trends(spark: SparkSession, data_dir: str, counts_dir: str | None = None,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Bring the monthly counts up to date with every arrived advert and return the trends."""
    out = counts_dir or data_job_dir(spark, data_dir, "stream", "monthly_salary_counts")
    ckpt = checkpoint_dir or data_job_dir(spark, data_dir, "stream", "monthly_salary_checkpoint")
    run_trends_stream(spark, data_dir, out, ckpt)
    return trends_from_counts(spark.read.parquet(out))
