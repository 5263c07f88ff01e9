"""Data-quality reports: coverage, normalisation, capping and input checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ROW
from .features import CAP_HIGH, CAP_LOW
from .frames import attach_row


def _present(name: str):
    column = F.col(name)
    return column.isNotNull() & ~F.isnan(column)


def salary_coverage(raw: DataFrame) -> DataFrame:
    """Rows, rows with any pay value, and rows with each pay column (zero and negatives count)."""
    med, top, low = _present("med_salary"), _present("max_salary"), _present("min_salary")
    return raw.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_if(med | top | low).alias("with_any_salary"),
                   F.count_if(med).alias("med_present"), F.count_if(top).alias("max_present"),
                   F.count_if(low).alias("min_present"))


def normalization_counts(postings: DataFrame) -> DataFrame:
    """Rows per pay period as annualisation sees it (null counts as yearly)."""
    period = F.upper(F.coalesce(F.col("CompensationType"), F.lit("YEARLY")))
    return postings.agg(F.count_if(period == "HOURLY").alias("hourly"),
                        F.count_if(period == "MONTHLY").alias("monthly"),
                        F.count_if(period == "YEARLY").alias("yearly"))


def _profile(df: DataFrame, column: str, stage: str, capped: bool) -> DataFrame:
    value = F.col(column).cast("double")
    q = F.percentile(value, [0.25, 0.5, 0.75])
    on_bound = F.count_if(value.isin(float(CAP_LOW), float(CAP_HIGH))) if capped else F.lit(None)
    return df.agg(F.count(value).alias("count"), F.avg(value).alias("mean"),
                  F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
                  q.alias("_q"), F.max(value).alias("max"),
                  on_bound.cast("bigint").alias("capped")).select(
        F.lit(stage).alias("stage"), "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("p75"), "max", "capped")


def capping_profile(capped: DataFrame) -> DataFrame:
    """Profile of the yearly target before ('before') and after ('after') clipping."""
    return (_profile(capped, "SalaryMid_Normalized_Original", "before", False)
            .unionByName(_profile(capped, "SalaryMid_Normalized", "after", True)))


def normalization_sample(capped: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``n`` posting rows (all of them when fewer).

    Rows are ordered by a hash of their identity and the seed and the first
    ``n`` kept: a top-k, not a sort of the whole table.
    """
    identity = [F.col("PostingID")] + ([F.col(ROW)] if ROW in capped.columns else [])
    key = F.xxhash64(*identity, F.lit(seed))
    return (capped.withColumn("_key", key).orderBy("_key", *identity).limit(n)
            .select("PostingID", "CompensationType", "SalaryMid",
                    "SalaryMid_Normalized_Original", "SalaryMid_Normalized"))


def validate_inputs(postings_yearly: DataFrame, skills: DataFrame) -> DataFrame:
    """Four checks (rows and passed) that must hold before training.

    ``postings_yearly`` is the curated postings with SalaryMid_Normalized.
    """
    posting_counts = postings_yearly.agg(
        F.count(F.lit(1)).alias("postings_not_empty"),
        F.count("SalaryMid").alias("salary_present"),
        F.count("SalaryMid_Normalized").alias("annual_salary_present"))
    skill_counts = skills.agg(F.count(F.lit(1)).alias("skills_not_empty"))
    checks = ["postings_not_empty", "skills_not_empty", "salary_present", "annual_salary_present"]
    stack = ", ".join(f"{i}, '{c}', {c}" for i, c in enumerate(checks))
    return (attach_row(posting_counts, skill_counts)
            .selectExpr(f"stack({len(checks)}, {stack}) AS (_pos, check_name, rows)")
            .orderBy("_pos")
            .select("check_name", "rows", (F.col("rows") > 0).alias("passed")))


def compensation_distribution(postings: DataFrame) -> DataFrame:
    """Rows per pay type with its percentage of all postings (null type in the total only)."""
    from pyspark.sql import Window
    counts = postings.groupBy("CompensationType").agg(F.count(F.lit(1)).alias("count"))
    # The grouped table has one row per pay type, so a global window over it is small.
    with_total = counts.withColumn("total", F.sum("count").over(Window.partitionBy()))
    return (with_total.where(F.col("CompensationType").isNotNull())
            .select("CompensationType", "count",
                    (F.lit(100.0) * F.col("count") / F.col("total")).alias("percentage"), "total"))
