"""Headline figures: one row each, with defaults when nothing matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.attributes import experience_score as score_of
from .filters import Filters, apply_filters, restrict_to_postings
from .frames import attach_row
from .salaries import PLAUSIBLE_HIGH, PLAUSIBLE_LOW, highest_paying_industry, plausible_yearly
from .skills import highest_paying_skill


def _bounded_yearly() -> tuple:
    mid = F.when(plausible_yearly(), F.col("SalaryMid"))
    return (F.coalesce(F.median(mid), F.lit(0.0)).alias("median_salary"),
            F.coalesce(F.avg(mid), F.lit(0.0)).alias("average_salary"))


def _top_industry(postings: DataFrame, f: Filters | None, name: str, salary: str) -> DataFrame:
    return highest_paying_industry(postings, f).select(
        F.col("industry").alias(name), F.col("salary").alias(salary))


def _defaults(df: DataFrame, labels: dict[str, str], numbers: list[str]) -> DataFrame:
    for column, default in labels.items():
        df = df.withColumn(column, F.coalesce(F.col(column), F.lit(default)))
    for column in numbers:
        df = df.withColumn(column, F.coalesce(F.col(column).cast("double"), F.lit(0.0)))
    return df


def overview_kpis(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Distinct jobs, top-paying industry, bounded yearly mean salary and mean experience score."""
    filtered = apply_filters(postings, f)
    base = filtered.agg(
        F.count_distinct("PostingID").alias("total_jobs"),
        F.coalesce(F.avg(F.when(plausible_yearly(), F.col("SalaryMid"))), F.lit(0.0)).alias("average_salary"),
        F.coalesce(F.avg(score_of(F.col("RoleLevel"))).cast("double"), F.lit(0.0)).alias("average_experience_level"))
    out = attach_row(base, _top_industry(postings, f, "highest_paying_industry", "highest_paying_salary"))
    out = _defaults(out, {"highest_paying_industry": "N/A"}, ["highest_paying_salary"])
    return out.select("total_jobs", "highest_paying_industry", "highest_paying_salary",
                      "average_salary", "average_experience_level")


def salary_insights_kpis(postings: DataFrame, skills: DataFrame,
                         f: Filters | None = None) -> DataFrame:
    """Bounded yearly median and mean, top-paying industry and top-paying skill."""
    base = apply_filters(postings, f).agg(*_bounded_yearly())
    out = attach_row(base, _top_industry(postings, f, "highest_paying_industry",
                                         "highest_paying_industry_salary"))
    out = attach_row(out, highest_paying_skill(postings, skills, f).select(
        F.col("skill").alias("highest_paying_skill"),
        F.col("salary").alias("highest_paying_skill_salary")))
    out = _defaults(out, {"highest_paying_industry": "N/A", "highest_paying_skill": "N/A"},
                    ["highest_paying_industry_salary", "highest_paying_skill_salary"])
    return out.select("median_salary", "average_salary", "highest_paying_industry",
                      "highest_paying_industry_salary", "highest_paying_skill",
                      "highest_paying_skill_salary")


def prediction_kpis(postings: DataFrame, predictions: DataFrame,
                    f: Filters | None = None) -> DataFrame:
    """Bounded yearly median and mean, bounded mean prediction and top-paying industry."""
    base = apply_filters(postings, f).agg(*_bounded_yearly())
    restricted = restrict_to_postings(predictions, postings, f)
    pred, actual = F.col("PredictedSalary"), F.col("ActualSalaryYearly")
    predicted = restricted.where(pred.between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
                                 & actual.between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)).agg(
        F.coalesce(F.avg(pred), F.lit(0.0)).alias("predicted_salary"))
    out = attach_row(attach_row(base, predicted),
                     _top_industry(postings, f, "highest_paying_industry",
                                   "highest_paying_industry_salary"))
    out = _defaults(out, {"highest_paying_industry": "N/A"}, ["highest_paying_industry_salary"])
    return out.select("median_salary", "average_salary", "predicted_salary",
                      "highest_paying_industry", "highest_paying_industry_salary")
