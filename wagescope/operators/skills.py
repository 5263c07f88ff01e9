"""Skill analytics: per-posting skill lists, the skill vocabulary and skill pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ROW
from .filters import Filters, apply_filters
from .salaries import year_month


def skill_lists(skills_ordered: DataFrame) -> DataFrame:
    """(PostingID, AllSkills): each posting's skills comma-joined in link order.

    Links are grouped per posting (bounded by that posting's links) and sorted
    by their stored position.
    """
    return (skills_ordered.groupBy("PostingID")
            .agg(F.array_sort(F.collect_list(F.struct(ROW, "Skills"))).alias("_links"))
            .select("PostingID",
                    F.array_join(F.transform("_links", lambda x: x["Skills"]), ",").alias("AllSkills")))


def posting_skill_lists(postings: DataFrame, skills_ordered: DataFrame) -> DataFrame:
    """Each curated posting row with AllSkills; postings without skills get null."""
    return postings.select("PostingID").join(skill_lists(skills_ordered), "PostingID", "left")


def skill_vocabulary(skills: DataFrame) -> DataFrame:
    """Distinct non-empty trimmed pieces of the comma-split skill names, sorted.

    Splitting each curated skill name is the same as splitting every posting's
    joined list, without building the lists.
    """
    pieces = skills.select(F.explode(F.split(F.col("Skills"), ",")).alias("_piece"))
    return (pieces.select(F.trim(F.col("_piece")).alias("skill"))
            .where(F.col("skill") != "").distinct().orderBy("skill"))


def skill_salary_stats(postings: DataFrame, skills: DataFrame,
                       f: Filters | None = None) -> DataFrame:
    """Per skill of the filtered postings: frequency (skill rows) and mean SalaryMid.

    The mean counts each posting row once per skill. Skill rows are first
    reduced to (PostingID, skill, links) and postings to (PostingID, salary sum,
    rows), so one join by PostingID feeds a per-skill aggregation that is
    combined map-side even for a very frequent skill.
    """
    links = skills.groupBy("PostingID", "Skills").agg(F.count(F.lit(1)).alias("_links"))
    pay = (apply_filters(postings, f).groupBy("PostingID")
           .agg(F.sum("SalaryMid").alias("_pay"), F.count(F.lit(1)).alias("_rows")))
    return (links.join(pay, "PostingID")
            .groupBy(F.col("Skills").alias("skill"))
            .agg(F.sum("_links").alias("frequency"),
                 (F.sum("_pay") / F.sum("_rows")).alias("average_salary")))


def skill_pay_premium(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Per skill and role level, how much more a year postings with the skill pay than those without it.

    ``postings`` has SalaryMid_Normalized, the yearly salary. A posting row has a skill however often it is
    linked. Those without the skill are the level's total less those with it, so no posting is paired with
    skills it lacks. Without any such posting their mean and the premium are null.
    """
    pay = (postings.groupBy("PostingID", "RoleLevel")
           .agg(F.sum("SalaryMid_Normalized").alias("pay"), F.count(F.lit(1)).alias("rows")))
    having = (skills.select("PostingID", "Skills").distinct().join(pay, "PostingID").groupBy(F.col("Skills").alias("skill"), "RoleLevel")
              .agg(F.sum("pay").alias("pay"), F.sum("rows").alias("postings_with")))
    levels = postings.groupBy("RoleLevel").agg(F.sum("SalaryMid_Normalized").alias("all_pay"), F.count(F.lit(1)).alias("all_rows"))
    mean_with = F.col("pay") / F.col("postings_with")
    mean_without = F.try_divide(F.col("all_pay") - F.col("pay"), F.col("postings_without"))
    return (having.join(levels, "RoleLevel").withColumn("postings_without", F.col("all_rows") - F.col("postings_with"))
            .select("skill", "RoleLevel", "postings_with", "postings_without", mean_with.alias("mean_with"), mean_without.alias("mean_without"),
                    (mean_with - mean_without).alias("premium")))


def skill_demand_trends(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Per month and skill, the posting rows that ask for it and their share (percent) of the month's posting rows.

    A posting row has a skill however often it is linked. Postings are counted by month and id before they meet their skills.
    """
    rows = postings.groupBy("PostingID", year_month().alias("YearMonth")).agg(F.count(F.lit(1)).alias("rows"))
    asking = (skills.select("PostingID", F.col("Skills").alias("skill")).distinct().join(rows, "PostingID")
              .groupBy("YearMonth", "skill").agg(F.sum("rows").alias("postings")))
    months = postings.groupBy(year_month().alias("YearMonth")).agg(F.count(F.lit(1)).alias("_all"))
    return asking.join(months, "YearMonth").select(
        "YearMonth", "skill", "postings", (F.lit(100.0) * F.col("postings") / F.col("_all")).alias("share"))


def highest_paying_skill(postings: DataFrame, skills: DataFrame,
                         f: Filters | None = None) -> DataFrame:
    """The skill whose postings have the highest mean SalaryMid (ties: smallest name)."""
    return (skill_salary_stats(postings, skills, f)
            .orderBy(F.desc("average_salary"), "skill").limit(1)
            .select("skill", F.col("average_salary").alias("salary")))


def top_skills(postings: DataFrame, skills: DataFrame, f: Filters | None = None,
               n: int = 20) -> DataFrame:
    """The ``n`` most frequent skills with their postings' mean SalaryMid."""
    return (skill_salary_stats(postings, skills, f)
            .select("skill", "frequency",
                    F.coalesce(F.col("average_salary"), F.lit(0.0)).alias("average_salary"))
            .orderBy(F.desc("frequency"), "skill").limit(n))


def ranked_skills(postings: DataFrame, skills: DataFrame, f: Filters | None = None,
                  n: int = 10) -> DataFrame:
    """The first ``n`` rows of :func:`top_skills`, numbered from 1."""
    from pyspark.sql import Window
    top = top_skills(postings, skills, f, n)
    order = Window.orderBy(F.desc("frequency"), "skill")
    return top.select(F.row_number().over(order).alias("rank"), "skill", "frequency",
                      "average_salary").orderBy("rank")
