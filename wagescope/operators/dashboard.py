"""Every figure of the dashboard's home and salary pages at once.

The pages show six views, unfiltered and for each industry. Instead of asking one
query per view and industry, postings are reduced once to rows per industry, level, pay type
and salary; each such row counts for 'all industries' and for its own, and every view is
one aggregation over these weighted rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.attributes import experience_score
from ..session import checkpointed
from .filters import known_industry
from .salaries import PLAUSIBLE_HIGH, PLAUSIBLE_LOW, SALARY_BANDS, plausible_yearly

TOP_SKILLS = 20


def _scopes(industry: Column) -> Column:
    """The filters under which a posting shows: none, and its industry if viewers can choose it."""
    nothing = F.lit(None).cast("string")
    return F.when(known_industry(industry) & (industry != ""), F.array(nothing, industry)).otherwise(F.array(nothing))


def _figures(view: str, item: Column, numbers: dict[str, Column], labels: dict[str, Column] | None = None) -> Column:
    """One (view, item, measure, value, label) per figure."""
    figure = lambda name, value, label: F.struct(F.lit(view).alias("view"), item.alias("item"), F.lit(name).alias("measure"),
                                                 value.cast("double").alias("value"), label.cast("string").alias("label"))
    return F.inline(F.array(*[figure(n, c, F.lit(None)) for n, c in numbers.items()], *[figure(n, F.lit(None), c) for n, c in (labels or {}).items()]))


def _stats() -> list[Column]:
    """Salary statistics of weighted rows."""
    return [F.percentile("SalaryMid", 0.5, F.col("rows")).alias("median"), (F.sum(F.col("SalaryMid") * F.col("rows")) / F.sum("rows")).alias("average"),
            F.min("SalaryMid").alias("min"), F.max("SalaryMid").alias("max"), F.sum("rows").alias("count")]


STATS = ["median", "average", "min", "max", "count"]


def _skill_stats(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Frequency and mean salary of every skill in every scope."""
    links = skills.groupBy("PostingID", "Skills").agg(F.count("*").alias("links"))
    pay = (postings.select("PostingID", "SalaryMid", F.explode(_scopes(F.col("Industry"))).alias("industry"))
           .groupBy("PostingID", "industry").agg(F.sum("SalaryMid").alias("pay"), F.count("*").alias("rows")))
    return (links.join(pay, "PostingID").groupBy("industry", F.col("Skills").alias("skill"))
            .agg(F.sum("links").alias("frequency"), (F.sum("pay") / F.sum("rows")).alias("average_salary")))


def dashboard_figures(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """industry (null: no filter), view, item, measure, and value or label of every figure.

    ``postings`` and ``skills`` are curated tables. Each figure is what the view's own query returns under that
    filter, defaults and empty bands included.
    """
    counts = checkpointed(postings.groupBy("Industry", "RoleLevel", "CompensationType", "SalaryMid").agg(F.count("*").alias("rows")))
    rows = counts.select("*", F.explode(_scopes(F.col("Industry"))).alias("scope"))
    nothing = counts.sparkSession.range(1).select(F.lit(None).cast("string").alias("industry"))
    scopes = nothing.union(rows.where("scope is not null").select("scope").distinct())

    by_industry = rows.where(known_industry()).groupBy(F.col("scope").alias("industry"), F.col("Industry").alias("item")).agg(*_stats())
    levels = rows.where("RoleLevel is not null and RoleLevel <> 'nan'").groupBy(F.col("scope").alias("industry"), F.col("RoleLevel").alias("item")).agg(*_stats())
    numbers = {name: F.col(name) for name in STATS}

    mid, weight = F.col("SalaryMid"), F.col("rows")
    edges = [PLAUSIBLE_LOW - 1, *[high for _, high in SALARY_BANDS]]
    bands = [F.sum(F.when((mid > low) & (mid <= high), weight).otherwise(0)).alias(label) for (label, high), low in zip(SALARY_BANDS, edges)]
    assert SALARY_BANDS[-1][1] == PLAUSIBLE_HIGH
    plausible = F.when(plausible_yearly(), weight)
    score = experience_score(F.col("RoleLevel"))
    per_scope = rows.groupBy(F.col("scope").alias("industry")).agg(
        *bands, F.percentile(F.when(plausible_yearly(), mid), 0.5, F.coalesce(plausible, F.lit(0))).alias("median_salary"),
        F.try_divide(F.sum(mid * plausible), F.sum(plausible)).alias("average_salary"), (F.sum(score * weight) / F.sum(weight)).alias("average_experience_level"))
    jobs = (postings.select("PostingID", F.explode(_scopes(F.col("Industry"))).alias("industry"))
            .groupBy("industry").agg(F.count_distinct("PostingID").alias("total_jobs")))

    skill_stats = checkpointed(_skill_stats(postings, skills))
    best = lambda name, pay: F.min_by(F.struct(F.col(name).alias("name"), F.col(pay).alias("pay")), F.struct((-F.col(pay)).alias("pay"), name))
    top_industry = by_industry.groupBy("industry").agg(best("item", "average").alias("top_industry"))
    top_skill = skill_stats.where("average_salary is not null").groupBy("industry").agg(best("skill", "average_salary").alias("top_skill"))
    most = Window.partitionBy("industry").orderBy(F.desc("frequency"), "skill")
    frequent = skill_stats.withColumn("place", F.row_number().over(most)).where(F.col("place") <= TOP_SKILLS)

    # One row per filter, with every figure that exists even when no posting matches.
    same = lambda left, right: left.join(right.withColumnRenamed("industry", "_industry"), F.col("industry").eqNullSafe(F.col("_industry")), "left").drop("_industry")
    heads = reduce(same, [per_scope, jobs, top_industry, top_skill], scopes)
    number = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    name = lambda column: F.coalesce(F.col(column), F.lit("N/A"))
    every = F.lit("all")
    overview = _figures("overview_kpis", every, {
        "total_jobs": number("total_jobs"), "highest_paying_salary": number("top_industry.pay"), "average_salary": number("average_salary"),
        "average_experience_level": number("average_experience_level")}, {"highest_paying_industry": name("top_industry.name")})
    insights = _figures("salary_insights_kpis", every, {
        "median_salary": number("median_salary"), "average_salary": number("average_salary"), "highest_paying_industry_salary": number("top_industry.pay"),
        "highest_paying_skill_salary": number("top_skill.pay")}, {"highest_paying_industry": name("top_industry.name"), "highest_paying_skill": name("top_skill.name")})
    distribution = F.inline(F.array(*[F.struct(F.lit("salary_distribution").alias("view"), F.lit(label).alias("item"), F.lit("count").alias("measure"),
                                               number(f"`{label}`").alias("value"), F.lit(None).cast("string").alias("label")) for label, _ in SALARY_BANDS]))
    heads = checkpointed(heads)
    parts = [heads.select("industry", overview), heads.select("industry", insights), heads.select("industry", distribution),
             by_industry.select("industry", _figures("salary_by_industry", F.col("item"), numbers)),
             levels.select("industry", _figures("salary_by_experience_level", F.col("item"), numbers)),
             frequent.select("industry", _figures("top_skills", F.col("skill"), {"frequency": F.col("frequency"), "average_salary": number("average_salary")}))]
    return reduce(DataFrame.union, parts)
