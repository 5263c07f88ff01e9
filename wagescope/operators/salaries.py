"""Salary statistics of the filtered postings.

Unless stated, the measure is SalaryMid in the posting's own pay unit (hourly
amounts are not annualised) and repeated rows count each time. Medians and
quartiles are exact with linear interpolation (Spark's ``percentile``, whose
buffer holds each group's distinct values with their counts and is merged
map-side, so a hot group is pre-aggregated before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.attributes import experience_score as score_of
from .filters import Filters, apply_filters, known_industry

# Bounds that make a yearly SalaryMid plausible for headline figures.
PLAUSIBLE_LOW = 20000
PLAUSIBLE_HIGH = 500000

# Histogram bands of SalaryMid, closed on the right: (label, upper edge).
SALARY_BANDS = [
    ("$0-50K", 50000), ("$50-75K", 75000), ("$75-100K", 100000),
    ("$100-125K", 125000), ("$125-150K", 150000), ("$150-175K", 175000),
    ("$175-200K", 200000), ("$200-250K", 250000), ("$250-300K", 300000),
    ("$300K+", 500000),
]

# Display order of role levels; other levels follow by name.
LEVEL_ORDER = ["Junior", "Mid", "Senior"]

# Accuracy parameter of approximate quantiles: rank error at most 1/accuracy (0.1%),
# well inside a 1% tolerance while keeping each group's sketch small.
APPROX_ACCURACY = 1000


def _quartiles(measure: str = "SalaryMid") -> Column:
    return F.percentile(F.col(measure), [0.25, 0.5, 0.75])


def _stats(*, minmax: bool = True, measure: str = "SalaryMid") -> list[Column]:
    cols = [F.median(measure).alias("median"), F.avg(measure).alias("average")]
    if minmax:
        cols += [F.min(measure).alias("min"), F.max(measure).alias("max")]
    cols.append(F.count(F.lit(1)).alias("count"))
    return cols


def plausible_yearly() -> Column:
    """Yearly postings with SalaryMid in [20000, 500000], the headline population."""
    mid = F.col("SalaryMid")
    return (F.col("CompensationType") == "Yearly") & mid.between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)


def salary_summary(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Median, mean, quartiles and count of SalaryMid; lowest SalaryMin, highest SalaryMax."""
    q = "_q"
    return (apply_filters(postings, f)
            .agg(_quartiles().alias(q), F.avg("SalaryMid").alias("average"),
                 F.min("SalaryMin").alias("min"), F.max("SalaryMax").alias("max"),
                 F.count(F.lit(1)).alias("count"))
            .select(F.col(q)[1].alias("median"), "average", "min", "max",
                    F.col(q)[0].alias("percentile_25"), F.col(q)[2].alias("percentile_75"),
                    "count"))


def approx_salary_summary(postings: DataFrame, f: Filters | None = None,
                          accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`salary_summary` with approximate median and quartiles (bounded memory)."""
    q = "_q"
    return (apply_filters(postings, f)
            .agg(F.percentile_approx("SalaryMid", [0.25, 0.5, 0.75], accuracy).alias(q),
                 F.avg("SalaryMid").alias("average"),
                 F.min("SalaryMin").alias("min"), F.max("SalaryMax").alias("max"),
                 F.count(F.lit(1)).alias("count"))
            .select(F.col(q)[1].cast("double").alias("median"), "average", "min", "max",
                    F.col(q)[0].cast("double").alias("percentile_25"),
                    F.col(q)[2].cast("double").alias("percentile_75"), "count"))


def salary_by_role(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Per JobTitle: median, mean, min, max and count; highest mean first."""
    return (apply_filters(postings, f).groupBy("JobTitle").agg(*_stats())
            .orderBy(F.desc("average"), "JobTitle"))


def salary_by_location(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Per Location: median, mean and count; highest mean first."""
    return (apply_filters(postings, f).groupBy("Location").agg(*_stats(minmax=False))
            .orderBy(F.desc("average"), "Location"))


def salary_by_experience_level(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Per RoleLevel (null and 'nan' left out), in Junior, Mid, Senior order."""
    level = F.col("RoleLevel")
    rank = F.array_position(F.array(*[F.lit(x) for x in LEVEL_ORDER]), level)
    return (apply_filters(postings, f).where(level.isNotNull() & (level != "nan"))
            .groupBy("RoleLevel").agg(*_stats())
            .orderBy(F.when(rank > 0, rank).otherwise(F.lit(len(LEVEL_ORDER) + 1)), "RoleLevel"))


def salary_by_industry(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Per known Industry: median, mean, min, max and count; highest mean first."""
    return (apply_filters(postings, f).where(known_industry())
            .groupBy("Industry").agg(*_stats())
            .orderBy(F.desc("average"), "Industry"))


def top_industries(postings: DataFrame, f: Filters | None = None, n: int = 10) -> DataFrame:
    """The ``n`` best-paying known industries (first rows of :func:`salary_by_industry`)."""
    return salary_by_industry(postings, f).limit(n)


def highest_paying_industry(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """The known industry with the highest mean SalaryMid (ties: smallest name)."""
    return (apply_filters(postings, f).where(known_industry())
            .groupBy("Industry").agg(F.avg("SalaryMid").alias("salary"))
            .orderBy(F.desc("salary"), "Industry").limit(1)
            .select(F.col("Industry").alias("industry"), "salary"))


def salary_distribution(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Ten right-closed SalaryMid bands over [20000, 500000], empty bands included.

    Counted in one pass with one conditional count per band, then unpivoted, so
    all ten rows exist even when nothing matches.
    """
    mid = F.col("SalaryMid")
    bounded = apply_filters(postings, f).where(mid.between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH))
    counts, low = [], None
    for i, (_, high) in enumerate(SALARY_BANDS):
        in_band = mid <= high if low is None else (mid > low) & (mid <= high)
        counts.append(F.count_if(in_band).alias(f"b{i}"))
        low = high
    stack = ", ".join(f"{i}, '{label}', b{i}" for i, (label, _) in enumerate(SALARY_BANDS))
    return (bounded.agg(*counts)
            .selectExpr(f"stack({len(SALARY_BANDS)}, {stack}) AS (_band, range, count)")
            .orderBy("_band").select("range", "count"))


def year_month(date_col: str = "PostedDate") -> Column:
    return F.date_format(F.col(date_col), "yyyy-MM")


def salary_trends(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Per posting month: median, mean and count of SalaryMid, oldest month first."""
    return (apply_filters(postings, f).groupBy(year_month().alias("YearMonth"))
            .agg(*_stats(minmax=False)).orderBy("YearMonth"))


def industry_monthly_trends(postings: DataFrame, experience_level: str | None = None,
                            compensation_type: str | None = None) -> DataFrame:
    """Monthly trend of every known industry at once (one grouped pass)."""
    f = Filters(None, experience_level, compensation_type)
    return (apply_filters(postings, f).where(known_industry())
            .groupBy("Industry", year_month().alias("YearMonth"))
            .agg(*_stats(minmax=False)).orderBy("Industry", "YearMonth"))


def experience_score(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Mean experience score of the filtered postings (0 with no rows)."""
    return apply_filters(postings, f).agg(
        F.coalesce(F.avg(score_of(F.col("RoleLevel"))).cast("double"),
                   F.lit(0.0)).alias("average_experience_level"))


def dashboard_cube(postings: DataFrame) -> DataFrame:
    """The salary summary for every combination of industry, level and pay-type filters.

    One ``cube`` pass; a null output key means 'any'. Postings whose attribute
    is null only count under 'any' for that attribute.
    """
    keys = ["Industry", "RoleLevel", "CompensationType"]
    q = "_q"
    cubed = (postings.cube(*keys)
             .agg(_quartiles().alias(q), F.avg("SalaryMid").alias("average"),
                  F.min("SalaryMin").alias("min"), F.max("SalaryMax").alias("max"),
                  F.count(F.lit(1)).alias("count"),
                  *[F.grouping(k).alias(f"_g_{k}") for k in keys]))
    real = F.lit(True)
    for k in keys:
        real = real & ((F.col(f"_g_{k}") == 1) | F.col(k).isNotNull())
    return cubed.where(real).select(
        F.col("Industry").alias("industry"), F.col("RoleLevel").alias("experience_level"),
        F.col("CompensationType").alias("compensation_type"),
        F.col(q)[1].alias("median"), "average", "min", "max",
        F.col(q)[0].alias("percentile_25"), F.col(q)[2].alias("percentile_75"), "count")


def approx_total_jobs(postings: DataFrame, f: Filters | None = None,
                      rsd: float = 0.01) -> DataFrame:
    """Approximate distinct PostingID counts: overall (Industry null) and per known industry.

    HyperLogLog++ sketches are merged map-side; one ``rollup`` pass gives both levels.
    """
    rolled = (apply_filters(postings, f).rollup("Industry")
              .agg(F.approx_count_distinct("PostingID", rsd).alias("jobs"),
                   F.grouping("Industry").alias("_all")))
    return rolled.where((F.col("_all") == 1) | known_industry()).select("Industry", "jobs")


def salary_by_region(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Per Region (West / East of the employer's state): median, mean, min, max and count."""
    return (apply_filters(postings, f).where(F.col("Region").isNotNull())
            .groupBy("Region").agg(*_stats()).orderBy(F.desc("average"), "Region"))


def annualized_salary_by_industry(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Per known industry, statistics of the yearly salary (hourly x 2080, monthly x 12).

    Unlike :func:`salary_by_industry`, hourly and yearly postings are put on
    one scale before they are averaged.
    """
    from ..functions.salary import annualized
    yearly = apply_filters(postings, f).where(known_industry()).withColumn(
        "YearlySalary", annualized(F.col("SalaryMid"), F.col("CompensationType")))
    return (yearly.groupBy("Industry").agg(*_stats(measure="YearlySalary"))
            .orderBy(F.desc("average"), "Industry"))


def annualized_salary_by_role(yearly: DataFrame, f: Filters | None = None) -> DataFrame:
    """Per job title, statistics of SalaryMid_Normalized, the yearly salary, highest mean first."""
    return (apply_filters(yearly, f).groupBy("JobTitle").agg(*_stats(measure="SalaryMid_Normalized"))
            .orderBy(F.desc("average"), "JobTitle"))


def remote_pay_gap(yearly: DataFrame) -> DataFrame:
    """Per role level and remote type, the median yearly salary and its gap to that of the level's on-site postings.

    The gap is null for levels without on-site postings.
    """
    medians = (yearly.groupBy("RoleLevel", "RemoteType")
               .agg(F.count(F.lit(1)).alias("postings"), F.median("SalaryMid_Normalized").alias("median_salary")))
    on_site = F.max(F.when(F.col("RemoteType") == "On-site", F.col("median_salary"))).over(Window.partitionBy("RoleLevel"))
    return (medians.withColumn("_on_site", on_site).withColumn("gap", F.col("median_salary") - F.col("_on_site"))
            .withColumn("gap_pct", F.try_divide(F.lit(100.0) * F.col("gap"), F.col("_on_site"))).drop("_on_site"))
