"""Market statistics per (title, location) and benchmarking of offers against them.

A market is the set of curated posting rows whose JobTitle and Location equal
an offer's role and location exactly (null never matches), over all pay types
and with repeats counted.

Postings are read once and reduced to (market, salary, rows), which also gives
the market's statistics. The offer's percentile (share of market rows paid at most
the offer) is computed without pairing offers with postings: the distinct salaries
offered are added as zero-weight rows, and running sums over the sorted salaries
give every one its count. Very large markets are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import OFFER_COLUMNS
from ..session import checkpointed
from .frames import attach_row
from .running import running_totals

MARKET_KEYS = ["JobTitle", "Location"]
MARKET_COLUMNS = ["market_median", "market_avg", "market_p25", "market_p75", "count"]

# Rank error of approximate market quantiles is at most 1 / APPROX_ACCURACY (0.1%).
APPROX_ACCURACY = 1000

# An estimate's range is the estimate -15% / +15%; constants of the estimate answer.
ESTIMATE_LOW = 0.85
ESTIMATE_HIGH = 1.15
ESTIMATE_CONFIDENCE = 0.85


def _markets(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("JobTitle").isNotNull() & F.col("Location").isNotNull())


def market_stats(postings: DataFrame) -> DataFrame:
    """Exact median, mean, quartiles and count of SalaryMid per (JobTitle, Location)."""
    q = "_q"
    return (_markets(postings).groupBy(*MARKET_KEYS)
            .agg(F.percentile("SalaryMid", [0.25, 0.5, 0.75]).alias(q),
                 F.avg("SalaryMid").alias("market_avg"), F.count(F.lit(1)).alias("count"))
            .select(*MARKET_KEYS, F.col(q)[1].alias("market_median"), "market_avg",
                    F.col(q)[0].alias("market_p25"), F.col(q)[2].alias("market_p75"), "count"))


def approx_market_stats(postings: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`market_stats` with approximate quartiles (bounded memory per market)."""
    q = "_q"
    return (_markets(postings).groupBy(*MARKET_KEYS)
            .agg(F.percentile_approx("SalaryMid", [0.25, 0.5, 0.75], accuracy).alias(q),
                 F.avg("SalaryMid").alias("market_avg"), F.count(F.lit(1)).alias("count"))
            .select(*MARKET_KEYS, F.col(q)[1].cast("double").alias("market_median"), "market_avg",
                    F.col(q)[0].cast("double").alias("market_p25"),
                    F.col(q)[2].cast("double").alias("market_p75"), "count"))


def market_value_counts(postings: DataFrame) -> DataFrame:
    """Rows per (JobTitle, Location, SalaryMid): the market reduced to its distinct salaries."""
    return _markets(postings).groupBy(*MARKET_KEYS, "SalaryMid").agg(F.count(F.lit(1)).alias("rows"))


def stats_of_counts(value_counts: DataFrame) -> DataFrame:
    """:func:`market_stats` from :func:`market_value_counts`."""
    q = "_q"
    return (value_counts.groupBy(*MARKET_KEYS)
            .agg(F.percentile("SalaryMid", [0.25, 0.5, 0.75], F.col("rows")).alias(q),
                 (F.sum(F.col("SalaryMid") * F.col("rows")) / F.sum("rows")).alias("market_avg"), F.sum("rows").alias("count"))
            .select(*MARKET_KEYS, F.col(q)[1].alias("market_median"), "market_avg",
                    F.col(q)[0].alias("market_p25"), F.col(q)[2].alias("market_p75"), "count"))


def posting_pay_percentiles(postings: DataFrame) -> DataFrame:
    """For every posting row, the share of all postings and of its role level's that pay no more a year.

    ``postings`` has SalaryMid_Normalized, the yearly salary, and may repeat. Postings are reduced to their
    distinct salaries first; these are ranked in ranges, so that no task sorts the whole market.
    """
    yearly = postings.select("PostingID", "RoleLevel", F.col("SalaryMid_Normalized").alias("yearly_salary"))
    values = checkpointed(yearly.groupBy("RoleLevel", "yearly_salary").agg(F.count(F.lit(1)).alias("rows")))
    whole = values.groupBy("yearly_salary").agg(F.sum("rows").alias("rows")).withColumn("market", F.lit(0))
    share = (F.lit(100.0) * F.col("at_most") / F.col("total"))
    market = running_totals(whole, ["market"], "yearly_salary", "rows").select("yearly_salary", share.alias("market_percentile"))
    level = running_totals(values, ["RoleLevel"], "yearly_salary", "rows").select("RoleLevel", "yearly_salary", share.alias("level_percentile"))
    return yearly.join(level.join(market, "yearly_salary"), ["RoleLevel", "yearly_salary"]).select(
        "PostingID", "RoleLevel", "yearly_salary", "market_percentile", "level_percentile")


def with_percentiles(offers: DataFrame, value_counts: DataFrame, role: str, location: str, salary: str) -> DataFrame:
    """``offers`` with MarketPercentile = 100 x market rows with SalaryMid <= salary / market rows.

    ``value_counts`` is :func:`market_value_counts`. Offers without a market or
    without a salary get null.
    """
    asked = [F.col(role).alias("_title"), F.col(location).alias("_place"), F.col(salary).cast("double").alias("_salary")]
    asks = offers.select(*asked, F.lit(0).cast("bigint").alias("_w"), F.lit(True).alias("_asked")).dropna().distinct()
    values = value_counts.select(F.col("JobTitle").alias("_title"), F.col("Location").alias("_place"),
                                 F.col("SalaryMid").cast("double").alias("_salary"), F.col("rows").alias("_w"),
                                 F.lit(False).alias("_asked"))
    points = values.unionByName(asks).groupBy("_title", "_place", "_salary").agg(F.sum("_w").alias("_w"), F.max("_asked").alias("_asked"))
    ranked = (running_totals(points, ["_title", "_place"], "_salary", "_w").where(F.col("_asked") & (F.col("total") > 0))
              .select("_title", "_place", "_salary", (F.lit(100.0) * F.col("at_most") / F.col("total")).alias("MarketPercentile")))
    same = ((offers[role] == ranked["_title"]) & (offers[location] == ranked["_place"])
            & (offers[salary].cast("double") == ranked["_salary"]))
    return offers.join(ranked, same, "left").drop("_title", "_place", "_salary")


def _gaps(df: DataFrame, salary: str) -> DataFrame:
    gap = F.col(salary).cast("double") - F.col("market_median")
    return (df.withColumn("Gap", gap)
            .withColumn("GapPct", F.try_divide(F.lit(100.0) * gap, F.col("market_median"))))


def benchmarking(offers: DataFrame, postings: DataFrame) -> DataFrame:
    """Each employer offer with its market statistics, gap to the median and percentile."""
    counts = checkpointed(market_value_counts(postings))
    stats = stats_of_counts(counts).withColumnRenamed("JobTitle", "Role")
    ranked = with_percentiles(offers, counts, "Role", "Location", "SalaryOffer")
    out = ranked.join(stats, ["Role", "Location"], "left")
    out = _gaps(out, "SalaryOffer")
    return out.select(*OFFER_COLUMNS, *MARKET_COLUMNS, "Gap", "GapPct", "MarketPercentile")


def benchmark_offer_submissions(submissions: DataFrame, postings: DataFrame | None = None,
                                market: DataFrame | None = None,
                                value_counts: DataFrame | None = None) -> DataFrame:
    """Each submitted offer with its market statistics, gap and percentile.

    Many offers may share a market. Either ``postings`` or both precomputed
    ``market`` (:func:`market_stats`) and ``value_counts``
    (:func:`market_value_counts`) are given, e.g. a snapshot used by a stream.
    """
    counts = value_counts if value_counts is not None else checkpointed(market_value_counts(postings))
    stats = market if market is not None else stats_of_counts(counts)
    stats = stats.withColumnRenamed("JobTitle", "role").withColumnRenamed("Location", "location")
    offers = submissions.select("offer_id", "role", "location", "salary_offer")
    out = (with_percentiles(offers, counts, "role", "location", "salary_offer")
           .join(stats, ["role", "location"], "left"))
    out = _gaps(out, "salary_offer")
    return out.select("offer_id", "role", "location", "salary_offer", *MARKET_COLUMNS,
                      "Gap", "GapPct", "MarketPercentile")


def estimate_salary(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """Answer estimate requests with the exact median SalaryMid of matching postings.

    Matches are exact on title, location and level; without a match the
    median of all postings is used.
    """
    medians = (postings.groupBy("JobTitle", "Location", "RoleLevel")
               .agg(F.median("SalaryMid").alias("_match")))
    overall = postings.agg(F.median("SalaryMid").alias("_overall"))
    joined = requests.join(
        medians,
        (requests["job_title"] == medians["JobTitle"]) & (requests["location"] == medians["Location"])
        & (requests["role_level"] == medians["RoleLevel"]),
        "left")
    estimate = F.coalesce(F.col("_match"), F.col("_overall"))
    return attach_row(joined, overall).select(
        "request_id", estimate.alias("predicted_salary"),
        (F.lit(ESTIMATE_LOW) * estimate).alias("predicted_lower"),
        (F.lit(ESTIMATE_HIGH) * estimate).alias("predicted_upper"),
        F.lit("Yearly").alias("predicted_comp_type"),
        F.lit(ESTIMATE_CONFIDENCE).alias("confidence"))
