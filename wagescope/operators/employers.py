"""How employers pay, compared with what others pay for the same title and place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .predictions import gap_category
from .running import running_totals

MARKET = ["JobTitle", "Location"]
#: So many neighbouring places of a market's sorted salaries are looked up together.
BLOCK = 256


def medians_of_others(pay: DataFrame) -> DataFrame:
    """Per employer and market, the median pay of everybody else: company_id, JobTitle, Location, market_median.

    ``pay`` has one row per company_id (null: unknown employer), JobTitle, Location and yearly salary, with
    its number of ``postings``. No posting is paired with another: a market is sorted once, and an
    employer's own salaries only shift the place at which the median of the others stands. If r others stand
    before it, so does each own salary with at most r others below it. Markets that
    have no other employer are left out.
    """
    values = running_totals(pay.groupBy(*MARKET, "yearly").agg(F.sum("postings").alias("postings")), MARKET, "yearly", "postings")
    values = values.select(*MARKET, "yearly", (F.col("at_most") - F.col("postings")).alias("start"), F.col("at_most").alias("end"), "total")

    employer = ["company_id", *MARKET]
    every = Window.partitionBy(*employer)
    own_below = F.sum("postings").over(every.orderBy("yearly")) - F.col("postings")
    own = (pay.where("company_id is not null").join(values.drop("end"), [*MARKET, "yearly"])
           .select(*employer, "postings", (F.col("start") - own_below).alias("others_below"),
                   (F.col("total") - F.sum("postings").over(every)).alias("others"))
           .where("others > 0"))
    # The middle one of an odd number is looked up twice.
    place = lambda rank: F.expr(f"max({rank}) + sum(if(others_below <= {rank}, postings, 0))")
    places = (own.groupBy(*employer).agg(F.array(place("(others - 1) div 2"), place("others div 2")).alias("places"))
              .select(*employer, F.explode("places").alias("place")).withColumn("block", F.expr(f"place div {BLOCK}")))
    blocks = values.withColumn("block", F.explode(F.expr(f"sequence(start div {BLOCK}, (end - 1) div {BLOCK})")))
    return (places.join(blocks, [*MARKET, "block"]).where("place >= start and place < end")
            .groupBy(*employer).agg(F.avg("yearly").alias("market_median")))


def employer_pay_position(postings: DataFrame) -> DataFrame:
    """Per employer, the median gap between its postings' yearly pay and that of other employers' postings.

    ``postings`` has company_id, Company and SalaryMid_Normalized, the yearly salary. A posting is compared with the median
    of the postings of others that have its title and location; postings of unknown employers count as others.
    Without anything to compare with, GapPct and Category are null.
    """
    pay = checkpointed(postings.groupBy("company_id", *MARKET, F.col("SalaryMid_Normalized").alias("yearly"))
                       .agg(F.count(F.lit(1)).alias("postings"), F.max("Company").alias("Company")))
    median = F.when(F.col("market_median") > 0, F.col("market_median"))
    compared = (pay.where("company_id is not null").join(medians_of_others(pay), ["company_id", *MARKET], "left")
                .withColumn("gap", F.lit(100.0) * (F.col("yearly") - median) / median))
    return (compared.groupBy("company_id")
            .agg(F.max("Company").alias("Company"), F.sum("postings").alias("total"),
                 F.sum(F.when(F.col("gap").isNotNull(), F.col("postings")).otherwise(0)).alias("compared"),
                 F.percentile("gap", 0.5, F.col("postings")).alias("GapPct"))
            .select("company_id", "Company", F.col("total").alias("postings"), "compared", "GapPct",
                    F.when(F.col("GapPct").isNotNull(), gap_category()).alias("Category")))
