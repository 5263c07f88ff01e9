"""Adverts against the separate salary records of their jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.salary import salary_range

#: Yearly amount of a pay period; any other period, null included, is yearly.
PERIODS_PER_YEAR = {"HOURLY": 2080, "WEEKLY": 52, "BIWEEKLY": 26, "MONTHLY": 12}
PAY = ["min_salary", "med_salary", "max_salary"]
#: Percent of the record's amount by which an advert may differ from it.
TOLERANCE = 1


def _period(text: Column) -> Column:
    upper = F.upper(text)
    return F.when(upper.isin(list(PERIODS_PER_YEAR)), upper).otherwise(F.lit("YEARLY"))


def _yearly(amount: Column, period: Column) -> Column:
    """The yearly amount as a decimal, so that a difference of exactly the tolerance is recognised as such."""
    factor = reduce(lambda rest, p: F.when(period == p, F.lit(float(PERIODS_PER_YEAR[p]))).otherwise(rest), PERIODS_PER_YEAR, F.lit(1.0))
    return F.when((amount > 0) & ~F.isnan(amount), (amount * factor).try_cast("decimal(28, 6)"))


def reconcile(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Per job, how many pairs of an advert and a salary record disagree on pay period and pay.

    ``raw`` holds landed adverts (equal deliveries count once), ``records`` the job's salary records. Two
    yearly amounts disagree if they differ by more than a hundredth of the record's. No pair is ever built: the
    amounts of a job are sorted together with the bounds that each record allows, and
    a running count of adverts tells how many lie between them.
    """
    adverts = raw.where("job_id is not null").select("job_id", "compensation_type", *PAY).distinct()
    sides = [adverts.select("job_id", F.lit(1).alias("adverts"), F.lit(0).alias("records"), _period(F.col("compensation_type")).alias("period"), *PAY),
             records.where("job_id is not null").select("job_id", F.lit(0), F.lit(1), _period(F.col("pay_period")), *PAY)]
    rows = sides[0].union(sides[1])
    periods = rows.groupBy("job_id", "period").agg(F.sum("adverts").alias("adverts"), F.sum("records").alias("records"))
    counts = periods.groupBy("job_id").agg(F.sum("adverts").alias("adverts"), F.sum("records").alias("records"),
                                           F.sum(F.col("adverts") * F.col("records")).alias("same_period"))

    amounts = rows.select("job_id", "adverts", F.inline(F.array(*[
        F.struct(F.lit(c).alias("pay"), _yearly(F.col(c), F.col("period")).alias("amount")) for c in PAY]))).where("amount is not null")
    # At equal amounts the lower bound comes before an advert and the upper one after it.
    mark = lambda value, place, adverts, sign: F.struct(value.alias("at"), F.lit(place).alias("place"), F.lit(adverts).alias("advert"), F.lit(sign).alias("sign"))
    amount = F.col("amount")
    marks = F.when(F.col("adverts") == 1, F.array(mark(amount * 100, 1, 1, 0))).otherwise(
        F.array(mark(amount * (100 - TOLERANCE), 0, 0, -1), mark(amount * (100 + TOLERANCE), 2, 0, 1)))
    events = (amounts.select("job_id", "pay", F.inline(marks)).groupBy("job_id", "pay", "at", "place")
              .agg(F.sum("advert").alias("advert"), F.sum("sign").alias("sign")))
    so_far = Window.partitionBy("job_id", "pay").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    compared = (events.withColumn("below", F.sum("advert").over(so_far)).groupBy("job_id", "pay")
                .agg((F.sum("advert") * F.sum(F.greatest("sign", F.lit(0))) - F.sum(F.col("sign") * F.col("below"))).alias("differ")))
    differ = compared.groupBy("job_id").agg(*[F.sum(F.when(F.col("pay") == c, F.col("differ"))).alias(c) for c in PAY])
    return counts.join(differ, "job_id", "left").select(
        "job_id", "adverts", "records", (F.col("adverts") * F.col("records") - F.col("same_period")).alias("period_disagreements"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(f"{c.split('_')[0]}_disagreements") for c in PAY])


def fill_from_records(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Landed adverts with usable pay, their own or else that of a salary record, and ``PaySource``.

    An advert's own pay always wins. Otherwise the job's first usable record in US dollars (by salary_id)
    lends its pay columns, brought to yearly amounts unless they are hourly. Adverts
    with neither are left out.
    """
    _, own, _ = salary_range(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    kept = raw.where(own.isNotNull()).withColumn("PaySource", F.lit("advert"))
    period = F.upper("pay_period")
    factor = F.when(period == "MONTHLY", 12.0).when(period == "WEEKLY", 52.0).otherwise(1.0)
    pay = F.struct(F.when(period == "HOURLY", "HOURLY").otherwise("YEARLY").alias("compensation_type"), *[(F.col(c) * factor).alias(c) for c in PAY])
    first = (records.where((F.col("currency") == "USD") & own.isNotNull()).groupBy("job_id")
             .agg(F.min_by(pay, "salary_id").alias("_record")))
    lent = ["compensation_type", *PAY]
    filled = (raw.where(own.isNull()).drop(*lent).join(first, "job_id")
              .select("*", *[F.col(f"_record.{c}").alias(c) for c in lent]).drop("_record").withColumn("PaySource", F.lit("record")))
    return kept.unionByName(filled)
