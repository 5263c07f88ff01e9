"""A yearly salary that can be trusted for every advert that states pay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.salary import salary_range
from ..schemas import ROW
from .salary_records import PERIODS_PER_YEAR

#: Yearly salaries within these bounds are plausible.
LOWEST, HIGHEST = 10000, 500000


def repair_yearly_pay(raw: DataFrame) -> DataFrame:
    """Per landed advert with usable pay: the yearly salary it states, the plausible one, and how it was corrected.

    The advert's own pay period counts, weekly and monthly pay included. A stated salary out of bounds may have been given
    in thousands or in cents; if neither makes it plausible, ``yearly_salary`` is null and the row 'unresolved'.
    """
    _, mid, _ = salary_range(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    period = F.upper("compensation_type")
    factor = reduce(lambda rest, p: F.when(period == p, PERIODS_PER_YEAR[p]).otherwise(rest), PERIODS_PER_YEAR, F.lit(1))
    stated = F.col("stated_salary")
    readings = {"none": stated, "thousands": stated * 1000, "hundredfold": stated / 100}
    first = F.coalesce(*[F.when(salary.between(LOWEST, HIGHEST), F.struct(salary.alias("salary"), F.lit(name).alias("name")))
                         for name, salary in readings.items()])
    return (raw.where(mid.isNotNull()).select(ROW, "job_id", (mid * factor).cast("double").alias("stated_salary"))
            .withColumn("_first", first)
            .select(ROW, "job_id", "stated_salary", F.col("_first.salary").alias("yearly_salary"),
                    F.coalesce("_first.name", F.lit("unresolved")).alias("correction")))
