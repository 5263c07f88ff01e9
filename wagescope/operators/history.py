"""The pay that a job's advert offered over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.attributes import compensation_type
from ..functions.salary import salary_range
from ..schemas import ROW

PAY_COLUMNS = ["CompensationType", "SalaryMin", "SalaryMid", "SalaryMax"]


def pay_periods(raw: DataFrame) -> DataFrame:
    """One row per job and period in which its advert offered the same pay.

    ``raw`` holds landed adverts. Versions follow each other by ``ingested_at``; of two that arrived at the
    same moment the last stored one counts. A version that repeats the pay of the one before it
    continues its period, so periods have no gaps and pay that returns later starts a new one.
    ``valid_to`` is null for the pay still offered. Adverts without a job_id are left out.
    """
    smin, smid, smax = salary_range(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    pay = F.struct(compensation_type(F.col("compensation_type")).alias("CompensationType"),
                   smin.alias("SalaryMin"), smid.alias("SalaryMid"), smax.alias("SalaryMax"))
    versions = (raw.where(F.col("job_id").isNotNull()).groupBy("job_id", "ingested_at")
                .agg(F.max_by(pay, ROW).alias("pay")))
    order = Window.partitionBy("job_id").orderBy("ingested_at")
    before = F.lag("pay").over(order)
    starts = versions.withColumn("starts", before.isNull() | ~F.col("pay").eqNullSafe(before)).where("starts")
    return starts.select("job_id", F.col("ingested_at").alias("valid_from"),
                         F.lead("ingested_at").over(order).alias("valid_to"), *[F.col(f"pay.{c}") for c in PAY_COLUMNS])
