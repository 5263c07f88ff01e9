"""Vacancies: adverts that an employer posts again for the same job, counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ROW

JOB = ["company_id", "JobTitle", "Location"]
#: An advert posted at most so many days after the one before it continues its vacancy.
MAX_DAYS_BETWEEN = 30


def vacancy_adverts(postings: DataFrame) -> DataFrame:
    """Every advert (PostingID) with its vacancy_id, employer, title, location and date.

    ``postings`` are curated postings with company_id and ``_row``. Of an advert delivered several times the first
    delivery counts. Adverts of one employer, title and location belong together while none is posted
    more than ``MAX_DAYS_BETWEEN`` days after the one before it; the smallest PostingID names the vacancy. Adverts
    of unknown employers stand alone. Adverts are first counted by day, so the
    window sorts days, however many adverts an employer posts.
    """
    adverts = (postings.groupBy("PostingID").agg(F.min_by(F.struct(*JOB, "PostedDate"), ROW).alias("_first"))
               .select("PostingID", "_first.*"))
    days = adverts.where("company_id is not null").groupBy(*JOB, "PostedDate").agg(F.min("PostingID").alias("_id"))
    by_day = Window.partitionBy(*JOB).orderBy("PostedDate")
    starts = F.date_diff("PostedDate", F.lag("PostedDate").over(by_day)) > MAX_DAYS_BETWEEN
    vacancies = (days.withColumn("_starts", F.when(starts, 1).otherwise(0))
                 .withColumn("_vacancy", F.sum("_starts").over(by_day))
                 .withColumn("_id", F.min("_id").over(Window.partitionBy(*JOB, "_vacancy")))
                 .select(*JOB, "PostedDate", "_id"))
    return (adverts.join(vacancies, [*JOB, "PostedDate"], "left")
            .select("PostingID", F.coalesce("_id", "PostingID").alias("vacancy_id"), *JOB, "PostedDate"))


def vacancies(adverts: DataFrame) -> DataFrame:
    """One row per vacancy of :func:`vacancy_adverts`, with its first and last date and its number of adverts."""
    return (adverts.groupBy("vacancy_id")
            .agg(*[F.max(c).alias(c) for c in JOB], F.min("PostedDate").alias("first_posted"),
                 F.max("PostedDate").alias("last_posted"), F.count(F.lit(1)).alias("adverts")))
