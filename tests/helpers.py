"""Builders of small hand-made tables for the tests (all content is made up)."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wagescope import schemas
from wagescope.schemas import ROW
from wagescope.sources.raw import land_postings

RAW_FIELDS = schemas.JOB_POSTINGS.fieldNames()


def raw_postings(spark, rows):
    """Landed adverts from dicts (missing fields are null); ``_row`` is the list position."""
    ts = datetime.datetime(2024, 1, 1, 12, 0, 0)
    data = []
    for i, row in enumerate(rows):
        full = {f: row.get(f) for f in RAW_FIELDS}
        if full["ingested_at"] is None:
            full["ingested_at"] = ts
        data.append(tuple(full[f] for f in RAW_FIELDS) + (i,))
    schema = with_row(schemas.JOB_POSTINGS)
    return land_postings(spark.createDataFrame(data, schema))


def with_row(schema):
    """A copy of ``schema`` with ``_row`` appended (StructType.add would change it in place)."""
    return StructType(list(schema.fields) + [StructField(ROW, LongType(), True)])


def table(spark, schema, rows, ordered=False):
    if ordered:
        schema = with_row(schema)
        rows = [tuple(r) + (i,) for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, schema)


def golden_postings(spark):
    """Six curated postings with known statistics (with _row and industry_id)."""
    d = datetime.date
    rows = [
        (1, "Analyst", "Mid", "Austin", "Yearly", 50000, d(2024, 1, 15), "Tech", 0, 5),
        (2, "Analyst", "Mid", "Austin", "Yearly", 70000, d(2024, 1, 31), "Tech", 1, 5),
        (3, "Senior Engineer", "Senior", "Seattle", "Yearly", 150000, d(2024, 2, 1), "Tech", 2, 5),
        (4, "Junior Nurse", "Junior", "Austin", "Hourly", 30, d(2024, 2, 10), "Health", 3, 7),
        (5, "Lead Nurse", "Senior", "Austin", "Yearly", 100000, d(2024, 4, 1), "Health", 4, 7),
        (6, "Analyst", "Mid", "Austin", "Yearly", 600000, d(2024, 4, 2), None, 5, None),
    ]
    df = spark.createDataFrame(rows, "PostingID long, JobTitle string, RoleLevel string, Location string, "
                                     "CompensationType string, SalaryMid long, PostedDate date, "
                                     "Industry string, _row long, industry_id long")
    return df.select(
        "PostingID", "JobTitle", "RoleLevel", F.lit("Acme").alias("Company"), "Location",
        F.lit("US").alias("Country"), F.lit("East").alias("Region"), F.col("Location").alias("City"),
        F.lit("Full-time").alias("EmploymentType"), "CompensationType",
        (F.col("SalaryMid") * 0.85).cast("long").alias("SalaryMin"),
        (F.col("SalaryMid") * 1.15).cast("long").alias("SalaryMax"), "SalaryMid", "PostedDate",
        F.lit("LinkedIn").alias("Source"), F.lit("On-site").alias("RemoteType"), "Industry",
        "_row", "industry_id")


def golden_skills(spark):
    rows = [(1, "Sales"), (1, "Sales"), (2, "Sales"), (3, "Project Management"), (5, "Management")]
    return spark.createDataFrame([r + (i,) for i, r in enumerate(rows)],
                                 "PostingID long, Skills string, _row long")


def golden_predictions(spark):
    """Predictions for the six golden postings (made up for the tests)."""
    rows = [(1, 60000, 50000, "Tech", "Mid", 0), (2, 80000, 70000, "Tech", "Mid", 1),
            (3, 160000, 150000, "Tech", "Senior", 2), (4, 52400, 62400, "Health", "Junior", 3),
            (5, 90000, 100000, "Health", "Senior", 4), (6, 400000, 600000, None, "Mid", 5)]
    df = spark.createDataFrame(rows, "PostingID long, PredictedSalary long, ActualSalaryYearly long, "
                                     "Industry string, RoleLevel string, _row long")
    return df.select(
        "PostingID", "PredictedSalary",
        F.floor(F.col("PredictedSalary") * 0.9).alias("PredictedSalaryLower"),
        F.floor(F.col("PredictedSalary") * 1.1).alias("PredictedSalaryUpper"),
        "ActualSalaryYearly", "Industry", "RoleLevel", F.lit("Yearly").alias("PredictedCompType"),
        F.lit(0.9).alias("PredictedCompTypeConfidence"), F.lit(0.9).alias("ConfidenceScore"),
        F.lit(1.0).alias("ModelVersion"), "_row")
