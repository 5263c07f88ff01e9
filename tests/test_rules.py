"""Golden cases for the row-level rules: salary range, dates, levels, regions, pay types."""

import datetime

import pytest
from pyspark.sql import functions as F

from wagescope.functions import attributes as A
from wagescope.functions.salary import annualized, clipped, salary_range
from wagescope.sources.raw import MISSING_TOKENS, null_missing


def _range(spark, med, low, high):
    df = spark.createDataFrame([(med, low, high)], "med double, low double, high double")
    smin, smid, smax = salary_range(F.col("med"), F.col("low"), F.col("high"))
    return tuple(df.select(smin, smid, smax).first())


@pytest.mark.parametrize("med, low, high, expected", [
    (100000.0, None, None, (85000, 100000, 114999)),   # doubles, truncated toward zero
    (0.0, 10.0, 15.0, (10, 12, 15)),                   # zero median does not count
    (None, None, 50.0, (42, 50, 50)),
    (None, 30.0, None, (30, 30, 34)),
    (-1.0, None, None, (None, None, None)),            # negative: no usable salary
    (float("nan"), float("nan"), 70.0, (59, 70, 70)),  # NaN never counts
    (None, 90000.0, 60000.0, (90000, 75000, 60000)),   # swapped bounds pass through
])
def test_salary_range(spark, med, low, high, expected):
    assert _range(spark, med, low, high) == expected


@pytest.mark.parametrize("text, expected", [
    ("2024-03-04", datetime.date(2024, 3, 4)),
    ("2024-03-04T23:30:00-08:00", datetime.date(2024, 3, 4)),
    ("2024-03-04T23:30:00Z", datetime.date(2024, 3, 4)),
    ("2024-03-04 23:30:00", datetime.date(2024, 3, 4)),
    ("2024-03-04T23:30", datetime.date(2024, 3, 4)),
    ("03/04/2024", datetime.date(2024, 3, 4)),
    ("2024-13-45", None),
    ("2024-02-30", None),
    ("TBD", None),
    ("not a date", None),
    ("yesterday", None),
    ("2024-03-04x", None),
    (None, None),
])
def test_parse_written_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(A.parse_written_date(F.col("t"))).first()[0] == expected


def test_posted_date_fallbacks(spark):
    rows = [("junk", "2024-05-06"), ("junk", None), (None, "05/07/2024"), ("2023-01-02", "2024-05-06")]
    df = spark.createDataFrame(rows, "p string, u string")
    got = [r[0] for r in df.select(A.posted_date(F.col("p"), F.col("u"))).collect()]
    assert got == [datetime.date(2024, 5, 6), datetime.date(2024, 1, 1),
                   datetime.date(2024, 5, 7), datetime.date(2023, 1, 2)]


@pytest.mark.parametrize("title, level", [
    ("Senior Associate", "Senior"),
    ("Classroom Teacher", "Senior"),       # "classroom" contains "sr"
    ("International Analyst", "Junior"),   # 'intern' inside 'international'
    ("Sr. Engineer", "Senior"),
    ("Jr Developer", "Junior"),
    ("Data Engineer", "Mid"),
    ("LEAD NURSE", "Senior"),
])
def test_role_level(spark, title, level):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(A.role_level(F.col("t"))).first()[0] == level


def test_region_pay_type_and_remote(spark):
    rows = [("CA", "HOURLY", "Remote"), ("ca", "hourly", "HYBRID work"), (None, None, None),
            ("WA", " HOURLY", "FULL_TIME")]
    df = spark.createDataFrame(rows, "s string, c string, w string")
    got = df.select(A.region(F.col("s")), A.compensation_type(F.col("c")),
                    A.remote_type(F.col("w"))).collect()
    assert [tuple(r) for r in got] == [
        ("West", "Hourly", "Remote"), ("East", "Hourly", "Hybrid"),
        ("East", "Yearly", "On-site"), ("West", "Yearly", "On-site")]


def test_annualize_and_clip(spark):
    rows = [(30, "Hourly"), (5000, "Monthly"), (900, "Weekly"), (70000, None)]
    df = spark.createDataFrame(rows, "x long, t string")
    yearly = [r[0] for r in df.select(annualized(F.col("x"), F.col("t"))).collect()]
    assert yearly == [62400, 60000, 900, 70000]
    capped = spark.createDataFrame([(5000,), (600000,), (None,), (20000,)], "x long")
    assert [r[0] for r in capped.select(clipped(F.col("x"), 20000, 400000)).collect()] == \
        [20000, 400000, None, 20000]


def test_missing_tokens_become_null(spark):
    from pyspark.sql.types import StringType
    values = MISSING_TOKENS + [" nan", "Nan", "NA ", "value"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(null_missing(F.col("s"), StringType())).collect()]
    assert got == [None] * len(MISSING_TOKENS) + [" nan", "Nan", "NA ", "value"]


def test_experience_score(spark):
    levels = ["Entry", "Junior", "Mid", "Senior", "Lead", "Executive", "Principal", "Other", None]
    df = spark.createDataFrame([(v,) for v in levels], "l string")
    assert [r[0] for r in df.select(A.experience_score(F.col("l"))).collect()] == [1, 1, 3, 4, 4, 5, 5, 3, 3]
