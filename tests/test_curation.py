"""Curation on small hand-made raw tables, including odd rows."""

import datetime
import os

from pyspark.sql import functions as F

from wagescope import schemas
from wagescope.operators import curation
from wagescope.sources.raw import read_table, with_stored_position
from helpers import raw_postings, table


def _companies(spark):
    rows = [(10, "Acme", "Reno", "CA", "GB", 5), (11, None, None, "ca", None, None),
            (12, "Beta", None, None, "US", 1)]
    return spark.createDataFrame(rows, schemas.COMPANIES)


def _primary(spark):
    links = table(spark, schemas.JOB_INDUSTRIES,
                  [(1, None), (1, 7), (1, 3), (2, 3), (3, None), (1, 7), (4, 99)], ordered=True)
    names = spark.createDataFrame([(7, "Tech"), (3, ""), (5, None)], schemas.INDUSTRY_MAP)
    return curation.primary_industry(links, names)


def test_primary_industry_first_non_null_in_order(spark):
    got = {r["job_id"]: (r["industry_id"], r["Industry"]) for r in _primary(spark).collect()}
    # job 1: null, 7, 3 -> 7; job 2 -> 3 whose name is blank; job 3 only null -> absent; 99 unmapped
    assert got == {1: (7, "Tech"), 2: (3, None), 4: (99, None)}


def test_curate_postings_rules(spark):
    # made-up adverts covering each curation rule
    raw = raw_postings(spark, [
        dict(job_id=1, company_id=10, title="Data Engineer", location="Austin, TX", med_salary=100000.0,
             compensation_type="YEARLY", posted_date="2024-03-04T23:30:00-08:00", work_type="remote"),
        dict(job_id=2, company_id=11, title=None, location="Boise", min_salary=10.0, max_salary=15.0,
             med_salary=0.0, compensation_type="hourly", posted_date="N/A", updated_at="03/05/2024",
             employment_type="Contract", source="Board"),
        dict(job_id=None, company_id=12, title="Intern", location=None, max_salary=50.0,
             compensation_type="MONTHLY", posted_date="2024-13-45", work_type="Hybrid"),
        dict(job_id=4, company_id=None, title="nan", med_salary=-1.0),              # dropped
        dict(job_id=1, company_id=10, title="Data Engineer", location="Austin, TX", med_salary=100000.0,
             compensation_type="YEARLY", posted_date="2024-03-04T23:30:00-08:00", work_type="remote"),
    ])
    out = curation.curate_postings(raw, _companies(spark), _primary(spark))
    assert out.columns == schemas.POSTING_COLUMNS
    rows = sorted(out.collect(), key=lambda r: (r["PostingID"], r["JobTitle"]))
    assert len(rows) == 4                                                    # repeat kept, unsalaried dropped
    first = rows[0].asDict()
    assert first["JobTitle"] == "Data Engineer" and first["Location"] == "Reno" and first["City"] == "Reno"
    assert first["Region"] == "West" and first["Country"] == "GB" and first["Company"] == "Acme"
    assert (first["SalaryMin"], first["SalaryMid"], first["SalaryMax"]) == (85000, 100000, 114999)
    assert first["PostedDate"] == datetime.date(2024, 3, 4) and first["RemoteType"] == "Remote"
    assert first["Industry"] == "Tech" and first["CompensationType"] == "Yearly"
    second = rows[2].asDict()
    assert second["PostingID"] == 2 and second["JobTitle"] == "Unknown" and second["Location"] == "Boise"
    assert second["Region"] == "East" and second["Company"] == "Unknown Company"
    assert (second["SalaryMin"], second["SalaryMid"], second["SalaryMax"]) == (10, 12, 15)
    assert second["PostedDate"] == datetime.date(2024, 3, 5) and second["CompensationType"] == "Hourly"
    assert second["EmploymentType"] == "Contract" and second["Source"] == "Board"
    null_key = rows[3].asDict()
    assert null_key["PostingID"] == 3                                        # _row 2 + 1
    assert null_key["JobTitle"] == "Intern" and null_key["RoleLevel"] == "Junior"
    assert null_key["Location"] == "Unknown" and null_key["CompensationType"] == "Yearly"
    assert null_key["PostedDate"] == datetime.date(2024, 1, 1) and null_key["RemoteType"] == "Hybrid"
    assert (null_key["SalaryMin"], null_key["SalaryMid"], null_key["SalaryMax"]) == (42, 50, 50)


def test_curate_skills_semi_join_and_names(spark):
    postings = spark.createDataFrame([(1,), (1,), (2,)], "PostingID long")
    links = table(spark, schemas.JOB_SKILLS,
                  [(1, "SCHD"), (1, "SCHD"), (2, " schd"), (3, "SCHD"), (2, "XX")], ordered=True)
    names = spark.createDataFrame([("SCHD", "Scheduling")], schemas.SKILL_MAP)
    got = sorted(tuple(r) for r in curation.curate_skills(links, names, postings).collect())
    assert got == [(1, "Scheduling"), (1, "Scheduling"), (2, " schd"), (2, "XX")]


def test_employer_offers_take_first_posting_in_raw_order(spark):
    d = datetime.date(2024, 1, 1)
    rows = [("A", "X", 300, "Yearly", d, 2), ("A", "X", 100, "Hourly", d, 0), ("A", "Y", 50, "Yearly", d, 1)]
    df = spark.createDataFrame(rows, "JobTitle string, Location string, SalaryMid long, "
                                     "CompensationType string, PostedDate date, _row long")
    got = sorted(tuple(r) for r in curation.employer_offers(df).collect())
    assert got == [("A", "X", 100, "Hourly", d, "Active"), ("A", "Y", 50, "Yearly", d, "Active")]


def test_stored_position_over_files_and_splits(spark, tmp_path):
    path = str(tmp_path / "links")
    rows = [(i, i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "job_id long, industry_id long").repartition(1)
    df.write.option("parquet.block.size", 4096).parquet(path)
    extra = spark.createDataFrame([(5000 + i, 1) for i in range(10)], "job_id long, industry_id long")
    extra.coalesce(1).write.mode("append").parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        scanned = spark.read.schema(schemas.JOB_INDUSTRIES).parquet(path)
        assert scanned.rdd.getNumPartitions() > 1
        got = with_stored_position(scanned).select("job_id", "_row").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    import pyarrow.parquet as pq
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    assert len(files) == 2 and pq.ParquetFile(os.path.join(path, files[0])).num_row_groups + \
        pq.ParquetFile(os.path.join(path, files[1])).num_row_groups > 2
    expected = [j for f in files for j in pq.read_table(os.path.join(path, f))["job_id"].to_pylist()]
    positions = sorted((r["_row"], r["job_id"]) for r in got)
    assert [p for p, _ in positions] == list(range(3010))
    assert [j for _, j in positions] == expected


def test_read_table_uses_declared_schema(spark, sf0001):
    df = read_table(spark, sf0001, "job_postings")
    assert df.schema == schemas.JOB_POSTINGS
    assert df.where(F.col("job_id").isNull()).count() >= 0
