"""Sources and sinks: CSV exports with alternative column names, curated CSV and JSON round trips."""

import json
import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wagescope import schemas
from wagescope.operators import curation
from wagescope.operators.predictions import enrich_predictions
from wagescope.plans import inputs
from wagescope.sources import curated as store
from wagescope.sources.raw_csv import read_csv_table, read_raw_postings_csv
from compare import rows_of


def test_csv_export_with_other_column_names_lands_like_parquet(spark, sf0001, tmp_path):
    frame = pq.read_table(os.path.join(sf0001, "job_postings.parquet")).to_pandas()
    frame = frame.rename(columns={"job_id": "jobId", "title": "job_title", "posted_date": "created_at"})
    # a made-up multi-line description with a quoted comma, for the CSV reader
    frame.loc[0, "description"] = 'Line one, "quoted"\nline two'
    frame["ingested_at"] = frame["ingested_at"].dt.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    folder = tmp_path / "csv"
    folder.mkdir()
    half = len(frame) // 2
    frame.iloc[:half].to_csv(folder / "part-a.csv", index=False)
    frame.iloc[half:].to_csv(folder / "part-b.csv", index=False)
    landed = read_raw_postings_csv(spark, str(folder))
    assert landed.count() == len(frame)
    assert landed.where("_row = 0").first()["description"] == 'Line one, "quoted"\nline two'
    columns = ["job_id", "company_id", "title", "location", "med_salary", "min_salary", "max_salary",
               "compensation_type", "posted_date", "updated_at", "work_type", "employment_type",
               "source", "_row"]
    expected = inputs.landed_postings(spark, sf0001).select(columns)
    assert rows_of(landed.select(columns).toPandas()) == rows_of(expected.toPandas())


def test_city_in_a_csv_export_comes_before_the_employers(spark, tmp_path):
    # made-up adverts: one with its own city, one without
    (tmp_path / "own.csv").write_text("job_id,company_id,location,med_salary,city\n1,7,Ohio,50000,Dayton\n2,7,,60000,\n")
    (tmp_path / "none.csv").write_text("job_id,company_id,location,med_salary\n3,7,Ohio,50000\n")
    companies = spark.createDataFrame([(7, "Ember", "Reno", "NV", "US", 5)], schemas.RAW_TABLES["companies"])
    primary = spark.createDataFrame([], "job_id long, industry_id long, Industry string")
    for name, expected in (("own", {1: "Dayton", 2: "Reno"}), ("none", {3: "Reno"})):
        landed = read_raw_postings_csv(spark, str(tmp_path / f"{name}.csv"))
        curated = curation.curate_postings_ordered(landed, companies, primary)
        assert {r["PostingID"]: r["Location"] for r in curated.collect()} == expected


def test_csv_lookup_table(spark, tmp_path):
    path = tmp_path / "industries.csv"
    # made-up lookup rows, one quoted name with a comma and one blank name
    path.write_text('industry_name,industry_id\n"Ember, Guild",1\n,2\n')
    got = sorted(tuple(r) for r in read_csv_table(spark, str(path), "industry_map").collect())
    assert got == [(1, "Ember, Guild"), (2, None)]


def test_curated_csv_round_trip(spark, sf0001, tmp_path):
    postings = inputs.postings(spark, sf0001)
    path = str(tmp_path / "postings_csv")
    store.write_table(postings, path, fmt="csv")
    back = store.read_curated_csv(spark, path, schemas.POSTINGS)
    assert back.schema == schemas.POSTINGS
    assert rows_of(back.toPandas()) == rows_of(postings.toPandas())


def test_json_export_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, "x")], "a long, b string")
    path = str(tmp_path / "json")
    store.export_json(df, path)
    lines = [json.loads(r[0]) for r in spark.read.text(path).collect()]
    assert sorted(lines, key=lambda d: d["a"]) == [{"a": 1, "b": None}, {"a": 2, "b": "x"}]


def test_enrich_predictions_adds_missing_attributes_once(spark):
    postings = spark.createDataFrame(
        [(1, "Tech", "Mid", "Yearly", 0), (1, "Tech", "Mid", "Yearly", 5), (2, "Health", "Senior", "Hourly", 1)],
        "PostingID long, Industry string, RoleLevel string, CompensationType string, _row long")
    preds = spark.createDataFrame([(1, 100), (2, 200), (3, 300)], "PostingID long, PredictedSalary long")
    got = sorted(tuple(r) for r in enrich_predictions(preds, postings).collect())
    assert got == [(1, 100, "Tech", "Mid", "Yearly"), (2, 200, "Health", "Senior", "Hourly"),
                   (3, 300, None, None, None)]
    with_industry = preds.withColumn("Industry", F.lit("X"))
    assert enrich_predictions(with_industry, postings).columns == [
        "PostingID", "PredictedSalary", "Industry", "RoleLevel", "CompensationType"]




def test_command_line_lists_and_runs(spark, sf0001, tmp_path, capsys):
    from wagescope.__main__ import jobs, main
    assert {"salary_by_industry", "curation_job", "train_and_score", "upsert_postings"} <= set(jobs())
    out = str(tmp_path / "kpis")
    assert main(["overview_kpis", sf0001, "--level", "Senior", "--output", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 1
    top = str(tmp_path / "top")
    assert main(["top_industries", sf0001, "--param", "n=3", "--output", top]) == 0
    assert spark.read.parquet(top).count() == 3
