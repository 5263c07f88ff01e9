"""Queries read only the tables they need, and checks and filters act on the right rows."""

import pytest
from pyspark.sql import functions as F

from wagescope.operators import predictions
from wagescope.operators.features import dense_ranks
from wagescope.operators.filters import Filters
from wagescope.plans import analytics, modelling
from wagescope.sources import raw as rawsrc

ADVERTS_ONLY = [
    analytics.salary_summary, analytics.approx_salary_summary, analytics.salary_trends, analytics.salary_distribution,
    analytics.compensation_distribution, analytics.distinct_compensation_types, modelling.annualize_salary,
    modelling.cap_salary, modelling.normalization_counts, modelling.capping_profile, modelling.normalization_sample,
    modelling.train_test_split, modelling.stratified_split]
NO_EMPLOYERS = [
    analytics.salary_by_industry, analytics.top_industries, analytics.highest_paying_industry,
    analytics.industry_monthly_trends, analytics.approx_total_jobs, analytics.annualized_salary_by_industry,
    analytics.distinct_industries]


def _files(df):
    return {name.split("/")[-1].split(".")[0] for name in df.inputFiles()}


@pytest.mark.parametrize("query", ADVERTS_ONLY, ids=lambda q: q.__name__)
def test_reads_adverts_only(spark, sf0001, query):
    assert _files(query(spark, sf0001)) == {"job_postings"}


@pytest.mark.parametrize("query", NO_EMPLOYERS, ids=lambda q: q.__name__)
def test_reads_no_employers(spark, sf0001, query):
    assert "companies" not in _files(query(spark, sf0001))


def test_filters_bring_their_tables_back(spark, sf0001):
    got = analytics.salary_summary(spark, sf0001, Filters(industry="Tech", experience_level="Senior"))
    assert {"companies", "job_industries"} <= _files(got) and got.collect()


def test_listing_judges_each_version_by_its_own_row(spark):
    postings = spark.createDataFrame(
        [(7, 0, "Hourly"), (7, 1, "Yearly")], "PostingID long, _row long, CompensationType string")
    rows = [(7, 50000, 45000, 55000, 52000, k) for k in (0, 1)]
    preds = spark.createDataFrame(rows, "PostingID long, PredictedSalary long, PredictedSalaryLower long, "
                                        "PredictedSalaryUpper long, ActualSalaryYearly long, _row long")
    for name in predictions.PREDICTION_COLUMNS:
        if name not in preds.columns:
            preds = preds.withColumn(name, F.lit("x"))
    for kind in ("Hourly", "Yearly"):
        assert predictions.list_predictions(preds, postings, Filters(compensation_type=kind)).count() == 1


@pytest.mark.parametrize("emptied", ["job_postings", "job_skills"])
def test_training_stops_on_missing_inputs(spark, sf0001, tmp_path, emptied):
    for name in ("companies", "job_postings", "job_industries", "industry_map", "job_skills", "skill_map"):
        table = rawsrc.read_table(spark, sf0001, name)
        (table.limit(0) if name == emptied else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (modelling.train_and_score, modelling.train_salary_model, modelling.train_compensation_model):
        with pytest.raises(modelling.InputCheckFailed):
            job(spark, str(tmp_path))


def test_ranks_do_not_need_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = dense_ranks(spark.range(300_000).select(F.sha1(F.col("id").cast("string")).alias("v")), "v", "r", 8)
        assert tuple(ranks.agg(F.min("r"), F.max("r"), F.count_distinct("r")).first()) == (0, 299_999, 299_999 + 1)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_named_model_folder_must_hold_models(spark, sf0001, tmp_path):
    with pytest.raises(FileNotFoundError):
        modelling.score_new_postings(spark, sf0001, model_dir=str(tmp_path / "none"))
