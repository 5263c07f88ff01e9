"""Analytics on a six-posting golden table whose answers are worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from wagescope.operators import benchmarking as bench
from wagescope.operators import filters as flt
from wagescope.operators import kpis, predictions, salaries, skills
from wagescope.operators.curation import employer_offers
from wagescope.operators.filters import Filters
from helpers import golden_postings, golden_predictions, golden_skills

NOTHING = Filters(industry="No Such Industry")


@pytest.fixture(scope="module")
def postings(spark):
    return golden_postings(spark).cache()


@pytest.fixture(scope="module")
def skill_rows(spark):
    return golden_skills(spark)


@pytest.fixture(scope="module")
def preds(spark):
    return golden_predictions(spark)


def test_overview_kpis(postings):
    row = kpis.overview_kpis(postings).first().asDict()
    assert row == {"total_jobs": 6, "highest_paying_industry": "Tech", "highest_paying_salary": 90000.0,
                   "average_salary": 92500.0, "average_experience_level": 3.0}
    empty = kpis.overview_kpis(postings, NOTHING).collect()
    assert [tuple(r) for r in empty] == [(0, "N/A", 0.0, 0.0, 0.0)]


def test_salary_summary(postings):
    row = salaries.salary_summary(postings).first().asDict()
    assert row["median"] == 85000.0 and row["percentile_25"] == 55000.0 and row["percentile_75"] == 137500.0
    assert row["average"] == pytest.approx(161671.6667, abs=1e-3) and row["count"] == 6
    assert row["min"] == 25 and row["max"] == 690000
    empty = salaries.salary_summary(postings, NOTHING).first().asDict()
    assert empty["count"] == 0 and empty["median"] is None and empty["average"] is None


def test_salary_insights_kpis(postings, skill_rows):
    row = kpis.salary_insights_kpis(postings, skill_rows).first().asDict()
    assert row["median_salary"] == 85000.0 and row["average_salary"] == 92500.0
    assert row["highest_paying_industry"] == "Tech" and row["highest_paying_skill"] == "Project Management"
    assert row["highest_paying_skill_salary"] == 150000.0
    empty = kpis.salary_insights_kpis(postings, skill_rows, NOTHING).collect()
    assert [tuple(r) for r in empty] == [(0.0, 0.0, "N/A", 0.0, "N/A", 0.0)]


def test_salary_by_industry_and_top(postings):
    got = [tuple(r) for r in salaries.salary_by_industry(postings).collect()]
    assert got == [("Tech", 70000.0, 90000.0, 50000, 150000, 3), ("Health", 50015.0, 50015.0, 30, 100000, 2)]
    assert [r[0] for r in salaries.top_industries(postings, n=1).collect()] == ["Tech"]
    assert salaries.highest_paying_industry(postings, NOTHING).count() == 0


def test_salary_by_level_order_and_filters(postings):
    got = [r["RoleLevel"] for r in salaries.salary_by_experience_level(postings).collect()]
    assert got == ["Junior", "Mid", "Senior"]
    hourly = salaries.salary_by_role(postings, Filters(compensation_type="Hourly")).collect()
    assert [(r["JobTitle"], r["count"]) for r in hourly] == [("Junior Nurse", 1)]
    assert salaries.salary_by_location(postings, Filters(experience_level="")).count() == 2


def test_salary_distribution_right_closed_bands(postings, spark):
    got = [r["count"] for r in salaries.salary_distribution(postings).collect()]
    assert got == [1, 1, 1, 0, 1, 0, 0, 0, 0, 0]
    edge = postings.limit(1).withColumn("SalaryMid", F.lit(50000).cast("long"))
    assert [r["count"] for r in salaries.salary_distribution(edge).collect()][:2] == [1, 0]
    assert [r["count"] for r in salaries.salary_distribution(postings, NOTHING).collect()] == [0] * 10


def test_salary_trends(postings):
    got = [(r["YearMonth"], r["average"], r["count"]) for r in salaries.salary_trends(postings).collect()]
    assert got == [("2024-01", 60000.0, 2), ("2024-02", 75015.0, 2), ("2024-04", 350000.0, 2)]
    per = salaries.industry_monthly_trends(postings).collect()
    assert [(r["Industry"], r["YearMonth"], r["count"]) for r in per] == [
        ("Health", "2024-02", 1), ("Health", "2024-04", 1), ("Tech", "2024-01", 2), ("Tech", "2024-02", 1)]


def test_dashboard_cube_matches_summary(postings):
    cube = salaries.dashboard_cube(postings)
    total = cube.where(F.col("industry").isNull() & F.col("experience_level").isNull()
                       & F.col("compensation_type").isNull()).collect()
    assert len(total) == 1 and total[0]["count"] == 6 and total[0]["median"] == 85000.0
    tech_mid = cube.where((F.col("industry") == "Tech") & (F.col("experience_level") == "Mid")
                          & F.col("compensation_type").isNull()).first()
    assert tech_mid["count"] == 2 and tech_mid["median"] == 60000.0
    # the null industry of posting 6 only counts under 'any'
    assert cube.where(F.col("industry").isNull()).agg(F.max("count")).first()[0] == 6
    for r in cube.collect():
        f = Filters(r["industry"], r["experience_level"], r["compensation_type"])
        assert salaries.salary_summary(postings, f).first()["count"] == r["count"]


def test_approximations(postings):
    approx = salaries.approx_salary_summary(postings).first()
    assert approx["count"] == 6 and approx["median"] in (70000.0, 100000.0)
    jobs = {r["Industry"]: r["jobs"] for r in salaries.approx_total_jobs(postings).collect()}
    assert jobs == {None: 6, "Tech": 3, "Health": 2}
    assert salaries.approx_total_jobs(postings, NOTHING).count() == 0


def test_experience_score_and_distinct_values(postings):
    assert salaries.experience_score(postings).first()[0] == 3.0
    assert salaries.experience_score(postings, NOTHING).first()[0] == 0.0
    assert [r[0] for r in flt.distinct_industries(postings).collect()] == ["Health", "Tech"]
    assert [r[0] for r in flt.distinct_compensation_types(postings.limit(0)).collect()] == ["Hourly", "Yearly"]


def test_list_postings_dates(postings):
    got = flt.list_postings(postings, date_from="2024-01-31", date_to=datetime.date(2024, 2, 10))
    assert sorted(r["PostingID"] for r in got.collect()) == [2, 3, 4]


def test_skills(postings, skill_rows):
    top = [tuple(r) for r in skills.top_skills(postings, skill_rows).collect()]
    assert top[0] == ("Sales", 3, 60000.0)
    assert [r["rank"] for r in skills.ranked_skills(postings, skill_rows).collect()] == [1, 2, 3]
    assert skills.top_skills(postings, skill_rows, NOTHING).count() == 0
    lists = {r["PostingID"]: r["AllSkills"] for r in skills.posting_skill_lists(postings, skill_rows).collect()}
    assert lists[1] == "Sales,Sales" and lists[4] is None
    assert [r[0] for r in skills.skill_vocabulary(skill_rows).collect()] == [
        "Management", "Project Management", "Sales"]


def test_benchmarking_and_estimates(spark, postings):
    offers = employer_offers(postings)
    assert offers.count() == 4
    got = {r["Role"]: r.asDict() for r in bench.benchmarking(offers, postings).collect()}
    analyst = got["Analyst"]
    assert analyst["SalaryOffer"] == 50000 and analyst["market_median"] == 70000.0
    assert (analyst["market_p25"], analyst["market_p75"]) == (60000.0, 335000.0)
    assert analyst["GapPct"] == pytest.approx(-28.5714, abs=1e-3)
    assert analyst["MarketPercentile"] == pytest.approx(33.3333, abs=1e-3)
    for role in ("Senior Engineer", "Junior Nurse", "Lead Nurse"):
        assert got[role]["Gap"] == 0 and got[role]["MarketPercentile"] == 100.0
    subs = spark.createDataFrame(
        [(1, "Analyst", "Austin", 70000), (2, "Analyst", "Austin", 10), (3, "Astronaut", "Moon", 1),
         (4, "Analyst", "Austin", None), (5, None, "Austin", 5)],
        "offer_id long, role string, location string, salary_offer long")
    many = {r["offer_id"]: r for r in bench.benchmark_offer_submissions(subs, postings).collect()}
    assert many[1]["MarketPercentile"] == pytest.approx(66.6667, abs=1e-3)
    assert many[2]["MarketPercentile"] == 0.0
    assert many[3]["count"] is None and many[3]["MarketPercentile"] is None
    assert many[4]["market_median"] == 70000.0 and many[4]["Gap"] is None
    assert many[5]["count"] is None
    requests = spark.createDataFrame([(1, "Analyst", "Austin", "Mid"), (2, "Astronaut", "Nowhere", "Mid"),
                                      (3, None, None, None)],
                                     "request_id long, job_title string, location string, role_level string")
    est = {r["request_id"]: r["predicted_salary"] for r in bench.estimate_salary(requests, postings).collect()}
    assert est == {1: 70000.0, 2: 85000.0, 3: 85000.0}


def test_prediction_analytics(postings, preds):
    acc = predictions.prediction_accuracy(preds, postings).first().asDict()
    assert acc["mae"] == pytest.approx(41666.6667, abs=1e-3) and acc["count"] == 6
    assert acc["mape"] == pytest.approx(16.7186, abs=1e-3) and acc["r2"] == pytest.approx(0.8209, abs=1e-3)
    assert [tuple(r) for r in predictions.prediction_accuracy(preds, postings, NOTHING).collect()] == \
        [(0.0, 0.0, 0.0, 0)]
    gaps = [r.asDict() for r in predictions.prediction_gaps(preds, postings).collect()]
    assert [g["Industry"] for g in gaps] == ["Health", "Tech"]
    assert gaps[0]["Gap"] == 10000.0 and gaps[0]["Category"] == "Overpaying" and gaps[0]["RoleLevel"] == "Junior"
    assert gaps[1]["GapPct"] == pytest.approx(-11.1111, abs=1e-3) and gaps[1]["Category"] == "Underpaying"
    counts = [tuple(r) for r in predictions.gap_category_counts(predictions.prediction_gaps(preds, postings)).collect()]
    assert counts == [("Overpaying", 1), ("Competitive", 0), ("Underpaying", 1)]
    assert predictions.prediction_gaps(preds, postings, NOTHING).count() == 0
    k = kpis.prediction_kpis(postings, preds).first()
    assert k["predicted_salary"] == pytest.approx(88480.0)
    resid = predictions.prediction_residuals(preds, postings).collect()
    assert [r["postingId"] for r in resid] == [4, 1, 2, 5, 3]          # 6 is out of bounds
    assert [r["band"] for r in resid] == ["actual_above", "near", "near", "actual_above", "near"]
    check = predictions.validate_predictions(preds, postings).first()
    assert check["passed"] and check["unknown_ids"] == 0


def test_prediction_accuracy_single_row_r2_is_zero(postings, preds):
    one = predictions.prediction_accuracy(preds.where("PostingID = 1"), postings).first()
    assert one["r2"] == 0.0 and one["count"] == 1


def test_filter_on_pay_type_for_predictions(postings, preds):
    hourly = predictions.list_predictions(preds, postings, Filters(compensation_type="Hourly"))
    assert [r["PostingID"] for r in hourly.collect()] == [4]


def test_exact_median_interpolates(spark, postings):
    four = postings.where("_row < 4").select(
        *[c for c in postings.columns if c != "SalaryMid"],
        F.element_at(F.array(*[F.lit(v) for v in (1, 2, 4, 10)]), F.col("_row").cast("int") + 1)
        .cast("long").alias("SalaryMid"))
    assert sorted(r["SalaryMid"] for r in four.collect()) == [1, 2, 4, 10]
    assert salaries.salary_summary(four).first()["median"] == 3.0
