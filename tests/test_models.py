"""Model invariants on a small made-up posting set where the title decides the pay type."""

import json
import statistics
import threading

import pytest
from pyspark.sql import functions as F

from wagescope.operators import curation
from wagescope.operators import features as feat
from wagescope.operators.predictions import salary_model_metrics, validate_predictions
from wagescope.plans import modelling
from wagescope.plans.modelling import Training


def _postings(spark, n=240):
    rows = []
    titles = [("Nurse", "Hourly", 40), ("Engineer", "Yearly", 150000), ("Analyst", "Yearly", 80000),
              ("Cashier", "Hourly", 15)]
    for i in range(n):
        title, pay, base = titles[i % 4]
        rows.append((i + 1, title, "Senior" if i % 3 == 0 else "Mid", "Austin" if i % 2 else "Reno",
                     pay, base + (i % 10) * (1 if pay == "Hourly" else 1000), "Tech" if i % 5 else None,
                     "On-site", i))
    return spark.createDataFrame(rows, "PostingID long, JobTitle string, RoleLevel string, Location string, "
                                       "CompensationType string, SalaryMid long, Industry string, "
                                       "RemoteType string, _row long")


def _skills(spark, n=240):
    rows = [(i + 1, s, 2 * i + k) for i in range(n) for k, s in enumerate(["Scheduling", "Shift Scheduling"][: i % 3])]
    return spark.createDataFrame(rows, "PostingID long, Skills string, _row long")


@pytest.fixture(scope="module")
def assembled(spark):
    table = feat.cap_salary(feat.prepare_features(_postings(spark), _skills(spark)))
    codes = {c: t.cache() for c, t in feat.fit_all_category_codes(table).items()}
    return feat.assemble_features(feat.apply_category_codes(table, codes)).cache(), codes


def test_features(spark, assembled):
    df, _ = assembled
    row = df.where("PostingID = 3").first()                # two skills listed
    assert row["present_skills"] == ["Scheduling", "Shift Scheduling"]
    only_shift = df.where("PostingID = 2").first()          # lists only "Scheduling"
    assert only_shift["present_skills"] == ["Scheduling"]
    assert len(row["features"]) == 5 + 2
    assert df.select(F.min(F.size("features"))).first()[0] == 7
    codes = {r["JobTitle"]: r["JobTitle_Encoded"] for r in df.select("JobTitle", "JobTitle_Encoded").distinct().collect()}
    assert codes == {"Analyst": 0, "Cashier": 1, "Engineer": 2, "Nurse": 3}


def test_splits_are_reproducible_and_sized(spark, assembled):
    df, _ = assembled
    a = {r["PostingID"]: r["split"] for r in feat.train_test_split(df).collect()}
    b = {r["PostingID"]: r["split"] for r in feat.train_test_split(df.repartition(7)).collect()}
    assert a == b
    n = len(a)
    assert abs(sum(v == "test" for v in a.values()) - 0.2 * n) <= max(5, 3 * (0.16 * n) ** 0.5)
    strat = feat.stratified_split(df).groupBy("CompensationType", "label").agg(
        F.count("*").alias("m"), F.count_if(F.col("split") == "test").alias("t")).collect()
    assert sorted((r["CompensationType"], r["label"]) for r in strat) == [("Hourly", 0), ("Yearly", 1)]
    for r in strat:
        assert abs(r["t"] - 0.2 * r["m"]) < 1


def test_training_rows_lie_in_few_partitions(spark):
    """Each partition sends statistics of every tree node."""
    rows = spark.range(20_000).selectExpr("id as _row", "'train' as split")
    assert Training._training_rows(rows).rdd.getNumPartitions() == 1


def test_many_training_rows_still_lie_in_few_partitions(spark):
    rows = spark.range(150_000).selectExpr("id as _row", "'train' as split")
    assert Training._training_rows(rows).rdd.getNumPartitions() == 1


def test_unseen_categories_score(spark, assembled):
    df, codes = assembled
    fresh = feat.apply_category_codes(
        df.drop(*[feat.encoded_name(c) for c in feat.CATEGORY_COLUMNS], "features", "feature_vector")
        .withColumn("JobTitle", F.lit("Astronaut")), codes)
    assert fresh.where(F.col("JobTitle_Encoded") != feat.UNSEEN_CODE).count() == 0


def test_capping_keeps_rows(spark):
    df = spark.createDataFrame([(1, 5000, "Yearly"), (2, 600000, "Yearly"), (3, None, "Yearly"), (4, 30, "Hourly")],
                               "PostingID long, SalaryMid long, CompensationType string")
    got = feat.cap_salary(feat.annualize_salary(df)).orderBy("PostingID").collect()
    assert [(r["SalaryMid_Normalized_Original"], r["SalaryMid_Normalized"]) for r in got] == [
        (5000, 20000), (600000, 400000), (None, None), (62400, 62400)]


@pytest.fixture
def no_kept_models(tmp_path, monkeypatch):
    """A folder without models, and forests of five small trees."""
    monkeypatch.setattr(modelling, "default_model_dir", lambda *a: str(tmp_path))
    monkeypatch.setattr(Training.__init__, "__defaults__", (5, 4))
    monkeypatch.setattr(modelling._modelled, "__defaults__", (5, 4))


def test_new_postings_are_curated_once(spark, sf0001, tmp_path, no_kept_models, monkeypatch):
    """Scores and the check of the written predictions use the same curated postings."""
    expected = sorted(map(tuple, modelling.train_and_score(spark, sf0001, num_trees=5, max_depth=4).collect()))
    curated = []
    curate = curation.curate_postings_ordered
    monkeypatch.setattr(curation, "curate_postings_ordered", lambda *a, **k: curated.append(1) or curate(*a, **k))
    scored = modelling.score_new_postings(spark, sf0001, output_dir=str(tmp_path / "scored"))
    assert len(curated) == 1 and sorted(map(tuple, scored.collect())) == expected
