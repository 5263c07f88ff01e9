"""Queries whose exact output is open, checked against their stated tolerances on sf0.01."""

import math

import pytest
from pyspark.sql import functions as F

from wagescope.plans import analytics, inputs, modelling


def _ranked_values(postings, keys):
    groups = {}
    for r in postings.select(*keys, "SalaryMid").collect():
        groups.setdefault(tuple(r[k] for k in keys), []).append(r["SalaryMid"])
    return {k: sorted(v) for k, v in groups.items()}


def _within_rank_tolerance(value, ordered, q):
    c = len(ordered)
    lo = ordered[math.floor(max(0.0, q - 0.01) * (c - 1))]
    hi = ordered[math.ceil(min(1.0, q + 0.01) * (c - 1))]
    return lo <= value <= hi


def test_approx_market_stats_within_rank_tolerance(spark, sf001):
    exact = {(r["JobTitle"], r["Location"]): r for r in analytics.market_stats(spark, sf001).collect()}
    approx = analytics.approx_market_stats(spark, sf001).collect()
    groups = _ranked_values(inputs.postings(spark, sf001), ["JobTitle", "Location"])
    assert len(approx) == len(exact)
    for r in approx:
        key = (r["JobTitle"], r["Location"])
        assert r["count"] == exact[key]["count"] and r["market_avg"] == exact[key]["market_avg"]
        for q, col in ((0.25, "market_p25"), (0.5, "market_median"), (0.75, "market_p75")):
            assert _within_rank_tolerance(r[col], groups[key], q)


def test_approx_salary_summary_within_rank_tolerance(spark, sf001):
    row = analytics.approx_salary_summary(spark, sf001).first()
    exact = analytics.salary_summary(spark, sf001).first()
    ordered = sorted(r[0] for r in inputs.postings(spark, sf001).select("SalaryMid").collect())
    assert (row["count"], row["min"], row["max"]) == (exact["count"], exact["min"], exact["max"])
    for q, col in ((0.25, "percentile_25"), (0.5, "median"), (0.75, "percentile_75")):
        assert _within_rank_tolerance(row[col], ordered, q)


def test_approx_total_jobs_within_five_percent(spark, sf001):
    postings = inputs.postings(spark, sf001)
    exact = {r["Industry"]: r["n"] for r in postings.where(
        F.col("Industry").isNotNull() & ~F.col("Industry").isin("Unknown", "nan"))
        .groupBy("Industry").agg(F.count_distinct("PostingID").alias("n")).collect()}
    exact[None] = postings.select("PostingID").distinct().count()
    got = {r["Industry"]: r["jobs"] for r in analytics.approx_total_jobs(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_normalization_sample_is_reproducible_and_real(spark, sf001):
    first = modelling.normalization_sample(spark, sf001).collect()
    second = modelling.normalization_sample(spark, sf001).collect()
    assert len(first) == 20 and sorted(map(tuple, first)) == sorted(map(tuple, second))
    capped = {tuple(r) for r in modelling.cap_salary(spark, sf001).collect()}
    for r in first:
        assert (r["PostingID"], r["SalaryMid_Normalized_Original"], r["SalaryMid_Normalized"]) in capped


def test_splits_on_real_postings(spark, sf001):
    split = modelling.train_test_split(spark, sf001)
    n = split.count()
    test = split.where("split = 'test'").count()
    assert abs(test - 0.2 * n) <= max(5, 3 * math.sqrt(0.16 * n))
    strat = modelling.stratified_split(spark, sf001).groupBy("CompensationType", "label").agg(
        F.count("*").alias("m"), F.count_if(F.col("split") == "test").alias("t")).collect()
    assert sorted(r["label"] for r in strat) == list(range(len(strat)))
    for r in strat:
        assert abs(r["t"] - 0.2 * r["m"]) < 1


def test_forests_meet_their_acceptance_on_real_postings(spark, sf001, tmp_path):
    training = modelling.Training(spark, sf001)
    salary = training.fit_salary().first()
    from wagescope.operators.features import stratified_split, train_test_split
    marked = train_test_split(training.assembled)
    mean = marked.where("split = 'train'").agg(F.avg("SalaryMid_Normalized")).first()[0]
    baseline = marked.where("split = 'test'").agg(
        F.avg(F.abs(F.col("SalaryMid_Normalized") - F.lit(mean)))).first()[0]
    assert salary["test_mae"] < baseline
    assert salary["train_rows"] + salary["test_rows"] == marked.count()
    pay = training.fit_compensation().first()
    test = stratified_split(training.assembled).where("split = 'test'")
    majority = test.groupBy("CompensationType").count().agg(F.max("count")).first()[0] / test.count()
    assert pay["test_accuracy"] >= 100 * majority - 1
    scored = training.salary_model.transform(training.assembled)
    bounds = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert 20000 <= bounds[0] and bounds[1] <= 400000


def test_small_job_end_to_end(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    predictions = modelling.train_and_score(spark, data_dir, str(tmp_path / "models"), num_trees=10, max_depth=6)
    rows = predictions.collect()
    assert len(rows) == inputs.postings(spark, data_dir).count()
    for r in rows:
        assert r["PredictedSalaryLower"] <= r["PredictedSalary"] <= r["PredictedSalaryUpper"]
        assert 20000 <= r["PredictedSalary"] <= 400000


def test_training_jobs_keep_their_models(spark, data_root, tmp_path):
    import json
    from pyspark.ml.regression import RandomForestRegressionModel
    data_dir = f"{data_root}/sf0.001"
    folder = str(tmp_path / "salary")
    metrics = modelling.train_salary_model(spark, data_dir, folder).first()
    kept = RandomForestRegressionModel.load(f"{folder}/model")
    meta = json.loads(spark.read.text(f"{folder}/metadata").first()[0])
    assert kept.getNumTrees == 100 and meta["metrics"]["test_mae"] == metrics["test_mae"]
    assert len(meta["feature_names"]) == kept.numFeatures
