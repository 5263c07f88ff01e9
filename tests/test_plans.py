"""Physical-plan checks: everything stays JVM-side, no pairing joins, pruning reaches the scan."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from wagescope.operators.filters import Filters
from wagescope.operators import salaries
from wagescope.plans import analytics, curation, inputs, modelling

PLANS = {
    "curate_postings": lambda s, d: inputs.postings(s, d),
    "salary_by_industry": analytics.salary_by_industry,
    "overview_kpis": analytics.overview_kpis,
    "salary_insights_kpis": analytics.salary_insights_kpis,
    "top_skills": analytics.top_skills,
    "benchmarking": analytics.benchmarking,
    "benchmark_offer_submissions": analytics.benchmark_offer_submissions,
    "estimate_salary": analytics.estimate_salary,
    "dashboard_cube": analytics.dashboard_cube,
    "salary_distribution": analytics.salary_distribution,
    "assemble_features": modelling.assemble_features,
    "stratified_split": modelling.stratified_split,
    "curation_counts": curation.salary_coverage,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF",
             "FlatMapGroupsInPandas"]


def _plan(df):
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_or_pairing_join(spark, sf0001, name):
    text = _plan(PLANS[name](spark, sf0001))
    for node in FORBIDDEN:
        assert node not in text, f"{name} uses {node}"
    # The only nested-loop join allowed attaches a one-row aggregate to every row.
    for line in text.splitlines():
        if "BroadcastNestedLoopJoin" in line and not line.strip().startswith("("):
            assert "LeftOuter BuildRight" in line, line


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = _plan(analytics.salary_trends(spark, sf0001))
    schemas = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all("description" not in line for line in schemas)


def test_filter_reaches_scan_of_curated_table(spark, tmp_path, sf0001):
    path = str(tmp_path / "postings")
    curation.curate_postings(spark, sf0001, path)
    postings = spark.read.parquet(path)
    text = _plan(salaries.salary_by_role(postings, Filters(industry="Tech", compensation_type="Hourly")))
    scan = [line for line in text.splitlines() if "PushedFilters" in line]
    assert scan and "EqualTo(Industry,Tech)" in scan[0] and "EqualTo(CompensationType,Hourly)" in scan[0]
    read = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert "Company" not in read[0] and "SalaryMid" in read[0]


def test_curation_joins_spread_null_keys(spark, sf0001):
    text = _plan(inputs.postings(spark, sf0001))
    assert text.count("_null_key_salt") >= 2


def test_open_ended_codes_rank_without_a_single_sort(spark, sf0001):
    from wagescope.operators.features import fit_category_codes
    postings = inputs.postings(spark, sf0001)
    titles = _plan(fit_category_codes(postings, "JobTitle"))
    # The range-partitioned values are stored; ranks are counted inside their partitions.
    ranked = fit_category_codes(postings, "JobTitle", partitions=4)
    spread = ranked.withColumn("task", F.spark_partition_id()).groupBy("task").agg(
        F.min("value").alias("low"), F.max("value").alias("high")).orderBy("low").collect()
    assert len(spread) > 1 and all(a["high"] < b["low"] for a, b in zip(spread, spread[1:]))
    window_lines = [line for line in titles.splitlines()
                    if line.strip().startswith("Arguments:") and "windowspecdefinition(value" in line]
    assert not window_lines
