"""Each deterministic plan equals its plain-SQL statement, on sf0.01 and on the odd data."""

import pytest

from wagescope.operators import equivalent_sql as sql
from wagescope.plans import analytics, curation, modelling
from compare import differences, run_duckdb

CASES = {
    "derive_salary_range": (curation.derive_salary_range, sql.DERIVE_SALARY_RANGE),
    "posting_attributes": (curation.posting_attributes, sql.POSTING_ATTRIBUTES_SQL),
    "primary_industry": (curation.primary_industry, sql.PRIMARY_INDUSTRY_SQL),
    "salary_coverage": (curation.salary_coverage, sql.SALARY_COVERAGE),
    "list_postings": (analytics.list_postings, sql.CURATED_POSTINGS),
    "list_skills": (analytics.list_skills, sql.CURATED_SKILLS),
    "list_offers": (analytics.list_offers, sql.EMPLOYER_OFFERS),
    "distinct_industries": (analytics.distinct_industries, sql.DISTINCT_INDUSTRIES),
    "distinct_experience_levels": (analytics.distinct_experience_levels, sql.DISTINCT_EXPERIENCE_LEVELS),
    "distinct_compensation_types": (analytics.distinct_compensation_types, sql.DISTINCT_COMPENSATION_TYPES),
    "compensation_distribution": (analytics.compensation_distribution, sql.COMPENSATION_DISTRIBUTION),
    "salary_summary": (analytics.salary_summary, sql.SALARY_SUMMARY),
    "salary_by_role": (analytics.salary_by_role, sql.SALARY_BY_ROLE),
    "salary_by_location": (analytics.salary_by_location, sql.SALARY_BY_LOCATION),
    "salary_by_experience_level": (analytics.salary_by_experience_level, sql.SALARY_BY_EXPERIENCE_LEVEL),
    "salary_by_industry": (analytics.salary_by_industry, sql.SALARY_BY_INDUSTRY),
    "top_industries": (analytics.top_industries, sql.TOP_INDUSTRIES),
    "highest_paying_industry": (analytics.highest_paying_industry, sql.HIGHEST_PAYING_INDUSTRY),
    "salary_distribution": (analytics.salary_distribution, sql.SALARY_DISTRIBUTION),
    "salary_trends": (analytics.salary_trends, sql.SALARY_TRENDS),
    "industry_monthly_trends": (analytics.industry_monthly_trends, sql.INDUSTRY_MONTHLY_TRENDS),
    "salary_by_region": (analytics.salary_by_region, sql.SALARY_BY_REGION),
    "annualized_salary_by_industry": (analytics.annualized_salary_by_industry,
                                      sql.ANNUALIZED_SALARY_BY_INDUSTRY),
    "experience_score": (analytics.experience_score, sql.EXPERIENCE_SCORE),
    "dashboard_cube": (analytics.dashboard_cube, sql.DASHBOARD_CUBE),
    "overview_kpis": (analytics.overview_kpis, sql.OVERVIEW_KPIS),
    "salary_insights_kpis": (analytics.salary_insights_kpis, sql.SALARY_INSIGHTS_KPIS),
    "highest_paying_skill": (analytics.highest_paying_skill, sql.HIGHEST_PAYING_SKILL),
    "top_skills": (analytics.top_skills, sql.TOP_SKILLS),
    "ranked_skills": (analytics.ranked_skills, sql.RANKED_SKILLS),
    "posting_skill_lists": (analytics.posting_skill_lists, sql.POSTING_SKILL_LISTS),
    "skill_vocabulary": (analytics.skill_vocabulary, sql.SKILL_VOCABULARY),
    "market_stats": (analytics.market_stats, sql.MARKET_STATS),
    "benchmarking": (analytics.benchmarking, sql.BENCHMARKING),
    "benchmark_offer_submissions": (analytics.benchmark_offer_submissions, sql.BENCHMARK_OFFER_SUBMISSIONS),
    "estimate_salary": (analytics.estimate_salary, sql.ESTIMATE_SALARY),
    "annualize_salary": (modelling.annualize_salary, sql.ANNUALIZE_SALARY),
    "cap_salary": (modelling.cap_salary, sql.CAP_SALARY),
    "normalization_counts": (modelling.normalization_counts, sql.NORMALIZATION_COUNTS),
    "capping_profile": (modelling.capping_profile, sql.CAPPING_PROFILE),
    "validate_inputs": (modelling.validate_inputs, sql.VALIDATE_INPUTS),
    "skill_indicators": (modelling.skill_indicators, sql.SKILL_INDICATORS),
    "encode_categories": (modelling.encode_categories, sql.ENCODE_CATEGORIES),
    "prepare_features": (modelling.prepare_features, sql.PREPARE_FEATURES),
    "advert_pay_history": (curation.advert_pay_history, sql.ADVERT_PAY_HISTORY),
    "salary_record_reconciliation": (curation.salary_record_reconciliation, sql.SALARY_RECORD_RECONCILIATION),
    "curate_with_salary_records": (curation.curate_with_salary_records, sql.CURATE_WITH_SALARY_RECORDS),
    "skill_pay_premium": (analytics.skill_pay_premium, sql.SKILL_PAY_PREMIUM),
    "posting_pay_percentiles": (analytics.posting_pay_percentiles, sql.POSTING_PAY_PERCENTILES),
    "annualized_salary_by_role": (analytics.annualized_salary_by_role, sql.ANNUALIZED_SALARY_BY_ROLE),
    "remote_pay_gap": (analytics.remote_pay_gap, sql.REMOTE_PAY_GAP),
    "skill_demand_trends": (analytics.skill_demand_trends, sql.SKILL_DEMAND_TRENDS),
    "employer_pay_position": (analytics.employer_pay_position, sql.EMPLOYER_PAY_POSITION),
    "merge_reposted_adverts": (curation.merge_reposted_adverts, sql.MERGE_REPOSTED_ADVERTS),
    "repair_yearly_pay": (curation.repair_yearly_pay, sql.REPAIR_YEARLY_PAY),
    "title_dictionary": (curation.title_dictionary, sql.TITLE_DICTIONARY),
    "assemble_features": (modelling.assemble_features, sql.ASSEMBLE_FEATURES),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_equals_sql(spark, data_root, folder, name):
    plan, statement = CASES[name]
    data_dir = f"{data_root}/{folder}"
    only_spark, only_sql = differences(plan(spark, data_dir), run_duckdb(data_dir, statement))
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_postings_equal_sql(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    landed = curation.read_raw_postings(spark, data_dir, str(tmp_path / "landed"))
    only_spark, only_sql = differences(landed, run_duckdb(data_dir, sql.READ_RAW_POSTINGS))
    assert not only_spark and not only_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curation_job_writes_and_counts(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    out = str(tmp_path / "curated")
    counts = curation.curation_job(spark, data_dir, out)
    only_spark, only_sql = differences(counts, run_duckdb(data_dir, sql.CURATION_JOB))
    assert not only_spark and not only_sql
    postings = spark.read.parquet(f"{out}/postings").select(*sql.POSTING_COLUMNS_SQL.split(", "))
    only_spark, only_sql = differences(postings, run_duckdb(data_dir, sql.CURATED_POSTINGS))
    assert not only_spark and not only_sql
    assert spark.read.parquet(f"{out}/predictions").count() == 0
    again = {r["table_name"]: r["rows"] for r in curation.curation_job(spark, data_dir, out).collect()}
    assert again == {r["table_name"]: r["rows"] for r in counts.collect()}
