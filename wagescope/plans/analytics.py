"""Dashboard analytics over the curated postings of a raw-data folder.

Each function builds the curated tables from the raw tables (one lazy plan)
and answers one question. ``f`` is the optional industry / level / pay-type
filter; a filter that matches nothing yields the empty result or the stated
defaults, never all rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import benchmarking as bench
from ..operators import filters as flt
from ..operators import dashboard, employers, features, kpis, quality, salaries, skills
from ..operators.curation import employer_offers as derive_offers
from ..operators.filters import Filters
from ..session import checkpointed, data_job_dir
from ..sources import curated as store
from ..sources import raw as rawsrc
from . import inputs


def list_postings(spark: SparkSession, data_dir: str, f: Filters | None = None,
                  date_from: datetime.date | str | None = None,
                  date_to: datetime.date | str | None = None) -> DataFrame:
    """Curated postings passing the filters and an inclusive posting-date range."""
    return flt.list_postings(inputs.postings(spark, data_dir), f, date_from, date_to)


def list_skills(spark: SparkSession, data_dir: str, posting_id: int | None = None) -> DataFrame:
    """Curated skill rows, all of them or those of one posting."""
    return flt.list_skills(inputs.skills(spark, data_dir), posting_id)


def list_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every derived employer offer (first posting of each title and location)."""
    return flt.list_offers(derive_offers(inputs.postings_ordered(spark, data_dir)))


def distinct_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industries offered as filter values (known, non-empty), sorted."""
    return flt.distinct_industries(inputs.postings(spark, data_dir, employers=False))


def distinct_experience_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role levels offered as filter values, sorted."""
    return flt.distinct_experience_levels(inputs.postings(spark, data_dir))


def distinct_compensation_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay types offered as filter values, always with Yearly and Hourly."""
    return flt.distinct_compensation_types(inputs.postings(spark, data_dir, employers=False, industries=False))


def compensation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per pay type with its percentage of all postings."""
    return quality.compensation_distribution(inputs.postings(spark, data_dir, employers=False, industries=False))


def salary_summary(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """Exact median, mean, quartiles and count of SalaryMid; lowest SalaryMin, highest SalaryMax."""
    return salaries.salary_summary(inputs.postings(spark, data_dir, f, employers=False, industries=False), f)


def approx_salary_summary(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """Salary summary with approximate median and quartiles, for very large data."""
    return salaries.approx_salary_summary(inputs.postings(spark, data_dir, f, employers=False, industries=False), f)


def approx_total_jobs(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """Approximate distinct jobs, overall and per known industry."""
    return salaries.approx_total_jobs(inputs.postings(spark, data_dir, f, employers=False), f)


def salary_by_role(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """SalaryMid statistics per job title, highest mean first."""
    return salaries.salary_by_role(inputs.postings(spark, data_dir), f)


def salary_by_location(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """SalaryMid statistics per location, highest mean first."""
    return salaries.salary_by_location(inputs.postings(spark, data_dir), f)


def salary_by_experience_level(spark: SparkSession, data_dir: str,
                               f: Filters | None = None) -> DataFrame:
    """SalaryMid statistics per role level, Junior, Mid, Senior first."""
    return salaries.salary_by_experience_level(inputs.postings(spark, data_dir), f)


def salary_by_industry(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """SalaryMid statistics per known industry, highest mean first."""
    return salaries.salary_by_industry(inputs.postings(spark, data_dir, f, employers=False), f)


def top_industries(spark: SparkSession, data_dir: str, f: Filters | None = None,
                   n: int = 10) -> DataFrame:
    """The n best-paying known industries with their statistics."""
    return salaries.top_industries(inputs.postings(spark, data_dir, f, employers=False), f, n)


def highest_paying_industry(spark: SparkSession, data_dir: str,
                            f: Filters | None = None) -> DataFrame:
    """The known industry with the highest mean SalaryMid."""
    return salaries.highest_paying_industry(inputs.postings(spark, data_dir, f, employers=False), f)


def salary_distribution(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """Ten-band histogram of plausible SalaryMid values, empty bands included."""
    return salaries.salary_distribution(inputs.postings(spark, data_dir, f, employers=False, industries=False), f)


def salary_trends(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """Monthly median, mean and count of SalaryMid."""
    return salaries.salary_trends(inputs.postings(spark, data_dir, f, employers=False, industries=False), f)


def industry_monthly_trends(spark: SparkSession, data_dir: str,
                            experience_level: str | None = None,
                            compensation_type: str | None = None) -> DataFrame:
    """Monthly salary trend of every known industry at once."""
    return salaries.industry_monthly_trends(inputs.postings(spark, data_dir, employers=False),
                                            experience_level, compensation_type)


def experience_score(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """Mean one-to-five experience score of the filtered postings."""
    return salaries.experience_score(inputs.postings(spark, data_dir), f)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary summary for every combination of industry, level and pay-type filter values."""
    return salaries.dashboard_cube(inputs.postings(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """Headline figures: distinct jobs, top industry, bounded yearly mean, experience score."""
    return kpis.overview_kpis(inputs.postings(spark, data_dir), f)


def salary_insights_kpis(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """Bounded yearly median and mean, top-paying industry and top-paying skill."""
    postings = inputs.postings_ordered(spark, data_dir)
    return kpis.salary_insights_kpis(postings, inputs.skills(spark, data_dir), f)


def highest_paying_skill(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """The skill whose postings have the highest mean SalaryMid."""
    postings = inputs.postings_ordered(spark, data_dir)
    return skills.highest_paying_skill(postings, inputs.skills(spark, data_dir), f)


def top_skills(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """The twenty most frequent skills with their postings' mean SalaryMid."""
    postings = inputs.postings_ordered(spark, data_dir)
    return skills.top_skills(postings, inputs.skills(spark, data_dir), f)


def ranked_skills(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """The ten most frequent skills, ranked from 1, for display."""
    postings = inputs.postings_ordered(spark, data_dir)
    return skills.ranked_skills(postings, inputs.skills(spark, data_dir), f)


def posting_skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated posting with its skills comma-joined in link order."""
    postings = inputs.postings_ordered(spark, data_dir)
    return skills.posting_skill_lists(postings, inputs.skills_ordered(spark, data_dir))


def skill_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct skill names found in the postings' skill lists (the skill features)."""
    return skills.skill_vocabulary(inputs.skills(spark, data_dir))


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per skill and role level, the yearly pay of postings with the skill against those without."""
    yearly = features.annualize_salary(inputs.postings(spark, data_dir, industries=False))
    return skills.skill_pay_premium(yearly, inputs.skills(spark, data_dir))


def skill_demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand for every skill: postings that ask for it and their share of the month."""
    return skills.skill_demand_trends(inputs.postings(spark, data_dir, employers=False, industries=False), inputs.skills(spark, data_dir))


def publish_dashboard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every figure of the home and salary pages, for all industries and for each; written and read back."""
    out = output_dir or data_job_dir(spark, data_dir, "dashboard")
    postings = checkpointed(inputs.postings(spark, data_dir).select(
        "PostingID", "Industry", "RoleLevel", "CompensationType", "SalaryMid"))
    store.write_table(dashboard.dashboard_figures(postings, inputs.skills(spark, data_dir, postings)), out)
    return spark.read.parquet(out)


def posting_pay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every posting in the whole market and in that of its role level."""
    return bench.posting_pay_percentiles(features.annualize_salary(inputs.postings(spark, data_dir, industries=False)))


def market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary distribution of every job title and location pair."""
    return bench.market_stats(inputs.postings(spark, data_dir))


def approx_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market statistics with approximate quartiles, for very large markets."""
    return bench.approx_market_stats(inputs.postings(spark, data_dir))


def benchmarking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employer offer against its market: statistics, gap and percentile."""
    postings = inputs.postings_ordered(spark, data_dir)
    return bench.benchmarking(derive_offers(postings), postings)


def benchmark_offer_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submitted offer against its market, many offers per market."""
    return bench.benchmark_offer_submissions(
        rawsrc.read_table(spark, data_dir, "offer_submissions"), inputs.postings(spark, data_dir))


def estimate_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary estimates: median of matching postings, else the overall median."""
    return bench.estimate_salary(rawsrc.read_table(spark, data_dir, "estimate_requests"),
                                 inputs.postings(spark, data_dir))


def salary_by_region(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """SalaryMid statistics per region of the employer's state."""
    return salaries.salary_by_region(inputs.postings(spark, data_dir), f)


def annualized_salary_by_industry(spark: SparkSession, data_dir: str,
                                  f: Filters | None = None) -> DataFrame:
    """Per known industry, statistics of the yearly salary (hourly and monthly annualised)."""
    return salaries.annualized_salary_by_industry(inputs.postings(spark, data_dir, f, employers=False), f)


def annualized_salary_by_role(spark: SparkSession, data_dir: str, f: Filters | None = None) -> DataFrame:
    """Yearly-salary statistics per job title, hourly and yearly adverts on one scale."""
    return salaries.annualized_salary_by_role(features.annualize_salary(inputs.postings(spark, data_dir, f, industries=False)), f)


def remote_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role level, the median yearly salary of remote, hybrid and on-site postings."""
    return salaries.remote_pay_gap(features.annualize_salary(inputs.postings(spark, data_dir, industries=False)))


def employer_pay_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every employer pays compared with other employers' postings of the same title and location."""
    postings = inputs.postings_ordered(spark, data_dir, industries=False, carry=("company_id",))
    return employers.employer_pay_position(features.annualize_salary(postings))
