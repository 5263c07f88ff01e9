"""Curation jobs: from the raw tables to curated postings, skills and offers."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import curation, history, pay_repair, quality, salary_records, titles, vacancies
from ..session import checkpointed, data_job_dir
from ..sources import curated as store
from ..sources import raw as rawsrc
from ..sources import raw_csv
from . import inputs

LOG = logging.getLogger("wagescope.curation")

# Raw tables the curation job reads.
CURATION_INPUTS = ["job_postings", "companies", "job_industries", "job_skills",
                   "job_salaries", "skill_map", "industry_map"]


def read_raw_postings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the raw adverts: typed, tokens and NaN as null, ``_row`` added; written and returned."""
    out = output_dir or data_job_dir(spark, data_dir, "landed", "job_postings")
    rawsrc.write_landed_postings(inputs.landed_postings(spark, data_dir), out)
    return spark.read.parquet(out)


def derive_salary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw advert's SalaryMin, SalaryMid and SalaryMax in its own pay unit."""
    return curation.salary_ranges(inputs.landed_postings(spark, data_dir))


def posting_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw advert's pay type, posting date, remote type, employment type and source."""
    return curation.posting_attributes(inputs.landed_postings(spark, data_dir))


def primary_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's first non-null industry link in stored order, with its name."""
    return inputs.primary_industries(spark, data_dir)


def curate_postings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Curated postings, written (replacing the previous table) and read back.

    Logs the number of adverts dropped for lacking a usable salary.
    """
    out = output_dir or data_job_dir(spark, data_dir, "curated", "postings")
    store.write_table(inputs.postings_ordered(spark, data_dir), out)
    dropped = curation.unsalaried_count(inputs.landed_postings(spark, data_dir)).first()["rows"]
    LOG.info("curated postings written to %s; %d adverts dropped without a usable salary", out, dropped)
    return store.read_postings(spark, out)


def curate_csv_exports(spark: SparkSession, data_dir: str, exports: list[str] | str, output_dir: str | None = None) -> DataFrame:
    """Curate the adverts of CSV exports with differing headers into one postings table, written and read back.

    ``exports`` lists their paths, or joins them by commas. Employers and industries come from the raw tables
    in ``data_dir``.
    """
    exports = exports.split(",") if isinstance(exports, str) else exports
    out = output_dir or data_job_dir(spark, data_dir, "curated", "postings_from_exports")
    store.write_table(curation.curate_postings_ordered(
        raw_csv.read_exports_csv(spark, exports), rawsrc.read_table(spark, data_dir, "companies"), inputs.primary_industries(spark, data_dir)), out)
    return store.read_postings(spark, out)


def curate_with_salary_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Curated postings, those without usable pay filled from the job's salary records; written and read back.

    ``PaySource`` tells which rows were filled. Logs how many were, and how many adverts are still dropped.
    """
    out = output_dir or data_job_dir(spark, data_dir, "curated", "postings_with_records")
    raw = inputs.landed_postings(spark, data_dir)
    paid = salary_records.fill_from_records(raw, rawsrc.read_table(spark, data_dir, "job_salaries"))
    store.write_table(curation.curate_postings_ordered(
        paid, rawsrc.read_table(spark, data_dir, "companies"), inputs.primary_industries(spark, data_dir), carry=("PaySource",)), out)
    written = spark.read.parquet(out)
    filled = written.where("PaySource = 'record'").count()
    LOG.info("%d adverts filled from salary records; %d still dropped without a usable salary",
             filled, curation.unsalaried_count(raw).first()["rows"] - filled)
    return written.select(*schemas.POSTING_COLUMNS, "PaySource")


def advert_pay_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Which pay every job's advert offered from when to when, written and read back."""
    out = output_dir or data_job_dir(spark, data_dir, "history", "pay")
    store.write_table(history.pay_periods(inputs.landed_postings(spark, data_dir)), out)
    return spark.read.parquet(out)


def merge_reposted_adverts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Vacancies, adverts posted again counted once; written and read back.

    ``adverts`` beside them gives each PostingID its vacancy_id.
    """
    out = output_dir or data_job_dir(spark, data_dir, "merged_adverts")
    adverts, merged = os.path.join(out, "adverts"), os.path.join(out, "vacancies")
    store.write_table(vacancies.vacancy_adverts(inputs.postings_ordered(spark, data_dir, industries=False, carry=("company_id",))), adverts)
    store.write_table(vacancies.vacancies(spark.read.parquet(adverts)), merged)
    return spark.read.parquet(merged)


def repair_yearly_pay(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """A plausible yearly salary for every advert that states pay, written and read back.

    Adverts without one are set aside in ``unresolved``, the others are in ``repaired``. Logs the number of rows per correction.
    """
    out = output_dir or data_job_dir(spark, data_dir, "repaired_pay")
    pay = checkpointed(pay_repair.repair_yearly_pay(inputs.landed_postings(spark, data_dir)))
    repaired, unresolved = os.path.join(out, "repaired"), os.path.join(out, "unresolved")
    store.write_table(pay.where("correction <> 'unresolved'"), repaired)
    store.write_table(pay.where("correction = 'unresolved'"), unresolved)
    for row in pay.groupBy("correction").count().collect():
        LOG.info("%s: %d adverts", row["correction"], row["count"])
    return spark.read.parquet(repaired).unionByName(spark.read.parquet(unresolved))


def title_dictionary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every spelling of a job title with its standard spelling, written and read back."""
    out = output_dir or data_job_dir(spark, data_dir, "title_dictionary")
    store.write_table(titles.title_dictionary(
        postings=inputs.postings(spark, data_dir, industries=False).select("JobTitle"),
        offers=rawsrc.read_table(spark, data_dir, "offer_submissions").select("role"),
        requests=rawsrc.read_table(spark, data_dir, "estimate_requests").select("job_title")), out)
    return spark.read.parquet(out)


def salary_record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, how often its adverts and its salary records disagree on pay."""
    return salary_records.reconcile(inputs.landed_postings(spark, data_dir), rawsrc.read_table(spark, data_dir, "job_salaries"))


def curate_skills(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Curated skills (links of curated postings, codes mapped to names), written and read back."""
    out = output_dir or data_job_dir(spark, data_dir, "curated", "skills")
    store.write_table(inputs.skills_ordered(spark, data_dir), out)
    return store.read_skills(spark, out)


def employer_offers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One employer offer per title and location, written and read back."""
    out = output_dir or data_job_dir(spark, data_dir, "curated", "employer_offers")
    store.write_table(curation.employer_offers(inputs.postings_ordered(spark, data_dir)), out)
    return spark.read.parquet(out).select(schemas.OFFER_COLUMNS)


def salary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw adverts carry any pay value and each pay column."""
    return quality.salary_coverage(inputs.landed_postings(spark, data_dir))


def curation_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole curation and report rows per input and output table.

    Writes postings, skills, employer_offers and an empty predictions table
    under ``output_dir``, each replacing its previous version whole, so a rerun
    after a failure leaves the same tables. Curated postings are written once
    and the skills and offers are derived from the written copy.
    """
    out = output_dir or data_job_dir(spark, data_dir, "curated")
    paths = {name: os.path.join(out, name)
             for name in ("postings", "skills", "employer_offers", "predictions")}
    store.write_table(inputs.postings_ordered(spark, data_dir), paths["postings"])
    postings = spark.read.parquet(paths["postings"])
    store.write_table(curation.curate_skills_ordered(
        rawsrc.read_ordered(spark, data_dir, "job_skills"),
        rawsrc.read_table(spark, data_dir, "skill_map"), postings), paths["skills"])
    store.write_table(curation.employer_offers(postings), paths["employer_offers"])
    store.write_table(store.empty_predictions(spark), paths["predictions"])

    def count_of(df: DataFrame, name: str, role: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(role).alias("role"), "rows")

    parts = [count_of(rawsrc.read_table(spark, data_dir, t), t, "input") for t in CURATION_INPUTS]
    parts += [count_of(spark.read.parquet(p), name, "output") for name, p in paths.items()]
    parts.append(curation.unsalaried_count(inputs.landed_postings(spark, data_dir)).select(
        F.lit("skipped_no_salary").alias("table_name"), F.lit("dropped").alias("role"), "rows"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
