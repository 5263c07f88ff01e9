"""Curation: raw adverts, employers and links -> curated postings, skills and offers.

The whole curation is one Spark plan: adverts are enriched with their
employer (left join on company_id) and primary industry (left join on
job_id), every curated column is derived with built-in expressions and
adverts without a usable salary are dropped. Adaptive execution splits the
skewed join partition of a hot employer; adverts without an employer or job
id are spread instead of all landing in the null-key partition; the two
lookup maps have a fixed size and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import attributes as A
from ..functions.salary import salary_range
from ..schemas import OFFER_COLUMNS, POSTING_COLUMNS, ROW
from .frames import left_join_spreading_nulls

# Curated columns that come from, or fall back to, the employer or industry tables.
EMPLOYER_COLUMNS = frozenset({"JobTitle", "RoleLevel", "Company", "Location", "Country", "Region", "City"})
INDUSTRY_COLUMNS = frozenset({"Industry", "industry_id"})


def salary_ranges(raw: DataFrame) -> DataFrame:
    """Per raw advert: _row, job_id and SalaryMin / SalaryMid / SalaryMax (own pay unit)."""
    smin, smid, smax = salary_range(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    return raw.select(ROW, "job_id", smin.alias("SalaryMin"), smid.alias("SalaryMid"),
                      smax.alias("SalaryMax"))


def posting_attributes(raw: DataFrame) -> DataFrame:
    """Per raw advert: pay type, posting date, remote type, employment type and source."""
    return raw.select(
        ROW,
        A.compensation_type(F.col("compensation_type")).alias("CompensationType"),
        A.posted_date(F.col("posted_date"), F.col("updated_at")).alias("PostedDate"),
        A.remote_type(F.col("work_type")).alias("RemoteType"),
        A.with_default(F.col("employment_type"), "Full-time").alias("EmploymentType"),
        A.with_default(F.col("source"), "LinkedIn").alias("Source"),
    )


def primary_industry(job_industries: DataFrame, industry_map: DataFrame) -> DataFrame:
    """Each job's first non-null industry link in stored order, with its mapped name.

    ``job_industries`` must carry ``_row``. Links are reduced per job with
    ``min_by`` (partial aggregation before the shuffle); the map is a fixed-size
    lookup and is broadcast.
    """
    first = (job_industries.where(F.col("industry_id").isNotNull())
             .groupBy("job_id")
             .agg(F.min_by("industry_id", ROW).alias("industry_id")))
    names = industry_map.select(
        "industry_id",
        F.when(F.col("industry_name") != "", F.col("industry_name")).alias("Industry"))
    return first.join(F.broadcast(names), "industry_id", "left").select(
        "job_id", "industry_id", "Industry")


def curate_postings_ordered(raw: DataFrame, companies: DataFrame | None,
                            primary: DataFrame | None, keep_unsalaried: bool = False,
                            carry: tuple[str, ...] = ()) -> DataFrame:
    """Curated postings plus ``_row`` (raw order) and ``industry_id``.

    ``raw`` is the landed advert table (see ``sources.raw.read_raw_postings``);
    ``primary`` is :func:`primary_industry`. With ``keep_unsalaried`` adverts
    without a usable salary stay (with null salaries), which incremental merges
    need to retire a job whose latest version lost its salary. ``carry`` names
    raw columns passed through unchanged. The advert's own ``city``, which some
    exports have, comes before the employer's; if exports with and without it were put
    together, ``has_city`` tells them apart. Without ``companies`` or ``primary`` that
    join is left out, and so are the columns that depend on it.
    """
    smin, smid, smax = salary_range(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    title = F.coalesce(F.col("title"), F.col("_company_name"), F.lit("Unknown"))
    cities = ["city", "location", "_company_city"] if "city" in raw.columns else ["_company_city", "location"]
    location = F.coalesce(*map(F.col, cities), F.lit("Unknown"))
    if "has_city" in raw.columns:
        location = F.when(F.col("has_city"), location).otherwise(F.coalesce("_company_city", "location", F.lit("Unknown")))
    columns = {
        "PostingID": F.coalesce(F.col("job_id"), F.col(ROW) + 1),
        "JobTitle": title,
        "RoleLevel": A.role_level(title),
        "Company": A.with_default(F.col("_company_name"), "Unknown Company"),
        "Location": location,
        "Country": A.with_default(F.col("_company_country"), "US"),
        "Region": A.region(F.col("_company_state")),
        "City": location,
        "EmploymentType": A.with_default(F.col("employment_type"), "Full-time"),
        "CompensationType": A.compensation_type(F.col("compensation_type")),
        "SalaryMin": smin, "SalaryMax": smax, "SalaryMid": smid,
        "PostedDate": A.posted_date(F.col("posted_date"), F.col("updated_at")),
        "Source": A.with_default(F.col("source"), "LinkedIn"),
        "RemoteType": A.remote_type(F.col("work_type")),
        "Industry": F.col("Industry"),
        ROW: F.col(ROW), "industry_id": F.col("industry_id"), **{c: F.col(c) for c in carry},
    }
    enriched, left_out = raw, frozenset()
    if companies is None:
        left_out |= EMPLOYER_COLUMNS
    else:
        employer = companies.select(
            "company_id",
            F.col("name").alias("_company_name"), F.col("city").alias("_company_city"),
            F.col("state").alias("_company_state"), F.col("country").alias("_company_country"))
        enriched = left_join_spreading_nulls(enriched, employer, "company_id", ROW)
    if primary is None:
        left_out |= INDUSTRY_COLUMNS
    else:
        enriched = left_join_spreading_nulls(
            enriched, primary.select("job_id", "industry_id", "Industry"), "job_id", ROW)
    curated = enriched.select(*[c.alias(name) for name, c in columns.items() if name not in left_out])
    return curated if keep_unsalaried else curated.where(F.col("SalaryMid").isNotNull())


def curate_postings(raw: DataFrame, companies: DataFrame, primary: DataFrame) -> DataFrame:
    """The 17-column curated postings table (no de-duplication; repeats stay)."""
    return curate_postings_ordered(raw, companies, primary).select(POSTING_COLUMNS)


def curated_posting_ids(raw: DataFrame) -> DataFrame:
    """PostingID of every advert that curation keeps (those with a usable salary).

    The same set as the PostingID column of :func:`curate_postings`, without its
    joins: enough for restricting child tables to curated postings.
    """
    _, smid, _ = salary_range(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    return raw.where(smid.isNotNull()).select(
        F.coalesce(F.col("job_id"), F.col(ROW) + 1).alias("PostingID"))


def unsalaried_count(raw: DataFrame) -> DataFrame:
    """One row: how many raw adverts curation drops for lacking a usable salary."""
    _, smid, _ = salary_range(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    return raw.agg(F.count_if(smid.isNull()).alias("rows"))


def curate_skills_ordered(job_skills: DataFrame, skill_map: DataFrame,
                          postings: DataFrame) -> DataFrame:
    """Curated skills, plus ``_row`` (stored order of the link) when the links carry it.

    Keeps each link whose job is a curated posting (semi join, so a posting
    listed several times does not multiply its links) and maps the code to its
    name by exact match, keeping unmapped codes as they are. ``postings`` needs
    only a PostingID column (see :func:`curated_posting_ids`).
    """
    retained = job_skills.join(
        postings.select(F.col("PostingID").alias("job_id")), "job_id", "left_semi")
    names = skill_map.select("skill_abr", "skill_name")
    order = [F.col(ROW)] if ROW in job_skills.columns else []
    return (retained.join(F.broadcast(names), "skill_abr", "left")
            .select(F.col("job_id").alias("PostingID"),
                    F.coalesce(F.col("skill_name"), F.col("skill_abr")).alias("Skills"), *order))


def curate_skills(job_skills: DataFrame, skill_map: DataFrame, postings: DataFrame) -> DataFrame:
    """The curated (PostingID, Skills) table; repeated links stay."""
    return curate_skills_ordered(job_skills, skill_map, postings).select("PostingID", "Skills")


def employer_offers(postings_ordered: DataFrame) -> DataFrame:
    """One offer per (JobTitle, Location): the pair's first posting in raw order.

    ``min_by`` over a struct keeps the first posting's salary, pay type and date
    in one partial-then-final aggregation, so a hot pair is reduced map-side.
    """
    first = (postings_ordered.groupBy("JobTitle", "Location")
             .agg(F.min_by(F.struct("SalaryMid", "CompensationType", "PostedDate"),
                           ROW).alias("_first")))
    return first.select(
        F.col("JobTitle").alias("Role"), "Location",
        F.col("_first.SalaryMid").alias("SalaryOffer"),
        F.col("_first.CompensationType").alias("CompensationType"),
        F.col("_first.PostedDate").alias("PostedDate"),
        F.lit("Active").alias("Status"),
    ).select(OFFER_COLUMNS)
