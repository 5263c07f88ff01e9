"""Declared schemas of the raw and curated tables.

Raw tables are always read with these schemas rather than inferred ones, so a
changed or partial file fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---- raw input tables -------------------------------------------------------

JOB_POSTINGS = _schema(
    ("job_id", LongType()), ("company_id", LongType()), ("title", StringType()),
    ("description", StringType()), ("location", StringType()),
    ("med_salary", DoubleType()), ("min_salary", DoubleType()), ("max_salary", DoubleType()),
    ("compensation_type", StringType()), ("posted_date", StringType()),
    ("updated_at", StringType()), ("work_type", StringType()),
    ("employment_type", StringType()), ("source", StringType()),
    ("remote_allowed", DoubleType()), ("ingested_at", TimestampType()),
)

COMPANIES = _schema(
    ("company_id", LongType()), ("name", StringType()), ("city", StringType()),
    ("state", StringType()), ("country", StringType()), ("employee_count", LongType()),
)

JOB_INDUSTRIES = _schema(("job_id", LongType()), ("industry_id", LongType()))

JOB_SKILLS = _schema(("job_id", LongType()), ("skill_abr", StringType()))

SKILL_MAP = _schema(("skill_abr", StringType()), ("skill_name", StringType()))

INDUSTRY_MAP = _schema(("industry_id", LongType()), ("industry_name", StringType()))

JOB_SALARIES = _schema(
    ("salary_id", LongType()), ("job_id", LongType()), ("max_salary", DoubleType()),
    ("med_salary", DoubleType()), ("min_salary", DoubleType()), ("pay_period", StringType()),
    ("currency", StringType()), ("compensation_type", StringType()),
)

OFFER_SUBMISSIONS = _schema(
    ("offer_id", LongType()), ("role", StringType()), ("location", StringType()),
    ("salary_offer", LongType()), ("compensation_type", StringType()),
    ("posted_date", DateType()), ("status", StringType()),
)

ESTIMATE_REQUESTS = _schema(
    ("request_id", LongType()), ("job_title", StringType()), ("location", StringType()),
    ("role_level", StringType()), ("requested_at", TimestampType()),
)

RAW_TABLES = {
    "job_postings": JOB_POSTINGS,
    "companies": COMPANIES,
    "job_industries": JOB_INDUSTRIES,
    "job_skills": JOB_SKILLS,
    "skill_map": SKILL_MAP,
    "industry_map": INDUSTRY_MAP,
    "job_salaries": JOB_SALARIES,
    "offer_submissions": OFFER_SUBMISSIONS,
    "estimate_requests": ESTIMATE_REQUESTS,
}

# ---- curated tables ---------------------------------------------------------

POSTINGS = _schema(
    ("PostingID", LongType()), ("JobTitle", StringType()), ("RoleLevel", StringType()),
    ("Company", StringType()), ("Location", StringType()), ("Country", StringType()),
    ("Region", StringType()), ("City", StringType()), ("EmploymentType", StringType()),
    ("CompensationType", StringType()), ("SalaryMin", LongType()), ("SalaryMax", LongType()),
    ("SalaryMid", LongType()), ("PostedDate", DateType()), ("Source", StringType()),
    ("RemoteType", StringType()), ("Industry", StringType()),
)
POSTING_COLUMNS = POSTINGS.fieldNames()

SKILLS = _schema(("PostingID", LongType()), ("Skills", StringType()))

OFFERS = _schema(
    ("Role", StringType()), ("Location", StringType()), ("SalaryOffer", LongType()),
    ("CompensationType", StringType()), ("PostedDate", DateType()), ("Status", StringType()),
)
OFFER_COLUMNS = OFFERS.fieldNames()

PREDICTIONS = _schema(
    ("PostingID", LongType()), ("PredictedSalary", LongType()),
    ("PredictedSalaryLower", LongType()), ("PredictedSalaryUpper", LongType()),
    ("ActualSalaryYearly", LongType()), ("Industry", StringType()), ("RoleLevel", StringType()),
    ("PredictedCompType", StringType()), ("PredictedCompTypeConfidence", DoubleType()),
    ("ConfidenceScore", DoubleType()), ("ModelVersion", DoubleType()),
)
PREDICTION_COLUMNS = PREDICTIONS.fieldNames()

# Column that carries the raw input order through curation (0-based position
# of the advert in the stored job_postings table).
ROW = "_row"
