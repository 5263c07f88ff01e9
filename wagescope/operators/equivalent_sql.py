"""Plain-SQL statements of what the curation and analytics compute.

They run on DuckDB over the raw tables registered as views under their own
names (job_postings, companies, job_industries, industry_map, job_skills,
skill_map, offer_submissions, estimate_requests) and serve as independent
checks of the Spark plans. ``with_curation(body)`` prefixes the curation steps
as common table expressions, so a body can read ``postings`` (curated, with
``_row`` and ``industry_id``), ``skills`` (curated, with ``_row``), ``primary``
and ``landed``.
"""

from __future__ import annotations

from ..sources.raw import MISSING_TOKENS
from ..functions.attributes import ISO_DATE, US_DATE, JUNIOR_WORDS, SENIOR_WORDS, WEST_STATES

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{ISO_DATE}') "
            f"THEN CAST(try_strptime(regexp_extract({c}, '{ISO_DATE}', 1), '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({c}, '{US_DATE}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")


def _any(col: str, words: list[str]) -> str:
    return " OR ".join(f"contains(lower({col}), '{w}')" for w in words)


_WEST = ", ".join(f"'{s}'" for s in WEST_STATES)

LANDED_POSTINGS = f"""
SELECT job_id, company_id, {_tok('title')}, {_tok('description')}, {_tok('location')},
       {_nan('med_salary')}, {_nan('min_salary')}, {_nan('max_salary')},
       {_tok('compensation_type')}, {_tok('posted_date')}, {_tok('updated_at')},
       {_tok('work_type')}, {_tok('employment_type')}, {_tok('source')},
       {_nan('remote_allowed')}, ingested_at, _row
FROM (SELECT *, row_number() OVER () - 1 AS _row FROM job_postings)
"""

SALARY_RANGES = """
SELECT _row, job_id,
       CAST(trunc(CASE WHEN mid IS NOT NULL THEN coalesce(lo, 0.85::DOUBLE * me, 0.85::DOUBLE * mid) END) AS BIGINT) AS SalaryMin,
       CAST(trunc(mid) AS BIGINT) AS SalaryMid,
       CAST(trunc(CASE WHEN mid IS NOT NULL THEN coalesce(hi, 1.15::DOUBLE * me, 1.15::DOUBLE * mid) END) AS BIGINT) AS SalaryMax
FROM (SELECT *, coalesce(me, (lo + hi) / 2.0::DOUBLE, hi, lo) AS mid
      FROM (SELECT _row, job_id,
                   CASE WHEN med_salary > 0 THEN med_salary END AS me,
                   CASE WHEN min_salary > 0 THEN min_salary END AS lo,
                   CASE WHEN max_salary > 0 THEN max_salary END AS hi
            FROM landed))
"""

POSTING_ATTRIBUTES = f"""
SELECT _row,
       CASE WHEN upper(compensation_type) = 'HOURLY' THEN 'Hourly' ELSE 'Yearly' END AS CompensationType,
       coalesce({_date('posted_date')}, {_date('updated_at')}, DATE '2024-01-01') AS PostedDate,
       CASE WHEN contains(lower(work_type), 'remote') THEN 'Remote'
            WHEN contains(lower(work_type), 'hybrid') THEN 'Hybrid' ELSE 'On-site' END AS RemoteType,
       coalesce(employment_type, 'Full-time') AS EmploymentType,
       coalesce(source, 'LinkedIn') AS Source
FROM landed
"""

PRIMARY_INDUSTRY = """
SELECT f.job_id, f.industry_id, CASE WHEN m.industry_name <> '' THEN m.industry_name END AS Industry
FROM (SELECT job_id, arg_min(industry_id, _row) AS industry_id
      FROM (SELECT *, row_number() OVER () - 1 AS _row FROM job_industries)
      WHERE industry_id IS NOT NULL GROUP BY job_id) f
LEFT JOIN industry_map m ON m.industry_id = f.industry_id
"""

POSTINGS_ORDERED = f"""
SELECT coalesce(l.job_id, l._row + 1) AS PostingID,
       coalesce(l.title, c.name, 'Unknown') AS JobTitle,
       CASE WHEN {_any("coalesce(l.title, c.name, 'Unknown')", SENIOR_WORDS)} THEN 'Senior'
            WHEN {_any("coalesce(l.title, c.name, 'Unknown')", JUNIOR_WORDS)} THEN 'Junior'
            ELSE 'Mid' END AS RoleLevel,
       coalesce(c.name, 'Unknown Company') AS Company,
       coalesce(c.city, l.location, 'Unknown') AS Location,
       coalesce(c.country, 'US') AS Country,
       CASE WHEN c.state IN ({_WEST}) THEN 'West' ELSE 'East' END AS Region,
       coalesce(c.city, l.location, 'Unknown') AS City,
       a.EmploymentType, a.CompensationType,
       s.SalaryMin, s.SalaryMax, s.SalaryMid, a.PostedDate, a.Source, a.RemoteType,
       p.Industry, l._row AS _row, p.industry_id
FROM landed l
JOIN salary_ranges s ON s._row = l._row
JOIN posting_attributes a ON a._row = l._row
LEFT JOIN companies c ON c.company_id = l.company_id
LEFT JOIN "primary" p ON p.job_id = l.job_id
WHERE s.SalaryMid IS NOT NULL
"""

SKILLS_ORDERED = """
SELECT k.job_id AS PostingID, coalesce(m.skill_name, k.skill_abr) AS Skills, k._row
FROM (SELECT *, row_number() OVER () - 1 AS _row FROM job_skills) k
LEFT JOIN skill_map m ON m.skill_abr = k.skill_abr
WHERE k.job_id IN (SELECT PostingID FROM postings)
"""

POSTING_COLUMNS_SQL = ("PostingID, JobTitle, RoleLevel, Company, Location, Country, Region, City, "
                       "EmploymentType, CompensationType, SalaryMin, SalaryMax, SalaryMid, "
                       "PostedDate, Source, RemoteType, Industry")


def with_curation(body: str, landed: str = LANDED_POSTINGS) -> str:
    """Prefix ``body`` with the curation steps of the adverts ``landed`` as common table expressions."""
    return (
        "WITH landed AS (" + landed + "),\n"
        "salary_ranges AS (" + SALARY_RANGES + "),\n"
        "posting_attributes AS (" + POSTING_ATTRIBUTES + "),\n"
        "\"primary\" AS (" + PRIMARY_INDUSTRY + "),\n"
        "postings AS (" + POSTINGS_ORDERED + "),\n"
        "skills AS (" + SKILLS_ORDERED + ")\n" + body
    )


# ---- curation outputs -------------------------------------------------------

READ_RAW_POSTINGS = with_curation("SELECT * FROM landed")
DERIVE_SALARY_RANGE = with_curation("SELECT * FROM salary_ranges")
POSTING_ATTRIBUTES_SQL = with_curation("SELECT * FROM posting_attributes")
PRIMARY_INDUSTRY_SQL = with_curation('SELECT * FROM "primary"')
CURATED_POSTINGS = with_curation(f"SELECT {POSTING_COLUMNS_SQL} FROM postings")
CURATED_SKILLS = with_curation("SELECT PostingID, Skills FROM skills")
EMPLOYER_OFFERS = with_curation("""
SELECT JobTitle AS Role, Location, arg_min(SalaryMid, _row) AS SalaryOffer,
       arg_min(CompensationType, _row) AS CompensationType,
       arg_min(PostedDate, _row) AS PostedDate, 'Active' AS Status
FROM postings GROUP BY JobTitle, Location
""")

SALARY_COVERAGE = with_curation("""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE med_salary IS NOT NULL OR max_salary IS NOT NULL OR min_salary IS NOT NULL) AS with_any_salary,
       count(med_salary) AS med_present, count(max_salary) AS max_present, count(min_salary) AS min_present
FROM landed
""")

UPSERT_POSTINGS = with_curation(f"""
SELECT {POSTING_COLUMNS_SQL} FROM postings
WHERE _row IN (SELECT arg_max(_row, ingested_at) FROM landed WHERE job_id IS NOT NULL GROUP BY job_id)
""")

# ---- listings and filter values ---------------------------------------------

LIST_POSTINGS = CURATED_POSTINGS
LIST_SKILLS = CURATED_SKILLS
LIST_OFFERS = EMPLOYER_OFFERS

_KNOWN = "Industry IS NOT NULL AND Industry NOT IN ('Unknown', 'nan')"

DISTINCT_INDUSTRIES = with_curation(f"""
SELECT DISTINCT Industry FROM postings WHERE {_KNOWN} AND Industry <> '' ORDER BY Industry
""")
DISTINCT_EXPERIENCE_LEVELS = with_curation("""
SELECT DISTINCT RoleLevel FROM postings WHERE RoleLevel IS NOT NULL AND RoleLevel NOT IN ('', 'nan')
ORDER BY RoleLevel
""")
DISTINCT_COMPENSATION_TYPES = with_curation("""
SELECT CompensationType FROM (
  SELECT CompensationType FROM postings WHERE CompensationType IS NOT NULL AND CompensationType NOT IN ('', 'nan')
  UNION SELECT 'Yearly' UNION SELECT 'Hourly') ORDER BY CompensationType
""")

# ---- salary statistics --------------------------------------------------------

def _stats(minmax: bool = True) -> str:
    cols = ("CAST(quantile_cont(SalaryMid, 0.5) AS DOUBLE) AS median, "
            "CAST(avg(SalaryMid) AS DOUBLE) AS average, ")
    if minmax:
        cols += "min(SalaryMid) AS min, max(SalaryMid) AS max, "
    return cols + "count(*) AS count"


COMPENSATION_DISTRIBUTION = with_curation("""
SELECT CompensationType, count(*) AS count,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM postings) AS percentage,
       (SELECT count(*) FROM postings) AS total
FROM postings WHERE CompensationType IS NOT NULL GROUP BY CompensationType
""")

SALARY_SUMMARY = with_curation("""
SELECT CAST(quantile_cont(SalaryMid, 0.5) AS DOUBLE) AS median, CAST(avg(SalaryMid) AS DOUBLE) AS average,
       min(SalaryMin) AS min, max(SalaryMax) AS max,
       CAST(quantile_cont(SalaryMid, 0.25) AS DOUBLE) AS percentile_25,
       CAST(quantile_cont(SalaryMid, 0.75) AS DOUBLE) AS percentile_75, count(*) AS count
FROM postings
""")

SALARY_BY_ROLE = with_curation(f"""
SELECT JobTitle, {_stats()} FROM postings GROUP BY JobTitle ORDER BY average DESC, JobTitle
""")
SALARY_BY_LOCATION = with_curation(f"""
SELECT Location, {_stats(False)} FROM postings GROUP BY Location ORDER BY average DESC, Location
""")
SALARY_BY_EXPERIENCE_LEVEL = with_curation(f"""
SELECT RoleLevel, {_stats()} FROM postings WHERE RoleLevel IS NOT NULL AND RoleLevel <> 'nan'
GROUP BY RoleLevel
ORDER BY CASE RoleLevel WHEN 'Junior' THEN 1 WHEN 'Mid' THEN 2 WHEN 'Senior' THEN 3 ELSE 4 END, RoleLevel
""")
SALARY_BY_INDUSTRY = with_curation(f"""
SELECT Industry, {_stats()} FROM postings WHERE {_KNOWN} GROUP BY Industry ORDER BY average DESC, Industry
""")
TOP_INDUSTRIES = with_curation(f"""
SELECT Industry, {_stats()} FROM postings WHERE {_KNOWN} GROUP BY Industry
ORDER BY average DESC, Industry LIMIT 10
""")
HIGHEST_PAYING_INDUSTRY = with_curation(f"""
SELECT Industry AS industry, CAST(avg(SalaryMid) AS DOUBLE) AS salary FROM postings WHERE {_KNOWN}
GROUP BY Industry ORDER BY salary DESC, industry LIMIT 1
""")

SALARY_DISTRIBUTION = with_curation("""
SELECT b.range, count(p.SalaryMid) AS count
FROM (VALUES (0, '$0-50K', 0, 50000), (1, '$50-75K', 50000, 75000), (2, '$75-100K', 75000, 100000),
             (3, '$100-125K', 100000, 125000), (4, '$125-150K', 125000, 150000),
             (5, '$150-175K', 150000, 175000), (6, '$175-200K', 175000, 200000),
             (7, '$200-250K', 200000, 250000), (8, '$250-300K', 250000, 300000),
             (9, '$300K+', 300000, 500000)) b(pos, range, lo, hi)
LEFT JOIN (SELECT SalaryMid FROM postings WHERE SalaryMid BETWEEN 20000 AND 500000) p
  ON p.SalaryMid <= b.hi AND (b.pos = 0 OR p.SalaryMid > b.lo)
GROUP BY b.pos, b.range ORDER BY b.pos
""")

SALARY_TRENDS = with_curation(f"""
SELECT strftime(PostedDate, '%Y-%m') AS YearMonth, {_stats(False)} FROM postings
GROUP BY YearMonth ORDER BY YearMonth
""")
INDUSTRY_MONTHLY_TRENDS = with_curation(f"""
SELECT Industry, strftime(PostedDate, '%Y-%m') AS YearMonth, {_stats(False)} FROM postings
WHERE {_KNOWN} GROUP BY Industry, YearMonth ORDER BY Industry, YearMonth
""")

_SCORE = ("CASE RoleLevel WHEN 'Entry' THEN 1 WHEN 'Junior' THEN 1 WHEN 'Mid' THEN 3 WHEN 'Senior' THEN 4 "
          "WHEN 'Lead' THEN 4 WHEN 'Executive' THEN 5 WHEN 'Principal' THEN 5 ELSE 3 END")

EXPERIENCE_SCORE = with_curation(f"""
SELECT coalesce(CAST(avg({_SCORE}) AS DOUBLE), 0.0) AS average_experience_level FROM postings
""")

DASHBOARD_CUBE = with_curation("""
SELECT industry, experience_level, compensation_type, median, average, min, max,
       percentile_25, percentile_75, count
FROM (
  SELECT Industry AS industry, RoleLevel AS experience_level, CompensationType AS compensation_type,
         CAST(quantile_cont(SalaryMid, 0.5) AS DOUBLE) AS median, CAST(avg(SalaryMid) AS DOUBLE) AS average,
         min(SalaryMin) AS min, max(SalaryMax) AS max,
         CAST(quantile_cont(SalaryMid, 0.25) AS DOUBLE) AS percentile_25,
         CAST(quantile_cont(SalaryMid, 0.75) AS DOUBLE) AS percentile_75, count(*) AS count,
         grouping(Industry) AS gi, grouping(RoleLevel) AS gl, grouping(CompensationType) AS gc
  FROM postings GROUP BY CUBE (Industry, RoleLevel, CompensationType))
WHERE (gi = 1 OR industry IS NOT NULL) AND (gl = 1 OR experience_level IS NOT NULL)
  AND (gc = 1 OR compensation_type IS NOT NULL)
""")

_BOUNDED_YEARLY = "CompensationType = 'Yearly' AND SalaryMid BETWEEN 20000 AND 500000"
_TOP_INDUSTRY = f"""(SELECT Industry AS industry, CAST(avg(SalaryMid) AS DOUBLE) AS salary FROM postings
  WHERE {_KNOWN} GROUP BY Industry ORDER BY salary DESC, industry LIMIT 1)"""

OVERVIEW_KPIS = with_curation(f"""
SELECT count(DISTINCT PostingID) AS total_jobs,
       coalesce((SELECT industry FROM {_TOP_INDUSTRY}), 'N/A') AS highest_paying_industry,
       coalesce((SELECT salary FROM {_TOP_INDUSTRY}), 0.0) AS highest_paying_salary,
       coalesce(CAST(avg(SalaryMid) FILTER (WHERE {_BOUNDED_YEARLY}) AS DOUBLE), 0.0) AS average_salary,
       coalesce(CAST(avg({_SCORE}) AS DOUBLE), 0.0) AS average_experience_level
FROM postings
""")

_SKILL_STATS = """(SELECT l.Skills AS skill, sum(l.n) AS frequency, sum(p.pay) / sum(p.rows) AS average_salary
  FROM (SELECT PostingID, Skills, count(*) AS n FROM skills GROUP BY PostingID, Skills) l
  JOIN (SELECT PostingID, sum(SalaryMid) AS pay, count(*) AS rows FROM postings GROUP BY PostingID) p
    ON p.PostingID = l.PostingID
  GROUP BY l.Skills)"""

HIGHEST_PAYING_SKILL = with_curation(f"""
SELECT skill, CAST(average_salary AS DOUBLE) AS salary FROM {_SKILL_STATS}
ORDER BY salary DESC, skill LIMIT 1
""")
TOP_SKILLS = with_curation(f"""
SELECT skill, frequency, coalesce(CAST(average_salary AS DOUBLE), 0.0) AS average_salary FROM {_SKILL_STATS}
ORDER BY frequency DESC, skill LIMIT 20
""")
RANKED_SKILLS = with_curation(f"""
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, skill) AS INTEGER) AS rank, skill, frequency,
       coalesce(CAST(average_salary AS DOUBLE), 0.0) AS average_salary
FROM {_SKILL_STATS} ORDER BY frequency DESC, skill LIMIT 10
""")

SALARY_INSIGHTS_KPIS = with_curation(f"""
SELECT coalesce(CAST(quantile_cont(SalaryMid, 0.5) FILTER (WHERE {_BOUNDED_YEARLY}) AS DOUBLE), 0.0) AS median_salary,
       coalesce(CAST(avg(SalaryMid) FILTER (WHERE {_BOUNDED_YEARLY}) AS DOUBLE), 0.0) AS average_salary,
       coalesce((SELECT industry FROM {_TOP_INDUSTRY}), 'N/A') AS highest_paying_industry,
       coalesce((SELECT salary FROM {_TOP_INDUSTRY}), 0.0) AS highest_paying_industry_salary,
       coalesce((SELECT skill FROM {_SKILL_STATS} ORDER BY average_salary DESC, skill LIMIT 1), 'N/A') AS highest_paying_skill,
       coalesce((SELECT CAST(average_salary AS DOUBLE) FROM {_SKILL_STATS} ORDER BY average_salary DESC, skill LIMIT 1), 0.0)
         AS highest_paying_skill_salary
FROM postings
""")

_LISTS = """(SELECT PostingID, string_agg(Skills, ',' ORDER BY _row) AS AllSkills FROM skills GROUP BY PostingID)"""

POSTING_SKILL_LISTS = with_curation(f"""
SELECT p.PostingID, l.AllSkills FROM postings p LEFT JOIN {_LISTS} l ON l.PostingID = p.PostingID
""")

_VOCAB = """(SELECT DISTINCT trim(piece) AS skill FROM (SELECT unnest(string_split(Skills, ',')) AS piece FROM skills)
  WHERE trim(piece) <> '')"""

SKILL_VOCABULARY = with_curation(f"SELECT skill FROM {_VOCAB} ORDER BY skill")

# ---- benchmarking -------------------------------------------------------------

_MARKET = """(SELECT JobTitle, Location,
         CAST(quantile_cont(SalaryMid, 0.5) AS DOUBLE) AS market_median, CAST(avg(SalaryMid) AS DOUBLE) AS market_avg,
         CAST(quantile_cont(SalaryMid, 0.25) AS DOUBLE) AS market_p25,
         CAST(quantile_cont(SalaryMid, 0.75) AS DOUBLE) AS market_p75, count(*) AS count
  FROM postings WHERE JobTitle IS NOT NULL AND Location IS NOT NULL GROUP BY JobTitle, Location)"""

MARKET_STATS = with_curation(f"SELECT * FROM {_MARKET}")

_OFFERS = """(SELECT JobTitle AS Role, Location, arg_min(SalaryMid, _row) AS SalaryOffer,
       arg_min(CompensationType, _row) AS CompensationType, arg_min(PostedDate, _row) AS PostedDate,
       'Active' AS Status FROM postings GROUP BY JobTitle, Location)"""

BENCHMARKING = with_curation(f"""
SELECT o.Role, o.Location, o.SalaryOffer, o.CompensationType, o.PostedDate, o.Status,
       m.market_median, m.market_avg, m.market_p25, m.market_p75, m.count,
       o.SalaryOffer - m.market_median AS Gap,
       100.0::DOUBLE * (o.SalaryOffer - m.market_median) / m.market_median AS GapPct,
       (SELECT 100.0::DOUBLE * count(*) FILTER (WHERE p.SalaryMid <= o.SalaryOffer) / nullif(count(*), 0)
        FROM postings p WHERE p.JobTitle = o.Role AND p.Location = o.Location) AS MarketPercentile
FROM {_OFFERS} o LEFT JOIN {_MARKET} m ON m.JobTitle = o.Role AND m.Location = o.Location
""")

BENCHMARK_OFFER_SUBMISSIONS = with_curation(f"""
SELECT s.offer_id, s.role, s.location, s.salary_offer,
       m.market_median, m.market_avg, m.market_p25, m.market_p75, m.count,
       s.salary_offer - m.market_median AS Gap,
       100.0::DOUBLE * (s.salary_offer - m.market_median) / m.market_median AS GapPct,
       CASE WHEN s.salary_offer IS NOT NULL AND m.count IS NOT NULL THEN
         (SELECT 100.0::DOUBLE * count(*) FILTER (WHERE p.SalaryMid <= s.salary_offer) / count(*)
          FROM postings p WHERE p.JobTitle = s.role AND p.Location = s.location) END AS MarketPercentile
FROM offer_submissions s LEFT JOIN {_MARKET} m ON m.JobTitle = s.role AND m.Location = s.location
""")

ESTIMATE_SALARY = with_curation("""
SELECT r.request_id, coalesce(m.med, g.med) AS predicted_salary,
       0.85::DOUBLE * coalesce(m.med, g.med) AS predicted_lower,
       1.15::DOUBLE * coalesce(m.med, g.med) AS predicted_upper,
       'Yearly' AS predicted_comp_type, 0.85::DOUBLE AS confidence
FROM estimate_requests r
LEFT JOIN (SELECT JobTitle, Location, RoleLevel, CAST(quantile_cont(SalaryMid, 0.5) AS DOUBLE) AS med
           FROM postings GROUP BY JobTitle, Location, RoleLevel) m
  ON m.JobTitle = r.job_title AND m.Location = r.location AND m.RoleLevel = r.role_level
CROSS JOIN (SELECT CAST(quantile_cont(SalaryMid, 0.5) AS DOUBLE) AS med FROM postings) g
""")

# ---- features and quality ---------------------------------------------------

_YEARLY = ("CAST(CASE upper(CompensationType) WHEN 'HOURLY' THEN SalaryMid * 2080 "
           "WHEN 'MONTHLY' THEN SalaryMid * 12 ELSE SalaryMid END AS BIGINT)")
_CAPPED = f"CASE WHEN {_YEARLY} < 20000 THEN 20000 WHEN {_YEARLY} > 400000 THEN 400000 ELSE {_YEARLY} END"

ANNUALIZE_SALARY = with_curation(f"""
SELECT PostingID, CompensationType, SalaryMid, {_YEARLY} AS SalaryMid_Normalized FROM postings
""")
CAP_SALARY = with_curation(f"""
SELECT PostingID, {_YEARLY} AS SalaryMid_Normalized_Original, CAST({_CAPPED} AS BIGINT) AS SalaryMid_Normalized
FROM postings
""")
NORMALIZATION_COUNTS = with_curation("""
SELECT count(*) FILTER (WHERE upper(coalesce(CompensationType, 'YEARLY')) = 'HOURLY') AS hourly,
       count(*) FILTER (WHERE upper(coalesce(CompensationType, 'YEARLY')) = 'MONTHLY') AS monthly,
       count(*) FILTER (WHERE upper(coalesce(CompensationType, 'YEARLY')) = 'YEARLY') AS yearly
FROM postings
""")


def _profile(expr: str, stage: str, capped: bool) -> str:
    bound = (f"count(*) FILTER (WHERE v IN (20000, 400000))" if capped else "CAST(NULL AS BIGINT)")
    return f"""SELECT '{stage}' AS stage, count(v) AS count, CAST(avg(v) AS DOUBLE) AS mean,
       CAST(stddev_samp(v) AS DOUBLE) AS std, CAST(min(v) AS DOUBLE) AS min,
       CAST(quantile_cont(v, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(v, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont(v, 0.75) AS DOUBLE) AS p75, CAST(max(v) AS DOUBLE) AS max, {bound} AS capped
FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM postings)"""


CAPPING_PROFILE = with_curation(
    _profile(_YEARLY, "before", False) + "\nUNION ALL\n" + _profile(_CAPPED, "after", True))

VALIDATE_INPUTS = with_curation(f"""
SELECT * FROM (VALUES
  ('postings_not_empty', (SELECT count(*) FROM postings)),
  ('skills_not_empty', (SELECT count(*) FROM skills)),
  ('salary_present', (SELECT count(SalaryMid) FROM postings)),
  ('annual_salary_present', (SELECT count({_YEARLY}) FROM postings))) t(check_name, rows)
""").replace("SELECT * FROM (VALUES", "SELECT check_name, rows, rows > 0 AS passed FROM (VALUES", 1)

SKILL_INDICATORS = with_curation(f"""
SELECT p.PostingID,
       CASE WHEN l.AllSkills IS NULL THEN []::VARCHAR[]
            ELSE list_filter(v.vocab, lambda s: contains(l.AllSkills, s)) END AS present_skills
FROM postings p LEFT JOIN {_LISTS} l ON l.PostingID = p.PostingID
CROSS JOIN (SELECT list_sort(list(skill)) AS vocab FROM {_VOCAB}) v
""")


def _codes(column: str) -> str:
    return (f"(SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code FROM "
            f"(SELECT DISTINCT coalesce({column}, 'nan') AS value FROM postings))")


ENCODE_CATEGORIES = with_curation(f"""
SELECT p.PostingID, a.code AS JobTitle_Encoded, b.code AS RoleLevel_Encoded, c.code AS Location_Encoded,
       d.code AS Industry_Encoded, e.code AS RemoteType_Encoded
FROM postings p
JOIN {_codes('JobTitle')} a ON a.value = coalesce(p.JobTitle, 'nan')
JOIN {_codes('RoleLevel')} b ON b.value = coalesce(p.RoleLevel, 'nan')
JOIN {_codes('Location')} c ON c.value = coalesce(p.Location, 'nan')
JOIN {_codes('Industry')} d ON d.value = coalesce(p.Industry, 'nan')
JOIN {_codes('RemoteType')} e ON e.value = coalesce(p.RemoteType, 'nan')
""")

PREPARE_FEATURES = with_curation(f"""
SELECT p.PostingID, p.JobTitle, p.RoleLevel, p.Location, p.Industry, p.RemoteType, p.CompensationType,
       l.AllSkills,
       CASE WHEN l.AllSkills IS NULL THEN []::VARCHAR[]
            ELSE list_filter(v.vocab, lambda s: contains(l.AllSkills, s)) END AS present_skills,
       {_YEARLY.replace('CompensationType', 'p.CompensationType').replace('SalaryMid', 'p.SalaryMid')} AS SalaryMid_Normalized
FROM postings p LEFT JOIN {_LISTS} l ON l.PostingID = p.PostingID
CROSS JOIN (SELECT list_sort(list(skill)) AS vocab FROM {_VOCAB}) v
""")

ASSEMBLE_FEATURES = with_curation(f"""
SELECT p.PostingID,
       list_concat([CAST(a.code AS DOUBLE), CAST(b.code AS DOUBLE), CAST(c.code AS DOUBLE),
                    CAST(d.code AS DOUBLE), CAST(e.code AS DOUBLE)],
                   list_transform(v.vocab, lambda s: CASE WHEN contains(coalesce(l.AllSkills, ''), s)
                                                     AND l.AllSkills IS NOT NULL THEN 1.0 ELSE 0.0 END::DOUBLE))
         AS features
FROM postings p
LEFT JOIN {_LISTS} l ON l.PostingID = p.PostingID
CROSS JOIN (SELECT list_sort(list(skill)) AS vocab FROM {_VOCAB}) v
JOIN {_codes('JobTitle')} a ON a.value = coalesce(p.JobTitle, 'nan')
JOIN {_codes('RoleLevel')} b ON b.value = coalesce(p.RoleLevel, 'nan')
JOIN {_codes('Location')} c ON c.value = coalesce(p.Location, 'nan')
JOIN {_codes('Industry')} d ON d.value = coalesce(p.Industry, 'nan')
JOIN {_codes('RemoteType')} e ON e.value = coalesce(p.RemoteType, 'nan')
""")

CURATION_JOB = with_curation("""
SELECT 'job_postings' AS table_name, 'input' AS role, (SELECT count(*) FROM job_postings) AS rows
UNION ALL SELECT 'companies', 'input', (SELECT count(*) FROM companies)
UNION ALL SELECT 'job_industries', 'input', (SELECT count(*) FROM job_industries)
UNION ALL SELECT 'job_skills', 'input', (SELECT count(*) FROM job_skills)
UNION ALL SELECT 'job_salaries', 'input', (SELECT count(*) FROM job_salaries)
UNION ALL SELECT 'skill_map', 'input', (SELECT count(*) FROM skill_map)
UNION ALL SELECT 'industry_map', 'input', (SELECT count(*) FROM industry_map)
UNION ALL SELECT 'postings', 'output', (SELECT count(*) FROM postings)
UNION ALL SELECT 'skills', 'output', (SELECT count(*) FROM skills)
UNION ALL SELECT 'employer_offers', 'output', (SELECT count(*) FROM (SELECT DISTINCT JobTitle, Location FROM postings))
UNION ALL SELECT 'predictions', 'output', 0
UNION ALL SELECT 'skipped_no_salary', 'dropped', (SELECT count(*) FROM salary_ranges WHERE SalaryMid IS NULL)
""")

SALARY_BY_REGION = with_curation(f"""
SELECT Region, {_stats()} FROM postings WHERE Region IS NOT NULL GROUP BY Region ORDER BY average DESC, Region
""")

ANNUALIZED_SALARY_BY_INDUSTRY = with_curation(f"""
SELECT Industry, {_stats().replace('SalaryMid', 'YearlySalary')}
FROM (SELECT Industry, {_YEARLY} AS YearlySalary FROM postings WHERE {_KNOWN})
GROUP BY Industry ORDER BY average DESC, Industry
""")

# ---- pay history and salary records -----------------------------------------

_LAST = """SELECT l.job_id, l.ingested_at, a.CompensationType, s.SalaryMin, s.SalaryMid, s.SalaryMax
FROM landed l JOIN salary_ranges s USING (_row) JOIN posting_attributes a USING (_row)
WHERE l.job_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY l.job_id, l.ingested_at ORDER BY _row DESC) = 1"""

ADVERT_PAY_HISTORY = with_curation(f"""
SELECT job_id, ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY job_id ORDER BY ingested_at) AS valid_to,
       CompensationType, SalaryMin, SalaryMid, SalaryMax
FROM (SELECT *, row_number() OVER w = 1 OR lag(CompensationType) OVER w IS DISTINCT FROM CompensationType
             OR lag(SalaryMin) OVER w IS DISTINCT FROM SalaryMin OR lag(SalaryMid) OVER w IS DISTINCT FROM SalaryMid
             OR lag(SalaryMax) OVER w IS DISTINCT FROM SalaryMax AS starts
      FROM ({_LAST}) WINDOW w AS (PARTITION BY job_id ORDER BY ingested_at))
WHERE starts
""")


def _factor(period: str) -> str:
    return f"CASE upper({period}) WHEN 'HOURLY' THEN 2080 WHEN 'WEEKLY' THEN 52 WHEN 'BIWEEKLY' THEN 26 WHEN 'MONTHLY' THEN 12 ELSE 1 END"


def _differ(c: str) -> str:
    return (f"count(*) FILTER (WHERE a.{c} > 0 AND r.{c} > 0 AND NOT isnan(r.{c}) AND "
            f"abs(a.{c} * a.factor - r.{c} * r.factor) > 0.01::DOUBLE * r.{c} * r.factor) AS {c.split('_')[0]}_disagreements")


SALARY_RECORD_RECONCILIATION = with_curation(f"""
SELECT job_id, coalesce(adverts, 0) AS adverts, coalesce(records, 0) AS records, coalesce(period_disagreements, 0) AS period_disagreements,
       coalesce(min_disagreements, 0) AS min_disagreements, coalesce(med_disagreements, 0) AS med_disagreements,
       coalesce(max_disagreements, 0) AS max_disagreements
FROM (SELECT job_id, count(*) AS adverts FROM (SELECT DISTINCT job_id, compensation_type, min_salary, med_salary, max_salary FROM landed)
      WHERE job_id IS NOT NULL GROUP BY job_id)
FULL JOIN (SELECT job_id, count(*) AS records FROM job_salaries WHERE job_id IS NOT NULL GROUP BY job_id) USING (job_id)
LEFT JOIN (SELECT job_id, count(*) FILTER (WHERE a.factor <> r.factor) AS period_disagreements,
                  {_differ('min_salary')}, {_differ('med_salary')}, {_differ('max_salary')}
           FROM (SELECT DISTINCT job_id, compensation_type, min_salary, med_salary, max_salary, {_factor('compensation_type')} AS factor FROM landed) a
           JOIN (SELECT *, {_factor('pay_period')} AS factor FROM job_salaries) r USING (job_id) GROUP BY job_id) USING (job_id)
""")

_RECORD = """SELECT job_id, arg_min(upper(pay_period), salary_id) AS period, min(salary_id) AS salary_id FROM job_salaries
WHERE currency = 'USD' AND (med_salary > 0 AND NOT isnan(med_salary) OR min_salary > 0 AND NOT isnan(min_salary) OR max_salary > 0 AND NOT isnan(max_salary))
GROUP BY job_id"""
_FILLED = f"""
SELECT l.* REPLACE (
    {', '.join(f"CASE WHEN own THEN l.{c} ELSE j.{c} * CASE period WHEN 'MONTHLY' THEN 12 WHEN 'WEEKLY' THEN 52 ELSE 1 END END AS {c}"
               for c in ("min_salary", "med_salary", "max_salary"))},
    CASE WHEN own THEN l.compensation_type WHEN period = 'HOURLY' THEN 'HOURLY' END AS compensation_type)
FROM (SELECT *, coalesce(med_salary > 0, false) OR coalesce(min_salary > 0, false) OR coalesce(max_salary > 0, false) AS own FROM ({LANDED_POSTINGS})) l
LEFT JOIN ({_RECORD}) r ON r.job_id = l.job_id LEFT JOIN job_salaries j ON j.salary_id = r.salary_id
"""
CURATE_WITH_SALARY_RECORDS = with_curation(f"""
SELECT {POSTING_COLUMNS_SQL}, CASE WHEN l.own THEN 'advert' ELSE 'record' END AS PaySource FROM postings JOIN (SELECT _row, own FROM landed) l USING (_row)
""", _FILLED)

SKILL_PAY_PREMIUM = with_curation(f""", pay AS (SELECT PostingID, RoleLevel, {_YEARLY} AS yearly, _row FROM postings),
     names AS (SELECT DISTINCT s.Skills AS skill, p.RoleLevel FROM skills s JOIN pay p USING (PostingID)),
     split AS (SELECT n.skill, p.RoleLevel, p.yearly, (n.skill, p.PostingID) IN (SELECT (Skills, PostingID) FROM skills) AS has
               FROM names n JOIN pay p USING (RoleLevel))
SELECT skill, RoleLevel, count(*) FILTER (WHERE has) AS postings_with, count(*) FILTER (WHERE NOT has) AS postings_without,
       avg(yearly) FILTER (WHERE has) AS mean_with, avg(yearly) FILTER (WHERE NOT has) AS mean_without,
       avg(yearly) FILTER (WHERE has) - avg(yearly) FILTER (WHERE NOT has) AS premium
FROM split GROUP BY skill, RoleLevel
""")

POSTING_PAY_PERCENTILES = with_curation(f"""
SELECT PostingID, RoleLevel, yearly AS yearly_salary,
       100.0::DOUBLE * count(*) OVER (ORDER BY yearly) / count(*) OVER () AS market_percentile,
       100.0::DOUBLE * count(*) OVER (PARTITION BY RoleLevel ORDER BY yearly) / count(*) OVER (PARTITION BY RoleLevel) AS level_percentile
FROM (SELECT PostingID, RoleLevel, {_YEARLY} AS yearly FROM postings)
""")

# ---- markets, employers and vacancies ----------------------------------------

ANNUALIZED_SALARY_BY_ROLE = with_curation(f"""
SELECT JobTitle, {_stats().replace('SalaryMid', 'yearly')} FROM (SELECT JobTitle, {_YEARLY} AS yearly FROM postings)
GROUP BY JobTitle ORDER BY average DESC, JobTitle
""")

REMOTE_PAY_GAP = with_curation(f""", medians AS (SELECT RoleLevel, RemoteType, count(*) AS postings, median({_YEARLY}) AS median_salary
                                                FROM postings GROUP BY RoleLevel, RemoteType)
SELECT m.*, m.median_salary - o.median_salary AS gap, 100 * (m.median_salary - o.median_salary) / nullif(o.median_salary, 0) AS gap_pct
FROM medians m LEFT JOIN medians o ON o.RoleLevel = m.RoleLevel AND o.RemoteType = 'On-site'
""")

SKILL_DEMAND_TRENDS = with_curation(""", dated AS (SELECT PostingID, strftime(PostedDate, '%Y-%m') AS YearMonth FROM postings)
SELECT YearMonth, skill, count(*) AS postings, 100.0::DOUBLE * count(*) / any_value(n) AS share
FROM dated JOIN (SELECT DISTINCT PostingID, Skills AS skill FROM skills) USING (PostingID)
JOIN (SELECT YearMonth, count(*) AS n FROM dated GROUP BY YearMonth) USING (YearMonth)
GROUP BY YearMonth, skill
""")

# Every posting is paired with all others of its market here.
EMPLOYER_PAY_POSITION = with_curation(f""", pay AS (
    SELECT l.company_id, p.Company, p.JobTitle, p.Location, {_YEARLY} AS yearly FROM postings p JOIN landed l USING (_row)),
others AS (SELECT k.*, median(q.yearly) AS middle
           FROM (SELECT DISTINCT company_id, JobTitle, Location FROM pay WHERE company_id IS NOT NULL) k
           JOIN pay q ON q.JobTitle = k.JobTitle AND q.Location = k.Location AND q.company_id IS DISTINCT FROM k.company_id
           GROUP BY ALL)
SELECT *, CASE WHEN GapPct > 5 THEN 'Overpaying' WHEN GapPct < -5 THEN 'Underpaying' WHEN GapPct IS NOT NULL THEN 'Competitive' END AS Category
FROM (SELECT company_id, any_value(Company) AS Company, count(*) AS postings, count(*) FILTER (WHERE middle > 0) AS compared,
             median(100.0::DOUBLE * (yearly - middle) / middle) FILTER (WHERE middle > 0) AS GapPct
      FROM pay LEFT JOIN others USING (company_id, JobTitle, Location) WHERE company_id IS NOT NULL GROUP BY company_id)
""")

MERGE_REPOSTED_ADVERTS = with_curation(""", adverts AS (
    SELECT p.PostingID, l.company_id, p.JobTitle, p.Location, p.PostedDate, coalesce(l.company_id, -p.PostingID) AS employer, l.company_id IS NULL AS alone
    FROM postings p JOIN landed l USING (_row) QUALIFY row_number() OVER (PARTITION BY p.PostingID ORDER BY _row) = 1),
steps AS (SELECT *, PostedDate - lag(PostedDate) OVER (PARTITION BY alone, employer, JobTitle, Location ORDER BY PostedDate, PostingID) > 30 AS starts FROM adverts),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY alone, employer, JobTitle, Location ORDER BY PostedDate, PostingID) AS n FROM steps)
SELECT min(PostingID) AS vacancy_id, any_value(company_id) AS company_id, JobTitle, Location, min(PostedDate) AS first_posted,
       max(PostedDate) AS last_posted, count(*) AS adverts
FROM numbered GROUP BY alone, employer, JobTitle, Location, n
""")

REPAIR_YEARLY_PAY = with_curation(f"""
SELECT _row, job_id, stated AS stated_salary,
       CASE correction WHEN 'none' THEN stated WHEN 'thousands' THEN 1000 * stated WHEN 'hundredfold' THEN stated / 100 END AS yearly_salary, correction
FROM (SELECT *, CASE WHEN stated BETWEEN 10000 AND 500000 THEN 'none' WHEN 1000 * stated BETWEEN 10000 AND 500000 THEN 'thousands'
                     WHEN stated / 100 BETWEEN 10000 AND 500000 THEN 'hundredfold' ELSE 'unresolved' END AS correction
      FROM (SELECT s._row, s.job_id, CAST(s.SalaryMid * {_factor('l.compensation_type')} AS DOUBLE) AS stated
            FROM salary_ranges s JOIN landed l USING (_row) WHERE s.SalaryMid IS NOT NULL))
""")

TITLE_DICTIONARY = with_curation(r""", spellings AS (
    SELECT spelling, sum(p)::BIGINT AS postings, sum(o)::BIGINT AS offers, sum(r)::BIGINT AS requests,
           trim(regexp_replace(lower(spelling), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS title
    FROM (SELECT JobTitle AS spelling, 1 AS p, 0 AS o, 0 AS r FROM postings UNION ALL SELECT role, 0, 1, 0 FROM offer_submissions
          UNION ALL SELECT job_title, 0, 0, 1 FROM estimate_requests)
    WHERE spelling IS NOT NULL GROUP BY spelling)
SELECT spelling, first_value(spelling) OVER (PARTITION BY title ORDER BY postings DESC, spelling) AS standard_title, postings, offers, requests
FROM spellings
""")
