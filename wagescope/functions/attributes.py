"""Per-advert attribute rules: pay type, posting date, work arrangement,
employment type, source, role level and region."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-letter states counted as the West region (exact, upper case).
WEST_STATES = ["CA", "WA", "OR", "NV", "AZ", "UT", "CO", "WY", "MT", "ID", "AK", "HI"]

# Title substrings (tested on the lower-cased title) that mark a level.
SENIOR_WORDS = ["senior", "sr", "lead", "principal", "staff", "architect"]
JUNIOR_WORDS = ["junior", "jr", "entry", "associate", "intern", "trainee"]

# Posting date used when neither date field parses.
DEFAULT_POSTED_DATE = datetime.date(2024, 1, 1)

# Accepted written dates: an ISO day, optionally followed by 'T' or one blank,
# a time hh:mm[:ss] and an offset or Z; or a US month/day/year.
ISO_DATE = r"^(\d{4}-\d{2}-\d{2})([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"
US_DATE = r"^\d{2}/\d{2}/\d{4}\z"

# Score of each exact role level on a one-to-five experience scale; any other
# value, null included, scores 3.
EXPERIENCE_SCORES = {
    "Entry": 1, "Junior": 1, "Mid": 3, "Senior": 4, "Lead": 4, "Executive": 5, "Principal": 5,
}
DEFAULT_EXPERIENCE_SCORE = 3


def compensation_type(raw_type: Column) -> Column:
    """'Hourly' when the upper-cased type is exactly HOURLY, else 'Yearly'."""
    return F.when(F.upper(raw_type) == "HOURLY", F.lit("Hourly")).otherwise(F.lit("Yearly"))


def parse_written_date(text: Column) -> Column:
    """The calendar day as written, ignoring time and offset; null if it does not parse."""
    iso = F.when(text.rlike(ISO_DATE),
                 F.try_to_date(F.regexp_extract(text, ISO_DATE, 1), "yyyy-MM-dd"))
    us = F.when(text.rlike(US_DATE), F.try_to_date(text, "MM/dd/yyyy"))
    return F.coalesce(iso, us)


def posted_date(primary: Column, fallback: Column) -> Column:
    """Date of ``primary`` if it parses, else of ``fallback``, else 2024-01-01."""
    return F.coalesce(parse_written_date(primary), parse_written_date(fallback),
                      F.lit(DEFAULT_POSTED_DATE))


def remote_type(work_type: Column) -> Column:
    """Remote / Hybrid / On-site from a substring test on the lower-cased work type."""
    lowered = F.lower(work_type)
    return (F.when(lowered.contains("remote"), F.lit("Remote"))
            .when(lowered.contains("hybrid"), F.lit("Hybrid"))
            .otherwise(F.lit("On-site")))


def with_default(value: Column, default: str) -> Column:
    return F.coalesce(value, F.lit(default))


def _contains_any(text: Column, words: list[str]) -> Column:
    test = F.lit(False)
    for word in words:
        test = test | text.contains(word)
    return test


def role_level(title: Column) -> Column:
    """Senior / Junior / Mid from substrings of the lower-cased title."""
    lowered = F.lower(title)
    return (F.when(_contains_any(lowered, SENIOR_WORDS), F.lit("Senior"))
            .when(_contains_any(lowered, JUNIOR_WORDS), F.lit("Junior"))
            .otherwise(F.lit("Mid")))


def region(state: Column) -> Column:
    """'West' for the listed states (exact match), anything else 'East'."""
    return F.when(state.isin(WEST_STATES), F.lit("West")).otherwise(F.lit("East"))


def experience_score(level: Column) -> Column:
    """Experience score of a role level, 3 for unknown levels."""
    scores = F.create_map(*[x for k, v in EXPERIENCE_SCORES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(scores, level), F.lit(DEFAULT_EXPERIENCE_SCORE))
