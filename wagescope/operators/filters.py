"""The dashboard filter set and the listing queries built on it."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import OFFER_COLUMNS, POSTING_COLUMNS

# Industry values that are not a real industry.
UNKNOWN_INDUSTRIES = ["Unknown", "nan"]


@dataclass(frozen=True)
class Filters:
    """Optional exact-match filters on Industry, RoleLevel and CompensationType.

    A missing or empty value adds no condition. Matching is exact (case matters).
    """

    industry: str | None = None
    experience_level: str | None = None
    compensation_type: str | None = None

    def condition(self) -> Column:
        cond = F.lit(True)
        for column, value in (("Industry", self.industry),
                              ("RoleLevel", self.experience_level),
                              ("CompensationType", self.compensation_type)):
            if value:
                cond = cond & (F.col(column) == F.lit(value))
        return cond


NO_FILTER = Filters()


def apply_filters(postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Postings passing ``f`` (all of them when ``f`` is empty)."""
    return postings.where((f or NO_FILTER).condition())


def known_industry(column: Column | None = None) -> Column:
    """A usable industry: not null, 'Unknown' or 'nan' (default column: Industry)."""
    column = F.col("Industry") if column is None else column
    return column.isNotNull() & ~column.isin(UNKNOWN_INDUSTRIES)


def restrict_to_postings(child: DataFrame, postings: DataFrame,
                         f: Filters | None = None) -> DataFrame:
    """Rows of a per-posting child table (skills, predictions) whose posting passes ``f``.

    A semi join: a posting listed several times does not multiply child rows.
    """
    ids = apply_filters(postings, f).select("PostingID")
    return child.join(ids, "PostingID", "left_semi")


def list_postings(postings: DataFrame, f: Filters | None = None,
                  date_from: datetime.date | str | None = None,
                  date_to: datetime.date | str | None = None) -> DataFrame:
    """Curated postings passing ``f`` and an inclusive PostedDate range."""
    out = apply_filters(postings, f)
    if date_from:
        out = out.where(F.col("PostedDate") >= F.to_date(F.lit(str(date_from))))
    if date_to:
        out = out.where(F.col("PostedDate") <= F.to_date(F.lit(str(date_to))))
    return out.select(POSTING_COLUMNS)


def list_skills(skills: DataFrame, posting_id: int | None = None) -> DataFrame:
    """All curated skill rows, or those of one posting."""
    if posting_id is not None:
        skills = skills.where(F.col("PostingID") == F.lit(posting_id))
    return skills.select("PostingID", "Skills")


def list_offers(offers: DataFrame) -> DataFrame:
    """All employer offers."""
    return offers.select(OFFER_COLUMNS)


def distinct_industries(postings: DataFrame) -> DataFrame:
    """Industries offered as filter values, sorted."""
    return (postings.where(known_industry() & (F.col("Industry") != ""))
            .select("Industry").distinct().orderBy("Industry"))


def distinct_experience_levels(postings: DataFrame) -> DataFrame:
    """Role levels offered as filter values, sorted."""
    level = F.col("RoleLevel")
    return (postings.where(level.isNotNull() & ~level.isin("", "nan"))
            .select("RoleLevel").distinct().orderBy("RoleLevel"))


def distinct_compensation_types(postings: DataFrame) -> DataFrame:
    """Pay types offered as filter values: those observed plus Yearly and Hourly, sorted.

    The two fixed values are added with an array literal exploded after a
    one-row global aggregate, so the result exists even with no postings.
    """
    pay = F.col("CompensationType")
    observed = (postings.where(pay.isNotNull() & ~pay.isin("", "nan"))
                .agg(F.collect_set(pay).alias("_types")))
    return (observed.select(F.explode(F.array_union(
                F.col("_types"), F.array(F.lit("Yearly"), F.lit("Hourly")))).alias("CompensationType"))
            .distinct().orderBy("CompensationType"))
