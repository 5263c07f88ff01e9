"""Shared plan fragments: the curated tables built from a raw-data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import curation
from ..operators.filters import NO_FILTER, Filters
from ..schemas import POSTING_COLUMNS
from ..sources import raw as rawsrc


def landed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rawsrc.read_raw_postings(spark, data_dir)


def primary_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.primary_industry(
        rawsrc.read_ordered(spark, data_dir, "job_industries"),
        rawsrc.read_table(spark, data_dir, "industry_map"))


def postings_ordered(spark: SparkSession, data_dir: str, f: Filters | None = None,
                     employers: bool = True, industries: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Curated postings with ``_row`` and ``industry_id`` kept for ordering and joins.

    Without ``employers`` or ``industries`` those tables are not read and the columns
    that depend on them are missing, unless the filter ``f`` looks at one of them.
    ``f`` is not applied here. ``carry`` names columns of the raw adverts to keep.
    """
    f = f or NO_FILTER
    return curation.curate_postings_ordered(
        landed_postings(spark, data_dir),
        rawsrc.read_table(spark, data_dir, "companies") if employers or f.experience_level else None,
        primary_industries(spark, data_dir) if industries or f.industry else None, carry=carry)


def postings(spark: SparkSession, data_dir: str, f: Filters | None = None,
             employers: bool = True, industries: bool = True) -> DataFrame:
    """The 17-column curated postings; see :func:`postings_ordered` for leaving out tables."""
    table = postings_ordered(spark, data_dir, f, employers, industries)
    return table.select([c for c in POSTING_COLUMNS if c in table.columns])


def _posting_ids(spark: SparkSession, data_dir: str, posting_table: DataFrame | None) -> DataFrame:
    if posting_table is not None:
        return posting_table.select("PostingID")
    return curation.curated_posting_ids(landed_postings(spark, data_dir))


def skills_ordered(spark: SparkSession, data_dir: str,
                   posting_table: DataFrame | None = None) -> DataFrame:
    """Curated skills with the link's stored position in ``_row``."""
    return curation.curate_skills_ordered(
        rawsrc.read_ordered(spark, data_dir, "job_skills"),
        rawsrc.read_table(spark, data_dir, "skill_map"),
        _posting_ids(spark, data_dir, posting_table))


def skills(spark: SparkSession, data_dir: str, posting_table: DataFrame | None = None) -> DataFrame:
    """Curated skills (no order needed, so the links are read without positions)."""
    return curation.curate_skills_ordered(
        rawsrc.read_table(spark, data_dir, "job_skills"),
        rawsrc.read_table(spark, data_dir, "skill_map"),
        _posting_ids(spark, data_dir, posting_table)).select("PostingID", "Skills")
