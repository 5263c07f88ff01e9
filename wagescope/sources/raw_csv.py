"""Landing raw CSV exports whose columns may arrive under alternative names.

Exports of job adverts do not always use one set of column names. Each
canonical advert column is resolved against the header while the plan is
built: the key columns take the first alternative that exists in the file,
descriptive columns take, per row, the first non-null value among the
alternatives that exist. Values are read as strings, cast with ``try_cast``
and then go through the same missing-value rules as Parquet input.

Stored order: multi-line CSV files cannot be split, so each file is read by
one task in file order. A row's position inside its file is its
``monotonically_increasing_id`` minus the smallest id of that file, and files
are placed in path order; only per-file aggregates (one row per file) are
computed for this, never a sort of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from .. import schemas
from ..schemas import ROW
from .raw import bounded_broadcast, land_postings

# Alternative column names of each canonical advert column, in priority order.
KEY_ALIASES = {
    "job_id": ["job_id", "id", "jobId", "JobID", "posting_id"],
    "company_id": ["company_id", "companyId", "CompanyID", "employer_id"],
}
VALUE_ALIASES = {
    "title": ["title", "job_title", "Title", "JobTitle", "position"],
    "location": ["City", "location", "Location"],
    "posted_date": ["posted_date", "PostedDate", "date", "created_at", "posting_date", "created_date"],
    "updated_at": ["updated_at", "modified_date"],
    "work_type": ["work_type", "remote", "RemoteType", "location_type", "work_location"],
    "employment_type": ["employment_type", "EmploymentType", "type", "job_type"],
    "source": ["source", "Source", "job_source", "platform"],
}

# An export may give the advert's own city; curation then prefers it to the employer's.
OWN_CITY = "city"


def typed(column: Column, dtype) -> Column:
    """Cast a string to ``dtype``, null when it does not fit.

    Integers go through DECIMAL(38,0) so that exports writing ids as '123.0'
    still match ids written as '123'.
    """
    if isinstance(dtype, (LongType, IntegerType)):
        return column.try_cast("decimal(38,0)").try_cast(dtype)
    return column.try_cast(dtype)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV as strings; quoted fields may contain commas, doubled quotes and newlines.

    One task reads a whole file, so a large export should come in many files.
    """
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False).csv(path))


def _first_existing(df: DataFrame, names: list[str]) -> Column | None:
    for name in names:
        if name in df.columns:
            return F.col(f"`{name}`")
    return None


def _first_non_null(df: DataFrame, names: list[str]) -> Column | None:
    present = [F.col(f"`{n}`") for n in names if n in df.columns]
    return F.coalesce(*present) if present else None


def resolve_postings(strings: DataFrame) -> DataFrame:
    """Map an export's columns onto the canonical advert schema (missing ones become null)."""
    picked = {}
    for name, aliases in KEY_ALIASES.items():
        picked[name] = _first_existing(strings, aliases)
    if picked["job_id"] is None and strings.columns:
        picked["job_id"] = F.col(f"`{strings.columns[0]}`")
    for name, aliases in VALUE_ALIASES.items():
        picked[name] = _first_non_null(strings, aliases)
    cols = []
    for field in schemas.JOB_POSTINGS.fields:
        source = picked.get(field.name)
        if source is None and field.name in strings.columns:
            source = F.col(f"`{field.name}`")
        cols.append(typed(source, field.dataType).alias(field.name) if source is not None
                    else F.lit(None).cast(field.dataType).alias(field.name))
    extra = [F.col(name) for name in (ROW, OWN_CITY) if name in strings.columns]
    return strings.select(*cols, *extra)


def with_csv_position(strings: DataFrame, name: str = ROW) -> DataFrame:
    """Add the 0-based stored-order position of each row of a CSV scan (see module notes)."""
    tagged = strings.select("*", F.col("_metadata.file_path").alias("_file"),
                            F.monotonically_increasing_id().alias("_id"))
    files = tagged.groupBy("_file").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(bounded_broadcast(files, len(strings.inputFiles())), "_file")
            .withColumn(name, F.col("_offset") + F.col("_id") - F.col("_first"))
            .drop("_file", "_id", "_first", "_offset"))


def read_raw_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed adverts from a CSV export: canonical columns, ``_row``, tokens and NaN as null."""
    strings = read_csv_strings(spark, path)
    positioned = with_csv_position(strings)
    return land_postings(resolve_postings(positioned))


def read_exports_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Landed adverts of several CSV exports, each with a header of its own.

    One CSV read takes a single header for all its files, so each export is read and resolved by itself and
    columns are then matched by name: neither the order of the columns nor that of the exports matters. ``_row``
    counts within each export. ``has_city`` marks adverts of exports that give their own city.
    """
    exports = []
    for path in paths:
        landed = read_raw_postings_csv(spark, path)
        own = OWN_CITY in landed.columns
        landed = landed.withColumn("has_city", F.lit(own))
        exports.append(landed if own else landed.withColumn(OWN_CITY, F.lit(None).cast("string")))
    return reduce(DataFrame.unionByName, exports)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Another raw table from CSV, columns matched by name and cast to the declared schema."""
    strings = read_csv_strings(spark, path)
    fields = schemas.RAW_TABLES[name].fields
    return strings.select(*[
        (typed(F.col(f"`{f.name}`"), f.dataType) if f.name in strings.columns
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields])
