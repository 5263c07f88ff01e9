"""Writing and reading curated tables and exporting results as JSON.

Curated tables are Parquet. Postings keep ``_row`` (the raw order) and
``industry_id`` beside their 17 columns and skills keep ``_row``, so readers
can still order and join by them; the readers below return the public
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .raw import MISSING_TOKENS


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` at ``path`` (Parquet, or header CSV), replacing any previous table whole."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        (writer.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        writer.parquet(path)


def read_curated_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A curated table exported as header CSV, read back with its declared schema.

    Missing-value tokens such as 'nan' or 'NA' in any column are read as null.
    """
    strings = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(path))
    return strings.select(*[
        (F.when(~F.col(f.name).isin(MISSING_TOKENS), F.col(f.name)).try_cast(f.dataType)
         if f.name in strings.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def read_postings(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    df = spark.read.parquet(path)
    return df if ordered else df.select(schemas.POSTING_COLUMNS)


def read_skills(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    df = spark.read.parquet(path)
    return df if ordered else df.select("PostingID", "Skills")


def read_offers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(schemas.OFFER_COLUMNS)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def empty_predictions(spark: SparkSession) -> DataFrame:
    """A predictions table with its 11 columns and no rows (before any training)."""
    return spark.createDataFrame([], schemas.PREDICTIONS)


def export_json(result: DataFrame, path: str) -> None:
    """Write any result as JSON records (one per line), keeping null fields."""
    result.write.mode("overwrite").option("ignoreNullFields", False).json(path)
