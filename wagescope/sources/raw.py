"""Reading the raw job-market tables.

Every table is read with its declared schema. Raw adverts are also *landed*:
missing-value tokens and NaN become nulls and each row gets ``_row``, its
0-based position in the table's stored order (files in path order, rows in
file order). The position is computed without a global sort: Parquet exposes
each row's index inside its file, so only a per-file row count (one row per
file) is aggregated and turned into file offsets.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from .. import schemas
from ..schemas import ROW

# Strings that mean "missing" in the delivered adverts; a field equal to one of
# them exactly is read as null. These are the tokens pandas' CSV reader treats
# as missing by default.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# File offsets are joined back by broadcast only while the number of input
# files is below this bound (one small row per file); beyond it a shuffle
# join is used.
MAX_BROADCAST_FILES = 200_000


def table_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` inside ``folder`` (one Parquet file or folder)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(folder, name))


def bounded_broadcast(per_file: DataFrame, files: int) -> DataFrame:
    """``per_file`` (one row per input file), marked for broadcast unless there are too many files."""
    return F.broadcast(per_file) if files <= MAX_BROADCAST_FILES else per_file


def with_stored_position(df: DataFrame, name: str = ROW) -> DataFrame:
    """Add the 0-based stored-order position of each row of a Parquet scan.

    ``df`` must come straight from ``spark.read...parquet``. Files are ordered
    by path; inside a file the Parquet row index is used.
    """
    files = df.inputFiles()
    if len(files) == 1:
        # One file: its row index is already the position.
        return df.withColumn(name, F.col("_metadata.row_index"))
    located = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_file_row"),
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_file_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "_file", F.coalesce(F.sum("_file_rows").over(before), F.lit(0)).alias("_offset"))
    return (located.join(bounded_broadcast(offsets, len(files)), "_file")
            .withColumn(name, F.col("_offset") + F.col("_file_row"))
            .drop("_file", "_file_row", "_offset"))


def null_missing(column: Column, dtype) -> Column:
    """Null out missing-value tokens (strings) or NaN (floating point)."""
    if isinstance(dtype, StringType):
        return F.when(~column.isin(MISSING_TOKENS), column)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(column), column)
    return column


def land_postings(raw: DataFrame) -> DataFrame:
    """Apply the missing-value rules to every column of raw adverts."""
    return raw.select([
        null_missing(F.col(f.name), f.dataType).alias(f.name) if f.name != ROW else F.col(ROW)
        for f in raw.schema.fields
    ])


def read_raw_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw adverts as a typed table with ``_row``, tokens and NaN turned into nulls."""
    scanned = read_table(spark, folder, "job_postings")
    return land_postings(with_stored_position(scanned))


def read_ordered(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table with its stored-order position in ``_row`` (link tables)."""
    return with_stored_position(read_table(spark, folder, name))


def write_landed_postings(raw: DataFrame, path: str) -> None:
    """Write the landed adverts, replacing any previous copy."""
    raw.write.mode("overwrite").parquet(path)
