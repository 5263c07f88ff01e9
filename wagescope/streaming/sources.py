"""Streaming reads of raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..schemas import ROW
from ..session import is_folder
from ..sources import raw as rawsrc


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or one file watched in its folder)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path) or "."
    return reader.parquet(path)


def stream_raw_postings(spark: SparkSession, data_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed adverts as a stream; ``_row`` is the row's index inside its file."""
    stream = read_stream(spark, rawsrc.table_path(data_dir, "job_postings"), schemas.JOB_POSTINGS,
                         max_files_per_trigger)
    return rawsrc.land_postings(stream.withColumn(ROW, F.col("_metadata.row_index")))
