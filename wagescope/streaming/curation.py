"""Curate adverts continuously as they arrive.

Adverts are read as a stream and joined to static employer and industry
tables (stream-static left joins). Each job's primary industry is worked out
once, when the stream starts, not for every batch. Curated rows are appended by Spark's file
sink, whose commit log makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import curation
from ..schemas import POSTING_COLUMNS
from ..session import checkpointed, data_job_dir
from ..sources import raw as rawsrc
from ..plans import inputs
from .sources import stream_raw_postings


def curated_stream(spark: SparkSession, data_dir: str, keep_unsalaried: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of curated postings (plus ``_row`` and ``industry_id``)."""
    return curation.curate_postings_ordered(
        stream_raw_postings(spark, data_dir, max_files_per_trigger),
        rawsrc.read_table(spark, data_dir, "companies"),
        checkpointed(inputs.primary_industries(spark, data_dir)),
        keep_unsalaried=keep_unsalaried)


def run_curation_stream(spark: SparkSession, data_dir: str, output_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Start (and with ``available_now`` finish) appending curated postings to ``output_dir``."""
    query = (curated_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir))
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start(output_dir)
    if available_now:
        handle.awaitTermination()
    return handle


def stream_curate_postings(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           checkpoint_dir: str | None = None) -> DataFrame:
    """Curate every advert that has arrived and return the appended postings table."""
    out = output_dir or data_job_dir(spark, data_dir, "stream", "postings")
    ckpt = checkpoint_dir or data_job_dir(spark, data_dir, "stream", "postings_checkpoint")
    run_curation_stream(spark, data_dir, out, ckpt)
    return spark.read.parquet(out).select(POSTING_COLUMNS)
