"""Merge arriving adverts into a postings table keyed by job.

The table keeps, per job, the curated form of its latest delivered version
(greatest ingested_at). If that version has no usable salary the job is
hidden, even when an older version had one, so retired versions are stored
too and readers see only salaried ones.

Storage is plain Parquet, merged on read:

- ``batches/batch_id=N``    the curated versions of the N-th merged batch,
  written whole (a batch redone after a failure overwrites its own folder), then
  recorded by a marker ``_commits/batch_id=N`` that names the source and its own
  number for the batch. A merge costs the size of its batch.
- ``snapshots/upto=N``      a compaction: the latest version per job over all
  batches up to N, recorded by ``_snapshots/upto=N``.
- Reading takes the newest recorded snapshot plus the recorded batches after
  it and keeps, per job, the version with the greatest ingested_at (ties
  broken by a hash of the row), so any split of the adverts into batches, in
  any order, gives the same table.

A source is one streaming checkpoint. A batch that its source has already
recorded is skipped; another source's batch of the same number is merged. Work
interrupted before its marker is invisible and simply redone. One job at a time
may write a table. Rows with a null job_id are set aside under
``rejected/source=S/batch_id=N``.
"""

from __future__ import annotations

import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import curation
from ..plans import inputs
from ..schemas import POSTING_COLUMNS, POSTINGS
from ..session import checkpoint_source, checkpointed, data_job_dir
from ..sources import raw as rawsrc
from .sources import stream_raw_postings

STORED_COLUMNS = POSTING_COLUMNS + ["_ingested_at", "_tiebreak"]
# Batches merged since the last snapshot that trigger a compaction.
COMPACT_EVERY = 10


def latest_versions(rows: DataFrame) -> DataFrame:
    """One stored row per PostingID: the greatest (ingested_at, tiebreak)."""
    return (rows.groupBy("PostingID")
            .agg(F.max_by(F.struct(*STORED_COLUMNS), F.struct("_ingested_at", "_tiebreak")).alias("_v"))
            .select("_v.*"))


class PostingsTable:
    """A job-keyed postings table under ``path`` (see the module notes for the layout)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _markers(self, name: str, key: str) -> list[int]:
        try:
            rows = self.spark.read.json(os.path.join(self.path, name)).select(key).collect()
        except AnalysisException:
            return []
        return sorted(int(r[key]) for r in rows)

    def _mark(self, name: str, key: str, value: int, **about) -> None:
        marker = json.dumps({"recorded": True, **about})
        (self.spark.createDataFrame([(marker,)], "value string").coalesce(1)
         .write.mode("overwrite").text(os.path.join(self.path, name, f"{key}={value}")))

    def commits(self) -> list[int]:
        """Ids of the merged batches, ascending."""
        return self._markers("_commits", "batch_id")

    def _recorded(self, source: str, source_batch: int) -> bool:
        if not self.commits():
            return False
        markers = self.spark.read.json(os.path.join(self.path, "_commits"))
        return not markers.where((F.col("source") == source) & (F.col("source_batch") == source_batch)).isEmpty()

    def stored(self) -> DataFrame | None:
        """Latest stored version per job (retired ones included); None before any merge."""
        batches = self.commits()
        if not batches:
            return None
        snapshots = self._markers("_snapshots", "upto")
        upto = snapshots[-1] if snapshots else None
        paths = [os.path.join(self.path, "snapshots", f"upto={upto}")] if upto is not None else []
        paths += [os.path.join(self.path, "batches", f"batch_id={b}") for b in batches
                  if upto is None or b > upto]
        if len(paths) == 1 and upto is not None:
            return self.spark.read.parquet(paths[0]).select(STORED_COLUMNS)
        return latest_versions(self.spark.read.parquet(*paths).select(STORED_COLUMNS))

    def read(self) -> DataFrame:
        """The live table: one salaried row per job, with the 17 posting columns."""
        stored = self.stored()
        if stored is None:
            return self.spark.createDataFrame([], POSTINGS)
        return stored.where(F.col("SalaryMid").isNotNull()).select(POSTING_COLUMNS)

    def merge(self, curated_batch: DataFrame, source_batch: int, source: str = "direct") -> bool:
        """Record curated adverts (unsalaried kept, with ``ingested_at``); False if ``source`` already has."""
        if self._recorded(source, source_batch):
            return False
        batch_id = max(self.commits(), default=-1) + 1
        arriving = curated_batch.select(
            *POSTING_COLUMNS, F.col("ingested_at").alias("_ingested_at"),
            F.xxhash64(*[F.col(c) for c in POSTING_COLUMNS]).alias("_tiebreak"))
        (latest_versions(arriving).write.mode("overwrite")
         .parquet(os.path.join(self.path, "batches", f"batch_id={batch_id}")))
        self._mark("_commits", "batch_id", batch_id, source=source, source_batch=source_batch)
        return True

    def compact(self) -> int | None:
        """Fold every merged batch into a new snapshot; returns the last batch it covers."""
        batches = self.commits()
        if not batches:
            return None
        upto = batches[-1]
        if upto in self._markers("_snapshots", "upto"):
            return upto
        self.stored().write.mode("overwrite").parquet(os.path.join(self.path, "snapshots", f"upto={upto}"))
        self._mark("_snapshots", "upto", upto)
        return upto

    def pending(self) -> int:
        """Merged batches not yet folded into a snapshot."""
        snapshots = self._markers("_snapshots", "upto")
        last = snapshots[-1] if snapshots else -1
        return sum(1 for b in self.commits() if b > last)


def curate_arrivals(landed_batch: DataFrame, companies: DataFrame, primary: DataFrame) -> DataFrame:
    """Curate a batch of landed adverts with a job id, keeping unsalaried ones, with ingested_at."""
    keyed = landed_batch.where(F.col("job_id").isNotNull())
    return curation.curate_postings_ordered(keyed, companies, primary, keep_unsalaried=True,
                                            carry=("ingested_at",))


def merge_batch(table: PostingsTable, landed_batch: DataFrame, batch_id: int,
                companies: DataFrame, primary: DataFrame, rejected_dir: str | None = None,
                source: str = "direct") -> bool:
    """Set aside null-job rows, then merge the batch's curated adverts into ``table``."""
    if rejected_dir:
        (landed_batch.where(F.col("job_id").isNull()).write.mode("overwrite")
         .parquet(os.path.join(rejected_dir, f"source={source}", f"batch_id={batch_id}")))
    return table.merge(curate_arrivals(landed_batch, companies, primary), batch_id, source)


def run_upsert_stream(spark: SparkSession, data_dir: str, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      compact_every: int = COMPACT_EVERY):
    table = PostingsTable(spark, table_dir)
    companies = rawsrc.read_table(spark, data_dir, "companies")
    primary = checkpointed(inputs.primary_industries(spark, data_dir))  # not anew for every batch
    rejected = os.path.join(table_dir, "rejected")
    source = checkpoint_source(spark, checkpoint_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, batch, batch_id, companies, primary, rejected, source)
        if table.pending() >= compact_every:
            table.compact()

    query = (stream_raw_postings(spark, data_dir, max_files_per_trigger).writeStream
             .foreachBatch(merge).option("checkpointLocation", checkpoint_dir))
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


def upsert_postings(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                    checkpoint_dir: str | None = None) -> DataFrame:
    """Merge every arrived advert into the job-keyed postings table and return the live table."""
    out = table_dir or data_job_dir(spark, data_dir, "upsert", "postings")
    ckpt = checkpoint_dir or data_job_dir(spark, data_dir, "upsert", "postings_checkpoint")
    run_upsert_stream(spark, data_dir, out, ckpt)
    return PostingsTable(spark, out).read()
