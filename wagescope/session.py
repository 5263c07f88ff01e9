"""Spark session settings and the shared working folder for jobs that write."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings this library is tuned for. Adaptive execution re-plans joins from
# measured sizes (broadcasting only sides that are measured to be small),
# coalesces small shuffle partitions and splits skewed join partitions, which
# matters because one employer or one skill code can hold a large share of rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "wagescope", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    Jobs that write intermediate or output tables without an explicit path put
    them under this folder. On a cluster the setting must name shared storage.
    Only a local-mode session without the setting gets a fresh private folder,
    which is then registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wagescope-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of :func:`shared_dir` for one job's tables."""
    return os.path.join(shared_dir(spark), *parts)


def data_key(data_dir: str) -> str:
    """Stable short key of an input folder (and library version) for default job folders.

    Restarting a job on the same input finds its previous progress; a
    different input, or a new library version, gets its own folders.
    """
    from . import __version__
    # A URI means the same folder wherever the job starts; only plain paths are made absolute.
    is_uri = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", data_dir)
    text = (data_dir.rstrip("/") if is_uri else os.path.abspath(data_dir)) + "|" + __version__
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the folder every executor can reach.

    Later steps read the stored rows, so a lost executor costs no more than its own tasks.
    """
    folder = shared_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Results of ``steps``, whose Spark jobs run at the same time. Fails if one of them does."""
    with ThreadPool(len(steps)) as pool:
        running = [pool.apply_async(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.get() for step in running]


def _status(spark: SparkSession, path: str):
    """The Hadoop file status of ``path`` in whatever file system it names; None if it does not exist."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getFileStatus(where) if system.exists(where) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def checkpoint_source(spark: SparkSession, checkpoint_dir: str) -> str:
    """An id kept with a streaming checkpoint; later checkpoints have greater ids.

    Batch numbers restart at 0 with every new checkpoint. Together with this id
    they tell a replayed batch from the first batches of another run.
    """
    path = os.path.join(checkpoint_dir, "source_id")
    try:
        kept = spark.read.text(path).first()
    except AnalysisException:
        kept = None
    if kept:
        return kept[0]
    # Nothing is there, or a stop while the id was written left an empty folder.
    source = f"{time.time_ns():020d}"
    spark.createDataFrame([(source,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return source


def data_job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """:func:`job_dir` for one input folder: ``<shared>/<parts...>/<data_key>``."""
    return job_dir(spark, *parts, data_key(data_dir))
