"""Session helpers: a local builder for tests and scripts, and shared folders.

Jobs never invent machine-local folders.  Intermediate tables and lineage
cuts go to the shared folder named by ``spark.checkpoint.dir``; callers that
run locally (tests, scripts) set that option before building the session.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  app_name: str = "matchflow") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and intermediate tables."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: name a folder every executor can reach")
        # In local mode every task runs on this machine, so a local folder is shared.
        base = tempfile.mkdtemp(prefix="matchflow-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/matchflow/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of executors, and every later
    reader sees exactly the same rows, which numbering relies on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class _Staged(threading.local):
    """Folders staged by this thread: a stream's batches run beside other jobs."""

    def __init__(self) -> None:
        self.paths: list[str] = []


_STAGED = _Staged()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete what jobs inside the block stage in the shared folder, once it ends.

    Only what the block's own thread stages counts.
    Use or write their results inside the block; published tables stay.
    """
    before = len(_STAGED.paths)
    try:
        yield
    finally:
        for path in _STAGED.paths[before:]:
            at = spark._jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)
        del _STAGED.paths[before:]


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    The written table cuts the lineage, survives lost executors and lets
    later readers prune columns, unlike an in-memory cache.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    _STAGED.paths.append(path)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
