"""The table layer: raw, staging and mart tables under one warehouse root.

Two kinds of table live under ``<root>/<name>``:

* **append tables** (quarantine, audit log, runs): a Parquet folder that
  jobs only append to; files may lie in folders inside it.
* **snapshot tables** (historical and live matches, marts): every change
  writes a complete new snapshot folder, and only then appends a row to
  the table's ``_versions`` log.  Readers take the newest version, so a
  failed write is never visible, and a job can read the current version
  while it writes the next one.

Parquet offers no ``DELETE`` or ``MERGE``; computing the next snapshot with
DataFrame operations and publishing it this way gives the same effect.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from matchflow import schemas

APPEND_TABLES = ("quarantine", "audit_log", "runs")
SNAPSHOT_TABLES = ("historical_matches", "live_matches", "mart_elo_ratings",
                   "mart_model_features")
_VERSIONS_SCHEMA = "version BIGINT, path STRING, published_at TIMESTAMP_NTZ"


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _versions(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return spark.read.schema(_VERSIONS_SCHEMA).parquet(f"{table_dir(root, name)}/_versions")
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return None


def current_version(spark: SparkSession, root: str, name: str):
    """The newest published version row of a snapshot table, or None."""
    versions = _versions(spark, root, name)
    if versions is None:
        return None
    return versions.orderBy(F.desc("version")).select("version", "path").first()


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def publish_snapshot(df: DataFrame, root: str, name: str,
                     schema: StructType | None = None,
                     published_at: dt.datetime | None = None) -> DataFrame:
    """Write ``df`` as the next complete snapshot of ``name``, then publish it.

    Returns the published snapshot as read back.
    """
    spark = df.sparkSession
    schema = schema or schemas.LAYERS.get(name)
    out = _typed(df, schema) if schema is not None else df
    current = current_version(spark, root, name)
    version = 0 if current is None else current["version"] + 1
    path = f"{table_dir(root, name)}/v{version:08d}-{uuid.uuid4().hex[:8]}"
    out.write.mode("error").parquet(path)
    written = spark.read.schema(out.schema).parquet(path)
    stamp = published_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entry = spark.createDataFrame([(version, path, stamp)], _VERSIONS_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table_dir(root, name)}/_versions")
    return written


def read_snapshot(spark: SparkSession, root: str, name: str,
                  schema: StructType | None = None) -> DataFrame:
    """The current snapshot of ``name`` (empty with its schema if never published)."""
    schema = schema or schemas.LAYERS[name]
    current = current_version(spark, root, name)
    if current is None:
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(current["path"])


def append(df: DataFrame, root: str, name: str, schema: StructType | None = None) -> None:
    """Append rows to an append table."""
    schema = schema or schemas.LAYERS[name]
    _typed(df, schema).write.mode("append").parquet(table_dir(root, name))


def read_appended(spark: SparkSession, root: str, name: str,
                  schema: StructType | None = None) -> DataFrame:
    """All rows of an append table (empty with its schema if absent)."""
    schema = schema or schemas.LAYERS[name]
    try:
        # The stream keeps a folder per batch inside these tables.
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(table_dir(root, name))
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return _empty(spark, schema)


def ensure_raw_tables(spark: SparkSession, root: str) -> None:
    """Create the raw tables with their fixed schemas where they are absent."""
    for name in ("historical_matches", "live_matches"):
        if current_version(spark, root, name) is None:
            publish_snapshot(_empty(spark, schemas.LAYERS[name]), root, name)
    for name in ("quarantine", "audit_log"):
        _empty(spark, schemas.LAYERS[name]).write.mode("ignore").parquet(table_dir(root, name))


def read_layer(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published layer with its declared schema.

    Append tables are read whole, the others at their current snapshot.
    """
    if name in APPEND_TABLES:
        return read_appended(spark, root, name)
    return read_snapshot(spark, root, name)


def materialize(df: DataFrame, root: str, name: str, kind: str) -> DataFrame:
    """Publish a layer as a full rebuild; ``view`` also names it in this session.

    Other sessions read either kind with :func:`read_layer`.
    """
    if kind == "view":
        published = publish_snapshot(df, root, name)
        published.createOrReplaceTempView(name)
        return published
    if kind == "table":
        return publish_snapshot(df, root, name)
    raise ValueError(f"unknown kind {kind!r}")
