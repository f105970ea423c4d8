"""The live fixtures stream.

Landed pages are read as a file stream.  Each micro-batch classifies its
records and writes three outputs under the warehouse root, each to a folder
named by the batch id, so a batch that is replayed after a failure
overwrites its own output instead of adding to it:

* ``live_changes/batch=<id>``  accepted records in the live table layout
* ``quarantine/stream-<id>``   rejected records, stamped with their page time
* ``audit_log/stream-<id>``    one audit row for the batch

The last two are part of the stored quarantine and audit tables.
:func:`merge_changes` brings the changes into the stored live table by
fixture id, newest write first, so a correction replaces the stored row
however late or out of order it lands: there is no watermark because nothing
may be dropped for lateness.  The checkpoint holds only the file offsets
(and, for the totals stream, the running counts).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from matchflow import schemas
from matchflow.functions.dates import ntz
from matchflow.functions.records import ACCEPT, QUARANTINE, SKIP
from matchflow.plans import ingest
from matchflow.session import scratch, stage_table
from matchflow.sources.fixtures import fixture_records
from matchflow.sources.tables import is_missing, publish_snapshot, read_snapshot, table_dir

LIVE_SEASON = 2026
CHANGES, MERGED, TOTALS = "live_changes", "live_changes_merged", "ingest_totals"
QUARANTINED, AUDIT = "quarantine/stream-", "audit_log/stream-"
_BATCH = StructType([StructField("batch", LongType())])


def landed_pages(spark: SparkSession, source: str, file_pattern: str | None = None,
                 max_files_per_trigger: int | None = None,
                 season: int = LIVE_SEASON) -> DataFrame:
    """A stream of landed pages (Parquet files, in any sub-folder) of one season."""
    reader = spark.readStream.schema(schemas.FIXTURE_PAGES).option("recursiveFileLookup", True)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).filter(F.col("season") == season)


def _write_batch(root: str, season: int):
    tournament = ingest.live_tournament(season)

    def write(batch: DataFrame, batch_id: int) -> None:
        with scratch(batch.sparkSession):
            # Parsed once for the three outputs.  A cached table would hold each file split as one block of
            # parsed text, which every output reads whole; the written one is read by column.
            records = stage_table(fixture_records(batch), "stream-records")
            changes = ingest.accepted_rows(records, tournament)
            changes.write.mode("overwrite").parquet(
                f"{table_dir(root, CHANGES)}/batch={batch_id}")
            ingest.quarantine_rows(records).write.mode("overwrite").parquet(
                f"{table_dir(root, QUARANTINED)}{batch_id}")
            counts = records.agg(
                F.count_if(F.col("disposition") == QUARANTINE).cast("int").alias("quarantined"),
                F.count_if(F.col("disposition") == ACCEPT).cast("int").alias("updated"))
            audit = counts.select(
                ntz(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).alias("run_at"),
                F.lit(ingest.LIVE_EVENT).alias("event"), "quarantined", "updated",
                F.lit(1).alias("retrain"))
            audit.write.mode("overwrite").parquet(f"{table_dir(root, AUDIT)}{batch_id}")

    return write


def stream_live_updates(spark: SparkSession, source: str, root: str, checkpoint: str,
                        file_pattern: str | None = None,
                        max_files_per_trigger: int | None = None,
                        season: int = LIVE_SEASON) -> StreamingQuery:
    """Start the live stream; it processes what has landed and stops.

    Run it again with the same ``checkpoint`` to pick up pages landed since;
    pages already processed are neither lost nor applied twice.
    """
    pages = landed_pages(spark, source, file_pattern, max_files_per_trigger, season)
    return (pages.writeStream.foreachBatch(_write_batch(root, season))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_ingest_totals(spark: SparkSession, source: str, root: str, checkpoint: str,
                         file_pattern: str | None = None,
                         max_files_per_trigger: int | None = None,
                         season: int = LIVE_SEASON) -> StreamingQuery:
    """Start a stateful stream keeping running record totals by disposition.

    The totals live in the stream's state store (checkpointed); each batch
    rewrites the one-row totals table.
    """
    pages = landed_pages(spark, source, file_pattern, max_files_per_trigger, season)
    d = F.col("disposition")
    totals = fixture_records(pages).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(d == ACCEPT).alias("accepted"),
        F.count_if(d == SKIP).alias("skipped"), F.count_if(d == QUARANTINE).alias("quarantined"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir(root, TOTALS))

    return (totals.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stream's output under ``path``, empty if there is none yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if not is_missing(e):
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def live_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted record the stream has written, with its order keys and ``batch``."""
    schema = StructType(schemas.LIVE_MATCHES.fields + [
        StructField("page_id", LongType()), StructField("position", IntegerType()), *_BATCH.fields])
    return _read(spark, table_dir(root, CHANGES), schema)


def merge_changes(spark: SparkSession, root: str, then: Callable[[], object] | None = None) -> DataFrame:
    """Bring what the stream wrote since the last merge into the stored live table.

    Run it between runs of the stream.  Returns the stored table.  ``then``
    updates what is built from that table.  Only after both is it noted how
    far the merge got, and merging a change again alters nothing, so an
    interrupted merge is simply run again.
    """
    done = _read(spark, table_dir(root, MERGED), _BATCH).agg(F.max("batch")).first()[0]
    stored = read_snapshot(spark, root, "live_matches")
    changes = live_changes(spark, root).filter(F.col("batch") > (-1 if done is None else done))
    newest = changes.agg(F.max("batch")).first()[0]
    if newest is None:
        return stored
    merged = publish_snapshot(ingest.upsert_matches(stored, changes), root, "live_matches")
    if then is not None:
        then()
    spark.createDataFrame([(newest,)], _BATCH).write.mode("append").parquet(table_dir(root, MERGED))
    return merged


def streamed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every record the stream quarantined, stamped with its page time."""
    return _read(spark, f"{table_dir(root, QUARANTINED)}*", schemas.QUARANTINE)


def streamed_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per processed batch."""
    return _read(spark, f"{table_dir(root, AUDIT)}*", schemas.AUDIT_LOG)


def ingest_totals(spark: SparkSession, root: str) -> DataFrame:
    """The running totals after the last processed batch."""
    return _read(spark, table_dir(root, TOTALS), schemas.INGEST_TOTALS)
