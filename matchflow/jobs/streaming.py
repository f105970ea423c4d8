"""Jobs that run the live stream over a data folder's landed pages.

The stream reads the folder's ``fixture_pages`` table, runs to the end of
what has landed, and is then started again on the same checkpoint to show
that a restart neither repeats nor loses pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.jobs import ingest, inputs, layers
from matchflow.jobs.staging import STAGED_CTE
from matchflow.session import run_dir
from matchflow.sources import tables
from matchflow.streaming import live

# A pattern, since a stream opens a single file only through one; it matches a folder of part files too.
PAGES = "fixture_pages.parque[t]"


def _run_twice(start, spark: SparkSession, data_dir: str) -> str:
    root = run_dir(spark, "stream")
    checkpoint = f"{root}/_checkpoint"
    for _ in range(2):
        query = start(spark, f"{data_dir}/{PAGES}", root, checkpoint)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return root


def stream_live_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored live table after streaming the landed 2026 pages and merging them into it."""
    root = _run_twice(live.stream_live_updates, spark, data_dir)
    ingest.seed_live_table(spark, root, data_dir)
    return live.merge_changes(spark, root)


def merge_streamed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging layer after streamed results were merged, as another session reads it.

    The merge carries the new results through the stored live table into
    staging, ratings and features; the stream keeps the stored quarantine and
    audit tables itself.
    """
    root = _run_twice(live.stream_live_updates, spark, data_dir)
    ingest.seed_live_table(spark, root, data_dir)
    tables.publish_snapshot(inputs.history(spark, data_dir), root, "historical_matches")
    live.merge_changes(spark, root, then=lambda: layers.update_layers(spark, root))
    return tables.read_layer(spark.newSession(), root, "stg_matches")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 2026 record the live stream rejected, stamped with its page time."""
    root = _run_twice(live.stream_live_updates, spark, data_dir)
    return live.streamed_quarantine(spark, root)


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of the live stream: records, accepted, skipped, quarantined."""
    root = _run_twice(live.stream_ingest_totals, spark, data_dir)
    return live.ingest_totals(spark, root)


# DuckDB: the stream's final results equal the batch job's over all pages.
STREAM_LIVE_UPDATES_SQL = ingest.UPSERT_LIVE_MATCHES_SQL
MERGE_STREAMED_UPDATES_SQL = "WITH" + ingest.UPSERT_CTE + "," + STAGED_CTE.replace(
    "FROM live_matches", "FROM upserted") + "\nSELECT * FROM staged"
STREAM_QUARANTINE_SQL = "WITH" + ingest.RECORDS_CTE + """
SELECT coalesce(id_text, 'unknown') AS fixture_id, 'parse_error' AS reason,
       rec::VARCHAR AS payload, fetched_at AS quarantined_at, false AS resolved
FROM classified WHERE season = 2026 AND disposition = 'quarantine'"""
STREAM_INGEST_COUNTS_SQL = "WITH" + ingest.RECORDS_CTE + """
SELECT count(*) AS records,
       count(*) FILTER (WHERE disposition = 'accept') AS accepted,
       count(*) FILTER (WHERE disposition = 'skip') AS skipped,
       count(*) FILTER (WHERE disposition = 'quarantine') AS quarantined
FROM classified WHERE season = 2026"""
