"""Loading history and fixture records into the raw tables.

Everything here computes the next state of a table from its current state
and a batch, as DataFrames; :mod:`matchflow.sources.tables` publishes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow import schemas
from matchflow.functions.dates import ntz
from matchflow.functions.records import ACCEPT, QUARANTINE, SKIP, json_map, parse_fixture_records
from matchflow.operators.joins import BROADCAST_ROW_LIMIT
from matchflow.operators.latest import latest_per_key
from matchflow.sources.fixtures import WORLD_CUP_PREFIX

REASON = "parse_error"
UNKNOWN_ID = "unknown"
UNREADABLE = "unreadable"
LIVE_EVENT, TRAIN_EVENT = "live_update", "model_train"


def ts(value: dt.datetime) -> Column:
    return ntz(value)


def accepted_rows(records: DataFrame, tournament: str | Column,
                  any_status: bool = False) -> DataFrame:
    """Records that may be stored, in the live table layout plus their order keys.

    ``any_status`` keeps loadable records whatever their status (the season
    reload); otherwise only accepted, finished records pass.
    """
    keep = F.col("loadable") if any_status else (F.col("disposition") == ACCEPT)
    tournament_col = tournament if isinstance(tournament, Column) else F.lit(tournament)
    return records.filter(keep).select(
        "fixture_id", "date", "home_team_id", "away_team_id", "home_team", "away_team",
        "home_goals", "away_goals", "status", tournament_col.alias("tournament"),
        F.col("fetched_at").alias("updated_at"), F.col("record").alias("raw_json"),
        "page_id", "position")


def quarantine_rows(records: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    """Quarantine rows for the records classed ``quarantine``.

    ``quarantined_at`` is ``run_at``, or the record's page time when None.
    """
    when = ts(run_at) if run_at is not None else F.col("fetched_at")
    return records.filter(F.col("disposition") == QUARANTINE).select(
        F.coalesce(F.col("fixture_id_text"), F.lit(UNKNOWN_ID)).alias("fixture_id"),
        F.lit(REASON).alias("reason"), F.col("record").alias("payload"),
        when.alias("quarantined_at"), F.lit(False).alias("resolved"))


def upsert_matches(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace stored rows by ``fixture_id``; the newest write wins.

    Order: ``updated_at``, then batch over stored on a tie, then page and
    position within the batch.  New ids are added and other rows kept.

    Only stored rows whose id occurs in the batch can change, so the others
    skip the shuffle: an anti-join against the batch's ids (broadcast when
    they are few) passes them straight through.
    """
    live_cols = [f.name for f in schemas.LIVE_MATCHES.fields]
    keys = batch.select("fixture_id").distinct()
    if keys.count() <= BROADCAST_ROW_LIMIT:
        keys = F.broadcast(keys)
    untouched = current.join(keys, "fixture_id", "left_anti").select(*live_cols)
    touched = current.join(keys, "fixture_id", "left_semi").select(
        *live_cols, F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("page_id"),
        F.lit(None).cast("int").alias("position"))
    incoming = batch.select(*live_cols, F.lit(1).alias("_src"), "page_id", "position")
    merged = latest_per_key(touched.unionByName(incoming), ["fixture_id"],
                            ["updated_at", "_src", "page_id", "position"])
    return untouched.unionByName(merged.select(*live_cols))


def replace_tournament(current: DataFrame, batch: DataFrame, tournament: str) -> DataFrame:
    """Drop ``tournament``'s rows and load the batch's latest row per fixture.

    Rows of other tournaments (NULL included) stay.  Callers skip the
    replacement when the batch is empty, so a failed fetch loses nothing.
    """
    live_cols = [f.name for f in schemas.LIVE_MATCHES.fields]
    latest = latest_per_key(batch, ["fixture_id"], ["updated_at", "page_id", "position"])
    kept = current.filter(~F.col("tournament").eqNullSafe(F.lit(tournament)))
    return kept.select(*live_cols).unionByName(latest.select(*live_cols))


def ingest_counts(records: DataFrame, by: tuple[str, ...] = ("season",)) -> DataFrame:
    """Records, accepted, skipped and quarantined (writes, not distinct ids)."""
    d = F.col("disposition")
    return records.groupBy(*by).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(d == ACCEPT).alias("accepted"),
        F.count_if(d == SKIP).alias("skipped"),
        F.count_if(d == QUARANTINE).alias("quarantined"))


def audit_row(spark, event: str, run_at: dt.datetime, quarantined: int, updated: int,
              retrain: int) -> DataFrame:
    """One audit log row."""
    return spark.createDataFrame([(run_at, event, quarantined, updated, retrain)],
                                 schemas.AUDIT_LOG)


def live_audit(records: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The live job's audit row, computed from the records in one aggregation."""
    d = F.col("disposition")
    return records.agg(
        F.count_if(d == QUARANTINE).cast("int").alias("quarantined"),
        F.count_if(d == ACCEPT).cast("int").alias("updated")).select(
        ts(run_at).alias("run_at"), F.lit(LIVE_EVENT).alias("event"), "quarantined",
        "updated", F.lit(1).alias("retrain"))


def replay_classes(quarantine: DataFrame) -> DataFrame:
    """Unresolved quarantined payloads classed again under the current rules.

    Adds ``replay_class``: 'unreadable' for text that is not JSON (older
    dictionary text included), else the record's disposition.
    """
    unresolved = quarantine.filter(~F.col("resolved"))
    parsed = parse_fixture_records(unresolved.select(
        F.col("payload").alias("record"), "quarantined_at"))
    readable = json_map(F.col("record")).isNotNull()
    return parsed.withColumn(
        "replay_class", F.when(readable, F.col("disposition")).otherwise(F.lit(UNREADABLE)))


def live_tournament(season: int) -> str:
    return f"{WORLD_CUP_PREFIX}{season}"
