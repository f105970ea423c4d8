"""Ingest jobs: fixture pages, live upserts, quarantine, season reload, backfill.

Jobs that change tables work in a fresh warehouse folder under the
session's shared folder: they start from the stored tables of the data
folder, publish their results there and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.dates import ntz
from matchflow.jobs import inputs
from matchflow.jobs.staging import HISTORY_CTE
from matchflow.operators.running import running_sum
from matchflow.plans import history, ingest
from matchflow.session import run_dir, stage_table
from matchflow.sources import tables
from matchflow.sources.fixtures import (fixture_records, flatten_fixtures as _flatten,
                                        page_record_counts, read_fixture_pages as _pages)
from matchflow.sources.results import history_load

LIVE_SEASON = 2026
RELOAD_SEASON = 2022
LIVE_RUN_AT = dt.datetime(2026, 7, 20)

# DuckDB: every record of every landed page with its fields and disposition.
PAGE_RECORDS_CTE = """
numbered AS (
  SELECT page_id, season, fetched_at,
         unnest(range(CAST(coalesce(json_array_length(body, '$.response'), 0) AS BIGINT))) AS position, body
  FROM fixture_pages
),
records AS (
  SELECT page_id, season, fetched_at, CAST(position AS INTEGER) AS position,
         json_extract(body, '$.response[' || position || ']') AS rec
  FROM numbered
)"""

# DuckDB: fields and disposition of the rows of a ``records`` CTE.
CLASSIFY_CTE = """
fields AS (
  SELECT *,
    json_type(rec, '$.fixture') AS fx_t,
    json_type(rec, '$.fixture.id') AS id_t, json_extract_string(rec, '$.fixture.id') AS id_text,
    json_type(rec, '$.fixture.status.short') AS short_t,
    json_extract_string(rec, '$.fixture.status.short') AS status,
    json_type(rec, '$.fixture.date') AS date_t,
    json_extract_string(rec, '$.fixture.date') AS date_text,
    json_type(rec, '$.teams.home.id') AS hid_t, json_extract_string(rec, '$.teams.home.id') AS hid,
    json_type(rec, '$.teams.away.id') AS aid_t, json_extract_string(rec, '$.teams.away.id') AS aid,
    json_type(rec, '$.teams.home.name') AS hn_t,
    json_extract_string(rec, '$.teams.home.name') AS home_team,
    json_type(rec, '$.teams.away.name') AS an_t,
    json_extract_string(rec, '$.teams.away.name') AS away_team,
    json_type(rec, '$.goals.home') AS hg_t, json_extract_string(rec, '$.goals.home') AS hg,
    json_type(rec, '$.goals.away') AS ag_t, json_extract_string(rec, '$.goals.away') AS ag
  FROM records
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_text,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN try_strptime(substr(date_text, 1, 19), '%Y-%m-%dT%H:%M:%S')
              - to_minutes(CASE WHEN substr(date_text, 20) = 'Z' THEN 0
                                ELSE (CASE WHEN substr(date_text, 20, 1) = '-' THEN -1 ELSE 1 END)
                                     * (CAST(substr(date_text, 21, 2) AS INTEGER) * 60
                                        + CAST(substr(date_text, 24, 2) AS INTEGER)) END)
    END AS kickoff
  FROM fields
),
classified AS (
  SELECT *,
    CASE WHEN fx_t IS DISTINCT FROM 'OBJECT' OR id_t IS NULL OR short_t IS NULL THEN 'quarantine'
         WHEN status IS DISTINCT FROM 'FT' THEN 'skip'
         WHEN broken THEN 'quarantine' ELSE 'accept' END AS disposition,
    NOT (fx_t IS DISTINCT FROM 'OBJECT' OR id_t IS NULL OR short_t IS NULL) AND NOT broken
      AS loadable
  FROM (
    SELECT *,
      (date_t IS NULL OR hid_t IS NULL OR aid_t IS NULL OR hn_t IS NULL OR an_t IS NULL
       OR hg_t IS NULL OR ag_t IS NULL
       OR id_text IS NULL OR date_text IS NULL OR home_team IS NULL OR away_team IS NULL
       OR TRY_CAST(id_text AS BIGINT) IS NULL OR kickoff IS NULL
       OR (hg IS NOT NULL AND TRY_CAST(hg AS INTEGER) IS NULL)
       OR (ag IS NOT NULL AND TRY_CAST(ag AS INTEGER) IS NULL)
       OR (hid IS NOT NULL AND TRY_CAST(hid AS INTEGER) IS NULL)
       OR (aid IS NOT NULL AND TRY_CAST(aid AS INTEGER) IS NULL)) AS broken
    FROM timed
  )
),
stored AS (
  SELECT CAST(TRY_CAST(id_text AS BIGINT) AS VARCHAR) AS fixture_id, kickoff AS date,
         TRY_CAST(hid AS INTEGER) AS home_team_id, TRY_CAST(aid AS INTEGER) AS away_team_id,
         home_team, away_team, TRY_CAST(hg AS INTEGER) AS home_goals,
         TRY_CAST(ag AS INTEGER) AS away_goals, status,
         'FIFA World Cup ' || season AS tournament, fetched_at AS updated_at,
         rec::VARCHAR AS raw_json, page_id, position, season, disposition, loadable
  FROM classified
)"""

RECORDS_CTE = PAGE_RECORDS_CTE + "," + CLASSIFY_CTE


def _records(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    pages = inputs.fixture_pages(spark, data_dir)
    if season is not None:
        pages = pages.filter(F.col("season") == season)
    return fixture_records(pages)


def read_fixture_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every landed page, with the record's JSON text."""
    return _pages(inputs.fixture_pages(spark, data_dir))


READ_FIXTURE_PAGES_SQL = "WITH" + RECORDS_CTE + """
SELECT page_id, season, fetched_at, position, rec::VARCHAR AS record FROM records"""


def flatten_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fields of every record of both seasons, unclassified."""
    return _flatten(_records(spark, data_dir))


FLATTEN_FIXTURES_SQL = "WITH" + RECORDS_CTE + """
SELECT page_id, position,
       coalesce(CAST(TRY_CAST(id_text AS BIGINT) AS VARCHAR), id_text) AS fixture_id,
       kickoff AS date, TRY_CAST(hid AS INTEGER) AS home_team_id,
       TRY_CAST(aid AS INTEGER) AS away_team_id, home_team, away_team,
       TRY_CAST(hg AS INTEGER) AS home_goals, TRY_CAST(ag AS INTEGER) AS away_goals,
       status, 'FIFA World Cup ' || season AS tournament, fetched_at AS updated_at
FROM classified"""


def kickoff_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct kickoff text with its UTC time (NULL when invalid)."""
    records = _records(spark, data_dir)
    return (records.filter(F.col("date_text").isNotNull())
            .groupBy(F.col("date_text")).agg(F.first("date").alias("kickoff_utc")))


KICKOFF_TO_UTC_SQL = "WITH" + RECORDS_CTE + """
SELECT date_text, any_value(kickoff) AS kickoff_utc FROM timed
WHERE date_text IS NOT NULL GROUP BY date_text"""


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per distinct page, with a running total per season in page order."""
    per_page = page_record_counts(inputs.fixture_pages(spark, data_dir))
    return running_sum(per_page, "records", ["page", "page_id"], ["season"],
                       name="running_records").select(
        "page_id", "season", "page", "records", "running_records")


PAGE_COUNTS_SQL = """
WITH pages AS (
  SELECT DISTINCT page_id, season, page,
         CAST(coalesce(json_array_length(body, '$.response'), 0) AS BIGINT) AS records
  FROM fixture_pages
)
SELECT page_id, season, page, records,
       CAST(sum(records) OVER (PARTITION BY season ORDER BY page, page_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_records
FROM pages"""


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, skipped and quarantined records per season."""
    return ingest.ingest_counts(_records(spark, data_dir))


INGEST_COUNTS_SQL = "WITH" + RECORDS_CTE + """
SELECT season, count(*) AS records,
       count(*) FILTER (WHERE disposition = 'accept') AS accepted,
       count(*) FILTER (WHERE disposition = 'skip') AS skipped,
       count(*) FILTER (WHERE disposition = 'quarantine') AS quarantined
FROM classified GROUP BY season"""


def load_counts(spark: SparkSession, data_dir: str,
                tournament: str = "FIFA World Cup 2022") -> DataFrame:
    """History rows the load inserts and stored live rows of one tournament."""
    history_rows = inputs.history(spark, data_dir).count()
    tournament_rows = inputs.live(spark, data_dir).filter(
        F.col("tournament") == tournament).count()
    return spark.createDataFrame([(history_rows, tournament_rows)],
                                 "history_rows BIGINT, tournament_rows BIGINT")


LOAD_COUNTS_SQL = "WITH" + HISTORY_CTE + """
SELECT (SELECT count(*) FROM history) AS history_rows,
       (SELECT count(*) FROM live_matches WHERE tournament = 'FIFA World Cup 2022')
         AS tournament_rows"""


def quarantine_fixtures(spark: SparkSession, data_dir: str,
                        run_at: dt.datetime = LIVE_RUN_AT) -> DataFrame:
    """Quarantine rows for the live season's unreadable or unstorable records.

    The rows are appended to a quarantine table, which is read back.
    """
    root = run_dir(spark, "warehouse")
    rows = ingest.quarantine_rows(_records(spark, data_dir, LIVE_SEASON), run_at)
    tables.append(rows, root, "quarantine")
    return tables.read_appended(spark, root, "quarantine")


QUARANTINE_FIXTURES_SQL = "WITH" + RECORDS_CTE + """
SELECT coalesce(id_text, 'unknown') AS fixture_id, 'parse_error' AS reason,
       rec::VARCHAR AS payload, TIMESTAMP '2026-07-20 00:00:00' AS quarantined_at,
       false AS resolved
FROM classified WHERE season = 2026 AND disposition = 'quarantine'"""

UPSERT_CTE = RECORDS_CTE + """,
upserted AS (
  SELECT fixture_id, date, home_team_id, away_team_id, home_team, away_team, home_goals,
         away_goals, status, tournament, updated_at, raw_json
  FROM (
    SELECT *, 0 AS src, NULL::BIGINT AS page_id, NULL::INTEGER AS position FROM live_matches
    UNION ALL
    SELECT fixture_id, date, home_team_id, away_team_id, home_team, away_team, home_goals,
           away_goals, status, tournament, updated_at, raw_json, 1, page_id, position
    FROM stored WHERE season = 2026 AND disposition = 'accept'
  )
  QUALIFY row_number() OVER (PARTITION BY fixture_id
                             ORDER BY updated_at DESC, src DESC, page_id DESC NULLS LAST,
                                      position DESC NULLS LAST) = 1
)"""


def _live_batch(spark: SparkSession, data_dir: str):
    # Parsed once: the upsert reads the batch twice (its ids, then its rows).
    records = stage_table(_records(spark, data_dir, LIVE_SEASON), "records")
    return records, ingest.accepted_rows(records, ingest.live_tournament(LIVE_SEASON))


def upsert_live_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table after merging the live season's accepted records by id."""
    root = run_dir(spark, "warehouse")
    _, batch = _live_batch(spark, data_dir)
    merged = ingest.upsert_matches(inputs.live(spark, data_dir), batch)
    return tables.publish_snapshot(merged, root, "live_matches")


UPSERT_LIVE_MATCHES_SQL = "WITH" + UPSERT_CTE + "\nSELECT * FROM upserted"


def run_live_update(spark: SparkSession, root: str, pages: DataFrame,
                    run_at: dt.datetime, season: int = LIVE_SEASON) -> DataFrame:
    """One incremental live load into the tables under ``root``.

    Classifies the season's records, appends quarantined ones, publishes
    the upserted live table as a new snapshot and appends the audit row,
    which it returns.
    """
    tables.ensure_raw_tables(spark, root)
    # The audit row is written last, so a load that has one is complete.
    done = _live_load(spark, root, run_at)
    if not done.isEmpty():
        return done
    # Parse once: the quarantine, the upsert and the audit all read these rows.
    records = stage_table(fixture_records(pages.filter(F.col("season") == season)), "records")
    return load_live_records(spark, root, records, run_at, season)


def load_live_records(spark: SparkSession, root: str, records: DataFrame,
                      run_at: dt.datetime, season: int = LIVE_SEASON) -> DataFrame:
    """The load of :func:`run_live_update` from a written table of the season's parsed records."""
    tables.append(ingest.quarantine_rows(records, run_at), root, "quarantine")
    batch = ingest.accepted_rows(records, ingest.live_tournament(season))
    current = tables.read_snapshot(spark, root, "live_matches")
    tables.publish_snapshot(ingest.upsert_matches(current, batch), root, "live_matches")
    audit = ingest.live_audit(records, run_at)
    tables.append(audit, root, "audit_log")
    return _live_load(spark, root, run_at)


def _live_load(spark: SparkSession, root: str, run_at: dt.datetime) -> DataFrame:
    """The audit row of the live load that ran at ``run_at``, if it did."""
    return tables.read_appended(spark, root, "audit_log").filter(
        (F.col("run_at") == ntz(run_at)) & (F.col("event") == ingest.LIVE_EVENT)).limit(1)


def seed_live_table(spark: SparkSession, root: str, data_dir: str) -> None:
    """Start a warehouse's live table from the data folder's stored live rows."""
    tables.ensure_raw_tables(spark, root)
    tables.publish_snapshot(inputs.live(spark, data_dir), root, "live_matches")


def live_update_batch(spark: SparkSession, data_dir: str,
                      run_at: dt.datetime = LIVE_RUN_AT) -> DataFrame:
    """One live load over the landed 2026 pages; returns its audit row."""
    root = run_dir(spark, "warehouse")
    seed_live_table(spark, root, data_dir)
    return run_live_update(spark, root, inputs.fixture_pages(spark, data_dir), run_at)


LIVE_UPDATE_BATCH_SQL = "WITH" + RECORDS_CTE + """
SELECT TIMESTAMP '2026-07-20 00:00:00' AS run_at, 'live_update' AS event,
       CAST(count(*) FILTER (WHERE disposition = 'quarantine') AS INTEGER) AS quarantined,
       CAST(count(*) FILTER (WHERE disposition = 'accept') AS INTEGER) AS updated,
       1 AS retrain
FROM classified WHERE season = 2026"""


def run_season_reload(spark: SparkSession, root: str, pages: DataFrame,
                      season: int = RELOAD_SEASON) -> DataFrame:
    """Replace a season's rows in the live table with its landed records.

    Loadable records of every status are kept, the latest per fixture.  An
    empty batch changes nothing.  Returns the current live table.
    """
    tournament = ingest.live_tournament(season)
    records = fixture_records(pages.filter(F.col("season") == season))
    batch = ingest.accepted_rows(records, tournament, any_status=True)
    if batch.isEmpty():
        return tables.read_snapshot(spark, root, "live_matches")
    current = tables.read_snapshot(spark, root, "live_matches")
    return tables.publish_snapshot(ingest.replace_tournament(current, batch, tournament),
                                   root, "live_matches")


def replace_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table after reloading the 2022 season from its landed pages."""
    root = run_dir(spark, "warehouse")
    seed_live_table(spark, root, data_dir)
    return run_season_reload(spark, root, inputs.fixture_pages(spark, data_dir))


REPLACE_TOURNAMENT_SQL = "WITH" + RECORDS_CTE + """,
batch AS (
  SELECT * FROM stored WHERE season = 2022 AND loadable
  QUALIFY row_number() OVER (PARTITION BY fixture_id
                             ORDER BY updated_at DESC, page_id DESC, position DESC) = 1
)
SELECT * FROM live_matches WHERE tournament IS DISTINCT FROM 'FIFA World Cup 2022'
UNION ALL
SELECT fixture_id, date, home_team_id, away_team_id, home_team, away_team, home_goals,
       away_goals, status, tournament, updated_at, raw_json FROM batch"""


def load_if_empty(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Publish ``rows`` as the historical table only if that table has no rows."""
    tables.ensure_raw_tables(spark, root)
    current = tables.read_snapshot(spark, root, "historical_matches")
    if current.isEmpty():
        return tables.publish_snapshot(rows, root, "historical_matches")
    return current


def load_history_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history load twice into an empty table; the second run is a no-op."""
    root = run_dir(spark, "warehouse")
    rows = history_load(inputs.results(spark, data_dir))
    load_if_empty(spark, root, rows)
    return load_if_empty(spark, root, rows)


LOAD_HISTORY_IF_EMPTY_SQL = "WITH" + HISTORY_CTE + "\nSELECT * FROM history"


def backfill(spark: SparkSession, root: str, results: DataFrame, pages: DataFrame,
             season: int = RELOAD_SEASON) -> DataFrame:
    """Bootstrap the raw layer: tables, history once, the season reload, counts."""
    tables.ensure_raw_tables(spark, root)
    load_if_empty(spark, root, history_load(results))
    run_season_reload(spark, root, pages, season)
    history_rows = tables.read_snapshot(spark, root, "historical_matches").count()
    season_rows = tables.read_snapshot(spark, root, "live_matches").filter(
        F.col("tournament") == ingest.live_tournament(season)).count()
    return spark.createDataFrame([(history_rows, season_rows)],
                                 "history_rows BIGINT, season_rows BIGINT")


def backfill_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a fresh raw layer from the data folder, twice; returns the counts."""
    root = run_dir(spark, "warehouse")
    seed_live_table(spark, root, data_dir)
    results, pages = inputs.results(spark, data_dir), inputs.fixture_pages(spark, data_dir)
    backfill(spark, root, results, pages)
    return backfill(spark, root, results, pages)


BACKFILL_RAW_LAYER_SQL = "WITH" + HISTORY_CTE + "," + RECORDS_CTE + """,
batch AS (
  SELECT DISTINCT fixture_id FROM stored WHERE season = 2022 AND loadable
)
SELECT (SELECT count(*) FROM history) AS history_rows,
       CASE WHEN (SELECT count(*) FROM batch) = 0
            THEN (SELECT count(*) FROM live_matches WHERE tournament = 'FIFA World Cup 2022')
            ELSE (SELECT count(*) FROM batch) END AS season_rows"""


def fixture_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kickoff, status and score of every fixture with the time each was valid, corrections marked."""
    return history.fixture_history(_records(spark, data_dir))


FIXTURE_HISTORY_SQL = "WITH" + RECORDS_CTE + """,
told AS (
  SELECT *, row(date, home_team, away_team, status, home_goals, away_goals) AS state
  FROM stored WHERE loadable
  QUALIFY row_number() OVER (PARTITION BY fixture_id, updated_at ORDER BY page_id DESC, position DESC) = 1
),
compared AS (
  SELECT *, row_number() OVER by_time AS nth, lag(state) OVER by_time AS before, lag(status) OVER by_time AS was,
         lag(home_goals) OVER by_time AS home_was, lag(away_goals) OVER by_time AS away_was
  FROM told WINDOW by_time AS (PARTITION BY fixture_id ORDER BY updated_at)
)
SELECT fixture_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY fixture_id ORDER BY updated_at) AS valid_to,
       date AS kickoff, home_team, away_team, status, home_goals, away_goals,
       coalesce(status = 'FT' AND was = 'FT', false)
         AND (home_goals IS DISTINCT FROM home_was OR away_goals IS DISTINCT FROM away_was) AS corrected
FROM compared WHERE nth = 1 OR state IS DISTINCT FROM before"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved quarantined payloads re-examined under the current rules.

    Accepted payloads are upserted into the live table with the time they were
    quarantined at, so an older one never replaces a newer result.  The rows
    loaded that way are marked resolved.  Returns rows per class.
    """
    return replay_quarantine(spark, run_dir(spark, "warehouse"), data_dir)


def replay_quarantine(spark: SparkSession, root: str, data_dir: str) -> DataFrame:
    """Replay the folder's quarantine into the tables under ``root``; returns rows per class.

    Of several payloads for one fixture the newest wins; at the same time, the
    one with the greater hash.
    """
    seed_live_table(spark, root, data_dir)
    quarantine = inputs.quarantined(spark, data_dir)
    classes = ingest.replay_classes(quarantine)
    accepted = classes.filter(F.col("replay_class") == "accept").select(
        "*", F.col("quarantined_at").alias("fetched_at"),
        F.xxhash64("record").alias("page_id"), F.lit(0).alias("position"))
    batch = ingest.accepted_rows(accepted, ingest.live_tournament(LIVE_SEASON))
    current = tables.read_snapshot(spark, root, "live_matches")
    tables.publish_snapshot(ingest.upsert_matches(current, batch), root, "live_matches")
    loaded = accepted.select(F.col("record").alias("payload"), "quarantined_at").distinct().withColumn(
        "_loaded", F.lit(True))
    marked = quarantine.join(loaded, ["payload", "quarantined_at"], "left").withColumn(
        "resolved", F.col("resolved") | F.coalesce("_loaded", F.lit(False)))
    tables.append(marked.select(*quarantine.columns), root, "quarantine")
    return classes.groupBy("replay_class").agg(F.count(F.lit(1)).alias("rows"))


QUARANTINE_REPLAY_SQL = """
WITH unresolved AS (SELECT * FROM quarantined_fixtures WHERE NOT resolved),
records AS (
  SELECT NULL::BIGINT AS page_id, NULL::INTEGER AS season, quarantined_at AS fetched_at,
         0 AS position, payload::JSON AS rec
  FROM unresolved WHERE json_valid(payload)
),""" + CLASSIFY_CTE + """
SELECT disposition AS replay_class, count(*) AS rows FROM classified GROUP BY 1
UNION ALL
SELECT 'unreadable', count(*) FROM unresolved WHERE NOT json_valid(payload)
HAVING count(*) > 0"""
