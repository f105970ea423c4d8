"""Ingest rules on hand-made fixture records (all records are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchflow.functions.dates import ISO_WITH_OFFSET, kickoff_utc
from matchflow.functions.records import parse_fixture_records
from matchflow.jobs.ingest import backfill, load_if_empty, run_live_update, run_season_reload
from matchflow.plans import ingest, staging
from matchflow.session import run_dir
from matchflow.sources import tables
from matchflow.sources.fixtures import fixture_records
from tests import builders
from tests.builders import record

T0 = dt.datetime(2026, 6, 21, 12)
RUN_AT = dt.datetime(2026, 7, 20)


def _dispositions(spark, recs):
    landed = builders.pages(spark, [(1, 2026, 1, T0, recs)])
    return [r.disposition for r in fixture_records(landed).orderBy("position").collect()]


CASES = [
    (record(), "accept"),
    (record(status="NS"), "skip"),
    (record(status="PEN"), "skip"),
    (record(status="NS", drop=("teams",)), "skip"),
    (record(drop=("goals",)), "quarantine"),
    (record(goals=(None, 1)), "accept"),
    (record(goals=("two", 1)), "quarantine"),
    (record(date="2022-11-31T25:00:00+00:00"), "quarantine"),
    (record(drop=("fixture",)), "quarantine"),
    (record(fixture=None), "quarantine"),
    (record(fid="abc"), "quarantine"),
    (record(fid=None), "quarantine"),
    (record(date=None), "quarantine"),
    (record(home=None), "quarantine"),
    (record(drop=("fixture.status",)), "quarantine"),
    (record(drop=("fixture.id",)), "quarantine"),
    (record(status=None), "skip"),
    (record(drop=("teams.away.name",)), "quarantine"),
]


@pytest.mark.parametrize("rec, expected", CASES)
def test_classification(spark, rec, expected):
    assert _dispositions(spark, [rec]) == [expected]


def test_kickoff_converted_to_utc(spark):
    landed = builders.pages(spark, [(1, 2026, 1, T0, [record(date="2022-11-20T19:00:00+03:00"),
                                                      record(date="2022-11-20T19:00:00-02:30"),
                                                      record(date="2022-11-20T19:00:00Z")])])
    got = [r.date for r in fixture_records(landed).orderBy("position").collect()]
    assert got == [dt.datetime(2022, 11, 20, 16), dt.datetime(2022, 11, 20, 21, 30),
                   dt.datetime(2022, 11, 20, 19)]


def test_quarantine_rows_use_id_or_unknown(spark):
    recs = [record(fixture=None), record(fid="abc"), record(fid=7, drop=("goals",))]
    landed = builders.pages(spark, [(1, 2026, 1, T0, recs)])
    rows = ingest.quarantine_rows(fixture_records(landed), RUN_AT).collect()
    assert sorted(r.fixture_id for r in rows) == ["7", "abc", "unknown"]
    assert {(r.reason, r.quarantined_at, r.resolved) for r in rows} == \
        {("parse_error", RUN_AT, False)}


def test_live_update_upserts_latest_and_audits(spark):
    root = run_dir(spark, "test-live")
    landed = builders.pages(spark, [
        (1, 2026, 1, T0, [record(fid=5, goals=(1, 0)), record(fid=6, status="NS")]),
        (2, 2026, 2, T0 + dt.timedelta(days=3), [record(fid=5, goals=(2, 0)),
                                                  record(fid=8, drop=("goals",))]),
        (3, 2026, 3, T0, []),
        (4, 2026, 4, T0, None),
    ])
    audit = run_live_update(spark, root, landed, RUN_AT).collect()
    assert [(a.event, a.quarantined, a.updated, a.retrain) for a in audit] == \
        [("live_update", 1, 2, 1)]
    live = tables.read_snapshot(spark, root, "live_matches").collect()
    assert [(r.fixture_id, r.home_goals, r.tournament) for r in live] == \
        [("5", 2, "FIFA World Cup 2026")]
    before = sorted(map(tuple, tables.read_snapshot(spark, root, "live_matches").collect()))
    run_live_update(spark, root, landed, RUN_AT + dt.timedelta(days=1))
    after = sorted(map(tuple, tables.read_snapshot(spark, root, "live_matches").collect()))
    assert before == after
    assert tables.read_appended(spark, root, "quarantine").count() == 2


def test_empty_pages_give_zero_updates(spark):
    root = run_dir(spark, "test-empty")
    landed = builders.pages(spark, [(1, 2026, 1, T0, []), (2, 2026, 2, T0, None)])
    audit = run_live_update(spark, root, landed, RUN_AT).first()
    assert (audit.quarantined, audit.updated) == (0, 0)


def test_stored_newer_row_wins(spark):
    stored = builders.live(spark, [("5", T0, "A", "B", 3, 3, "FT", "FIFA World Cup 2026")])
    stored = stored.withColumn("updated_at", F.lit(T0 + dt.timedelta(days=9)))
    landed = builders.pages(spark, [(1, 2026, 1, T0, [record(fid=5, goals=(0, 0))])])
    batch = ingest.accepted_rows(fixture_records(landed), "FIFA World Cup 2026")
    merged = ingest.upsert_matches(stored, batch).collect()
    assert [(r.home_goals, r.away_goals) for r in merged] == [(3, 3)]


def test_season_reload_replaces_only_that_season(spark):
    root = run_dir(spark, "test-reload")
    stored = builders.live(spark, [
        ("1", T0, "A", "B", 1, 1, "FT", "FIFA World Cup 2022"),
        ("2", T0, "A", "C", 1, 0, "FT", "FIFA World Cup 2026"),
        ("3", T0, "A", "D", 1, 0, "FT", None),
    ])
    tables.ensure_raw_tables(spark, root)
    tables.publish_snapshot(stored, root, "live_matches")
    empty = builders.pages(spark, [(1, 2022, 1, T0, [])])
    run_season_reload(spark, root, empty)
    assert tables.read_snapshot(spark, root, "live_matches").count() == 3
    landed = builders.pages(spark, [(1, 2022, 1, T0, [record(fid=9, status="NS", goals=(None, None)),
                                                      record(fid=9, status="NS", goals=(None, None))])])
    now = {r.fixture_id: (r.tournament, r.status)
           for r in run_season_reload(spark, root, landed).collect()}
    assert now == {"2": ("FIFA World Cup 2026", "FT"), "3": (None, "FT"),
                   "9": ("FIFA World Cup 2022", "NS")}


def test_history_loads_once(spark):
    root = run_dir(spark, "test-history")
    rows = staging.filter_scored(builders.results(spark, [
        ("2000-01-01", "A", "B", 1, 0, "FIFA World Cup")]).withColumnRenamed(
        "home_score", "home_goals").withColumnRenamed("away_score", "away_goals"))
    rows = rows.select(F.to_timestamp("date").cast("timestamp_ntz").alias("date"), "home_team",
                       "away_team", "home_goals", "away_goals", "tournament", "city", "country")
    assert load_if_empty(spark, root, rows).count() == 1
    assert load_if_empty(spark, root, rows.unionByName(rows)).count() == 1


def test_backfill_is_repeatable(spark):
    root = run_dir(spark, "test-backfill")
    results = builders.results(spark, [("2000-01-01", "A", "B", 1, 0, "FIFA World Cup"),
                                       ("2000-01-02", "A", "B", 1, 0, "Friendly")])
    landed = builders.pages(spark, [(1, 2022, 1, T0, [record(fid=9), record(fid=10)])])
    first = backfill(spark, root, results, landed).first()
    second = backfill(spark, root, results, landed).first()
    assert (first.history_rows, first.season_rows) == (1, 2) == \
        (second.history_rows, second.season_rows)


def test_replay_classes(spark):
    rows = [("1", "parse_error", '{"fixture": {"id": 1}}', T0, False),
            ("2", "parse_error", "{'fixture': {'id': 2, 'x': None}}", T0, False),
            ("3", "parse_error", builders.json.dumps(record(fid=3)), T0, False),
            ("4", "parse_error", builders.json.dumps(record(fid=4, status="NS")), T0, False),
            ("5", "parse_error", builders.json.dumps(record(fid=5)), T0, True)]
    df = spark.createDataFrame(rows, "fixture_id STRING, reason STRING, payload STRING, "
                                     "quarantined_at TIMESTAMP_NTZ, resolved BOOLEAN")
    got = {r.replay_class: r["count"] for r in
           ingest.replay_classes(df).groupBy("replay_class").count().collect()}
    assert got == {"quarantine": 1, "unreadable": 1, "accept": 1, "skip": 1}


def test_the_load_rules_read_one_kickoff_time(spark):
    rows = spark.createDataFrame([(record(fid=5),)], "record string")
    parsed = parse_fixture_records(rows).select("disposition", "loadable", "date")
    alone = rows.select(kickoff_utc(rows.record).alias("date"))

    def patterns(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count(ISO_WITH_OFFSET)

    assert patterns(parsed) == patterns(alone) > 0
