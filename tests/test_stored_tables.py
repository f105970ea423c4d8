"""Tables stored as folders, replays, retries, duplicate ids and staged files. All records are made up."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from matchflow import schemas
from matchflow.functions.dates import kickoff_utc
from matchflow.jobs import features, ingest, layers, literal, staging, streaming
from matchflow.plans import features as feat
from matchflow.session import scratch, shared_dir, stage_table
from matchflow.sources import tables
from tests import builders

NAMES = ("match_results", "fixture_pages", "live_matches", "quarantined_fixtures", "scenarios")


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir):
    """The small tables, each written as a folder of several files."""
    root = tempfile.mkdtemp(prefix="matchflow-tests-")
    for name in NAMES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [streaming.stream_live_updates, streaming.stream_quarantine,
                                 streaming.stream_ingest_counts, staging.staged_matches])
def test_folder_tables_give_the_same_rows(spark, small_dir, folder_dir, job):
    whole = rows(job(spark, small_dir))
    assert whole and rows(job(spark, folder_dir)) == whole


def test_duplicate_ids_fail_even_if_the_id_is_not_read(spark):
    day = dt.datetime(2001, 1, 1)
    staged = spark.createDataFrame(
        [(1, day, "A", "B", 1, 0, 1, "x"), (1, day, "C", "D", 1, 0, 1, "x")], schemas.STAGED_MATCHES)
    with pytest.raises(PySparkException, match="not unique"):
        feat.match_features(staged).select("home_form").collect()


def data_folder(spark, quarantined, live=()):
    root = tempfile.mkdtemp(prefix="matchflow-tests-")
    builders.live(spark, live).write.parquet(f"{root}/live_matches.parquet")
    spark.createDataFrame(quarantined, schemas.QUARANTINE).write.parquet(f"{root}/quarantined_fixtures.parquet")
    return root


def test_replay_keeps_newer_results_and_marks_only_loaded_rows(spark):
    june, july = dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1)
    stored = [("1", july, "A", "B", 3, 3, "FT", "FIFA World Cup 2026")]
    quarantined = [("1", "parse_error", json.dumps(builders.record(1, goals=(0, 0))), june, False),
                   ("2", "parse_error", json.dumps(builders.record(2, goals=(1, 0))), june, False),
                   ("2", "parse_error", json.dumps(builders.record(2, goals=(2, 0))), july, False),
                   ("3", "parse_error", "{'fixture': 3}", june, False)]
    root = tempfile.mkdtemp(prefix="matchflow-tests-") + "/warehouse"
    counts = ingest.replay_quarantine(spark, root, data_folder(spark, quarantined, stored)).collect()
    assert {r.replay_class: r.rows for r in counts} == {"accept": 3, "unreadable": 1}
    live = {r.fixture_id: (r.home_goals, r.away_goals) for r in tables.read_snapshot(spark, root, "live_matches").collect()}
    assert live == {"1": (3, 3), "2": (2, 0)}
    marked = tables.read_appended(spark, root, "quarantine").collect()
    assert sorted((r.fixture_id, r.resolved) for r in marked) == [("1", True), ("2", True), ("2", True), ("3", False)]


def test_a_repeated_load_adds_nothing(spark):
    root, at = tempfile.mkdtemp(prefix="matchflow-tests-") + "/warehouse", dt.datetime(2026, 7, 20)
    pages = builders.pages(spark, [(1, 2026, 1, at, [builders.record(1), builders.record(2, drop=("goals",))])])
    first, again = (rows(ingest.run_live_update(spark, root, pages, at)) for _ in range(2))
    assert first == again and len(first) == 1
    assert tables.read_appended(spark, root, "quarantine").count() == 1
    assert tables.read_appended(spark, root, "audit_log").count() == 1


def test_marts_are_published_in_both_modes(spark, small_dir):
    for job in (features.match_features, features.match_ratings):
        assert rows(job(spark, small_dir, mode="literal")) != rows(job(spark, small_dir))
    assert literal.match_features_literal(spark, small_dir).count() == features.match_features(spark, small_dir).count()


def test_changed_rows_turn_the_old_table_into_the_new_one(spark):
    old = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 3.0)], "fixture_id bigint, t string, x double")
    new = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (4, "d", None)], old.schema)
    assert {(r.fixture_id, r.x, r.change) for r in layers.feature_changes(old, new).collect()} == {
        (2, 2.0, "changed"), (3, 3.0, "removed"), (4, None, "added")}
    assert layers.feature_changes(new, new).count() == 0


def test_staged_files_go_when_their_block_ends(spark):
    top = f"{shared_dir(spark)}/matchflow"
    before = {*os.listdir(top)} if os.path.isdir(top) else set()
    with scratch(spark):
        assert stage_table(spark.range(5).toDF("n"), "test").count() == 5
        assert {*os.listdir(top)} != before
    assert {*os.listdir(top)} == before


@pytest.mark.parametrize("text, wanted", [
    ("2022-11-20T19:00+00:00", dt.datetime(2022, 11, 20, 19)), ("2022-11-20T19:00:05.5Z", dt.datetime(2022, 11, 20, 19, 0, 5, 500000)),
    ("2022-11-20T19:00:00+18:00", dt.datetime(2022, 11, 20, 1)), ("2022-11-20T19:00:00+23:00", None), ("2022-11-20T19+01:00", None)])
def test_kickoff_texts(spark, text, wanted):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(kickoff_utc(frame.t).alias("k")).first().k == wanted
