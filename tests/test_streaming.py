"""The live stream equals the batch job, whatever the batches and arrival order."""

import datetime as dt
import os

import pytest

from matchflow.jobs import layers
from matchflow.jobs.inputs import table_path
from matchflow.plans import ingest
from matchflow.plans.staging import conform_staging
from matchflow.session import run_dir
from matchflow.sources import tables
from matchflow.sources.fixtures import fixture_records
from matchflow.streaming import live
from tests import builders
from tests.builders import record

T0 = dt.datetime(2026, 6, 21, 12)


def _land(spark, landing, pages, name):
    pages.coalesce(1).write.mode("error").parquet(os.path.join(landing, name))


def _run(start, spark, landing, root, checkpoint):
    q = start(spark, landing, root, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None


def test_stream_matches_batch_across_batches_and_restarts(spark):
    root = run_dir(spark, "test-stream")
    landing, checkpoint = f"{root}/landing", f"{root}/_checkpoint"
    early = builders.pages(spark, [(1, 2026, 1, T0, [record(fid=5, goals=(1, 0)),
                                                     record(fid=6, drop=("goals",))])])
    late_correction = builders.pages(spark, [
        (2, 2026, 2, T0 + dt.timedelta(days=20), [record(fid=5, goals=(1, 1))])])
    other = builders.pages(spark, [(3, 2026, 3, T0 + dt.timedelta(days=1),
                                    [record(fid=7), record(fid=8, status="NS")]),
                                   (4, 2022, 1, T0, [record(fid=99)])])
    # The correction lands first; the page it corrects lands later.
    _land(spark, landing, late_correction, "a")
    _run(live.stream_live_updates, spark, landing, root, checkpoint)
    _land(spark, landing, early, "b")
    _land(spark, landing, other, "c")
    _run(live.stream_live_updates, spark, landing, root, checkpoint)
    _run(live.stream_live_updates, spark, landing, root, checkpoint)

    stored = builders.live(spark, [("1", T0, "X", "Y", 0, 0, "FT", "FIFA World Cup 2026")])
    tables.publish_snapshot(stored, root, "live_matches")
    streamed = sorted(map(tuple, live.merge_changes(spark, root).collect()))
    everything = early.unionByName(late_correction).unionByName(other)
    records = fixture_records(everything.filter("season = 2026"))
    batch = sorted(map(tuple, ingest.upsert_matches(
        stored, ingest.accepted_rows(records, "FIFA World Cup 2026")).collect()))
    assert streamed == batch
    assert {r[0]: r[6:8] for r in streamed}["5"] == (1, 1)

    quarantined = live.streamed_quarantine(spark, root).collect()
    assert [(q.fixture_id, q.quarantined_at) for q in quarantined] == [("6", T0)]
    audit = live.streamed_audit(spark, root).collect()
    assert len(audit) == 3
    assert sum(a.updated for a in audit) == 3 and sum(a.quarantined for a in audit) == 1


def test_merged_changes_reach_the_stored_tables_once(spark):
    root = run_dir(spark, "test-merge")
    landing, checkpoint = f"{root}/landing", f"{root}/_checkpoint"
    tables.ensure_raw_tables(spark, root)
    tables.publish_snapshot(builders.live(spark, [
        ("1", T0, "X", "Y", 0, 0, "FT", "FIFA World Cup 2026")]), root, "live_matches")

    def stored():
        rows = tables.read_snapshot(spark, root, "live_matches").collect()
        return {r.fixture_id: (r.home_goals, r.away_goals) for r in rows}

    _land(spark, landing, builders.pages(spark, [
        (1, 2026, 1, T0, [record(fid=5, goals=(1, 0)), record(fid=6, drop=("goals",))])]), "a")
    _run(live.stream_live_updates, spark, landing, root, checkpoint)
    live.merge_changes(spark, root)
    assert stored() == {"1": (0, 0), "5": (1, 0)}
    version = tables.current_version(spark, root, "live_matches")
    live.merge_changes(spark, root)
    assert tables.current_version(spark, root, "live_matches") == version

    _land(spark, landing, builders.pages(spark, [
        (2, 2026, 2, T0 + dt.timedelta(days=1), [record(fid=5, goals=(2, 2))])]), "b")
    _run(live.stream_live_updates, spark, landing, root, checkpoint)
    live.merge_changes(spark, root)
    assert stored() == {"1": (0, 0), "5": (2, 2)}
    staged = conform_staging(tables.read_snapshot(spark, root, "live_matches"))
    assert {r.fixture_id for r in staged.collect()} == {1, 5}
    assert [r.fixture_id for r in tables.read_layer(spark, root, "quarantine").collect()] == ["6"]
    assert sorted(r.updated for r in tables.read_layer(spark, root, "audit_log").collect()) == [1, 1]


def test_a_merge_stopped_at_any_step_is_run_again(spark, monkeypatch):
    root = run_dir(spark, "test-stops")
    landing, checkpoint = f"{root}/landing", f"{root}/_checkpoint"
    tables.publish_snapshot(builders.live(spark, [("1", T0, "X", "Y", 0, 0, "FT", "FIFA World Cup 2026")]), root, "live_matches")
    layers.update_layers(spark, root)
    _land(spark, landing, builders.pages(spark, [
        (1, 2026, 1, T0, [record(fid=1, goals=(2, 0)), record(fid=5, goals=(1, 0)), record(fid=6, drop=("goals",))])]), "a")
    _run(live.stream_live_updates, spark, landing, root, checkpoint)

    publish, left = tables.publish_snapshot, []

    def failing(*args, **kwargs):
        if not left:
            raise OSError("stopped for the test")
        left.pop()
        return publish(*args, **kwargs)

    # The merge publishes the live table and four layers; it is stopped before each of them.
    monkeypatch.setattr(tables, "publish_snapshot", failing)
    monkeypatch.setattr(live, "publish_snapshot", failing)
    for steps in range(5):
        left[:] = [None] * steps
        with pytest.raises(OSError, match="stopped"):
            live.merge_changes(spark, root, then=lambda: layers.update_layers(spark, root))
    left[:] = [None] * 5
    live.merge_changes(spark, root, then=lambda: layers.update_layers(spark, root))
    monkeypatch.undo()

    assert not left
    later, fresh = spark.newSession(), run_dir(spark, "test-fresh")
    tables.publish_snapshot(tables.read_layer(spark, root, "live_matches"), fresh, "live_matches")
    layers.update_layers(spark, fresh)
    for name in ("stg_matches", "mart_elo_ratings", "mart_model_features", "team_sides"):
        rows = sorted(map(tuple, tables.read_layer(later, root, name).collect()))
        assert rows == sorted(map(tuple, tables.read_layer(spark, fresh, name).collect())), name
        assert {r[0] for r in rows} == {1, 5}
    assert tables.read_layer(later, root, "quarantine").count() == 1
    versions = [tables.current_version(spark, root, n) for n in ("live_matches", "stg_matches")]
    live.merge_changes(spark, root, then=lambda: layers.update_layers(spark, root))
    assert [tables.current_version(spark, root, n) for n in ("live_matches", "stg_matches")] == versions


def test_a_batch_is_written_not_held_in_memory(spark, monkeypatch):
    root, held = run_dir(spark, "test-stream"), []
    _land(spark, f"{root}/landing", builders.pages(spark, [(1, 2026, 1, T0, [record(fid=5), record(fid=6, drop=("goals",))])]), "a")
    rows = ingest.quarantine_rows
    monkeypatch.setattr(ingest, "quarantine_rows", lambda records: held.append(records.storageLevel.useMemory) or rows(records))
    _run(live.stream_live_updates, spark, f"{root}/landing", root, f"{root}/_checkpoint")
    assert held == [False] and live.streamed_quarantine(spark, root).count() == 1
    assert not [name for name in os.listdir(os.path.dirname(root)) if name.startswith("stream-records-")]


def test_stream_totals_survive_restart(spark):
    root = run_dir(spark, "test-totals")
    landing, checkpoint = f"{root}/landing", f"{root}/_checkpoint"
    first = builders.pages(spark, [(1, 2026, 1, T0, [record(fid=1), record(fid=2, status="NS")])])
    second = builders.pages(spark, [(2, 2026, 2, T0, [record(fid=3, fixture=None)]),
                                    (2, 2026, 2, T0, [record(fid=3, fixture=None)])])
    _land(spark, landing, first, "a")
    _run(live.stream_ingest_totals, spark, landing, root, checkpoint)
    _land(spark, landing, second, "b")
    _run(live.stream_ingest_totals, spark, landing, root, checkpoint)
    _run(live.stream_ingest_totals, spark, landing, root, checkpoint)
    t = live.ingest_totals(spark, root).first()
    assert (t.records, t.accepted, t.skipped, t.quarantined) == (4, 1, 1, 2)


def test_stream_reads_one_file_of_a_folder(spark, small_dir):
    root = run_dir(spark, "test-folder")
    q = live.stream_live_updates(spark, small_dir, root, f"{root}/_checkpoint",
                                 file_pattern="fixture_pages.parquet")
    q.awaitTermination()
    pages = spark.read.parquet(table_path(small_dir, "fixture_pages"))
    records = fixture_records(pages.filter("season = 2026"))
    accepted = records.filter("disposition = 'accept'").count()
    assert live.live_changes(spark, root).count() == accepted
