"""Backtests, retraining and the tournament's outlook.  All matches are made up."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from matchflow import schemas
from matchflow.jobs import inputs, layers, outlook
from matchflow.plans import ingest
from matchflow.session import run_dir
from matchflow.sources import tables
from tests import builders
from tests.builders import record

DAY = dt.datetime(2026, 6, 1)
HISTORY = "date timestamp_ntz, home_team string, away_team string, home_goals int, away_goals int, tournament string, city string, country string"


def made_up_features(spark, count):
    rng, rows = random.Random(3), []
    for i in range(count):
        gap = rng.uniform(-300, 300)
        outcome = 1 if gap > 80 else 2 if gap < -80 else rng.randrange(3)
        rows.append((i, DAY + dt.timedelta(days=i // 2), "A", "B", 1.5, 1.5, 7, 7, gap, outcome, "x"))
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, schemas.FEATURES)


@pytest.mark.parametrize("count, max_rows", [(403, 100_000), (203, 30)])
def test_folds_follow_their_history_and_cover_the_rest_once(spark, count, max_rows):
    rows, frame = made_up_features(spark, count)
    rows = sorted(rows, key=lambda r: (r[1], r[0]))
    got = sorted(outlook.backtest(frame, max_rows=max_rows).collect())
    assert [r.fold for r in got] == [1, 2, 3, 4]
    for k, fold in enumerate(got, 1):
        start, end = k * count // 5, (k + 1) * count // 5
        test, seen = rows[start:end], Counter(r[9] for r in rows[:start])
        assert (fold.train_rows, fold.test_rows, fold.first_test_date, fold.last_test_date) == (start, end - start, test[0][1], test[-1][1])
        assert fold.prior_log_loss == pytest.approx(sum(-math.log(seen[r[9]] / start) for r in test) / len(test))
        assert fold.accuracy > 0.6 and (fold.log_loss < fold.prior_log_loss or max_rows < 100)


def stored_season(spark, root):
    """A history of 60 matches, three results of the season and two fixtures to come."""
    rng = random.Random(5)
    history = spark.createDataFrame([(dt.datetime(2000 + i // 4, 1 + i % 4, 1), *rng.sample("ABCD", 2), rng.randint(0, 3), rng.randint(0, 3),
                                      "FIFA World Cup", "", "") for i in range(60)], HISTORY)
    cup = "FIFA World Cup 2026"
    live = builders.live(spark, [("901", DAY, "A", "B", 2, 0, "FT", cup), ("902", DAY, "B", "C", 1, 1, "FT", cup),
                                 ("903", DAY, "C", "C", 1, 0, "FT", cup), ("904", DAY, "A", "D", None, 0, "FT", cup),
                                 ("905", DAY, "A", "D", 5, 0, "FT", "FIFA World Cup 2022"), ("906", DAY, "D", "A", 0, 3, "FT", cup)])
    tables.ensure_raw_tables(spark, root)
    tables.publish_snapshot(history, root, "historical_matches")
    tables.publish_snapshot(live, root, "live_matches")
    layers.update_layers(spark, root)
    return history


def test_a_model_is_fitted_only_when_asked_for(spark, monkeypatch):
    root = run_dir(spark, "retrain")
    history = stored_season(spark, root)
    first = outlook.retrain_if_asked(spark, root, DAY).first()
    assert (first.retrained, first.model_run_at) == (False, None)
    tables.append(ingest.audit_row(spark, ingest.LIVE_EVENT, DAY, 0, 3, 1), root, "audit_log")
    later = [DAY + dt.timedelta(days=i) for i in (1, 2)]
    fitted = outlook.retrain_if_asked(spark, root, later[0]).first()
    assert fitted.retrained and fitted.model_run_at == later[0]
    assert fitted.feature_rows == tables.read_layer(spark, root, "mart_model_features").count()

    monkeypatch.setattr(outlook, "fit_run", None)
    assert outlook.retrain_if_asked(spark, root, later[1]).first()[1:] == (False, *fitted[2:])
    assert tables.read_layer(spark, root, "audit_log").count() == 2

    soon = "2026-07-30T18:00:00+00:00"
    pages = builders.pages(spark, [(1, 2026, 1, DAY, [
        record(fid=907, date=soon, status="NS", home="A", away="C"), record(fid=908, date=soon, status="NS", home="E", away="A"),
        record(fid=909, date=soon, status="NS", home="B", away="B"), record(fid=901, date=soon, status="NS", home="A", away="B")])])
    got = {r.team: r for r in outlook.outlook(spark, root, history, pages).collect()}
    assert {t: tuple(r)[1:5] for t, r in got.items()} == {
        "A": (2, 6, 5, 2), "B": (2, 1, -2, 0), "C": (1, 1, 0, 1), "D": (1, 0, -3, 0), "E": (0, 0, 0, 1)}
    assert all(r.points <= r.expected_points <= r.points + 3 * r.remaining for r in got.values())
    assert 4 < sum(r.expected_points - r.points for r in got.values()) < 6


def test_the_outlook_parses_the_pages_once(spark, small_dir, monkeypatch):
    read, landed = spark.sparkContext.accumulator(0), inputs.fixture_pages
    pages = landed(spark, small_dir)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(inputs, "fixture_pages", lambda *args: landed(*args).mapInArrow(count, pages.schema))
    assert outlook.tournament_outlook(spark, small_dir).count() > 0
    assert read.value == pages.count()
