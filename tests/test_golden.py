"""A worked example: eight staged matches with hand-computed features."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchflow.plans import explore, features, literal, scoring, staging
from matchflow.sources.results import history_load
from tests import builders

WC, Q = "FIFA World Cup", "FIFA World Cup qualification"

RESULTS = [
    ("1989-06-01", "A", "B", 1, 0, WC),      # before 1990: dropped
    ("1994-06-01", "A", "B", 2, 0, WC),      # id 1
    ("1994-06-05", "B", "C", 1, 1, Q),       # id 2
    ("1994-07-01", "A", "C", 4, 0, "Friendly"),
    ("1994-07-02", "B", "A", 1, 0, None),
    ("1995-01-01", "A", "C", 0, 1, WC),      # id 3
    ("1995-01-04", "B", "A", 2, 2, WC),      # id 4
    ("1995-01-10", "A", "B", 3, 1, WC),      # id 5
    ("1995-01-12", "C", "A", None, None, WC),
    ("1995-01-20", "C", "B", 0, 2, WC),      # id 6
    ("1995-02-01", "A", "D", 1, 0, WC),      # id 7
]
LIVE = [("900001", dt.datetime(1995, 2, 3, 15), "A", "B", 0, 0, "FT", "FIFA World Cup 2022")]

INTENDED = {
    3: (3.0, 1.0, 214, 210, 1900.0, 1600.0, 300.0),
    4: (0.5, 1.5, 213, 3, 1450.0, 1600.0, -150.0),
    5: (1.3333, 0.6667, 6, 6, 1600.0, 1500.0, 100.0),
    6: (2.0, 0.5, 19, 10, 1750.0, 1450.0, 300.0),
    7: (1.75, 1.5, 22, 7, 1675.0, 1600.0, 75.0),
    900001: (2.0, 1.0, 2, 14, 1720.0, 1540.0, 180.0),
}
LITERAL = {
    3: (0.0, 0.0, 214, 210, 1300.0, 1300.0, 0.0),
    4: (1.5, 1.5, 213, 7, 1300.0, 1600.0, -300.0),
    5: (0.75, 0.0, 9, 223, 1600.0, 1300.0, 300.0),
    6: (1.5, 0.25, 7, 10, 1600.0, 1450.0, 150.0),
    7: (0.8, 1.5, 22, 7, 1600.0, 1600.0, 0.0),
    900001: (0.8, 0.8, 2, 14, 1633.3, 1450.0, 183.3),
}


@pytest.fixture(scope="module")
def staged(spark):
    history = history_load(builders.results(spark, RESULTS))
    return staging.staged_matches(history, builders.live(spark, LIVE))


def test_staged_ids_and_outcomes(staged):
    got = {r.fixture_id: (r.home_team, r.away_team, r.outcome, r.data_source)
           for r in staged.collect()}
    assert got == {
        1: ("A", "B", 1, "historical"), 2: ("B", "C", 0, "historical"),
        3: ("A", "C", 2, "historical"), 4: ("B", "A", 0, "historical"),
        5: ("A", "B", 1, "historical"), 6: ("C", "B", 2, "historical"),
        7: ("A", "D", 1, "historical"), 900001: ("A", "B", 0, "live_2022"),
    }


def _check(rows, expected):
    assert sorted(rows) == sorted(expected)
    for fid, want in expected.items():
        got = rows[fid]
        assert got == pytest.approx(want, abs=1e-4), fid


def test_intended_features(staged):
    feats = {r.fixture_id: (r.home_form, r.away_form, r.home_days_rest, r.away_days_rest)
             for r in features.match_features(staged).collect()}
    ratings = {r.fixture_id: (r.home_elo, r.away_elo, r.elo_diff)
               for r in features.match_ratings(staged).collect()}
    rows = {fid: feats[fid] + ratings[fid] for fid in feats}
    _check(rows, INTENDED)
    assert set(ratings) == {1, 2, 3, 4, 5, 6, 7, 900001}


def test_intended_features_in_small_chunks(staged):
    sides = features.side_features(staged, chunk_rows=2)
    feats = {r.fixture_id: (r.home_form, r.away_form, r.home_days_rest, r.away_days_rest,
                            r.elo_diff)
             for r in features.features_from_sides(sides).collect()}
    want = {k: v[:4] + (v[6],) for k, v in INTENDED.items()}
    _check(feats, want)


def test_literal_features(staged):
    feats = {r.fixture_id: (r.home_form, r.away_form, r.home_days_rest, r.away_days_rest)
             for r in literal.match_features_literal(staged).collect()}
    ratings = {r.fixture_id: (r.home_elo, r.away_elo, r.elo_diff)
               for r in literal.match_ratings_literal(staged).collect()}
    rows = {fid: feats[fid] + ratings[fid] for fid in feats}
    _check(rows, LITERAL)


def test_split_team_list_and_stats(staged):
    feats = features.match_features(staged)
    split = {r.fixture_id: r.split for r in scoring.time_split(feats).collect()}
    assert sorted(k for k, v in split.items() if v == "train") == [3, 4, 5, 6]
    assert sorted(k for k, v in split.items() if v == "test") == [7, 900001]
    recent = explore.latest_matches(feats)
    assert [r.team for r in explore.team_list(recent).orderBy("ordinal").collect()] == \
        ["A", "B", "C", "D"]
    stats = explore.dataset_stats(recent).first()
    assert (stats.total_matches, stats.latest_match, stats.avg_elo_diff) == \
        (6, "1995-02-03", 134.2)


def test_metric_case(spark):
    rows = [(1, 0, 0.5, 0.3, 0.2), (2, 1, 0.25, 0.25, 0.5), (3, 2, 0.2, 0.4, 0.4),
            (4, 1, 0.1, 0.8, 0.1)]
    df = spark.createDataFrame(rows, "fixture_id BIGINT, outcome INT, p_draw DOUBLE, "
                                     "p_home DOUBLE, p_away DOUBLE")
    preds = [r.prediction for r in scoring.predict_outcome(df).orderBy("fixture_id").collect()]
    assert preds == [0, 2, 1, 1]
    m = scoring.holdout_metrics(df, digits=6).first()
    assert (m.test_rows, m.accuracy, m.log_loss) == (4, 0.5, 0.804719)


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 3, 30)] + [(None,)], "v DOUBLE")
    bins = {r.bin: r["count"] for r in explore.histogram(df, "v", bins=3).collect()}
    assert bins == {1: 4, 3: 1}
    const = spark.createDataFrame([(2.0,), (2.0,)], "v DOUBLE")
    assert [(r.bin, r["count"]) for r in explore.histogram(const, "v").collect()] == [(1, 2)]


def test_scenario_validation_order(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 3.7, 7, 0, 1600.0, None), (2, 1.5, 1.5, 7, 7, 1600.0, 1600.0)],
        "scenario_id BIGINT, home_form DOUBLE, away_form DOUBLE, home_days_rest BIGINT, "
        "away_days_rest BIGINT, home_elo DOUBLE, away_elo DOUBLE")
    got = {r.scenario_id: (r.valid, r.bad_fields)
           for r in scoring.scenario_validation(df).collect()}
    assert got == {1: (False, ["away_form", "away_days_rest", "away_elo"]), 2: (True, [])}


def test_repeated_history_lines_get_consecutive_ids(spark):
    rows = [("2000-01-01", "A", "B", 1, 0, WC)] * 3 + [("1999-01-01", "C", "D", 0, 0, WC)]
    staged = staging.staged_history(history_load(builders.results(spark, rows)))
    got = sorted((r.fixture_id, r.home_team) for r in staged.collect())
    assert got == [(1, "C"), (2, "A"), (3, "A"), (4, "A")]
    assert staged.filter(F.col("match_date").isNull()).count() == 0
