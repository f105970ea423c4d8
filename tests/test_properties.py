"""Operators against brute-force Python on generated inputs, including the
splits that keep a hot team or a hot day spread over many tasks."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchflow.operators.latest import latest_per_key
from matchflow.operators.running import running_sum
from matchflow.operators.sequence import dense_sequence
from matchflow.plans import features, staging

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _matches(seed: int, n: int):
    """Random staged matches: few teams (one hot), repeated days, some self-matches."""
    rnd = random.Random(seed)
    teams = ["Hot"] * 4 + ["B", "C", "D", "E "]
    rows = []
    for i in range(n):
        h = rnd.choice(teams)
        a = rnd.choice(teams) if rnd.random() < 0.1 else rnd.choice([t for t in teams if t != h])
        day = dt.datetime(1988, 1, 1) + dt.timedelta(days=rnd.randrange(0, 3000))
        hg, ag = rnd.randrange(4), rnd.randrange(4)
        outcome = 1 if hg > ag else 0 if hg == ag else 2
        rows.append((i + 1, day, h, a, hg, ag, outcome, "historical"))
    rnd.shuffle(rows)
    return rows


def _brute_sides(rows, form_n=5, rating_n=20):
    """Per (fixture_id, side): form, days_rest, rating from full sorted histories."""
    s = [r for r in rows if r[2] != r[3]]
    by_team = {}
    for fid, day, h, a, hg, ag, out, _ in s:
        for side, team in ((0, h), (1, a)):
            won = (side == 0 and out == 1) or (side == 1 and out == 2)
            pts = 1 if out == 0 else 3 if won else 0
            score = 0.5 if out == 0 else 1.0 if won else 0.0
            by_team.setdefault(team, []).append((day, fid, side, pts, score))
    out = {}
    for team, hist in by_team.items():
        hist.sort()
        for i, (day, fid, side, _, _) in enumerate(hist):
            prev = hist[max(0, i - form_n):i]
            form = sum(p[3] for p in prev) / len(prev) if prev else None
            rest = (day.date() - hist[i - 1][0].date()).days if i else None
            rated = [p for p in hist[max(0, i - rating_n):i] if p[0] >= dt.datetime(1990, 1, 1)]
            rating = 1300 + 600 * (sum(p[4] for p in rated) / len(rated) if rated else 0.5)
            out[(fid, side)] = (form, rest, rating)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) < 1e-9


@SETTINGS
@given(seed=st.integers(0, 10_000), chunk=st.sampled_from([1, 3, 7, 1_000_000]))
def test_side_features_match_brute_force(spark, seed, chunk):
    rows = _matches(seed, 60)
    staged = spark.createDataFrame(rows, "fixture_id BIGINT, match_date TIMESTAMP_NTZ, "
                                         "home_team STRING, away_team STRING, home_goals INT, "
                                         "away_goals INT, outcome INT, data_source STRING")
    got = {(r.fixture_id, r.side): (r.form, r.days_rest, r.rating)
           for r in features.side_features(staged, chunk_rows=chunk).collect()}
    want = _brute_sides(rows)
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert all(_close(x, y) for x, y in zip(got[k], w)), (k, got[k], w)
    for form, _, rating in got.values():
        assert form is None or 0 <= form <= 3
        assert 1300 <= rating <= 1900


@SETTINGS
@given(seed=st.integers(0, 10_000), parts=st.sampled_from([1, 4, 16]))
def test_dense_sequence_matches_sort(spark, seed, parts):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), rnd.randrange(5), i) for i in range(80)]
    df = spark.createDataFrame(rows, "g STRING, k INT, id INT")
    got = dense_sequence(df, ["k", "id"], ["g"], partitions=parts).collect()
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(ordered):
            want[r[2]] = i + 1
    assert {r.id: r.seq for r in got} == want
    total = dense_sequence(df, ["k", "id"], partitions=parts).collect()
    assert sorted(r.seq for r in total) == list(range(1, 81))
    assert [r.id for r in sorted(total, key=lambda r: r.seq)] == \
        [r[2] for r in sorted(rows, key=lambda r: (r[1], r[2]))]


@SETTINGS
@given(seed=st.integers(0, 10_000), parts=st.sampled_from([1, 5, 16]))
def test_running_sum_matches_cumulative(spark, seed, parts):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["x"] * 5 + ["y"]), rnd.randrange(10), i, rnd.randrange(0, 7))
            for i in range(70)]
    df = spark.createDataFrame(rows, "g STRING, k INT, id INT, v BIGINT")
    got = {r.id: r.running for r in
           running_sum(df, "v", ["k", "id"], ["g"], partitions=parts).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        acc = 0
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])):
            acc += r[3]
            want[r[2]] = acc
    assert got == want


def test_latest_per_key_takes_greatest_order(spark):
    rows = [("k", 1, 5, "old"), ("k", 2, 0, "new"), ("k", 2, -1, "mid"), ("j", 0, 0, "only")]
    df = spark.createDataFrame(rows, "key STRING, t INT, p INT, v STRING")
    got = {r.key: r.v for r in latest_per_key(df, ["key"], ["t", "p"]).collect()}
    assert got == {"k": "new", "j": "only"}


def test_features_ignore_input_order_and_partitioning(spark):
    rows = _matches(7, 120)
    schema = ("fixture_id BIGINT, match_date TIMESTAMP_NTZ, home_team STRING, away_team STRING, "
              "home_goals INT, away_goals INT, outcome INT, data_source STRING")
    a = features.match_features(spark.createDataFrame(rows, schema)).collect()
    b = features.match_features(
        spark.createDataFrame(list(reversed(rows)), schema).repartition(7)).collect()
    assert sorted(a) == sorted(b)


def test_changing_a_result_never_changes_earlier_features(spark):
    rows = _matches(11, 80)
    schema = ("fixture_id BIGINT, match_date TIMESTAMP_NTZ, home_team STRING, away_team STRING, "
              "home_goals INT, away_goals INT, outcome INT, data_source STRING")
    target = max(rows, key=lambda r: r[1])
    changed = [r if r is not target else r[:4] + (9, 0, 1, r[7]) for r in rows]
    base = {r.fixture_id: r for r in features.match_features(
        spark.createDataFrame(rows, schema)).collect()}
    new = {r.fixture_id: r for r in features.match_features(
        spark.createDataFrame(changed, schema)).collect()}
    cutoff = target[1]
    for fid, r in base.items():
        if r.match_date < cutoff or fid == target[0]:
            assert r.asDict() | {"outcome": 0} == new[fid].asDict() | {"outcome": 0}


def test_distinct_sides_drops_self_matches(spark):
    df = spark.createDataFrame([(1, "A", "A"), (2, "A", "a"), (3, "A ", "A")],
                               "fixture_id BIGINT, home_team STRING, away_team STRING")
    assert sorted(r.fixture_id for r in staging.distinct_sides(df).collect()) == [2, 3]


def test_dense_sequence_numbers_a_run_of_copies(spark):
    rows = [("same", 1)] * 300 + [("other", 0), ("other", 2)]
    df = spark.createDataFrame(rows, "v STRING, k INT")
    got = dense_sequence(df, ["k", "v"], partitions=8).collect()
    assert sorted(r.seq for r in got) == list(range(1, 303))
    by_seq = {r.seq: (r.k, r.v) for r in got}
    assert by_seq[1] == (0, "other") and by_seq[302] == (2, "other")
    assert all(by_seq[i] == (1, "same") for i in range(2, 302))


@SETTINGS
@given(seed=st.integers(0, 10_000), chunk=st.sampled_from([1, 2, 5]))
def test_literal_windows_in_small_chunks_match_whole_sequences(spark, seed, chunk):
    from matchflow.plans import literal

    rows = _matches(seed, 70)
    staged = spark.createDataFrame(rows, "fixture_id BIGINT, match_date TIMESTAMP_NTZ, "
                                         "home_team STRING, away_team STRING, home_goals INT, "
                                         "away_goals INT, outcome INT, data_source STRING")

    def values(chunk_rows):
        return {(r.fixture_id, r.side): (r.form, r.days_rest, r.rating)
                for r in literal.literal_sides(staged, chunk_rows=chunk_rows).collect()}

    whole, split = values(1_000_000), values(chunk)
    assert whole.keys() == split.keys()
    for k, w in whole.items():
        assert all(_close(a, b) for a, b in zip(split[k], w)), (k, split[k], w)
