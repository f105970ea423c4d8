"""Fixture versions and neighbouring rows against plain loops.  All records are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from matchflow.operators.neighbours import with_neighbour
from matchflow.plans.history import STATE, fixture_history

RECORDS = ("fixture_id string, fetched_at timestamp_ntz, page_id bigint, position int, loadable boolean, date timestamp_ntz, "
           "home_team string, away_team string, status string, home_goals int, away_goals int")
START = dt.datetime(2026, 6, 1)


def made_up_records(seed, fixtures, rows):
    rng, out = random.Random(seed), []
    for _ in range(rows):
        # The first fixture has most records, so it spans many range partitions.
        fixture = 0 if rng.random() < 0.7 else rng.randrange(fixtures)
        goals = (rng.choice([None, 0, 1]), rng.choice([0, 1])) if rng.random() < 0.4 else (1, 0)
        out.append((str(fixture), START + dt.timedelta(hours=rng.randrange(rows)), rng.randrange(20), rng.randrange(3),
                    rng.random() < 0.95, START, "A", "B", rng.choice(["NS", "FT", "FT"]), *goals))
    seen = {}
    for row in out:
        seen[row[:4]] = row
    return [r for r in seen.values() for _ in range(rng.choice([1, 1, 2]))]


def plain_history(records):
    latest = {}
    for r in records:
        if r[4]:
            latest[r[0], r[1]] = max(latest.get((r[0], r[1]), r), r, key=lambda x: x[2:4])
    versions = {}
    for (fixture, at), r in sorted(latest.items()):
        runs = versions.setdefault(fixture, [])
        if not runs or runs[-1][1] != r[5:]:
            runs.append((at, r[5:]))
    out = set()
    for fixture, runs in versions.items():
        for i, (at, state) in enumerate(runs):
            before = runs[i - 1][1] if i else (None,) * 6
            corrected = state[3] == before[3] == "FT" and state[4:] != before[4:]
            out.add((fixture, at, runs[i + 1][0] if i + 1 < len(runs) else None, *state, corrected))
    return out


@pytest.mark.parametrize("partitions", [None, 7])
def test_versions_match_a_plain_loop(spark, partitions):
    records = made_up_records(4, 30, 900)
    got = [tuple(r) for r in fixture_history(spark.createDataFrame(records, RECORDS), partitions).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_history(records)


@pytest.mark.parametrize("partitions", [None, 7])
def test_versions_of_fixtures_with_many_records_match_a_plain_loop(spark, partitions):
    records = made_up_records(6, 30, 900)
    got = [tuple(r) for r in fixture_history(spark.createDataFrame(records, RECORDS), partitions, most=100).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_history(records)


def test_records_are_shuffled_once_by_fixture(spark):
    found = fixture_history(spark.createDataFrame(made_up_records(7, 30, 300), RECORDS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "hashpartitioning(fixture_id" in plan


def test_records_without_teams_goals_or_a_time(spark):
    record = ("1", START, 1, 0, True, START, None, None, "FT", None, None)
    records = [record, record, ("1", None, *record[2:]), ("1", START + dt.timedelta(hours=1), *record[2:-1], 0)]
    wanted = [(None, START + dt.timedelta(hours=1), None, False), (START + dt.timedelta(hours=1), None, 0, True)]
    for most in (0, 100):
        got = fixture_history(spark.createDataFrame(records, RECORDS), most=most).orderBy("valid_from").collect()
        assert [(r.valid_from, r.valid_to, r.away_goals, r.corrected) for r in got] == wanted


def test_versions_leave_no_gap_and_one_is_open(spark):
    history = fixture_history(spark.createDataFrame(made_up_records(5, 10, 400), RECORDS), 5)
    per_fixture = {}
    for row in sorted(history.collect(), key=lambda r: (r.fixture_id, r.valid_from)):
        per_fixture.setdefault(row.fixture_id, []).append(row)
    for rows in per_fixture.values():
        assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]
        assert all(a[3:3 + len(STATE)] != b[3:3 + len(STATE)] for a, b in zip(rows, rows[1:], strict=False))


def test_a_hot_fixture_spreads_over_range_partitions(spark):
    rows = spark.range(20_000).select(F.lit("x").alias("team"), "id")
    near = with_neighbour(with_neighbour(rows, ["id"], ["id"], ["team"], "before", partitions=8),
                          ["id"], ["id"], ["team"], "after", ahead=True, partitions=8)
    wrong = near.filter(~F.col("before.id").eqNullSafe(F.when(F.col("id") > 0, F.col("id") - 1))
                        | ~F.col("after.id").eqNullSafe(F.when(F.col("id") < 19_999, F.col("id") + 1)))
    assert near.count() == 20_000 and wrong.count() == 0
    sizes = [r["count"] for r in near.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 10_000


def test_no_records(spark):
    assert fixture_history(spark.createDataFrame([], RECORDS)).collect() == []
