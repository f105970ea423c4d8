"""Layers refreshed after changes equal a full rebuild.  All matches are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from matchflow import schemas
from matchflow.jobs import layers
from matchflow.plans import refresh
from matchflow.plans.staging import conform_staging
from matchflow.session import run_dir
from matchflow.sources import tables
from tests.builders import live

LAYERS = ("stg_matches", "mart_elo_ratings", "mart_model_features", "team_sides")


def made_up_live(rng, ids):
    rows = []
    for i in ids:
        # Team A plays in most matches; a team may meet itself.
        home, away = ("A", rng.choice("BCDE")) if rng.random() < 0.5 else (rng.choice("ABCDE"), rng.choice("ABCDE"))
        goals = (rng.randint(0, 2), rng.choice([0, 1, None]) if rng.random() < 0.1 else 1)
        rows.append((str(i), dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randrange(900)), home, away, *goals,
                     rng.choice(["FT", "FT", "FT", "NS"]), "Cup"))
    return rows


def rows_of(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_a_refresh_equals_a_full_rebuild(spark, seed):
    rng = random.Random(seed)
    history = spark.createDataFrame(
        [(i + 1, dt.datetime(1989, 1, 1) + dt.timedelta(days=45 * i), *rng.sample("ABCDEFGH", 2), 1, 0, 1, "historical") for i in range(250)],
        schemas.STAGED_MATCHES)
    stored = {r[0]: r for r in made_up_live(rng, range(1000, 1150))}
    root, fresh = run_dir(spark, "refresh"), run_dir(spark, "rebuild")
    layers.build_layers(spark, root, history.unionByName(conform_staging(live(spark, list(stored.values())))))
    before = tables.read_layer(spark, root, "mart_model_features")

    changed = rng.sample(sorted(stored), [1, 6, 40][seed - 1])
    for key in changed[::2]:
        del stored[key]
    stored |= {r[0]: r for r in made_up_live(rng, [*changed[1::2], *range(2000, 2000 + seed)])}
    now = live(spark, list(stored.values()))
    tables.publish_snapshot(now, root, "live_matches")
    found = layers.refresh_layers(spark, root)

    layers.build_layers(spark, fresh, history.unionByName(conform_staging(now)))
    for name in LAYERS:
        assert rows_of(tables.read_layer(spark, root, name)) == rows_of(tables.read_layer(spark, fresh, name)), name
    after = tables.read_layer(spark, fresh, "mart_model_features")
    assert rows_of(found) == rows_of(layers.feature_changes(before, after))
    assert layers.refresh_layers(spark, root).count() == 0


def test_an_id_of_both_sources_stops_the_refresh(spark):
    day = dt.datetime(2020, 1, 1)
    root = run_dir(spark, "refresh")
    layers.build_layers(spark, root, spark.createDataFrame([(7, day, "A", "B", 1, 0, 1, "historical")], schemas.STAGED_MATCHES))
    tables.publish_snapshot(live(spark, [("7", day, "C", "D", 1, 0, "FT", "Cup")]), root, "live_matches")
    with pytest.raises(ValueError, match="not unique"):
        layers.refresh_layers(spark, root)
    assert tables.read_layer(spark, root, "stg_matches").filter(F.col("home_team") == "C").isEmpty()


def test_a_refresh_with_missing_dates_and_teams_equals_a_full_rebuild(spark):
    rng, history = random.Random(4), spark.createDataFrame([], schemas.STAGED_MATCHES)
    rows = [(i, day if rng.random() < 0.8 else None, home if rng.random() < 0.8 else None, *rest)
            for i, day, home, *rest in made_up_live(rng, range(1000, 1120))]
    root, fresh = run_dir(spark, "refresh"), run_dir(spark, "rebuild")
    layers.build_layers(spark, root, history.unionByName(conform_staging(live(spark, rows[:100]))))
    tables.publish_snapshot(live(spark, rows[5:]), root, "live_matches")
    layers.refresh_layers(spark, root)
    layers.build_layers(spark, fresh, history.unionByName(conform_staging(live(spark, rows[5:]))))
    for name in LAYERS:
        assert rows_of(tables.read_layer(spark, root, name)) == rows_of(tables.read_layer(spark, fresh, name)), name


def test_a_refresh_numbers_only_rows_picked_out_before_and_compares_one_mart(spark, monkeypatch):
    rng, numbered, compared = random.Random(5), [], []
    state, changes = refresh.feat.team_state, layers.feature_changes
    history = spark.createDataFrame([], schemas.STAGED_MATCHES)
    rows, root = made_up_live(rng, range(1000, 1100)), run_dir(spark, "refresh")
    layers.build_layers(spark, root, history.unionByName(conform_staging(live(spark, rows))))
    tables.publish_snapshot(live(spark, rows[1:]), root, "live_matches")
    monkeypatch.setattr(refresh.feat, "team_state", lambda df, *more: numbered.append(df) or state(df, *more))
    monkeypatch.setattr(layers, "feature_changes", lambda old, new: compared.append(old) or changes(old, new))
    layers.refresh_layers(spark, root)
    assert len(compared) == 1 and "elo_diff" in compared[0].columns and "home_form" in compared[0].columns
    assert numbered and not any("/team_sides/" in f for f in numbered[0].inputFiles())
