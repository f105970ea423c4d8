"""Jobs without an exact SQL statement, checked against exact computations."""

import math

import pytest

from matchflow.jobs import explore, inputs, layers
from matchflow.jobs.features import SIDES_CTE
from matchflow.jobs.ingest import RECORDS_CTE
from matchflow.plans import explore as explore_plans
from matchflow.plans import features as feature_plans
from matchflow.session import stage_table
from tests.compare import duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_approx_quantiles_hold_their_rank_bound(spark, small_dir, con):
    got = explore.approx_feature_quantiles(spark, small_dir).collect()
    assert len(got) == 15
    for r in got:
        values = [v for (v,) in con.execute(
            f"WITH{SIDES_CTE} SELECT {r.feature} FROM features "
            f"WHERE {r.feature} IS NOT NULL ORDER BY 1").fetchall()]
        n = len(values)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, (r.feature, r.q, r.value)
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_teams_within_tolerance(spark, small_dir, con):
    got = {r.tournament: r.teams for r in explore.approx_distinct_teams(spark, small_dir).collect()}
    exact = dict(con.execute("""
        SELECT tournament, count(DISTINCT team) FROM (
          SELECT tournament, home_team AS team FROM match_results
          UNION ALL SELECT tournament, away_team FROM match_results)
        WHERE tournament IS NOT NULL GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    for t, n in exact.items():
        assert abs(got[t] - n) <= max(0.05 * n, 2), t


def test_publish_layers_rebuilds_without_appending(spark, small_dir, con):
    got = {r.name: (r.kind, r.rows) for r in layers.publish_layers(spark, small_dir).collect()}
    counts = con.execute(
        f"WITH{SIDES_CTE} SELECT (SELECT count(*) FROM staged), "
        "(SELECT count(*) FROM folded WHERE match_date >= TIMESTAMP '1990-01-01'), "
        "(SELECT count(*) FROM features)").fetchall()[0]
    assert got == {"stg_matches": ("view", counts[0]), "mart_elo_ratings": ("table", counts[1]),
                   "mart_model_features": ("table", counts[2])}


UPCOMING_SQL = "WITH" + RECORDS_CTE + """,
latest AS (
  SELECT * FROM stored WHERE season = 2026 AND fixture_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fixture_id
                             ORDER BY updated_at DESC, page_id DESC, position DESC) = 1
),
upcoming AS (
  SELECT fixture_id, date AS kickoff, home_team, away_team FROM latest
  WHERE status = 'NS' AND date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
),""" + SIDES_CTE.split("WITH", 1)[-1].lstrip() + """,
through AS (
  SELECT team, match_date,
    avg(points) OVER (o ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form_now,
    1300 + 600 * coalesce(avg(CASE WHEN match_date >= TIMESTAMP '1990-01-01' THEN score END)
      OVER (o ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0.5) AS rating_now,
    team_seq
  FROM sides WINDOW o AS (PARTITION BY team ORDER BY team_seq)
),
probe AS (
  SELECT u.fixture_id, u.kickoff, side, team FROM upcoming u,
  LATERAL (VALUES (0, u.home_team), (1, u.away_team)) v(side, team)
),
state AS (
  SELECT p.*, t.form_now, t.rating_now, t.match_date AS last_date FROM probe p
  LEFT JOIN through t ON t.team = p.team AND t.match_date < p.kickoff
  QUALIFY row_number() OVER (PARTITION BY p.fixture_id, p.side ORDER BY t.team_seq DESC NULLS LAST) = 1
)
SELECT fixture_id,
  coalesce(max(form_now) FILTER (WHERE side = 0), 1.5) AS home_form,
  coalesce(max(form_now) FILTER (WHERE side = 1), 1.5) AS away_form,
  coalesce(max(date_diff('day', CAST(last_date AS DATE), CAST(kickoff AS DATE)))
           FILTER (WHERE side = 0), 7) AS home_days_rest,
  coalesce(max(date_diff('day', CAST(last_date AS DATE), CAST(kickoff AS DATE)))
           FILTER (WHERE side = 1), 7) AS away_days_rest,
  round(coalesce(max(rating_now) FILTER (WHERE side = 0), 1600)
        - coalesce(max(rating_now) FILTER (WHERE side = 1), 1600), 1) AS elo_diff
FROM state GROUP BY fixture_id"""


def test_every_layer_reads_back_with_its_schema(spark, small_dir):
    from matchflow import schemas
    from matchflow.jobs import inputs
    from matchflow.session import run_dir
    from matchflow.sources import tables

    root = run_dir(spark, "test-layers")
    tables.ensure_raw_tables(spark, root)
    layers.build_layers(spark, root, inputs.staged(spark, small_dir))
    for name in ("stg_matches", "mart_elo_ratings", "mart_model_features", "quarantine",
                 "audit_log", "historical_matches", "live_matches"):
        df = tables.read_layer(spark, root, name)
        assert [(f.name, f.dataType) for f in df.schema] == \
            [(f.name, f.dataType) for f in schemas.LAYERS[name]], name
    assert tables.read_layer(spark, root, "stg_matches").count() > 0
    assert tables.read_layer(spark, root, "audit_log").count() == 0


@pytest.mark.parametrize("newest", [1, 25, 200])
def test_newest_rows_need_only_their_teams_last_matches(spark, small_dir, newest):
    staged = stage_table(inputs.staged(spark, small_dir), "staged")
    part = explore_plans.newest_with_history(staged, newest)
    found = explore_plans.latest_matches(feature_plans.match_features(part), newest)
    whole = explore_plans.latest_matches(feature_plans.match_features(staged), newest)
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
    assert found.count() == newest
