"""Jobs for head-to-head records, team seasons and rating calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.jobs import inputs
from matchflow.jobs.features import SIDES_CTE, match_features
from matchflow.plans import insights


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's head-to-head record of its two teams before kickoff."""
    return insights.head_to_head(inputs.staged(spark, data_dir))


HEAD_TO_HEAD_SQL = "WITH" + SIDES_CTE + """,
p AS (
  SELECT fixture_id, match_date, home_team, away_team, outcome,
         least(home_team, away_team) AS a, greatest(home_team, away_team) AS b
  FROM s
)
SELECT x.fixture_id, x.match_date, x.home_team, x.away_team,
       count(y.fixture_id) AS meetings,
       count(y.fixture_id) FILTER (WHERE (y.home_team = x.home_team AND y.outcome = 1)
                                      OR (y.away_team = x.home_team AND y.outcome = 2))
         AS home_team_wins,
       count(y.fixture_id) FILTER (WHERE y.outcome = 0) AS draws,
       count(y.fixture_id) FILTER (WHERE (y.home_team = x.away_team AND y.outcome = 1)
                                      OR (y.away_team = x.away_team AND y.outcome = 2))
         AS away_team_wins,
       max(y.match_date) AS last_meeting
FROM p x LEFT JOIN p y
  ON x.a = y.a AND x.b = y.b
 AND (y.match_date < x.match_date
      OR (y.match_date = x.match_date AND y.fixture_id < x.fixture_id))
GROUP BY x.fixture_id, x.match_date, x.home_team, x.away_team"""


def team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's calendar-year record and its rating at year end."""
    return insights.team_seasons(inputs.staged(spark, data_dir))


TEAM_SEASONS_SQL = "WITH" + SIDES_CTE + """,
goals AS (
  SELECT fixture_id, 0 AS side, home_goals - away_goals AS gd FROM s
  UNION ALL SELECT fixture_id, 1, away_goals - home_goals FROM s
),
through AS (
  SELECT team, team_seq, match_date,
    1300 + 600 * coalesce(avg(CASE WHEN match_date >= TIMESTAMP '1990-01-01' THEN score END)
      OVER (PARTITION BY team ORDER BY team_seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0.5)
      AS rating_at_year_end
  FROM sides
),
year_end AS (
  SELECT team, CAST(year(match_date) AS INTEGER) AS year, rating_at_year_end FROM through
  QUALIFY row_number() OVER (PARTITION BY team, year(match_date) ORDER BY team_seq DESC) = 1
)
SELECT t.team, CAST(year(t.match_date) AS INTEGER) AS year, count(*) AS matches,
       sum(t.points)::BIGINT AS points, sum(g.gd)::BIGINT AS goal_difference,
       count(*) FILTER (WHERE t.points = 3) AS wins,
       count(*) FILTER (WHERE t.points = 1) AS draws,
       count(*) FILTER (WHERE t.points = 0) AS losses,
       any_value(e.rating_at_year_end) AS rating_at_year_end
FROM sides t JOIN goals g USING (fixture_id, side)
JOIN year_end e ON e.team = t.team AND e.year = year(t.match_date)
GROUP BY t.team, year(t.match_date)"""


def rating_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome shares per 50-point band of strength difference in the feature table."""
    return insights.rating_calibration(match_features(spark, data_dir))


RATING_CALIBRATION_SQL = "WITH" + SIDES_CTE + """
SELECT floor(elo_diff / 50.0) * 50.0 AS band_lo, floor(elo_diff / 50.0) * 50.0 + 50.0 AS band_hi,
       count(*) AS matches,
       avg(CASE WHEN outcome = 1 THEN 1.0 ELSE 0.0 END) AS home_win_share,
       avg(CASE WHEN outcome = 0 THEN 1.0 ELSE 0.0 END) AS draw_share,
       avg(CASE WHEN outcome = 2 THEN 1.0 ELSE 0.0 END) AS away_win_share
FROM features WHERE elo_diff IS NOT NULL GROUP BY 1, 2"""
