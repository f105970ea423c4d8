"""Jobs for literal mode: form, rest and ratings with the quirks of the earlier feature tables.

The definitions are in :mod:`matchflow.plans.literal`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.jobs import features, inputs
from matchflow.jobs.staging import STAGED_CTE
from matchflow.plans import literal


def form_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away form over doubled rows."""
    return literal.form_literal(inputs.staged(spark, data_dir))


FORM_LITERAL_SQL = "WITH" + STAGED_CTE + """,
doubled AS (
  SELECT *, CASE WHEN row_number() OVER before = 1 THEN 0 WHEN lag(outcome) OVER before = 0 THEN 1 ELSE 3 END AS v
  FROM (SELECT *, 0 AS side, home_team AS team FROM staged UNION ALL SELECT *, 1, away_team FROM staged)
  WINDOW before AS (PARTITION BY team ORDER BY match_date, fixture_id, side)
),
framed AS (
  SELECT fixture_id, side,
    avg(CASE WHEN team = home_team THEN v ELSE 0 END) OVER (
      PARTITION BY home_team ORDER BY match_date, fixture_id, side ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS home_form,
    avg(CASE WHEN team = away_team THEN v ELSE 0 END) OVER (
      PARTITION BY away_team ORDER BY match_date, fixture_id, side ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS away_form
  FROM doubled
)
SELECT fixture_id, coalesce(home_form, 1.5) AS home_form, coalesce(away_form, 1.5) AS away_form
FROM framed WHERE side = 0"""


def rest_days_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rest days since each team's previous match in the same role."""
    return literal.rest_days_literal(inputs.staged(spark, data_dir))


def rating_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away ratings, unrounded."""
    return literal.rating_literal(inputs.staged(spark, data_dir))


def match_ratings_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published ratings table in literal mode, one row per rated match."""
    return features.match_ratings(spark, data_dir, mode="literal")


def match_features_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published feature table in literal mode."""
    return features.match_features(spark, data_dir, mode="literal")
