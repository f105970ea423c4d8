"""Jobs that derive the team timeline, form, rest, ratings and the feature mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.outcomes import rating, round1
from matchflow.jobs import inputs
from matchflow.jobs.staging import STAGED_CTE
from matchflow.operators.latest import latest_per_key
from matchflow.operators.trailing import chunked, drop_context
from matchflow.plans import features as feat
from matchflow.plans import literal
from matchflow.plans.staging import HISTORY_SINCE, distinct_sides, filter_since, since
from matchflow.session import run_dir
from matchflow.sources import tables

# DuckDB: the timeline of matches between different teams, with each
# team's state before every match (the brute-force statement of the
# intended-mode windows).
SIDES_CTE = STAGED_CTE + """,
s AS (SELECT * FROM staged WHERE home_team IS DISTINCT FROM away_team),
tl AS (
  SELECT fixture_id, 0 AS side, home_team AS team, away_team AS opponent, match_date,
         outcome, data_source, home_team, away_team,
         CASE outcome WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS points,
         CASE outcome WHEN 1 THEN 1.0 WHEN 0 THEN 0.5 ELSE 0.0 END::DOUBLE AS score
  FROM s
  UNION ALL
  SELECT fixture_id, 1, away_team, home_team, match_date, outcome, data_source,
         home_team, away_team,
         CASE outcome WHEN 2 THEN 3 WHEN 0 THEN 1 ELSE 0 END,
         CASE outcome WHEN 2 THEN 1.0 WHEN 0 THEN 0.5 ELSE 0.0 END::DOUBLE
  FROM s
),
sides AS (
  SELECT *,
    row_number() OVER team_order AS team_seq,
    lag(outcome) OVER team_order AS prev_outcome,
    date_diff('day', CAST(lag(match_date) OVER team_order AS DATE), CAST(match_date AS DATE))
      AS days_rest,
    avg(points) OVER (team_order ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form,
    count(points) OVER (team_order ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form_matches,
    1300 + 600 * coalesce(avg(CASE WHEN match_date >= TIMESTAMP '1990-01-01' THEN score END)
      OVER (team_order ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), 0.5) AS rating,
    count(CASE WHEN match_date >= TIMESTAMP '1990-01-01' THEN score END)
      OVER (team_order ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS rating_matches
  FROM tl
  WINDOW team_order AS (PARTITION BY team ORDER BY match_date, fixture_id)
),
folded AS (
  SELECT fixture_id, any_value(match_date) AS match_date, any_value(home_team) AS home_team,
         any_value(away_team) AS away_team, any_value(outcome) AS outcome,
         any_value(data_source) AS data_source,
         max(form) FILTER (WHERE side = 0) AS home_form,
         max(form) FILTER (WHERE side = 1) AS away_form,
         max(form_matches) FILTER (WHERE side = 0) AS home_prev,
         max(form_matches) FILTER (WHERE side = 1) AS away_prev,
         max(days_rest) FILTER (WHERE side = 0) AS home_days_rest,
         max(days_rest) FILTER (WHERE side = 1) AS away_days_rest,
         max(rating) FILTER (WHERE side = 0) AS home_rating,
         max(rating) FILTER (WHERE side = 1) AS away_rating
  FROM sides GROUP BY fixture_id
),
features AS (
  SELECT fixture_id, match_date, home_team, away_team,
         coalesce(home_form, 1.5) AS home_form, coalesce(away_form, 1.5) AS away_form,
         coalesce(home_days_rest, 7) AS home_days_rest,
         coalesce(away_days_rest, 7) AS away_days_rest,
         coalesce(round(home_rating - away_rating, 1), 0.0) AS elo_diff,
         outcome, data_source
  FROM folded WHERE match_date >= TIMESTAMP '1995-01-01'
)"""


def _sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.side_features(inputs.staged(spark, data_dir))


def team_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per staged match, one per team, with goals from that team's side."""
    return feat.team_timeline(inputs.staged(spark, data_dir)).select(
        "fixture_id", "side", "team", "opponent", "match_date", "goals_for",
        "goals_against", "outcome")


TEAM_TIMELINE_SQL = "WITH" + STAGED_CTE + """
SELECT fixture_id, 0 AS side, home_team AS team, away_team AS opponent, match_date,
       home_goals AS goals_for, away_goals AS goals_against, outcome FROM staged
UNION ALL
SELECT fixture_id, 1, away_team, home_team, match_date, away_goals, home_goals, outcome
FROM staged"""


def team_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timeline row's result (W/D/L), points (3/1/0) and score (1/0.5/0)."""
    return feat.team_result(feat.team_timeline(inputs.staged(spark, data_dir))).select(
        "fixture_id", "side", "team", "result", "points", "score")


TEAM_RESULT_SQL = "WITH" + STAGED_CTE + """,
r AS (
  SELECT fixture_id, 0 AS side, home_team AS team,
         CASE outcome WHEN 1 THEN 'W' WHEN 0 THEN 'D' ELSE 'L' END AS result FROM staged
  UNION ALL
  SELECT fixture_id, 1, away_team,
         CASE outcome WHEN 2 THEN 'W' WHEN 0 THEN 'D' ELSE 'L' END FROM staged
)
SELECT fixture_id, side, team, result,
       CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points,
       CASE result WHEN 'W' THEN 1.0 WHEN 'D' THEN 0.5 ELSE 0.0 END::DOUBLE AS score
FROM r"""


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean points over each team's previous five matches, before each match."""
    return _sides(spark, data_dir).select(
        "fixture_id", "side", "team", "form", F.col("form_matches").alias("matches_used"))


TEAM_FORM_SQL = "WITH" + SIDES_CTE + """
SELECT fixture_id, side, team, form, CAST(form_matches AS INTEGER) AS matches_used FROM sides"""


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each team's previous match in either role."""
    return _sides(spark, data_dir).select("fixture_id", "side", "team", "days_rest")


REST_DAYS_SQL = "WITH" + SIDES_CTE + """
SELECT fixture_id, side, team, days_rest FROM sides"""


def previous_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome code of each team's previous match, and the team on a non-debut."""
    return _sides(spark, data_dir).select(
        "fixture_id", "side", "team", F.col("prev_outcome").alias("lag_outcome"),
        F.when(F.col("team_seq") > 1, F.col("team")).alias("lag_team"))


PREVIOUS_RESULT_SQL = "WITH" + SIDES_CTE + """
SELECT fixture_id, side, team, prev_outcome AS lag_outcome,
       CASE WHEN team_seq > 1 THEN team END AS lag_team
FROM sides"""


def team_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's unrounded rating before every match since 1990."""
    sides = _sides(spark, data_dir)
    return filter_since(sides, "match_date", HISTORY_SINCE).select(
        "fixture_id", "side", "team", "rating",
        F.col("rating_matches").alias("matches_used"))


TEAM_RATING_SQL = "WITH" + SIDES_CTE + """
SELECT fixture_id, side, team, rating, CAST(rating_matches AS INTEGER) AS matches_used
FROM sides WHERE match_date >= TIMESTAMP '1990-01-01'"""


def pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away ratings of each rated match and their rounded difference."""
    sides = filter_since(_sides(spark, data_dir), "match_date", HISTORY_SINCE)
    folded = feat.fold_sides(sides, ("rating",), per_match=("match_date",))
    return folded.select(
        "fixture_id", "home_team", "away_team", "home_rating", "away_rating",
        round1(F.col("home_rating") - F.col("away_rating")).alias("elo_diff"))


PAIR_RATINGS_SQL = "WITH" + SIDES_CTE + """
SELECT fixture_id, home_team, away_team, home_rating, away_rating,
       round(home_rating - away_rating, 1) AS elo_diff
FROM folded WHERE match_date >= TIMESTAMP '1990-01-01'"""


def match_ratings(spark: SparkSession, data_dir: str, mode: str = "intended") -> DataFrame:
    """The ratings mart, rebuilt and read back: rounded home and away ratings and their difference."""
    ratings = (feat.ratings_from_sides(_sides(spark, data_dir)) if mode == "intended"
               else literal.match_ratings_literal(inputs.staged(spark, data_dir)))
    return tables.materialize(ratings, run_dir(spark, "warehouse"), "mart_elo_ratings", "table")


MATCH_RATINGS_SQL = "WITH" + SIDES_CTE + """
SELECT fixture_id, round(home_rating, 1) AS home_elo, round(away_rating, 1) AS away_elo,
       round(home_rating - away_rating, 1) AS elo_diff
FROM folded WHERE match_date >= TIMESTAMP '1990-01-01'"""


def match_features(spark: SparkSession, data_dir: str, mode: str = "intended") -> DataFrame:
    """The feature mart, rebuilt and read back: pre-match form, rest and strength difference, from 1995.

    ``mode`` is ``intended`` or ``literal`` (see :mod:`matchflow.plans.literal`).
    """
    features = (feat.features_from_sides(_sides(spark, data_dir)) if mode == "intended"
                else literal.match_features_literal(inputs.staged(spark, data_dir)))
    return tables.materialize(features, run_dir(spark, "warehouse"), "mart_model_features", "table")


MATCH_FEATURES_SQL = "WITH" + SIDES_CTE + "\nSELECT * FROM features"


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published feature mart, for jobs that read it more than once."""
    return match_features(spark, data_dir)


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feature values took their cold-start default."""
    folded = feat.fold_sides(_sides(spark, data_dir), ("team_seq",))
    folded = filter_since(folded, "match_date", feat.FEATURES_SINCE)
    return folded.select(
        "fixture_id",
        (F.col("home_team_seq") == 1).alias("home_form_default"),
        (F.col("away_team_seq") == 1).alias("away_form_default"),
        (F.col("home_team_seq") == 1).alias("home_rest_default"),
        (F.col("away_team_seq") == 1).alias("away_rest_default"),
        (F.col("match_date") < since(HISTORY_SINCE)).alias("elo_default"))


IMPUTE_FEATURES_SQL = "WITH" + SIDES_CTE + """
SELECT fixture_id, home_prev = 0 AS home_form_default, away_prev = 0 AS away_form_default,
       home_prev = 0 AS home_rest_default, away_prev = 0 AS away_rest_default,
       match_date < TIMESTAMP '1990-01-01' AS elo_default
FROM folded WHERE match_date >= TIMESTAMP '1995-01-01'"""


def attach_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's rating difference, NULL where it has no rating row."""
    folded = feat.fold_sides(_sides(spark, data_dir), ("rating",))
    rated = F.col("match_date") >= since(HISTORY_SINCE)
    return folded.select(
        "fixture_id", "match_date",
        F.when(rated, round1(F.col("home_rating") - F.col("away_rating"))).alias("elo_diff"))


ATTACH_RATINGS_SQL = "WITH" + SIDES_CTE + """
SELECT fixture_id, match_date,
       CASE WHEN match_date >= TIMESTAMP '1990-01-01'
            THEN round(home_rating - away_rating, 1) END AS elo_diff
FROM folded"""


def one_row_per_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home row of each match's two timeline rows."""
    timeline = feat.team_timeline(inputs.staged(spark, data_dir))
    return timeline.filter(F.col("side") == 0).select(
        "fixture_id", F.col("team").alias("home_team"), F.col("opponent").alias("away_team"),
        "match_date", "outcome")


ONE_ROW_PER_FIXTURE_SQL = "WITH" + STAGED_CTE + """
SELECT fixture_id, home_team, away_team, match_date, outcome FROM staged"""


def team_strength_now(spark: SparkSession, data_dir: str,
                      form_n: int = feat.FORM_MATCHES,
                      rating_n: int = feat.RATING_MATCHES) -> DataFrame:
    """Each team's form and rating after all its matches, for scoring the next one."""
    staged = distinct_sides(inputs.staged(spark, data_dir))
    timeline = feat.team_sequence(feat.team_result(feat.team_timeline(staged)))
    tagged, w = chunked(timeline, ["team"], "team_seq", max(form_n, rating_n) - 1)
    rated_score = F.when(F.col("match_date") >= since(HISTORY_SINCE), F.col("score"))
    windowed = drop_context(tagged.select(
        "team", "team_seq", "match_date", "_chunk", "_context",
        F.avg(F.col("points").cast("double")).over(w.rowsBetween(-(form_n - 1), 0))
        .alias("form_now"),
        F.avg(rated_score).over(w.rowsBetween(-(rating_n - 1), 0)).alias("mean_score")))
    last = latest_per_key(windowed, ["team"], ["team_seq"])
    return last.select(
        "team", F.col("team_seq").alias("matches"),
        F.col("match_date").alias("last_match_date"), "form_now",
        rating(F.col("mean_score")).alias("rating_now"))


TEAM_STRENGTH_NOW_SQL = "WITH" + SIDES_CTE + """,
through AS (
  SELECT team, team_seq, match_date,
    avg(points) OVER (o ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form_now,
    1300 + 600 * coalesce(avg(CASE WHEN match_date >= TIMESTAMP '1990-01-01' THEN score END)
      OVER (o ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0.5) AS rating_now
  FROM sides WINDOW o AS (PARTITION BY team ORDER BY team_seq)
)
SELECT team, team_seq AS matches, match_date AS last_match_date, form_now, rating_now
FROM through
QUALIFY row_number() OVER (PARTITION BY team ORDER BY team_seq DESC) = 1"""


def prior_matches(spark: SparkSession, data_dir: str, max_prior: int = 20) -> DataFrame:
    """For each rated match and side, the team's earlier matches its rating reads."""
    rated = filter_since(distinct_sides(inputs.staged(spark, data_dir)), "match_date",
                         HISTORY_SINCE)
    timeline = feat.team_sequence(feat.team_result(feat.team_timeline(rated)))
    tagged, w = chunked(timeline, ["team"], "team_seq", max_prior)
    earlier = F.collect_list(F.struct(F.col("fixture_id").alias("prior_fixture_id"),
                                      F.col("score").alias("prior_score")))
    windowed = drop_context(tagged.select(
        "fixture_id", "side", "team", "_chunk", "_context",
        earlier.over(w.rowsBetween(-max_prior, -1)).alias("prior")))
    exploded = windowed.select(
        "fixture_id", "side", "team",
        F.posexplode_outer(F.reverse("prior")).alias("pos", "p"))
    return exploded.select(
        "fixture_id", "side", "team",
        (F.coalesce(F.col("pos"), F.lit(0)) + 1).cast("int").alias("prior_rank"),
        F.col("p.prior_fixture_id").alias("prior_fixture_id"),
        F.col("p.prior_score").alias("prior_score"))


PRIOR_MATCHES_SQL = "WITH" + STAGED_CTE + """,
r AS (SELECT * FROM staged
      WHERE home_team IS DISTINCT FROM away_team AND match_date >= TIMESTAMP '1990-01-01'),
tl AS (
  SELECT fixture_id, 0 AS side, home_team AS team, match_date,
         CASE outcome WHEN 1 THEN 1.0 WHEN 0 THEN 0.5 ELSE 0.0 END::DOUBLE AS score FROM r
  UNION ALL
  SELECT fixture_id, 1, away_team, match_date,
         CASE outcome WHEN 2 THEN 1.0 WHEN 0 THEN 0.5 ELSE 0.0 END::DOUBLE FROM r
),
seq AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_date, fixture_id) AS k
        FROM tl),
pairs AS (
  SELECT a.fixture_id, a.side, a.team, CAST(a.k - b.k AS INTEGER) AS prior_rank,
         b.fixture_id AS prior_fixture_id, b.score AS prior_score
  FROM seq a JOIN seq b ON a.team = b.team AND b.k < a.k AND b.k >= a.k - 20
)
SELECT * FROM pairs
UNION ALL
SELECT fixture_id, side, team, 1, NULL, NULL FROM seq WHERE k = 1"""


def feature_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly volume, mean features and outcome mix of the feature table."""
    features = feat.match_features(inputs.staged(spark, data_dir))
    return features.groupBy(F.year("match_date").alias("year")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("home_form").alias("mean_home_form"),
        F.avg("away_form").alias("mean_away_form"),
        F.avg("home_days_rest").alias("mean_home_days_rest"),
        F.avg("away_days_rest").alias("mean_away_days_rest"),
        F.avg("elo_diff").alias("mean_elo_diff"),
        F.avg((F.col("outcome") == 1).cast("double")).alias("home_win_share"),
        F.avg((F.col("outcome") == 0).cast("double")).alias("draw_share"),
        F.avg((F.col("outcome") == 2).cast("double")).alias("away_win_share"))


FEATURE_SUMMARY_BY_YEAR_SQL = "WITH" + SIDES_CTE + """
SELECT CAST(year(match_date) AS INTEGER) AS year, count(*) AS matches,
       avg(home_form) AS mean_home_form, avg(away_form) AS mean_away_form,
       avg(home_days_rest) AS mean_home_days_rest, avg(away_days_rest) AS mean_away_days_rest,
       avg(elo_diff) AS mean_elo_diff,
       avg(CASE WHEN outcome = 1 THEN 1.0 ELSE 0.0 END) AS home_win_share,
       avg(CASE WHEN outcome = 0 THEN 1.0 ELSE 0.0 END) AS draw_share,
       avg(CASE WHEN outcome = 2 THEN 1.0 ELSE 0.0 END) AS away_win_share
FROM features GROUP BY 1"""
