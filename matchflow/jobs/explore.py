"""Jobs behind the explorer and monitoring views, and rule-based scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.jobs import inputs
from matchflow.jobs.features import SIDES_CTE, feature_table
from matchflow.plans import explore, monitoring, scoring
from matchflow.plans import features as feat
from matchflow.session import run_dir, stage_table
from matchflow.sources import tables

# DuckDB: the feature table, its newest slice and the rule-based probabilities.
RECENT_CTE = SIDES_CTE + """,
recent AS (SELECT * FROM features ORDER BY match_date DESC, fixture_id DESC LIMIT 1000),
split AS (
  SELECT *, row_number() OVER (ORDER BY match_date, fixture_id) AS seq,
         CASE WHEN row_number() OVER (ORDER BY match_date, fixture_id)
                   <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split
  FROM features
),
gap AS (
  SELECT *, 0.25::DOUBLE AS p_draw, 0.375 + elo_diff / 2000.0 AS p_home,
         0.375 - elo_diff / 2000.0 AS p_away
  FROM split
),
predicted AS (
  SELECT *, CASE WHEN p_draw >= p_home AND p_draw >= p_away THEN 0
                 WHEN p_home >= p_away THEN 1 ELSE 2 END AS prediction
  FROM gap
)"""


def current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature rows without publishing them, for jobs that read a few columns once."""
    return feat.match_features(inputs.staged(spark, data_dir))


def newest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the 1,000 newest matches, from their teams' last matches only."""
    staged = explore.newest_with_history(inputs.staged(spark, data_dir))
    return explore.latest_matches(feat.match_features(staged))


def chronological_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with ``seq`` in time order, as training loads it."""
    return explore.chronological(feature_table(spark, data_dir))


CHRONOLOGICAL_FEATURES_SQL = "WITH" + RECENT_CTE + """
SELECT * EXCLUDE (split) FROM split"""


def latest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 newest feature rows."""
    return newest_features(spark, data_dir)


LATEST_MATCHES_SQL = "WITH" + RECENT_CTE + "\nSELECT * FROM recent"


def explorer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 rows of the newest slice, ranked latest first."""
    return explore.preview(newest_features(spark, data_dir))


EXPLORER_PREVIEW_SQL = "WITH" + RECENT_CTE + """
SELECT *, CAST(row_number() OVER (ORDER BY match_date DESC, fixture_id DESC) AS INTEGER) AS rank
FROM recent ORDER BY match_date DESC, fixture_id DESC LIMIT 50"""


def team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct team names of the newest slice."""
    recent = stage_table(newest_features(spark, data_dir), "recent")
    return explore.team_list(recent)


TEAM_LIST_SQL = "WITH" + RECENT_CTE + """,
names AS (SELECT home_team AS team FROM recent UNION SELECT away_team FROM recent)
SELECT CAST(row_number() OVER (ORDER BY team) AS INTEGER) AS ordinal, team FROM names"""


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, latest day and mean strength difference of the newest slice."""
    return explore.dataset_stats(newest_features(spark, data_dir))


DATASET_STATS_SQL = "WITH" + RECENT_CTE + """
SELECT count(*) AS total_matches, strftime(max(match_date), '%Y-%m-%d') AS latest_match,
       round(avg(elo_diff), 1) AS avg_elo_diff
FROM recent"""


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 equal-width bins of home form and strength difference over the newest slice."""
    recent = stage_table(newest_features(spark, data_dir), "recent")
    return explore.histogram(recent, "home_form").unionByName(
        explore.histogram(recent, "elo_diff"))


FEATURE_HISTOGRAMS_SQL = "WITH" + RECENT_CTE + """,
vals AS (
  SELECT 'home_form' AS feature, home_form AS v FROM recent
  UNION ALL SELECT 'elo_diff', elo_diff FROM recent
),
bounds AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM vals GROUP BY feature),
binned AS (
  SELECT v.feature, b.lo, b.hi,
         CASE WHEN b.hi = b.lo THEN 1
              ELSE least(30, 1 + CAST(floor(30.0 * (v.v - b.lo) / (b.hi - b.lo)) AS INTEGER))
         END AS bin
  FROM vals v JOIN bounds b USING (feature) WHERE v.v IS NOT NULL
)
SELECT feature, bin, lo + (bin - 1) * (hi - lo) / 30.0 AS bin_lo,
       lo + bin * (hi - lo) / 30.0 AS bin_hi, count(*) AS count
FROM binned GROUP BY feature, bin, lo, hi"""


def training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and date range of the training table."""
    return explore.training_profile(current_features(spark, data_dir))


TRAINING_PROFILE_SQL = "WITH" + RECENT_CTE + """
SELECT count(*) AS rows, min(match_date) AS first_match, max(match_date) AS last_match
FROM features"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of form and strength difference."""
    return explore.approx_quantiles(current_features(spark, data_dir),
                                    ["home_form", "away_form", "elo_diff"])


def monitor_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, teams and feature quantiles over rolling years, from stored monthly summaries alone."""
    root = run_dir(spark, "warehouse")
    tables.publish_snapshot(monitoring.monthly_summaries(current_features(spark, data_dir)), root, "monthly_summaries")
    return monitoring.rolling_monitor(tables.read_layer(spark, root, "monthly_summaries"))


def approx_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct team names per tournament in the results file."""
    return explore.approx_distinct_teams(inputs.results(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input vector (as an array) and label for every feature row."""
    features = current_features(spark, data_dir)
    return features.select(
        "fixture_id",
        F.array(*[F.col(c).cast("double") for c in ("home_form", "away_form",
                                                    "home_days_rest", "away_days_rest",
                                                    "elo_diff")]).alias("features"),
        F.col("outcome").cast("double").alias("label"))


ASSEMBLE_FEATURES_SQL = "WITH" + RECENT_CTE + """
SELECT fixture_id, [home_form, away_form, home_days_rest::DOUBLE, away_days_rest::DOUBLE,
                    elo_diff] AS features, outcome::DOUBLE AS label
FROM features"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows by time: the oldest 80% train."""
    return scoring.time_split(feature_table(spark, data_dir)).select(
        "fixture_id", "seq", "split")


TIME_SPLIT_SQL = "WITH" + RECENT_CTE + "\nSELECT fixture_id, seq, split FROM split"


def predict_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely outcome from rule-based probabilities on every feature row."""
    scored = scoring.rating_gap_probabilities(current_features(spark, data_dir))
    return scoring.predict_outcome(scored).select(
        "fixture_id", "prediction", "p_draw", "p_home", "p_away")


PREDICT_OUTCOME_SQL = "WITH" + RECENT_CTE + """
SELECT fixture_id, prediction, p_draw, p_home, p_away FROM predicted"""


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and log loss of rule-based probabilities on the time-split test rows."""
    split = scoring.time_split(feature_table(spark, data_dir))
    test = scoring.rating_gap_probabilities(split.filter(F.col("split") == "test"))
    return scoring.holdout_metrics(test, digits=6)


HOLDOUT_METRICS_SQL = "WITH" + RECENT_CTE + """
SELECT count(*) AS test_rows,
       round(avg(CASE WHEN prediction = outcome THEN 1.0 ELSE 0.0 END), 6) AS accuracy,
       round(avg(-ln(least(greatest(CASE outcome WHEN 0 THEN p_draw WHEN 1 THEN p_home
                                                 ELSE p_away END, 1e-15), 1 - 1e-15))), 6)
         AS log_loss
FROM predicted WHERE split = 'test'"""


def class_prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The no-skill baseline: train class shares as probabilities on the test rows."""
    split = stage_table(scoring.time_split(feature_table(spark, data_dir)), "split")
    return scoring.class_prior_baseline(split)


CLASS_PRIOR_BASELINE_SQL = "WITH" + RECENT_CTE + """,
shares AS (
  SELECT avg(CASE WHEN outcome = 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS p_draw,
         avg(CASE WHEN outcome = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS p_home,
         avg(CASE WHEN outcome = 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS p_away
  FROM split WHERE split = 'train'
),
majority AS (
  SELECT CASE WHEN p_draw >= p_home AND p_draw >= p_away THEN 0
              WHEN p_home >= p_away THEN 1 ELSE 2 END AS code FROM shares
)
SELECT any_value(s.p_draw) AS p_draw, any_value(s.p_home) AS p_home,
       any_value(s.p_away) AS p_away,
       avg(-ln(greatest(CASE t.outcome WHEN 0 THEN s.p_draw WHEN 1 THEN s.p_home
                                       ELSE s.p_away END, 1e-15))) AS baseline_log_loss,
       avg(CASE WHEN t.outcome = m.code THEN 1.0 ELSE 0.0 END) AS baseline_accuracy
FROM split t, shares s, majority m WHERE t.split = 'test'"""


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled percentages and the favoured side for the newest 1,000 matches."""
    recent = newest_features(spark, data_dir)
    return scoring.prediction_report(scoring.rating_gap_probabilities(recent))


PREDICTION_REPORT_SQL = "WITH" + RECENT_CTE + """,
r AS (SELECT *, 0.25::DOUBLE AS p_draw, 0.375 + elo_diff / 2000.0 AS p_home,
             0.375 - elo_diff / 2000.0 AS p_away,
             CASE WHEN elo_diff > 0 THEN 'Home' ELSE 'Away' END AS favoured FROM recent)
SELECT fixture_id, 1 AS outcome, home_team || ' Win' AS label, round(p_home * 100, 1) AS percent,
       favoured FROM r
UNION ALL SELECT fixture_id, 0, 'Draw', round(p_draw * 100, 1), favoured FROM r
UNION ALL SELECT fixture_id, 2, away_team || ' Win', round(p_away * 100, 1), favoured FROM r"""


def scenario_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if inputs that are missing or outside the scoring form's ranges."""
    return scoring.scenario_validation(inputs.scenarios(spark, data_dir))


SCENARIO_VALIDATION_SQL = """
WITH f AS (
  SELECT scenario_id, list_filter([
    CASE WHEN home_form IS NULL OR home_form NOT BETWEEN 0 AND 3 THEN 'home_form' END,
    CASE WHEN away_form IS NULL OR away_form NOT BETWEEN 0 AND 3 THEN 'away_form' END,
    CASE WHEN home_days_rest IS NULL OR home_days_rest NOT BETWEEN 1 AND 14
         THEN 'home_days_rest' END,
    CASE WHEN away_days_rest IS NULL OR away_days_rest NOT BETWEEN 1 AND 14
         THEN 'away_days_rest' END,
    CASE WHEN home_elo IS NULL OR home_elo NOT BETWEEN 1300 AND 1900 THEN 'home_elo' END,
    CASE WHEN away_elo IS NULL OR away_elo NOT BETWEEN 1300 AND 1900 THEN 'away_elo' END
  ], lambda x: x IS NOT NULL) AS bad_fields
  FROM scenarios
)
SELECT scenario_id, len(bad_fields) = 0 AS valid, bad_fields FROM f"""


def dashboard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction view's texts for the newest 1,000 matches (rule-based probabilities)."""
    recent = newest_features(spark, data_dir)
    return scoring.display_texts(scoring.rating_gap_probabilities(recent))


def dataset_stats_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitoring tiles of the newest slice, formatted as the dashboard shows them."""
    return explore.dataset_stats_text(newest_features(spark, data_dir))
