"""Jobs that read, filter and stage the match sources.

The ``*_SQL`` constants state each job's result in DuckDB SQL over the input
tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.jobs import inputs
from matchflow.operators.sequence import dense_sequence
from matchflow.plans import staging
from matchflow.session import run_dir
from matchflow.sources import tables
from matchflow.sources.results import filter_tournament as _filter_tournament

# DuckDB building blocks shared by the SQL below: the history load, and the
# staged table built from it and the stored live rows.
HISTORY_CTE = """
history AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS TIMESTAMP) END AS date,
         home_team, away_team, home_score AS home_goals, away_score AS away_goals,
         tournament, city, country
  FROM match_results
  WHERE strpos(tournament, 'FIFA World Cup') > 0
)"""

STAGED_CTE = HISTORY_CTE + """,
staged_history AS (
  SELECT row_number() OVER (ORDER BY date, home_team, away_team, home_goals, away_goals)
           AS fixture_id,
         date AS match_date, home_team, away_team, home_goals, away_goals,
         CASE WHEN home_goals > away_goals THEN 1 WHEN home_goals = away_goals THEN 0
              ELSE 2 END AS outcome,
         'historical' AS data_source
  FROM history
  WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
    AND date >= TIMESTAMP '1990-01-01'
),
staged_live AS (
  SELECT TRY_CAST(fixture_id AS BIGINT) AS fixture_id, date AS match_date,
         home_team, away_team, home_goals, away_goals,
         CASE WHEN home_goals > away_goals THEN 1 WHEN home_goals = away_goals THEN 0
              ELSE 2 END AS outcome,
         'live_2022' AS data_source
  FROM live_matches
  WHERE status = 'FT' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
),
staged AS (
  SELECT * FROM staged_history UNION ALL SELECT * FROM staged_live
)"""


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results file with its eight project columns, unfiltered."""
    return inputs.results(spark, data_dir)


READ_RESULTS_SQL = """
SELECT date, home_team, away_team, home_score, away_score, tournament, city, country
FROM match_results"""


def filter_tournament(spark: SparkSession, data_dir: str,
                      text: str = "FIFA World Cup") -> DataFrame:
    """Result lines whose tournament contains ``text``, all columns kept."""
    raw = inputs.read_table(spark, data_dir, "match_results")
    return _filter_tournament(raw, text)


FILTER_TOURNAMENT_SQL = """
SELECT date, home_team, away_team, home_score, away_score, tournament, city, country, neutral
FROM match_results WHERE strpos(tournament, 'FIFA World Cup') > 0"""


def conform_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered result lines shaped as the historical match table."""
    return inputs.history(spark, data_dir)


CONFORM_HISTORY_SQL = "WITH" + HISTORY_CTE + "\nSELECT * FROM history"


def filter_finished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored live rows whose status is exactly FT."""
    return staging.filter_finished(inputs.live(spark, data_dir))


FILTER_FINISHED_SQL = "SELECT * FROM live_matches WHERE status = 'FT'"


def filter_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows and finished live rows that have both goal counts."""
    hist = staging.filter_scored(inputs.history(spark, data_dir)).select(
        F.col("date").alias("match_date"), "home_team", "away_team", "home_goals",
        "away_goals", F.lit("historical").alias("source"))
    live = staging.filter_scored(staging.filter_finished(inputs.live(spark, data_dir))).select(
        F.col("date").alias("match_date"), "home_team", "away_team", "home_goals",
        "away_goals", F.lit("live").alias("source"))
    return hist.unionByName(live)


FILTER_SCORED_SQL = "WITH" + HISTORY_CTE + """
SELECT date AS match_date, home_team, away_team, home_goals, away_goals, 'historical' AS source
FROM history WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
UNION ALL
SELECT date, home_team, away_team, home_goals, away_goals, 'live'
FROM live_matches
WHERE status = 'FT' AND home_goals IS NOT NULL AND away_goals IS NOT NULL"""


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows passing each date floor (1990 and 1995), tagged with the floor."""
    staged = inputs.staged(spark, data_dir)
    parts = [
        staging.filter_since(staged, "match_date", day).select(
            F.lit(day).alias("floor"), "fixture_id", "match_date", "home_team",
            "away_team", "outcome", "data_source")
        for day in (staging.HISTORY_SINCE, staging.FEATURES_SINCE)
    ]
    return parts[0].unionByName(parts[1])


FILTER_SINCE_SQL = "WITH" + STAGED_CTE + """
SELECT DATE '1990-01-01' AS floor, fixture_id, match_date, home_team, away_team, outcome, data_source
FROM staged WHERE match_date >= TIMESTAMP '1990-01-01'
UNION ALL
SELECT DATE '1995-01-01', fixture_id, match_date, home_team, away_team, outcome, data_source
FROM staged WHERE match_date >= TIMESTAMP '1995-01-01'"""


def label_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with both goals, labelled draw, home win or away win."""
    scored = staging.filter_scored(inputs.history(spark, data_dir))
    return staging.label_outcome(scored).select(
        "date", "home_team", "away_team", "home_goals", "away_goals", "outcome")


LABEL_OUTCOME_SQL = "WITH" + HISTORY_CTE + """
SELECT date, home_team, away_team, home_goals, away_goals,
       CASE WHEN home_goals > away_goals THEN 1 WHEN home_goals = away_goals THEN 0 ELSE 2 END
         AS outcome
FROM history WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL"""


def conform_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished, scored live rows in the staged layout."""
    return staging.conform_staging(inputs.live(spark, data_dir))


CONFORM_STAGING_SQL = "WITH" + STAGED_CTE + "\nSELECT * FROM staged_live"


def assign_fixture_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept history rows numbered 1..n by date with a total tie-break."""
    kept = staging.filter_since(staging.filter_scored(inputs.history(spark, data_dir)),
                                "date", staging.HISTORY_SINCE)
    return staging.assign_fixture_ids(kept.select(
        "date", "home_team", "away_team", "home_goals", "away_goals")).select(
        "fixture_id", "date", "home_team", "away_team", "home_goals", "away_goals")


ASSIGN_FIXTURE_IDS_SQL = "WITH" + STAGED_CTE + """
SELECT fixture_id, match_date AS date, home_team, away_team, home_goals, away_goals
FROM staged_history"""


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged history and staged live rows as a bag."""
    return inputs.staged(spark, data_dir)


def staged_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified, labelled match table, published as the staging layer and read back."""
    return tables.materialize(inputs.staged(spark, data_dir), run_dir(spark, "warehouse"), "stg_matches", "view")


STAGED_MATCHES_SQL = "WITH" + STAGED_CTE + "\nSELECT * FROM staged"


def match_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global position ``rn`` of every staged match since 1990, ties by id."""
    rated = staging.filter_since(inputs.staged(spark, data_dir), "match_date",
                                 staging.HISTORY_SINCE)
    return dense_sequence(rated.select("fixture_id", "match_date"),
                          ["match_date", "fixture_id"], name="rn")


MATCH_SEQUENCE_SQL = "WITH" + STAGED_CTE + """
SELECT fixture_id, match_date, row_number() OVER (ORDER BY match_date, fixture_id) AS rn
FROM staged WHERE match_date >= TIMESTAMP '1990-01-01'"""


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches (day, home, away) present in both the historical and the live source."""
    staged = inputs.staged(spark, data_dir)
    grouped = staged.groupBy(
        F.to_date("match_date").alias("match_day"), "home_team", "away_team").agg(
        F.count_if(F.col("data_source") == staging.HISTORICAL).alias("historical_rows"),
        F.count_if(F.col("data_source") == staging.LIVE).alias("live_rows"),
        ((F.min("home_goals") == F.max("home_goals"))
         & (F.min("away_goals") == F.max("away_goals"))).alias("same_score"))
    return grouped.filter((F.col("historical_rows") > 0) & (F.col("live_rows") > 0))


SOURCE_OVERLAP_SQL = "WITH" + STAGED_CTE + """
SELECT CAST(match_date AS DATE) AS match_day, home_team, away_team,
       count(*) FILTER (WHERE data_source = 'historical') AS historical_rows,
       count(*) FILTER (WHERE data_source = 'live_2022') AS live_rows,
       (min(home_goals) = max(home_goals) AND min(away_goals) = max(away_goals)) AS same_score
FROM staged
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE data_source = 'historical') > 0
   AND count(*) FILTER (WHERE data_source = 'live_2022') > 0"""


def fixture_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness of staged fixture ids across generated and live numbering."""
    staged = inputs.staged(spark, data_dir)
    per_id = staged.groupBy("fixture_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("data_source") == staging.HISTORICAL, F.col("fixture_id"))).alias("h"),
        F.min(F.when(F.col("data_source") == staging.LIVE, F.col("fixture_id"))).alias("l"))
    return per_id.agg(
        F.sum("n").cast("bigint").alias("staged_rows"),
        F.count("fixture_id").cast("bigint").alias("distinct_ids"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicated_ids"),
        F.max("h").alias("max_historical_id"),
        F.min("l").alias("min_live_id"))


FIXTURE_ID_CHECK_SQL = "WITH" + STAGED_CTE + """
SELECT count(*) AS staged_rows, count(DISTINCT fixture_id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT fixture_id FROM staged GROUP BY fixture_id
                              HAVING count(*) > 1)) AS duplicated_ids,
       max(fixture_id) FILTER (WHERE data_source = 'historical') AS max_historical_id,
       min(fixture_id) FILTER (WHERE data_source = 'live_2022') AS min_live_id
FROM staged"""


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws, home wins and away wins per data source, with their shares."""
    counts = inputs.staged(spark, data_dir).groupBy("data_source", "outcome").agg(
        F.count(F.lit(1)).alias("matches"))
    per_source = Window.partitionBy("data_source")
    return counts.withColumn(
        "share", F.col("matches") / F.sum("matches").over(per_source))


OUTCOME_DISTRIBUTION_SQL = "WITH" + STAGED_CTE + """
SELECT data_source, outcome, count(*) AS matches,
       count(*) / sum(count(*)) OVER (PARTITION BY data_source) AS share
FROM staged GROUP BY data_source, outcome"""
