"""Pre-match team features: form, rest and strength rating, intended mode.

Each staged match between two different teams becomes two timeline rows,
one per team.  A team's matches are ordered by ``(match_date, fixture_id)``
and "previous" means strictly earlier in that order, so a match never sees
its own or a later result.

* form: mean league points (3/1/0) over the previous ``form_n`` matches
* rest: calendar days since the previous match in either role
* rating: ``1300 + 600 x`` the mean score (1/0.5/0) over the previous
  ``rating_n`` matches dated from 1990; 1600 with none

All three come out of one trailing window per team (chunked so that a team
with a third of all matches still spreads over many tasks), and the two
sides are folded back into one row per match with one aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.dates import day_gap
from matchflow.functions.outcomes import (ELO_DIFF_DEFAULT, FORM_DEFAULT, REST_DEFAULT,
                                          points, rating, round1, score, side_result)
from matchflow.operators.sequence import dense_sequence
from matchflow.operators.trailing import DEFAULT_CHUNK_ROWS, chunked, drop_context
from matchflow.plans.staging import FEATURES_SINCE, HISTORY_SINCE, distinct_sides, since

FORM_MATCHES = 5
RATING_MATCHES = 20

MATCH_COLUMNS = ("match_date", "home_team", "away_team", "home_goals", "away_goals",
                 "outcome", "data_source")


def team_timeline(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match: side 0 for the home team, side 1 for the away team."""
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.col("home_team").alias("team"),
                 F.col("away_team").alias("opponent"),
                 F.col("home_goals").alias("goals_for"),
                 F.col("away_goals").alias("goals_against")),
        F.struct(F.lit(1).alias("side"), F.col("away_team").alias("team"),
                 F.col("home_team").alias("opponent"),
                 F.col("away_goals").alias("goals_for"),
                 F.col("home_goals").alias("goals_against")),
    )
    extra = [c for c in keep if c not in ("match_date", "outcome")]
    return staged.select(
        "fixture_id", F.inline(sides), "match_date", "outcome", *extra)


def team_result(timeline: DataFrame) -> DataFrame:
    """Add the result from the team's side: ``result`` W/D/L, ``points``, ``score``."""
    result = side_result(F.col("side"), F.col("outcome"))
    return (timeline.withColumn("result", result)
            .withColumn("points", points(F.col("result")))
            .withColumn("score", score(F.col("result"))))


def team_sequence(timeline: DataFrame, name: str = "team_seq") -> DataFrame:
    """Number each team's rows 1..n by ``(match_date, fixture_id)``."""
    return dense_sequence(timeline, ["match_date", "fixture_id"], ["team"], name=name)


def side_features(staged: DataFrame, form_n: int = FORM_MATCHES,
                  rating_n: int = RATING_MATCHES,
                  rating_since: dt.date = HISTORY_SINCE,
                  keep: tuple[str, ...] = MATCH_COLUMNS,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per match between different teams and side, with the team's
    state before the match.

    Columns added to the timeline: ``team_seq``, ``prev_match_date``,
    ``prev_outcome``, ``form`` (NULL with no previous match),
    ``form_matches``, ``days_rest`` (NULL with none), ``mean_score`` over
    rated matches, ``rating_matches`` and ``rating`` (unrounded).
    """
    return team_state(team_result(team_timeline(distinct_sides(staged), keep)), form_n, rating_n,
                      rating_since, chunk_rows)


def team_state(timeline: DataFrame, form_n: int = FORM_MATCHES, rating_n: int = RATING_MATCHES,
               rating_since: dt.date = HISTORY_SINCE, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Timeline rows with results, and each team's state before them (see :func:`side_features`)."""
    timeline = team_sequence(timeline)
    tagged, w = chunked(timeline, ["team"], "team_seq", max(form_n, rating_n), chunk_rows)
    rated_score = F.when(F.col("match_date") >= since(rating_since), F.col("score"))
    form_frame = w.rowsBetween(-form_n, -1)
    rating_frame = w.rowsBetween(-rating_n, -1)
    windowed = tagged.select(
        *tagged.columns,
        F.lag("match_date").over(w).alias("prev_match_date"),
        F.lag("outcome").over(w).alias("prev_outcome"),
        F.avg(F.col("points").cast("double")).over(form_frame).alias("form"),
        F.count("points").over(form_frame).cast("int").alias("form_matches"),
        F.avg(rated_score).over(rating_frame).alias("mean_score"),
        F.count(rated_score).over(rating_frame).cast("int").alias("rating_matches"),
    )
    return (drop_context(windowed)
            .withColumn("days_rest", day_gap(F.col("match_date"), F.col("prev_match_date")))
            .withColumn("rating", rating(F.col("mean_score"))))


def fold_sides(sides: DataFrame, per_side: tuple[str, ...],
               per_match: tuple[str, ...] = MATCH_COLUMNS) -> DataFrame:
    """Fold the two side rows of each match into one row.

    ``per_side`` columns become ``home_<c>`` and ``away_<c>``.  A fixture id
    held by other than exactly two side rows fails the job: ids must be
    unique before a mart is written.
    """
    def pick(side: int, c: str):
        return F.max(F.when(F.col("side") == side, F.col(c)))

    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [pick(0, c).alias(c) for c in per_match if c not in ("home_team", "away_team")]
    aggs += [pick(0, "team").alias("home_team"), pick(1, "team").alias("away_team")]
    for c in per_side:
        aggs += [pick(0, c).alias(f"home_{c}"), pick(1, c).alias(f"away_{c}")]
    folded = sides.groupBy("fixture_id").agg(*aggs)
    # A filter stays in the plan even if a query never reads the id.
    unique = F.when(F.col("_rows") == 2, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("fixture_id is not unique among staged matches: "),
                               F.col("fixture_id").cast("string"))).cast("boolean"))
    return folded.filter(unique).drop("_rows")


def impute_features(df: DataFrame) -> DataFrame:
    """Cold-start defaults: form 1.5, rest 7 days, strength difference 0."""
    return (df.withColumn("home_form", F.coalesce("home_form", F.lit(FORM_DEFAULT)))
            .withColumn("away_form", F.coalesce("away_form", F.lit(FORM_DEFAULT)))
            .withColumn("home_days_rest",
                        F.coalesce("home_days_rest", F.lit(REST_DEFAULT).cast("bigint")))
            .withColumn("away_days_rest",
                        F.coalesce("away_days_rest", F.lit(REST_DEFAULT).cast("bigint")))
            .withColumn("elo_diff", F.coalesce("elo_diff", F.lit(ELO_DIFF_DEFAULT))))


def features_from_sides(sides: DataFrame, start: dt.date = FEATURES_SINCE,
                        rating_since: dt.date = HISTORY_SINCE) -> DataFrame:
    """The feature table from side rows: one row per match from ``start`` on."""
    recent = sides.filter(F.col("match_date") >= since(start))
    folded = fold_sides(recent, ("form", "days_rest", "rating"))
    rated = F.col("match_date") >= since(rating_since)
    with_diff = folded.withColumn(
        "elo_diff", F.when(rated, round1(F.col("home_rating") - F.col("away_rating"))))
    return impute_features(with_diff).select(
        "fixture_id", "match_date", "home_team", "away_team", "home_form", "away_form",
        "home_days_rest", "away_days_rest", "elo_diff", "outcome", "data_source")


def ratings_from_sides(sides: DataFrame, start: dt.date = HISTORY_SINCE) -> DataFrame:
    """The ratings table from side rows: one row per match from ``start`` on."""
    folded = fold_sides(sides.filter(F.col("match_date") >= since(start)), ("rating",),
                        per_match=("match_date", "home_team", "away_team"))
    return folded.select(
        "fixture_id",
        round1(F.col("home_rating")).alias("home_elo"),
        round1(F.col("away_rating")).alias("away_elo"),
        round1(F.col("home_rating") - F.col("away_rating")).alias("elo_diff"))


def match_features(staged: DataFrame, form_n: int = FORM_MATCHES,
                   rating_n: int = RATING_MATCHES) -> DataFrame:
    """The model feature table in intended mode."""
    return features_from_sides(side_features(staged, form_n, rating_n))


def match_ratings(staged: DataFrame, rating_n: int = RATING_MATCHES) -> DataFrame:
    """The strength rating table in intended mode: one row per match since 1990."""
    return ratings_from_sides(side_features(staged, rating_n=rating_n))
