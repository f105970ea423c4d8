"""Literal mode: the features as the original feature SQL computes them.

The original SQL doubles every match into two rows (one per team) and runs
its form and rest windows over those doubled rows, partitioned by the home
or away team.  Its rating joins every match to all earlier matches of the
team and averages a 20-row frame over the joined rows.  Ties make that SQL
non-deterministic; literal mode pins them (doubled rows by match_date,
fixture_id, side; joined rows by position and prior position) and keeps
each match's first row.  That reduces to closed forms over two sequences
per team, its matches in either role and its matches in one role, which
bounded windows compute without producing the doubled or joined rows:

* ``v``: 0 on the team's first match, 1 if its previous match was drawn,
  otherwise 3.
* home form: the sum of ``v`` over the home team's previous 2 home
  matches over ``min(2k, 5)``; away form: over the away team's previous 3
  away matches.  ``k`` counts previous matches in that role; 1.5 if 0.
  :func:`form_literal` also counts matches of a team against itself, which
  the other features leave out; both rows of such a match are the team's.
* rest: days since the previous match in the same role; 7 if none.
* ``block``: the team's last 20 (or fewer) earlier scores, oldest first;
  ``[0]`` on its first rated match.  Rating: concatenate the blocks of the
  previous 20 same-role matches, average the last 20 values and scale
  ``1300 + 600 x mean``; 1600 if there is no previous same-role match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.dates import day_gap
from matchflow.functions.outcomes import (ELO_DIFF_DEFAULT, FORM_DEFAULT, RATING_BASE,
                                          RATING_DEFAULT, RATING_SPAN, REST_DEFAULT, round1)
from matchflow.operators.sequence import dense_sequence
from matchflow.operators.trailing import DEFAULT_CHUNK_ROWS, chunked, drop_context
from matchflow.plans import features as feat
from matchflow.plans.staging import (FEATURES_SINCE, HISTORY_SINCE, distinct_sides,
                                     filter_since, since)

FORM_FRAME = 5
HOME_FORM_MATCHES, AWAY_FORM_MATCHES = 2, 3
RATING_FRAME = 20


def _role_sequence(timeline: DataFrame) -> DataFrame:
    return dense_sequence(timeline, ["match_date", "fixture_id"], ["team", "side"],
                          name="role_seq")


def literal_sides(staged: DataFrame, rating_since: dt.date = HISTORY_SINCE,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per match between different teams and side: literal form, rest and rating.

    Matches before ``rating_since`` form a prefix of every team's sequence,
    so a frame that skips them holds exactly the team's latest rated
    matches; one team sequence and one role sequence serve all three
    features.  ``rating`` is meaningful on rated matches only.
    """
    timeline = feat.team_sequence(feat.team_result(feat.team_timeline(
        distinct_sides(staged), ("data_source",))))
    rated = F.col("match_date") >= since(rating_since)
    tagged, w = chunked(timeline, ["team"], "team_seq", RATING_FRAME, chunk_rows)
    earlier = F.collect_list(F.when(rated, F.col("score"))).over(
        w.rowsBetween(-RATING_FRAME, -1))
    per_team = drop_context(tagged.select(
        *tagged.columns, F.lag("outcome").over(w).alias("prev_outcome"),
        earlier.alias("earlier_scores")))
    v = (F.when(F.col("team_seq") == 1, F.lit(0)).when(F.col("prev_outcome") == 0, F.lit(1))
         .otherwise(F.lit(3)))
    block = F.when(F.size("earlier_scores") == 0, F.array(F.lit(0.0))).otherwise(
        F.col("earlier_scores"))
    roles = _role_sequence(per_team.withColumn("v", v).withColumn("block", block)
                           .drop("earlier_scores"))
    tagged, w = chunked(roles, ["team", "side"], "role_seq", RATING_FRAME, chunk_rows)
    per_role = drop_context(tagged.select(
        *tagged.columns,
        F.sum("v").over(w.rowsBetween(-HOME_FORM_MATCHES, -1)).alias("v_home_frame"),
        F.sum("v").over(w.rowsBetween(-AWAY_FORM_MATCHES, -1)).alias("v_away_frame"),
        F.lag("match_date").over(w).alias("prev_role_date"),
        F.collect_list(F.when(rated, F.col("block"))).over(
            w.rowsBetween(-RATING_FRAME, -1)).alias("blocks")))
    k = F.col("role_seq") - 1
    frame_sum = F.when(F.col("side") == 0, F.col("v_home_frame")).otherwise(F.col("v_away_frame"))
    form = F.when(k == 0, F.lit(FORM_DEFAULT)).otherwise(
        frame_sum.cast("double") / F.least(F.lit(2) * k, F.lit(FORM_FRAME)).cast("double"))
    rest = F.coalesce(day_gap(F.col("match_date"), F.col("prev_role_date")),
                      F.lit(REST_DEFAULT).cast("bigint"))
    recent = F.slice(F.reverse(F.flatten(F.col("blocks"))), 1, RATING_FRAME)
    mean = F.aggregate(recent, F.lit(0.0), lambda acc, x: acc + x) / F.size(recent)
    value = F.when(F.size("blocks") == 0, F.lit(RATING_DEFAULT)).otherwise(
        F.lit(RATING_BASE) + F.lit(RATING_SPAN) * mean)
    return (per_role.withColumn("form", form).withColumn("days_rest", rest)
            .withColumn("rating", value).drop("block", "blocks"))


def form_literal(staged: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``fixture_id, home_form, away_form`` of every staged match in literal mode.

    The frame of 5 doubled rows covers the previous two matches in the role
    and the away row of the one before.
    """
    timeline = dense_sequence(feat.team_timeline(staged), ["match_date", "fixture_id", "side"], ["team"], name="team_seq")
    tagged, w = chunked(timeline, ["team"], "team_seq", 2, chunk_rows)

    def value(back: int):
        earlier = F.lag("outcome", back).over(w)
        return F.when(F.col("team_seq") == back, F.lit(0)).when(earlier == 0, F.lit(1)).otherwise(F.lit(3))

    # In a match against itself a team's home row comes just before its away row.
    after_home = F.when(F.col("outcome") == 0, F.lit(1)).otherwise(F.lit(3))
    own, itself, home = value(1), F.col("team") == F.col("opponent"), F.col("side") == 0
    valued = drop_context(tagged.select(
        *tagged.columns,
        F.when(home, own).when(itself, value(2)).otherwise(F.lit(0)).alias("v_home"),
        F.when(~home, own).when(itself, after_home).otherwise(F.lit(0)).alias("v_away")))
    tagged, w = chunked(_role_sequence(valued), ["team", "side"], "role_seq", 3, chunk_rows)
    recent = F.sum(F.col("v_home") + F.col("v_away")).over(w.rowsBetween(-2, -1))
    total = recent + F.coalesce(F.lag("v_away", 3).over(w), F.lit(0))
    rows = F.least(F.lit(2) * (F.col("role_seq") - 1), F.lit(FORM_FRAME)).cast("double")
    sides = drop_context(tagged.select(*tagged.columns, F.when(
        F.col("role_seq") == 1, F.lit(FORM_DEFAULT)).otherwise(total.cast("double") / rows).alias("form")))
    return feat.fold_sides(sides, ("form",), per_match=()).select("fixture_id", "home_form", "away_form")


def rest_days_literal(staged: DataFrame) -> DataFrame:
    """``fixture_id, home_days_rest, away_days_rest`` in literal mode."""
    folded = feat.fold_sides(literal_sides(staged), ("days_rest",), per_match=())
    return folded.select("fixture_id", "home_days_rest", "away_days_rest")


def ratings_from_literal_sides(sides: DataFrame, start: dt.date = HISTORY_SINCE) -> DataFrame:
    """``fixture_id, home_rating, away_rating`` (unrounded) of rated matches."""
    folded = feat.fold_sides(filter_since(sides, "match_date", start), ("rating",),
                             per_match=())
    return folded.select("fixture_id", "home_rating", "away_rating")


def rating_literal(staged: DataFrame) -> DataFrame:
    """``fixture_id, home_rating, away_rating`` (unrounded) in literal mode."""
    return ratings_from_literal_sides(literal_sides(staged))


def rounded_ratings(r: DataFrame) -> DataFrame:
    """The ratings table from unrounded ratings."""
    return r.select("fixture_id", round1(F.col("home_rating")).alias("home_elo"),
                    round1(F.col("away_rating")).alias("away_elo"),
                    round1(F.col("home_rating") - F.col("away_rating")).alias("elo_diff"))


def match_ratings_literal(staged: DataFrame) -> DataFrame:
    """The ratings table in literal mode, one row per rated match."""
    return rounded_ratings(rating_literal(staged))


def match_features_literal(staged: DataFrame, start: dt.date = FEATURES_SINCE) -> DataFrame:
    """The feature table in literal mode."""
    return features_from_literal_sides(literal_sides(staged), start)


def features_from_literal_sides(sides: DataFrame, start: dt.date = FEATURES_SINCE) -> DataFrame:
    """The feature table in literal mode from the rows of :func:`literal_sides`."""
    folded = feat.fold_sides(sides, ("form", "days_rest", "rating"),
                             per_match=("match_date", "outcome", "data_source"))
    rated = F.col("match_date") >= since(HISTORY_SINCE)
    joined = filter_since(folded, "match_date", start).withColumn(
        "elo_diff", F.when(rated, round1(F.col("home_rating") - F.col("away_rating"))))
    return joined.select(
        "fixture_id", "match_date", "home_team", "away_team", "home_form", "away_form",
        "home_days_rest", "away_days_rest",
        F.coalesce("elo_diff", F.lit(ELO_DIFF_DEFAULT)).alias("elo_diff"),
        "outcome", "data_source")
