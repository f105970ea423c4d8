"""Further match analytics over the staged matches and the feature table.

* head-to-head: the two teams' record in their earlier meetings, a
  pre-match signal next to form and rating;
* team seasons: each team's calendar-year table with its rating at year end;
* rating calibration: how outcomes split across bands of strength
  difference, to check that the rating scale means what it says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.outcomes import AWAY_WIN, DRAW, HOME_WIN, rating
from matchflow.operators.latest import latest_per_key
from matchflow.operators.running import running_sums
from matchflow.plans import asof, features as feat
from matchflow.plans.staging import distinct_sides

CALIBRATION_BAND = 50.0


def head_to_head(staged: DataFrame) -> DataFrame:
    """Per match between different teams: earlier meetings of the two teams.

    ``meetings``, ``home_team_wins``, ``draws``, ``away_team_wins`` count
    strictly earlier matches (by match_date, fixture_id) between the same
    two teams in either role, seen from this match's home team;
    ``last_meeting`` is the latest of their dates.  A pair that meets very
    often is numbered across many tasks (skew-safe running sums).
    """
    s = distinct_sides(staged)
    first = F.least("home_team", "away_team")
    home_is_first = F.col("home_team") == first
    first_won = ((home_is_first & (F.col("outcome") == HOME_WIN))
                 | (~home_is_first & (F.col("outcome") == AWAY_WIN)))
    second_won = (F.col("outcome") != DRAW) & ~first_won
    pairs = s.select(
        "fixture_id", "match_date", "home_team", "away_team", "outcome",
        first.alias("team_a"), F.greatest("home_team", "away_team").alias("team_b"),
        F.lit(1).alias("n"), first_won.cast("int").alias("a_won"),
        (F.col("outcome") == DRAW).cast("int").alias("drawn"),
        second_won.cast("int").alias("b_won"))
    summed = running_sums(pairs, ["n", "a_won", "drawn", "b_won"],
                          ["match_date", "fixture_id"], ["team_a", "team_b"], prefix="upto_")
    prev_a = F.col("upto_a_won") - F.col("a_won")
    prev_b = F.col("upto_b_won") - F.col("b_won")
    home_first = F.col("home_team") == F.col("team_a")
    meetings = F.col("upto_n") - 1
    with_last = latest_before(summed)
    return with_last.select(
        "fixture_id", "match_date", "home_team", "away_team",
        meetings.alias("meetings"),
        F.when(home_first, prev_a).otherwise(prev_b).alias("home_team_wins"),
        (F.col("upto_drawn") - F.col("drawn")).alias("draws"),
        F.when(home_first, prev_b).otherwise(prev_a).alias("away_team_wins"),
        "last_meeting")


def latest_before(summed: DataFrame) -> DataFrame:
    """Add ``last_meeting``: the date of the pair's previous meeting.

    The previous meeting is the pair's row numbered one lower, found by an
    equi-join on ``(team_a, team_b, upto_n)``.
    """
    previous = summed.select("team_a", "team_b", (F.col("upto_n") + 1).alias("upto_n"),
                             F.col("match_date").alias("last_meeting"))
    return summed.join(previous, ["team_a", "team_b", "upto_n"], "left")


def team_seasons(staged: DataFrame) -> DataFrame:
    """Per team and calendar year: matches, points, goal difference, the
    rating after its last match of the year."""
    timeline = feat.team_result(feat.team_timeline(distinct_sides(staged)))
    year = F.year("match_date").alias("year")
    table = timeline.groupBy("team", year).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("points").cast("bigint").alias("points"),
        F.sum(F.col("goals_for") - F.col("goals_against")).cast("bigint").alias("goal_difference"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "L").alias("losses"))
    states = asof.state_through(staged).withColumn("year", F.year("match_date"))
    year_end = latest_per_key(states.select("team", "year", "team_seq", "mean_score"),
                              ["team", "year"], ["team_seq"])
    return table.join(year_end.select("team", "year",
                                      rating(F.col("mean_score")).alias("rating_at_year_end")),
                      ["team", "year"], "left")


def rating_calibration(features: DataFrame, band: float = CALIBRATION_BAND) -> DataFrame:
    """Outcome shares per band of ``elo_diff`` (``band`` wide, lower edge kept)."""
    lower = (F.floor(F.col("elo_diff") / F.lit(band)) * F.lit(band)).alias("band_lo")
    return features.filter(F.col("elo_diff").isNotNull()).groupBy(lower).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg((F.col("outcome") == HOME_WIN).cast("double")).alias("home_win_share"),
        F.avg((F.col("outcome") == DRAW).cast("double")).alias("draw_share"),
        F.avg((F.col("outcome") == AWAY_WIN).cast("double")).alias("away_win_share"),
    ).withColumn("band_hi", F.col("band_lo") + F.lit(band)).select(
        "band_lo", "band_hi", "matches", "home_win_share", "draw_share", "away_win_share")
