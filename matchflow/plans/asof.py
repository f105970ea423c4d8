"""Team state as of a moment: form, rest and rating just before a kickoff.

For every real match a team has, its state *through* that match is computed
with bounded trailing windows.  A probe (a team and a kickoff time) then
needs the state after the team's last match strictly before the kickoff.
Merging probes into the team's sequence and counting the real matches
before each probe (a skew-safe running count) gives that match's position,
and an equi-join on ``(team, position)`` fetches its state: an as-of join
without a range join or a scan of all earlier matches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.dates import day_gap
from matchflow.functions.outcomes import FORM_DEFAULT, REST_DEFAULT, rating
from matchflow.operators.running import running_sum
from matchflow.operators.trailing import chunked, drop_context
from matchflow.plans import features as feat
from matchflow.plans.staging import HISTORY_SINCE, distinct_sides, since


def state_through(staged: DataFrame, form_n: int = feat.FORM_MATCHES,
                  rating_n: int = feat.RATING_MATCHES,
                  rating_since: dt.date = HISTORY_SINCE) -> DataFrame:
    """Per team and match: ``team, team_seq, match_date, form_now, mean_score``
    over the last matches up to and including this one."""
    timeline = feat.team_sequence(feat.team_result(feat.team_timeline(distinct_sides(staged))))
    tagged, w = chunked(timeline, ["team"], "team_seq", max(form_n, rating_n) - 1)
    rated_score = F.when(F.col("match_date") >= since(rating_since), F.col("score"))
    return drop_context(tagged.select(
        "team", "team_seq", "match_date", "_chunk", "_context",
        F.avg(F.col("points").cast("double")).over(w.rowsBetween(-(form_n - 1), 0))
        .alias("form_now"),
        F.avg(rated_score).over(w.rowsBetween(-(rating_n - 1), 0)).alias("mean_score")))


def state_before(staged: DataFrame, probes: DataFrame) -> DataFrame:
    """Each probe ``(probe_id, team, at)`` with the team's state before ``at``.

    Adds ``form`` (1.5 with no earlier match), ``days_rest`` (7 with none),
    ``rating`` (1600 with no rated match) and ``matches_before``.
    """
    states = state_through(staged)
    real = states.select("team", F.col("match_date").alias("at"), F.lit(1).alias("_order"),
                         F.lit(1).alias("_real"), F.lit(None).cast("string").alias("probe_id"))
    asked = probes.select("team", "at", F.lit(0).alias("_order"), F.lit(0).alias("_real"),
                          F.col("probe_id").cast("string"))
    counted = running_sum(real.unionByName(asked), "_real", ["at", "_order", "probe_id"],
                          ["team"], name="matches_before")
    located = counted.filter(F.col("_real") == 0).select("probe_id", "team", "matches_before")
    found = located.join(
        states.select("team", F.col("team_seq").alias("matches_before"),
                      F.col("match_date").alias("last_match_date"), "form_now", "mean_score"),
        ["team", "matches_before"], "left")
    return probes.join(found, ["probe_id", "team"], "left").select(
        *probes.columns, "matches_before",
        F.coalesce(F.col("form_now"), F.lit(FORM_DEFAULT)).alias("form"),
        F.coalesce(day_gap(F.col("at"), F.col("last_match_date")),
                   F.lit(REST_DEFAULT).cast("bigint")).alias("days_rest"),
        rating(F.col("mean_score")).alias("rating"))
