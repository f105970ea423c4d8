"""Match outcomes and how each team scores them.

Outcome codes follow the project's convention: 0 draw, 1 home win,
2 away win.  Probability vectors use the same order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW, HOME_WIN, AWAY_WIN = 0, 1, 2

# Rating scale: 1300 + 600 x the mean score, 1600 when nothing is known.
RATING_BASE = 1300.0
RATING_SPAN = 600.0
RATING_DEFAULT = 1600.0

# Cold-start defaults of the model features.
FORM_DEFAULT = 1.5
REST_DEFAULT = 7
ELO_DIFF_DEFAULT = 0.0


def outcome_code(home_goals: Column, away_goals: Column) -> Column:
    """1 if the home side scored more, 0 if level, otherwise 2.

    Callers drop rows without both goals first; a NULL goal would read as 2.
    """
    return (F.when(home_goals > away_goals, F.lit(HOME_WIN))
            .when(home_goals == away_goals, F.lit(DRAW))
            .otherwise(F.lit(AWAY_WIN)))


def side_result(side: Column, outcome: Column) -> Column:
    """'W', 'D' or 'L' for the team on ``side`` (0 home, 1 away)."""
    won = ((side == 0) & (outcome == HOME_WIN)) | ((side == 1) & (outcome == AWAY_WIN))
    return F.when(outcome == DRAW, F.lit("D")).when(won, F.lit("W")).otherwise(F.lit("L"))


def points(result: Column) -> Column:
    """League points: win 3, draw 1, loss 0."""
    return F.when(result == "W", F.lit(3)).when(result == "D", F.lit(1)).otherwise(F.lit(0))


def score(result: Column) -> Column:
    """Rating score: win 1.0, draw 0.5, loss 0.0."""
    return (F.when(result == "W", F.lit(1.0)).when(result == "D", F.lit(0.5))
            .otherwise(F.lit(0.0)))


def rating(mean_score: Column) -> Column:
    """Strength rating from a mean score; 1600 when the mean is NULL."""
    return F.lit(RATING_BASE) + F.lit(RATING_SPAN) * F.coalesce(mean_score, F.lit(0.5))


def round1(value: Column) -> Column:
    """Round to one decimal, half away from zero."""
    return F.round(value, 1)
