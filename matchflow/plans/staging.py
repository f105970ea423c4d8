"""The staged match table: filtered history and finished live rows, labelled.

History rows need both goals and a day from 1990 on; they are numbered
1..n by day with a total tie-break.  Live rows need status ``FT`` and both
goals, at any date.  Both get an outcome code and a source tag, and the two
parts are combined as a bag: a match present in both sources stays twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.dates import ntz
from matchflow.functions.outcomes import outcome_code
from matchflow.operators.sequence import dense_sequence

HISTORY_SINCE = dt.date(1990, 1, 1)
FEATURES_SINCE = dt.date(1995, 1, 1)
FINISHED_STATUSES = ("FT",)
HISTORICAL, LIVE = "historical", "live_2022"


def since(day: dt.date) -> Column:
    """Midnight of ``day`` as a TIMESTAMP_NTZ literal."""
    return ntz(day)


def filter_finished(live: DataFrame, statuses=FINISHED_STATUSES) -> DataFrame:
    """Live rows whose status is exactly one of ``statuses``."""
    return live.filter(F.col("status").isin(*statuses))


def filter_scored(df: DataFrame) -> DataFrame:
    """Rows with both goal counts."""
    return df.filter(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())


def filter_since(df: DataFrame, column: str, start: dt.date) -> DataFrame:
    """Rows with ``column`` at or after midnight of ``start``; NULL never passes."""
    return df.filter(F.col(column) >= since(start))


def label_outcome(df: DataFrame) -> DataFrame:
    """Add ``outcome``: 1 home win, 0 draw, 2 away win."""
    return df.withColumn("outcome", outcome_code(F.col("home_goals"), F.col("away_goals")))


def assign_fixture_ids(history: DataFrame) -> DataFrame:
    """Number history rows 1..n by date, home team, away team, home goals, away goals."""
    return dense_sequence(
        history, ["date", "home_team", "away_team", "home_goals", "away_goals"],
        name="fixture_id")


def staged_history(history: DataFrame, start: dt.date = HISTORY_SINCE) -> DataFrame:
    """The historical part of the staged table."""
    kept = filter_since(filter_scored(history), "date", start).select(
        "date", "home_team", "away_team", "home_goals", "away_goals")
    numbered = assign_fixture_ids(kept)
    return label_outcome(numbered).select(
        "fixture_id", F.col("date").alias("match_date"), "home_team", "away_team",
        "home_goals", "away_goals", "outcome", F.lit(HISTORICAL).alias("data_source"))


def conform_staging(live: DataFrame, source: str = LIVE) -> DataFrame:
    """Finished, scored live rows in the staged layout."""
    rows = filter_scored(filter_finished(live))
    return label_outcome(rows).select(
        F.col("fixture_id").try_cast("bigint").alias("fixture_id"),
        F.col("date").alias("match_date"), "home_team", "away_team",
        "home_goals", "away_goals", "outcome", F.lit(source).alias("data_source"))


def union_sources(history: DataFrame, live: DataFrame) -> DataFrame:
    """Bag union of staged history and staged live rows."""
    return history.unionByName(live)


def staged_matches(history: DataFrame, live: DataFrame) -> DataFrame:
    """The staging view: conformed history table plus the stored live table."""
    return union_sources(staged_history(history), conform_staging(live))


def distinct_sides(staged: DataFrame) -> DataFrame:
    """Staged matches between two different teams (names compared exactly)."""
    return staged.filter(~F.col("home_team").eqNullSafe(F.col("away_team")))
