"""Recomputing only what changed matches can reach.

A match counts towards the form, rest and rating of both teams in their next
matches, as far as the longest window looks back.  So only rows of the teams
concerned are read, from that many matches before a team's first change (the
context of the windows) to that many after its last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.joins import join_lookup, split_by_keys
from matchflow.plans import features as feat
from matchflow.plans.staging import distinct_sides
from matchflow.session import stage_table


def changed_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    """``fixture_id`` with the staged match before and after, ``was`` and ``is``, where they differ.

    One of them is null for a match that only one table has.  Matches of a
    team against itself count as missing, as they have no features.
    """
    columns = [c for c in old.columns if c != "fixture_id"]
    a = distinct_sides(old).select("fixture_id", F.struct(*columns).alias("was"))
    b = distinct_sides(new).select("fixture_id", F.struct(*columns).alias("is"))
    return a.join(b, "fixture_id", "full").filter(~F.col("was").eqNullSafe(F.col("is")))


def affected_sides(sides: DataFrame, changes: DataFrame, form_n: int = feat.FORM_MATCHES,
                   rating_n: int = feat.RATING_MATCHES) -> DataFrame:
    """The team rows that ``changes`` can alter, with the teams' new state before them.

    ``sides`` holds the rows of :func:`matchflow.plans.features.side_features`
    before the change.  A window of their team around its changes is enough
    to compute them.
    """
    reach = max(form_n, rating_n)
    versions = F.explode(F.array_compact(F.array("was", "is")))
    points = changes.select("fixture_id", versions.alias("m")).select(
        F.explode(F.array("m.home_team", "m.away_team")).alias("team"), F.struct("m.match_date", "fixture_id").alias("at"))
    span = points.groupBy("team").agg(F.min("at").alias("_first"), F.max("at").alias("_last"))

    timeline = feat.team_result(feat.team_timeline(
        changes.filter("is is not null").select("fixture_id", "is.*"), feat.MATCH_COLUMNS))
    columns = [c for c in sides.columns if c in timeline.columns]
    unchanged = split_by_keys(sides, changes.select("fixture_id"))[1]
    timeline = join_lookup(unchanged.select(*columns).unionByName(timeline.select(*columns)), span, ["team"])

    at = F.struct("match_date", "fixture_id")
    timeline = timeline.withColumn("_before", at < F.col("_first"))
    # Counted back from a team's first change and on from its last.  Row
    # numbers under a limit are cut in every task before the shuffle.
    outwards = Window.partitionBy("team", "_before").orderBy(
        *[F.when(F.col("_before"), F.col(c)).desc() for c in ("match_date", "fixture_id")], "match_date", "fixture_id")
    around = timeline.filter(F.col("_before") | (at > F.col("_last"))).withColumn(
        "_n", F.row_number().over(outwards)).filter(F.col("_n") <= reach)
    between = timeline.filter((at >= F.col("_first")) & (at <= F.col("_last")))
    # Numbering a team's rows reads them several times, so they are picked out once.
    rows = stage_table(around.select(*columns, "_before").unionByName(between.select(*columns, "_before")), "around-changes")
    return feat.team_state(rows, form_n, rating_n).filter("not _before").drop("_before")
