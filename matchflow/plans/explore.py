"""Exploration and monitoring views over the feature table.

The dashboard works on the newest slice (the 1,000 latest matches); the
monitoring summaries here also run over the whole table, using
aggregations that combine partially on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.display import thousands
from matchflow.operators.sequence import dense_sequence
from matchflow.plans.features import RATING_MATCHES
from matchflow.plans.staging import FEATURES_SINCE, distinct_sides, filter_since
from matchflow.session import stage_table

NEWEST_SLICE = 1000
PREVIEW_ROWS = 50
HISTOGRAM_BINS = 30


def newest_first():
    """Latest match_date first, then the larger fixture_id."""
    return (F.desc("match_date"), F.desc("fixture_id"))


def chronological(features: DataFrame, name: str = "seq") -> DataFrame:
    """The feature table with ``seq`` 1..n oldest first (match_date, fixture_id)."""
    return dense_sequence(features, ["match_date", "fixture_id"], name=name)


def latest_matches(features: DataFrame, k: int = NEWEST_SLICE) -> DataFrame:
    """The ``k`` newest rows (latest match_date, then larger fixture_id).

    Planned as a per-partition top-k merged once, so it never sorts the table.
    """
    return features.orderBy(*newest_first()).limit(k)


def newest_with_history(staged: DataFrame, k: int = NEWEST_SLICE,
                        depth: int = RATING_MATCHES) -> DataFrame:
    """The ``k`` newest staged matches and each of their teams' last ``depth`` before them.

    For the newest matches, features computed from these rows equal those of
    the whole table.  The lookups hold at most ``2 k`` teams and
    ``2 k depth`` ids, and each team's last matches are cut per partition
    before the shuffle, so a team with many matches is no burden.
    """
    matches = distinct_sides(staged)
    teams = F.explode(F.array("home_team", "away_team"))
    recent = stage_table(
        latest_matches(filter_since(matches, "match_date", FEATURES_SINCE), k).select(
            F.col("fixture_id").alias("_id"), teams.alias("_team")), "newest")
    same_id = F.col("fixture_id").eqNullSafe(F.col("_id"))
    older = matches.select("fixture_id", "match_date", teams.alias("team")).join(
        F.broadcast(recent.select("_team").distinct()),
        F.col("team").eqNullSafe(F.col("_team")), "left_semi").join(
        F.broadcast(recent.select("_id").distinct()), same_id, "left_anti")
    place = F.row_number().over(Window.partitionBy("team").orderBy(*newest_first()))
    last = older.withColumn("_place", place).filter(F.col("_place") <= depth)
    ids = recent.select("_id").union(last.select("fixture_id")).distinct()
    return matches.join(F.broadcast(ids), same_id, "left_semi")


def preview(recent: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of the newest slice with ``rank`` 1..n (1 = latest)."""
    top = recent.orderBy(*newest_first()).limit(n)
    # At most n rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))


def team_list(recent: DataFrame) -> DataFrame:
    """Distinct team names of a slice in code point order, with ``ordinal``."""
    names = recent.select(F.col("home_team").alias("team")).union(
        recent.select(F.col("away_team").alias("team"))).distinct()
    return dense_sequence(names, ["team"], name="ordinal").select(
        F.col("ordinal").cast("int"), "team")


def dataset_stats(recent: DataFrame) -> DataFrame:
    """Match count, latest day as text and mean strength difference (1 decimal)."""
    return recent.agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.date_format(F.max("match_date"), "yyyy-MM-dd").alias("latest_match"),
        F.round(F.avg("elo_diff"), 1).alias("avg_elo_diff"))


def dataset_stats_text(recent: DataFrame) -> DataFrame:
    """The monitoring tiles as text: '1,000', '2022-12-18', '134.2'."""
    stats = dataset_stats(recent)
    return stats.select(
        thousands(F.col("total_matches")).alias("total_matches"),
        F.col("latest_match"),
        F.format_string("%.1f", F.col("avg_elo_diff")).alias("avg_elo_diff"))


def histogram(df: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins from min to max; the maximum falls in the last bin.

    Rows: ``feature``, ``bin`` (1..bins, non-empty only), ``bin_lo``,
    ``bin_hi``, ``count``.  NULLs are not counted; a constant column puts
    every row in bin 1.
    """
    lo, hi = df.agg(F.min(column).cast("double"), F.max(column).cast("double")).first()
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if lo is None:
        return values.select(F.lit(column).alias("feature"), F.lit(1).alias("bin"),
                             F.lit(None).cast("double").alias("bin_lo"),
                             F.lit(None).cast("double").alias("bin_hi"),
                             F.lit(0).cast("bigint").alias("count")).limit(0)
    width = hi - lo
    if width == 0:
        bucket = F.lit(1)
    else:
        bucket = F.least(F.lit(bins), F.lit(1) + F.floor(
            F.lit(float(bins)) * (F.col("v") - F.lit(lo)) / F.lit(width)).cast("int"))
    counts = values.groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.lit(column).alias("feature"), F.col("bin").cast("int"),
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width) / F.lit(float(bins))).alias("bin_lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width) / F.lit(float(bins))).alias("bin_hi"),
        "count")


def training_profile(features: DataFrame) -> DataFrame:
    """Row count and first and last match date."""
    return features.agg(F.count(F.lit(1)).alias("rows"),
                        F.min("match_date").alias("first_match"),
                        F.max("match_date").alias("last_match"))


def approx_quantiles(df: DataFrame, columns: Sequence[str],
                     probs: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) as (feature, q, value)."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c)
            for c in columns]
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("values")) for c in columns])).alias("f"))
    return long.select(
        "f.feature", F.posexplode(F.col("f.values")).alias("i", "value")).select(
        "feature", F.element_at(F.array(*[F.lit(float(p)) for p in probs]),
                                F.col("i") + 1).alias("q"), "value")


def approx_distinct_teams(results: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct team names per tournament (HyperLogLog++)."""
    names = results.filter(F.col("tournament").isNotNull()).select(
        "tournament", F.explode(F.array("home_team", "away_team")).alias("team"))
    return names.groupBy("tournament").agg(
        F.approx_count_distinct("team", rsd).alias("teams"))
