"""Monitoring over rolling periods from one small summary per calendar month.

A summary holds the number of matches, a sketch of the team names and a
quantile sketch of each feature.  Sketches merge, so any run of months is
answered from their summaries, without the matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("home_form", "away_form", "elo_diff")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The rank of a quantile is off by about 2.3 / k of the rows at most.
SKETCH_K = 1_000


def monthly_summaries(features: DataFrame) -> DataFrame:
    """One row per calendar month that has matches: ``month``, ``matches`` and the sketches."""
    return features.groupBy(F.trunc("match_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.hll_union(F.hll_sketch_agg("home_team"), F.hll_sketch_agg("away_team")).alias("teams"),
        *[F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_K).alias(c) for c in FEATURES])


def rolling_monitor(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Matches, teams and quantiles of each feature over the ``months`` that end with each month.

    Months without a summary give no row, but the windows run over them.
    """
    ends = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month"))).alias("end")
    # A few rows per month of the calendar, whatever the number of matches.
    windows = summaries.select(ends, "*").drop("month").join(
        summaries.select(F.col("month").alias("end")), "end", "left_semi").groupBy(F.col("end").alias("month")).agg(
        F.sum("matches").alias("matches"), F.hll_sketch_estimate(F.hll_union_agg("teams")).alias("teams"),
        *[F.kll_merge_agg_double(c).alias(c) for c in FEATURES])
    per_feature = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("sketch")) for c in FEATURES]))
    return windows.select("month", "matches", "teams", per_feature.alias("f")).select(
        "month", "f.feature", "matches", "teams",
        *[F.kll_sketch_get_quantile_double("f.sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
