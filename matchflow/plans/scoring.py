"""Turning outcome probabilities into predictions, metrics and reports.

These take any table with ``p_draw``, ``p_home`` and ``p_away`` (outcome
order 0 draw, 1 home win, 2 away win), whether a model or a rule made them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.display import percent_text, signed_whole
from matchflow.operators.sequence import dense_sequence

PROBABILITY_COLUMNS = ("p_draw", "p_home", "p_away")
LOG_LOSS_EPS = 1e-15
TRAIN_FRACTION = 0.8

# What-if inputs the scoring form allows, inclusive.
SCENARIO_RANGES = (
    ("home_form", 0.0, 3.0), ("away_form", 0.0, 3.0),
    ("home_days_rest", 1, 14), ("away_days_rest", 1, 14),
    ("home_elo", 1300.0, 1900.0), ("away_elo", 1300.0, 1900.0),
)


def rating_gap_probabilities(features: DataFrame) -> DataFrame:
    """Fixed probabilities from the strength difference alone.

    ``p_draw = 0.25``, ``p_home = 0.375 + elo_diff / 2000``,
    ``p_away = 0.375 - elo_diff / 2000``: a transparent reference scorer.
    """
    return (features.withColumn("p_draw", F.lit(0.25))
            .withColumn("p_home", F.lit(0.375) + F.col("elo_diff") / F.lit(2000.0))
            .withColumn("p_away", F.lit(0.375) - F.col("elo_diff") / F.lit(2000.0)))


def predicted_code(p_draw: Column, p_home: Column, p_away: Column) -> Column:
    """The most likely outcome code; a tie goes to the lowest code."""
    return (F.when((p_draw >= p_home) & (p_draw >= p_away), F.lit(0))
            .when(p_home >= p_away, F.lit(1)).otherwise(F.lit(2)))


def predict_outcome(scored: DataFrame) -> DataFrame:
    """Add ``prediction`` from the three probabilities."""
    return scored.withColumn(
        "prediction", predicted_code(F.col("p_draw"), F.col("p_home"), F.col("p_away")))


def true_class_probability(outcome: Column) -> Column:
    return (F.when(outcome == 0, F.col("p_draw")).when(outcome == 1, F.col("p_home"))
            .when(outcome == 2, F.col("p_away")))


def clipped_log(p: Column) -> Column:
    return F.log(F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS)))


def holdout_metrics(scored: DataFrame, digits: int | None = None) -> DataFrame:
    """Rows, accuracy and log loss of scored rows that carry ``outcome``."""
    pred = predicted_code(F.col("p_draw"), F.col("p_home"), F.col("p_away"))
    acc = F.avg((pred == F.col("outcome")).cast("double"))
    loss = F.avg(-clipped_log(true_class_probability(F.col("outcome"))))
    if digits is not None:
        acc, loss = F.round(acc, digits), F.round(loss, digits)
    return scored.agg(F.count(F.lit(1)).alias("test_rows"), acc.alias("accuracy"),
                      loss.alias("log_loss"))


def metrics_by(scored: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows, accuracy and log loss of scored rows for each value of ``keys``."""
    pred = predicted_code(F.col("p_draw"), F.col("p_home"), F.col("p_away"))
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((pred == F.col("outcome")).cast("double")).alias("accuracy"),
        F.avg(-clipped_log(true_class_probability(F.col("outcome")))).alias("log_loss"))


def metrics_by_year(scored: DataFrame) -> DataFrame:
    """Rows, accuracy and log loss of scored rows per calendar year of match_date."""
    return metrics_by(scored, F.year("match_date").alias("year"))


def time_split(features: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``seq`` (oldest first) and ``split``: the first floor(fraction n) train."""
    numbered = dense_sequence(features, ["match_date", "fixture_id"], name="seq")
    n = numbered.count()
    cut = int(fraction * n)
    return numbered.withColumn(
        "split", F.when(F.col("seq") <= F.lit(cut), F.lit("train")).otherwise(F.lit("test")))


def class_prior_baseline(split: DataFrame) -> DataFrame:
    """Train-split class shares used as probabilities on the test rows."""
    train = split.filter(F.col("split") == "train")
    shares = train.agg(
        F.avg((F.col("outcome") == 0).cast("double")).alias("p_draw"),
        F.avg((F.col("outcome") == 1).cast("double")).alias("p_home"),
        F.avg((F.col("outcome") == 2).cast("double")).alias("p_away")).first()
    p = {k: float(shares[k] or 0.0) for k in PROBABILITY_COLUMNS}
    majority = max(range(3), key=lambda c: (p[PROBABILITY_COLUMNS[c]], -c))
    test = split.filter(F.col("split") == "test")
    share_of_truth = (F.when(F.col("outcome") == 0, F.lit(p["p_draw"]))
                      .when(F.col("outcome") == 1, F.lit(p["p_home"]))
                      .when(F.col("outcome") == 2, F.lit(p["p_away"])))
    return test.agg(
        F.avg(-F.log(F.greatest(share_of_truth, F.lit(LOG_LOSS_EPS)))).alias("baseline_log_loss"),
        F.avg((F.col("outcome") == majority).cast("double")).alias("baseline_accuracy"),
    ).select(F.lit(p["p_draw"]).alias("p_draw"), F.lit(p["p_home"]).alias("p_home"),
             F.lit(p["p_away"]).alias("p_away"), "baseline_log_loss", "baseline_accuracy")


def prediction_report(scored: DataFrame) -> DataFrame:
    """Three labelled rows per match with percentages and the favoured side."""
    per_outcome = F.array(
        F.struct(F.lit(1).alias("outcome"),
                 F.concat(F.col("home_team"), F.lit(" Win")).alias("label"),
                 F.col("p_home").alias("p")),
        F.struct(F.lit(0).alias("outcome"), F.lit("Draw").alias("label"),
                 F.col("p_draw").alias("p")),
        F.struct(F.lit(2).alias("outcome"),
                 F.concat(F.col("away_team"), F.lit(" Win")).alias("label"),
                 F.col("p_away").alias("p")),
    )
    favoured = F.when(F.col("elo_diff") > 0, F.lit("Home")).otherwise(F.lit("Away"))
    return scored.select("fixture_id", favoured.alias("favoured"),
                         F.inline(per_outcome)).select(
        "fixture_id", "outcome", "label", F.round(F.col("p") * 100, 1).alias("percent"),
        "favoured")


def scenario_validation(scenarios: DataFrame) -> DataFrame:
    """``bad_fields``: inputs that are NULL or outside the form's ranges, in order."""
    flags = [F.when(F.col(c).isNull() | (F.col(c) < lo) | (F.col(c) > hi), F.lit(c))
             for c, lo, hi in SCENARIO_RANGES]
    bad = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return scenarios.select("scenario_id", (F.size(bad) == 0).alias("valid"),
                            bad.alias("bad_fields"))


def display_texts(scored: DataFrame) -> DataFrame:
    """The prediction view's texts for each scored match.

    ``elo_text`` ('ELO Difference: +300 -> Home team favored'), the three
    outcome labels and their percentages as text.
    """
    favoured = F.when(F.col("elo_diff") > 0, F.lit("Home")).otherwise(F.lit("Away"))
    return scored.select(
        "fixture_id",
        F.concat(F.lit("ELO Difference: "), signed_whole(F.col("elo_diff")), F.lit(" -> "),
                 favoured, F.lit(" team favored")).alias("elo_text"),
        F.concat(F.col("home_team"), F.lit(" Win")).alias("home_label"),
        percent_text(F.col("p_home")).alias("home_percent"),
        F.lit("Draw").alias("draw_label"),
        percent_text(F.col("p_draw")).alias("draw_percent"),
        F.concat(F.col("away_team"), F.lit(" Win")).alias("away_label"),
        percent_text(F.col("p_away")).alias("away_percent"))
