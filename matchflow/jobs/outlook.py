"""Jobs around the outcome model: backtests, retraining when due, the tournament's outlook."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.jobs import features, inputs, layers
from matchflow.jobs.ingest import LIVE_RUN_AT, LIVE_SEASON, load_live_records, run_live_update, seed_live_table
from matchflow.jobs.model import (fit_run, kickoff_features, newest_run, recorded_model, train_and_evaluate_in, trained,
                                  upcoming_fixtures)
from matchflow.plans import ingest, literal, scoring
from matchflow.plans import features as feat
from matchflow.plans import model as mdl
from matchflow.plans.staging import conform_staging, distinct_sides, staged_matches
from matchflow.session import run_dir, stage_table
from matchflow.sources import tables
from matchflow.sources.fixtures import fixture_records

FOLDS = 4
RECORDS = "fixture_records"
CHECKED_AT = (dt.datetime(2026, 7, 21), dt.datetime(2026, 7, 22))


def backtest(feature_rows: DataFrame, folds: int = FOLDS, max_rows: int = mdl.MAX_TRAIN_ROWS) -> DataFrame:
    """Metrics of ``folds`` models, each fitted on a longer history and tested on the matches after it.

    The rows are cut into ``folds`` + 1 equal stretches of time.  All models
    are fitted side by side, each on at most ``max_rows`` rows spread over its
    history; every test row counts.  ``prior_log_loss`` is the loss of the
    history's outcome shares.
    """
    numbered = stage_table(scoring.time_split(feature_rows), "numbered")
    total = numbered.agg(F.max("seq")).first()[0] or 0
    ends = [k * total // (folds + 1) for k in range(1, folds + 2)]
    fold = F.lit(0)
    for end in ends[:-1]:
        fold = fold + (F.col("seq") > end).cast("int")
    # A row is tested in fold `stretch` and trains all later ones.
    stretches = numbered.withColumn("stretch", fold)

    steps = F.array(*[F.lit(max(1, -(-end // max_rows))) for end in ends[:-1]])
    train = stretches.filter(F.col("stretch") < folds).withColumn(
        "fold", F.explode(F.sequence(F.col("stretch") + 1, F.lit(folds)))).filter(
        F.col("seq") % steps[F.col("fold") - 1] == 0)
    models = mdl.fit_outcome_models(train, "fold")
    test = stretches.filter("stretch > 0").withColumnRenamed("stretch", "fold")
    metrics = None
    for k, model in sorted(models.items()):
        scored = mdl.predict_proba(model, test.filter(F.col("fold") == k))
        metrics = scored if metrics is None else metrics.unionByName(scored)

    counts = stretches.groupBy("stretch", "outcome").count()
    shares = counts.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds)))).groupBy("fold", "outcome").agg(
        F.sum(F.when(F.col("stretch") < F.col("fold"), F.col("count")).otherwise(0)).alias("before"),
        F.sum(F.when(F.col("stretch") == F.col("fold"), F.col("count")).otherwise(0)).alias("now"))
    sums = shares.groupBy("fold").agg(F.sum("before").alias("train_rows"), F.sum("now").alias("test_rows"))
    prior = shares.join(sums, "fold").groupBy("fold", "train_rows", "test_rows").agg(
        F.sum(-scoring.clipped_log(F.col("before") / F.col("train_rows")) * F.col("now") / F.col("test_rows")).alias("prior_log_loss"))
    dates = test.groupBy("fold").agg(F.min("match_date").alias("first_test_date"), F.max("match_date").alias("last_test_date"))
    return scoring.metrics_by(metrics, "fold").join(dates, "fold").join(prior, "fold").select(
        "fold", "train_rows", "test_rows", "first_test_date", "last_test_date", "accuracy", "log_loss", "prior_log_loss")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model fitted on the past predicts what follows, at four points in time."""
    return backtest(features.feature_table(spark, data_dir))


def compare_feature_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and log loss of the model on intended and on literal features of the same matches.

    Both modes are published, each under its own root, and the models read
    them from there.
    """
    root, staged = run_dir(spark, "warehouse"), inputs.staged(spark, data_dir)
    sides = stage_table(feat.side_features(staged), "sides")
    literal_sides = stage_table(literal.literal_sides(staged), "literal-sides")
    built = {"intended": (feat.ratings_from_sides(sides), feat.features_from_sides(sides)),
             "literal": (literal.rounded_ratings(literal.ratings_from_literal_sides(literal_sides)),
                         literal.features_from_literal_sides(literal_sides))}
    for mode, (ratings, rows) in built.items():
        tables.materialize(ratings, f"{root}/{mode}", "mart_elo_ratings", "table")
        tables.materialize(rows, f"{root}/{mode}", "mart_model_features", "table")

    published = {mode: tables.read_layer(spark, f"{root}/{mode}", "mart_model_features") for mode in built}
    both = published["intended"].join(published["literal"].select("fixture_id"), "fixture_id", "left_semi")
    split = stage_table(scoring.time_split(both).select("fixture_id", "seq", "split"), "split")
    rows = None
    for mode, table in published.items():
        table = table.join(split, "fixture_id").withColumn("mode", F.lit(mode))
        rows = table if rows is None else rows.unionByName(table)
    rows = stage_table(rows, "modes")
    models = mdl.fit_outcome_models(mdl.training_sample(rows.filter("split = 'train'")), "mode")
    scored = None
    for mode, model in sorted(models.items()):
        part = mdl.predict_proba(model, rows.filter((F.col("split") == "test") & (F.col("mode") == mode)))
        scored = part if scored is None else scored.unionByName(part)
    train_rows = rows.groupBy("mode").agg(F.count_if(F.col("split") == "train").alias("train_rows"))
    return scoring.metrics_by(scored, "mode").join(train_rows, "mode").select(
        "mode", "train_rows", F.col("rows").alias("test_rows"), "accuracy", "log_loss")


def retrain_if_asked(spark: SparkSession, root: str, run_at: dt.datetime) -> DataFrame:
    """Fit the model anew if the newest audit row asks for it; returns the model then in force.

    The published feature table is what it is trained and tested on.  If
    nothing asks, nothing is fitted or written.
    """
    audit = tables.read_layer(spark, root, "audit_log")
    newest = audit.orderBy(F.desc("run_at"), "retrain").first()
    due = newest is not None and newest.retrain == 1
    if due:
        table = tables.read_layer(spark, root, "mart_model_features")
        train_and_evaluate_in(spark, root, fit_run(spark, stage_table(scoring.time_split(table), "split")), run_at)
    run = newest_run(spark, root)
    used = None if run is None else tables.read_layer(spark, root, "audit_log").filter(
        (F.col("event") == ingest.TRAIN_EVENT) & (F.col("run_at") == F.lit(run.run_at).cast("timestamp_ntz"))).first()
    row = (run_at, due, *((run.run_at, used.updated, run.accuracy, run.log_loss) if run else (None,) * 4))
    return spark.createDataFrame([row], "run_at TIMESTAMP_NTZ, retrained BOOLEAN, model_run_at TIMESTAMP_NTZ, "
                                        "feature_rows BIGINT, accuracy DOUBLE, log_loss DOUBLE")


def retrain_if_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a live load, two checks whether to retrain: the first fits a model, the second keeps it."""
    root = run_dir(spark, "warehouse")
    seed_live_table(spark, root, data_dir)
    tables.publish_snapshot(inputs.history(spark, data_dir), root, "historical_matches")
    run_live_update(spark, root, inputs.fixture_pages(spark, data_dir), LIVE_RUN_AT)
    layers.update_layers(spark, root)
    first, second = [retrain_if_asked(spark, root, at) for at in CHECKED_AT]
    return first.unionByName(second)


def outlook(spark: SparkSession, root: str, history: DataFrame, pages: DataFrame, season: int = LIVE_SEASON) -> DataFrame:
    """The season's table with the points that the newest recorded model expects from what is left.

    Results come from the live table under ``root``, fixtures to play from
    ``pages``.  Matches of a team against itself are left out.
    """
    return outlook_from_records(spark, root, history, fixture_records(pages.filter(F.col("season") == season)), season)


def outlook_from_records(spark: SparkSession, root: str, history: DataFrame, records: DataFrame, season: int = LIVE_SEASON) -> DataFrame:
    """:func:`outlook` with the season's records already parsed."""
    live = tables.read_layer(spark, root, "live_matches")
    final = live.filter(F.col("status") == "FT")
    upcoming = distinct_sides(upcoming_fixtures(records)).join(
        final.select("fixture_id"), "fixture_id", "left_anti")
    scored = mdl.predict_proba(recorded_model(spark, root), kickoff_features(staged_matches(history, live), upcoming))
    to_play = scored.select(F.inline(F.array(*[
        F.struct(F.col(f"{side}_team").alias("team"), F.lit(0).alias("played"), F.lit(0).alias("points"), F.lit(0).alias("goal_difference"),
                 F.lit(1).alias("remaining"), (3 * F.col(f"p_{side}") + F.col("p_draw")).alias("expected"))
        for side in ("home", "away")])))
    played = feat.team_result(feat.team_timeline(distinct_sides(conform_staging(
        final.filter(F.col("tournament") == ingest.live_tournament(season)))))).select(
        "team", F.lit(1).alias("played"), "points", (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        F.lit(0).alias("remaining"), F.lit(0.0).alias("expected"))
    sums = played.unionByName(to_play).groupBy("team").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("played", "points", "goal_difference", "remaining")], F.sum("expected").alias("expected"))
    return sums.select("team", "played", "points", "goal_difference", "remaining", (F.col("points") + F.col("expected")).alias("expected_points"))


def tournament_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points so far and expected points of every team in the 2026 tournament.

    A training run is recorded first; the outlook then loads its model in a
    session of its own and fits nothing.  Parsing the pages takes longest, so
    the load and the outlook read the same parsed records.
    """
    root = run_dir(spark, "warehouse")
    seed_live_table(spark, root, data_dir)
    pages = inputs.fixture_pages(spark, data_dir).filter(F.col("season") == LIVE_SEASON)
    records = tables.publish_snapshot(fixture_records(pages), root, RECORDS)
    load_live_records(spark, root, records, LIVE_RUN_AT)
    train_and_evaluate_in(spark, root, trained(spark, data_dir))
    later = spark.newSession()
    return outlook_from_records(later, root, inputs.history(later, data_dir), tables.read_snapshot(later, root, RECORDS, records.schema))
