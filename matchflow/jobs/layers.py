"""Publishing the staging view and the two marts, and reading layers back.

A build registers the staged matches as the ``stg_matches`` view and
rebuilds both marts completely from it.  The state of both teams before each
match, which both marts need, is computed once and published as
``team_sides``.  Every layer is published as a new snapshot, so a rebuild
never overwrites a table while something reads it.

After a live load, :func:`refresh_layers` brings the layers up to date by
computing only what the changed matches can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.jobs import inputs
from matchflow.jobs.features import MATCH_FEATURES_SQL, SIDES_CTE
from matchflow.jobs.ingest import LIVE_RUN_AT, UPSERT_CTE, run_live_update, seed_live_table
from matchflow.operators.joins import split_by_keys
from matchflow.plans import features as feat
from matchflow.plans import refresh
from matchflow.plans.staging import HISTORICAL, conform_staging, staged_matches
from matchflow.session import run_dir, stage_table
from matchflow.sources import tables

LAYERS = (("stg_matches", "view"), ("mart_elo_ratings", "table"),
          ("mart_model_features", "table"))


def build_layers(spark: SparkSession, root: str, staged: DataFrame) -> DataFrame:
    """Publish the staging view and rebuild both marts; returns rows per layer."""
    view = tables.materialize(staged, root, "stg_matches", "view")
    sides = tables.materialize(feat.side_features(view), root, "team_sides", "table")
    ratings = tables.materialize(feat.ratings_from_sides(sides), root, "mart_elo_ratings",
                                 "table")
    features = tables.materialize(feat.features_from_sides(sides), root,
                                  "mart_model_features", "table")
    # Counted only if the caller reads the counts.
    counts = [layer.agg(F.lit(name).alias("name"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("rows"))
              for (name, kind), layer in zip(LAYERS, (view, ratings, features), strict=True)]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the layers twice in a row; a rebuild replaces, never appends."""
    root = run_dir(spark, "warehouse")
    staged = inputs.staged(spark, data_dir)
    build_layers(spark, root, staged)
    return build_layers(spark, root, staged)


def read_layer(spark: SparkSession, data_dir: str,
               name: str = "mart_model_features") -> DataFrame:
    """A published layer read back with its declared schema."""
    root = run_dir(spark, "warehouse")
    build_layers(spark, root, inputs.staged(spark, data_dir))
    return tables.read_layer(spark, root, name)


def feature_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has otherwise, and rows of ``old`` that are gone.

    ``change`` is added, changed or removed.
    """
    columns = [c for c in old.columns if c != "fixture_id"]
    a = old.select("fixture_id", F.struct(*columns).alias("was"))
    b = new.select("fixture_id", F.struct(*columns).alias("is"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").otherwise("changed")
    return a.join(b, "fixture_id", "full").filter(~F.col("was").eqNullSafe(F.col("is"))).select(
        "fixture_id", F.coalesce("is", "was").alias("row"), change.alias("change")).select(
        "fixture_id", "row.*", "change")


def refresh_layers(spark: SparkSession, root: str) -> DataFrame:
    """Bring all layers under ``root`` up to date with its live table; returns the feature rows that changed.

    The result equals a full rebuild.  Staging is published last, and what
    has changed is read off it, so a refresh that was stopped is run again.
    """
    staged = tables.read_layer(spark, root, "stg_matches")
    history, before = staged.filter(F.col("data_source") == HISTORICAL), staged.filter(F.col("data_source") != HISTORICAL)
    now = conform_staging(tables.read_layer(spark, root, "live_matches"))
    changes = stage_table(refresh.changed_matches(before, now), "changed-matches")
    clash = split_by_keys(history.select("fixture_id"), changes.filter("is is not null").select("fixture_id"))[0].first()
    if clash is not None:
        raise ValueError(f"fixture_id is not unique among staged matches: {clash.fixture_id}")

    sides = tables.read_layer(spark, root, "team_sides")
    moved = stage_table(refresh.affected_sides(sides, changes).select(*sides.columns), "affected-sides")
    touched = stage_table(moved.select("fixture_id").union(changes.select("fixture_id")).distinct(), "affected-fixtures")
    kept = split_by_keys(sides, changes.select("fixture_id"))[1]
    kept = split_by_keys(kept, moved.select("fixture_id", "side"))[1]
    sides = tables.materialize(kept.unionByName(moved), root, "team_sides", "table")

    # Both marts are built from these rows.
    affected = stage_table(split_by_keys(sides, touched)[0].select(
        "fixture_id", "side", "team", *feat.MATCH_COLUMNS, "form", "days_rest", "rating"), "affected-matches")
    same = split_by_keys(tables.read_layer(spark, root, "mart_elo_ratings"), touched)[1]
    tables.materialize(same.unionByName(feat.ratings_from_sides(affected)), root, "mart_elo_ratings", "table")
    old, same = split_by_keys(tables.read_layer(spark, root, "mart_model_features"), touched)
    new = stage_table(feat.features_from_sides(affected), "affected-rows")
    changed = stage_table(feature_changes(old, new), "feature-changes")
    tables.materialize(same.unionByName(new), root, "mart_model_features", "table")
    tables.materialize(history.unionByName(now), root, "stg_matches", "view")
    return changed


def update_layers(spark: SparkSession, root: str) -> None:
    """Bring the layers in line with the raw tables under ``root``: built once, refreshed from then on."""
    if tables.current_version(spark, root, "stg_matches") is None:
        build_layers(spark, root, staged_matches(tables.read_layer(spark, root, "historical_matches"),
                                                 tables.read_layer(spark, root, "live_matches")))
    else:
        refresh_layers(spark, root)


def live_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows that the landed live pages add, change or remove.

    Builds the layers once, loads the pages into the stored live table and
    refreshes what the load touched.
    """
    root = run_dir(spark, "warehouse")
    seed_live_table(spark, root, data_dir)
    build_layers(spark, root, inputs.staged(spark, data_dir))
    run_live_update(spark, root, inputs.fixture_pages(spark, data_dir), LIVE_RUN_AT)
    return refresh_layers(spark, root)


READ_LAYER_SQL = MATCH_FEATURES_SQL
LIVE_FEATURE_REFRESH_SQL = "WITH old AS (" + MATCH_FEATURES_SQL + "),\nnew AS (WITH" + UPSERT_CTE + "," + SIDES_CTE.replace(
    "FROM live_matches", "FROM upserted") + """
SELECT * FROM features)
SELECT new.*, CASE WHEN old.fixture_id IS NULL THEN 'added' ELSE 'changed' END AS change
FROM new LEFT JOIN old USING (fixture_id)
WHERE old.fixture_id IS NULL OR (round(old.home_form - new.home_form, 9), round(old.away_form - new.away_form, 9),
  old.home_days_rest - new.home_days_rest, old.away_days_rest - new.away_days_rest, round(old.elo_diff - new.elo_diff, 9)) <> (0, 0, 0, 0, 0)
  OR (old.match_date, old.home_team, old.away_team, old.outcome) <> (new.match_date, new.home_team, new.away_team, new.outcome)
UNION ALL
SELECT old.*, 'removed' FROM old ANTI JOIN new USING (fixture_id)"""
