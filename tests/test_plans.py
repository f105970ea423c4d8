"""Shapes of the physical plans that matter at scale."""

import pytest

from matchflow.jobs import explore, features, ingest, inputs, staging
from matchflow.plans import features as feat

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
             "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [features.match_features, features.match_ratings,
                                 features.team_strength_now, features.prior_matches,
                                 staging.staged_matches, ingest.upsert_live_matches,
                                 explore.latest_matches])
def test_no_nested_loops_or_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_team_windows_are_split_by_chunk(spark, small_dir):
    plan = _plan(feat.match_features(inputs.staged(spark, small_dir)))
    assert "hashpartitioning(team" in plan and "_chunk" in plan
    assert "Window" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    df = staging.filter_finished(spark, small_dir).select("fixture_id")
    plan = _plan(df)
    assert "raw_json" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,FT)]" in plan


def test_newest_slice_is_a_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(explore.latest_matches(spark, small_dir))
