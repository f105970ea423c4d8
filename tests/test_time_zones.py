"""Results do not depend on the session time zone."""

import pytest

from matchflow.jobs import features, ingest, staging
from tests.compare import assert_same, duck


@pytest.fixture
def kolkata(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("mod, job", [(staging, "staged_matches"), (features, "match_features"),
                                      (ingest, "flatten_fixtures"), (ingest, "live_update_batch")])
def test_same_results_in_another_zone(kolkata, small_dir, mod, job):
    assert_same(getattr(mod, job)(kolkata, small_dir), duck(small_dir),
                getattr(mod, f"{job.upper()}_SQL"))
