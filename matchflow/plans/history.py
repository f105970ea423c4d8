"""What was known about each fixture, and when: versions as intervals of time.

Pages repeat a fixture's record as long as it is listed.  A run of records
that agree is one version, valid from the first of them until the next
version begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.operators.latest import latest_per_key
from matchflow.operators.neighbours import largest_group, with_neighbour
from matchflow.plans.staging import FINISHED_STATUSES
from matchflow.session import stage_table

STATE = ("kickoff", "home_team", "away_team", "status", "home_goals", "away_goals")
# So many records take a few dozen MB, less than a usual shuffle partition.
SMALL_HISTORY = 100_000


def fixture_history(records: DataFrame, partitions: int | None = None, most: int = SMALL_HISTORY) -> DataFrame:
    """One row per fixture and version, with ``valid_from``, ``valid_to`` and ``corrected``.

    ``records`` are classified fixture records of any status; those that can't
    be loaded are left out.  Of several at the same time the one last on its
    page, of the greatest page id, counts.  ``valid_to`` is null on a fixture's
    current version.  ``corrected`` marks a final score that replaces another.

    If no fixture has more than ``most`` records, they are shuffled once, by
    fixture.  Otherwise a fixture's records spread over ranges of time.
    """
    # Filtered after writing: a filter on parsed fields would parse every record again.
    told = stage_table(records.select(
        "loadable", "fixture_id", F.col("fetched_at").alias("valid_from"), "page_id", "position", F.struct(
            F.col("date").alias("kickoff"), *STATE[1:]).alias("state")), "told").filter("loadable").drop("loadable")
    small = largest_group(told, ["fixture_id"]) <= most
    if small:
        # Everything below works within a fixture.
        told = told.repartition("fixture_id")
    told = latest_per_key(told, ["fixture_id", "valid_from"], ["page_id", "position"]).drop("page_id", "position")
    compared = with_neighbour(told, ["state"], ["valid_from"], ["fixture_id"], "before", partitions=partitions, small_groups=small)
    versions = compared.filter(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before.state")))
    dated = with_neighbour(versions, ["valid_from"], ["valid_from"], ["fixture_id"], "next", ahead=True, partitions=partitions,
                           small_groups=small)

    def final(column: str):
        return F.coalesce(F.col(f"{column}.status").isin(*FINISHED_STATUSES), F.lit(False))

    same_score = F.lit(True)
    for goals in ("home_goals", "away_goals"):
        same_score = same_score & F.col(f"state.{goals}").eqNullSafe(F.col(f"before.state.{goals}"))
    return dated.select(
        "fixture_id", "valid_from", F.col("next.valid_from").alias("valid_to"), *[f"state.{c}" for c in STATE],
        (final("state") & final("before.state") & ~same_score).alias("corrected"))
