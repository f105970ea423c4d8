"""Running totals in a total order, globally or within groups, skew-safe.

Like :mod:`matchflow.operators.sequence`, rows are range-partitioned on
``group + order`` keys so that a hot group spreads over many tasks; each
range partition sums its rows per group, a small table of those sums gives
the offsets, and a window inside each range partition adds the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.joins import join_lookup
from matchflow.session import stage_table


def _count(partitions: int | None) -> tuple[int, ...]:
    # Without an explicit count, adaptive execution sizes the range partitions.
    return (partitions,) if partitions else ()


def running_sums(df: DataFrame, values: Sequence[str], order_by: Sequence[str],
                 partition_by: Sequence[str] = (), prefix: str = "running_",
                 partitions: int | None = None) -> DataFrame:
    """Add ``<prefix><value>`` for each value: its sum over rows up to and
    including this one, in ``order_by`` order within each group."""
    # The per-row tie key also splits runs of identical rows.
    keys = [*partition_by, *order_by, "_tie"]
    ranged = stage_table(
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*_count(partitions), *keys).withColumn("_part", F.spark_partition_id()),
        "running")
    groups = list(partition_by)
    sums = ranged.groupBy("_part", *groups).agg(*[F.sum(v).alias(f"_s_{v}") for v in values])
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sums.select("_part", *groups, *[
        F.coalesce(F.sum(f"_s_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values])
    within = Window.partitionBy("_part", *groups).orderBy(*order_by, "_tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(v).over(within).alias(f"_l_{v}") for v in values])
    # Without groups the lookup has one row per range partition.
    joined = join_lookup(local, offsets, ["_part", *groups], bounded=not groups)
    for v in values:
        joined = joined.withColumn(f"{prefix}{v}",
                                   (F.col(f"_o_{v}") + F.col(f"_l_{v}")).cast("bigint"))
    return joined.drop("_part", "_tie", *[f"_o_{v}" for v in values],
                       *[f"_l_{v}" for v in values])


def running_sum(df: DataFrame, value: str, order_by: Sequence[str],
                partition_by: Sequence[str] = (), name: str = "running",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows up to and including this one."""
    out = running_sums(df, [value], order_by, partition_by, "_running_", partitions)
    return out.withColumnRenamed(f"_running_{value}", name)
