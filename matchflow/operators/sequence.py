"""Dense numbering of rows in a total order, globally or within groups.

A window without ``PARTITION BY`` runs in one task, and a window partitioned
by a hot key (a team that plays a third of all matches) runs that key in one
task.  Instead the rows are range-partitioned on ``group + order`` keys, so a
hot group spreads over many tasks; each task counts its rows, a small table
of per-partition counts gives running offsets, and every row adds its
position inside its partition.  The ranged rows are written once to the
shared folder so that counting and numbering read exactly the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.joins import join_lookup
from matchflow.session import stage_table


def _count(partitions: int | None) -> tuple[int, ...]:
    # Without an explicit count, adaptive execution sizes the range partitions.
    return (partitions,) if partitions else ()

ColumnOrName = Column | str


def dense_sequence(df: DataFrame, order_by: Sequence[ColumnOrName],
                   partition_by: Sequence[str] = (), name: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n within each ``partition_by`` group in ``order_by`` order.

    Rows equal in every key take consecutive numbers in any order.  Group
    keys compare null-safely.
    """
    # A last key that differs per row lets the range split even a run of
    # identical rows (a group of copies) over several partitions.
    keys = [*partition_by, *order_by, "_tie"]
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*_count(partitions), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    ranged = stage_table(ranged, "sequence")
    groups = list(partition_by)
    counts = ranged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *groups, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Without groups the lookup has one row per range partition.
    numbered = join_lookup(ranged, offsets, ["_part", *groups], bounded=not groups)
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    ).drop("_part", "_row", "_first", "_offset", "_tie")
