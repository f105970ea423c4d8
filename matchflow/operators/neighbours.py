"""The row before or after each row of its group, skew-safe.

``lag`` and ``lead`` over a window per group put a hot group in one task.
Here rows are range-partitioned on ``group + order``, so a group with
millions of rows spreads over many tasks; a window inside each range finds
all neighbours but those across its border, which come from a table with
one row per range.  Where every group is known to fit in a task, a window per
group does, and rows that lie together by group already are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.session import stage_table


def largest_group(df: DataFrame, by: Sequence[str]) -> int:
    """How many rows the largest group of ``df`` has."""
    return df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def with_neighbour(df: DataFrame, columns: Sequence[str], order_by: Sequence[str], partition_by: Sequence[str],
                   name: str, ahead: bool = False, partitions: int | None = None, small_groups: bool = False) -> DataFrame:
    """Add ``name``: a struct of ``columns`` of the row before (``ahead``: after) in its group.

    It is null on a group's first (last) row.  Rows of a group must differ in
    ``order_by``.  Groups compare null-safely.  ``small_groups`` declares that
    each group fits in one task.
    """
    value, group = F.struct(*columns), F.struct(*partition_by)
    pick, beyond = (F.min_by, F.lead) if ahead else (F.max_by, F.lag)
    if small_groups:
        return df.withColumn(name, beyond(value).over(Window.partitionBy(*partition_by).orderBy(*order_by)))
    keys = [*partition_by, *order_by]
    # Without an explicit count, adaptive execution sizes the range partitions.
    count = (partitions,) if partitions else ()
    ranged = stage_table(df.repartitionByRange(*count, *keys).withColumn("_part", F.spark_partition_id()), "neighbours")
    borders = ranged.groupBy("_part").agg(pick(F.struct(value.alias("value"), group.alias("group")), F.struct(*keys)).alias("border"))
    # One row per range partition.
    across = borders.select("_part", beyond("border").over(Window.orderBy("_part")).alias("_border"))
    within = Window.partitionBy("_part", *partition_by).orderBy(*order_by)
    local = ranged.withColumn("_near", beyond(value).over(within))
    found = F.when(F.col("_near").isNotNull(), F.col("_near")).when(
        F.col("_border.group").eqNullSafe(group), F.col("_border.value"))
    return local.join(F.broadcast(across), "_part", "left").withColumn(name, found).drop("_part", "_near", "_border")
