"""Spreading a small input over all task slots before heavy per-row work.

Large inputs arrive in many splits and need nothing.  A small file can
arrive as one or two splits, and per-row work such as JSON parsing would
then run in one or two tasks while the rest of the cluster idles; a
round-robin repartition of the (small) input fixes that cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least the default parallelism, shuffling only if it has fewer splits."""
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def deal_out(df: DataFrame) -> DataFrame:
    """``df``, read from a table, with as many rows in each task, whichever files they lie in.

    For slow per-row work on rows that a filter left in few of the table's files.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(slots, df.rdd.getNumPartitions()))
