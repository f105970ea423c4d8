"""Rows in ascending id order over evenly filled partitions."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_id_order(df: DataFrame, id_col: str, ties: tuple[str, ...] = (), follower: bool = False) -> DataFrame:
    """``df`` sorted by id over one partition per id range, with its ``_range`` number.

    There are as many ranges as shuffle partitions, cut at quantiles of the
    ids, so only the ids are read before the one shuffle.  Rows without an id
    come first; equal ids are ordered by ``ties`` and share a range.  With
    ``follower``, each range ends with a copy of the row that follows its
    last one (after the very last comes the very first), marked ``_copy``.
    """
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.col(id_col).cast("double")
    ids = df.select(number.alias("_number")).filter("_number is not null")
    cuts = ids.approxQuantile("_number", [i / count for i in range(1, count)], 1 / (8 * count))
    edges = [-float("inf"), *sorted({*cuts} or {0.0}), float("inf")]
    keyed = Bucketizer(splits=edges, inputCol="_number", outputCol="_range", handleInvalid="keep").transform(
        df.withColumn("_number", number)).drop("_number").withColumn(
        "_range", F.when(F.col(id_col).isNull(), 0).otherwise(F.col("_range").cast("int")))
    order = ["_range", id_col, *ties]
    if follower:
        # One row per range: the smallest id in it.
        heads = sorted((r for r in keyed.groupBy("_range").agg(
            F.min(F.coalesce(F.col(id_col), F.lit(-(2**63)))).alias("head")).collect()))
        places = [(r.head, heads[i - 1]._range) for i, r in enumerate(heads)]
        heads = df.sparkSession.createDataFrame(places, "_head bigint, _before int")
        keyed = keyed.join(F.broadcast(heads), F.coalesce(F.col(id_col), F.lit(-(2**63))) == F.col("_head"), "left")
        keyed = keyed.withColumn("_place", F.explode(F.when(F.col("_before").isNull(), F.array(
            F.struct(F.col("_range"), F.lit(False).alias("_copy")))).otherwise(F.array(
                F.struct(F.col("_range"), F.lit(False).alias("_copy")),
                F.struct(F.col("_before").alias("_range"), F.lit(True).alias("_copy"))))))
        keyed = keyed.drop("_range", "_before", "_head").select("*", "_place.*").drop("_place")
        order.insert(1, "_copy")
    return keyed.repartitionById(len(edges) - 1, F.col("_range")).sortWithinPartitions(*order)
