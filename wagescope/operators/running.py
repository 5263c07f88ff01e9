"""Running totals over sorted values, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed


def running_totals(values: DataFrame, groups: list[str], order: str, weight: str) -> DataFrame:
    """``values`` with ``at_most``, the group's ``weight`` up to and including this value, and ``total``.

    Each (group, value) must stand in one row, and groups must not be null. The rows are cut into
    ranges of the sorted values, so one group may span many tasks: each sums up its own
    range, and the sum of the ranges before it is carried over. Only one row per range and
    group meets in one place. The ranges are stored once, because their borders are sampled.
    """
    ranged = checkpointed(values.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()))
    sums = ranged.groupBy(*groups, "_range").agg(F.sum(weight).alias("_sum"))
    carried = sums.select(
        *groups, "_range", (F.sum("_sum").over(Window.partitionBy(*groups).orderBy("_range")) - F.col("_sum")).alias("_before"),
        F.sum("_sum").over(Window.partitionBy(*groups)).alias("total"))
    inside = Window.partitionBy(*groups, "_range").orderBy(order)
    return (ranged.withColumn("_inside", F.sum(weight).over(inside)).join(carried, [*groups, "_range"])
            .withColumn("at_most", F.col("_before") + F.col("_inside")).drop("_range", "_before", "_inside"))
