"""Drift of columns: how far each group's distribution lies from a reference distribution.

The distance is the area between the two cumulative distribution functions, computed exactly
and without a task per column or group. Rows are first counted per distinct value, with one
count for the reference and one for each group, so that all groups share one pass over the
values in order. The values are range partitioned; each partition starts from the totals of
those before it and ends at the first value of the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkyard.session import job_dir


def distribution_distances(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The area between the distributions of every group and of the reference.

    ``rows`` has ``column_name``, ``value`` (double) and ``side``: a name from ``groups``, or NULL
    for the reference. NULL and NaN values are left out. Returns ``column_name, side, distance``
    for each column with values; the distance is NULL where the group or the reference has none.
    """
    spark = rows.sparkSession
    sides = range(len(groups) + 1)
    present = rows.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = present.groupBy("column_name", "value").agg(
        F.count_if(F.col("side").isNull()).alias("n0"),
        *[F.count_if(F.col("side") == g).alias(f"n{i + 1}") for i, g in enumerate(groups)])
    path = job_dir(spark, "value-counts")
    counts.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)

    # One row per column and partition: what lies before it, and where the next one begins.
    parts = counts.groupBy("column_name", "part").agg(
        F.min("value").alias("start"), *[F.sum(f"n{i}").alias(f"s{i}") for i in sides])
    in_order = Window.partitionBy("column_name").orderBy("part")
    earlier, whole = in_order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("column_name")
    parts = parts.select("column_name", "part", F.lead("start").over(in_order).alias("next_start"),
                         *[F.coalesce(F.sum(f"s{i}").over(earlier), F.lit(0)).alias(f"before{i}") for i in sides],
                         *[F.sum(f"s{i}").over(whole).alias(f"total{i}") for i in sides])

    local = Window.partitionBy("column_name", "part").orderBy("value")
    so_far = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = counts.select("column_name", "part", "value", F.lead("value").over(local).alias("next_value"),
                          *[F.sum(f"n{i}").over(so_far).alias(f"c{i}") for i in sides]).join(parts, ["column_name", "part"])
    width = F.coalesce("next_value", "next_start", "value") - F.col("value")
    share = [F.try_divide(F.col(f"before{i}") + F.col(f"c{i}"), F.col(f"total{i}")) for i in sides]
    areas = steps.groupBy("column_name").agg(
        *[F.sum(F.abs(share[i + 1] - share[0]) * width).alias(f"a{i}") for i in range(len(groups))])
    return areas.select("column_name", F.explode(F.array(*[
        F.struct(F.lit(g).alias("side"), F.col(f"a{i}").alias("distance")) for i, g in enumerate(groups)])).alias("d")
    ).select("column_name", "d.side", "d.distance")
