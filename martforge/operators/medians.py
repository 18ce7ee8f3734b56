"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import write_intermediate


def group_medians(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Per ``key`` the median of each of the ``values`` (the mean of the middle two for an even count; nulls left out).

    Equal values are counted first. The distinct ones are then sorted over all partitions, and each partition adds up
    the counts of its part of a group. Those of the parts before it come from a table with one row per group and
    partition, so even a group with most of the rows is spread over many tasks.
    """
    value = F.explode(F.array(*[F.struct(F.lit(v).alias("name"), F.col(v).cast("double").alias("value")) for v in values]))
    counts = df.select(F.col(key).alias("key"), value.alias("v")).where("v.value IS NOT NULL").groupBy("key", "v.name", "v.value").agg(F.count("*").alias("n"))
    # the ranges are drawn from a sample, so they are stored once and both steps read the same ones
    ranged = write_intermediate(counts.repartitionByRange("key", "name", "value").withColumn("part", F.spark_partition_id()), "medians")
    group = ["key", "name"]
    parts = ranged.groupBy(*group, "part").agg(F.sum("n").alias("size"))
    parts = parts.select(*[F.col(c).alias(f"{c}_") for c in (*group, "part")],
                         (F.sum("size").over(Window.partitionBy(*group).orderBy("part")) - F.col("size")).alias("before"),
                         F.sum("size").over(Window.partitionBy(*group)).alias("rows"))
    same = F.col("key").eqNullSafe(F.col("key_")) & (F.col("name") == F.col("name_")) & (F.col("part") == F.col("part_"))
    so_far = Window.partitionBy(*group, "part").orderBy("value")
    placed = ranged.withColumn("upto", F.sum("n").over(so_far)).join(parts, same).withColumn("end", F.col("before") + F.col("upto"))
    # the middle rows have the places (rows - 1) / 2 and rows / 2, from 0
    holds = lambda place: (F.col("end") - F.col("n") <= place) & (place < F.col("end"))
    low, high = F.floor((F.col("rows") - 1) / 2), F.floor(F.col("rows") / 2)
    middle = placed.where(holds(low) | holds(high)).groupBy("key", "name").agg(((F.min("value") + F.max("value")) / 2).alias("median"))
    return middle.groupBy(F.col("key").alias(key)).agg(*[F.max(F.when(F.col("name") == v, F.col("median"))).alias(v) for v in values])
