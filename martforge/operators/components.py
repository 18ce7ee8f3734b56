"""Connected components of a graph that is stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import write_intermediate


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two id columns ``a`` and ``b``), where a
    component is named by its smallest node.

    Every node is repeatedly hooked to the smallest node it knows of, first for its larger and
    then for its smaller neighbours, which turns each component into a star in a number of
    rounds that grows with the logarithm of its size. Only minima are aggregated, so a node
    with very many neighbours is combined before the shuffle. Each round is written to shared
    storage, which cuts the lineage. Nodes without edges don't appear.
    """
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        edges = write_intermediate(
            joined.select("u", F.col("m").alias("v"))
            .unionByName(joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(),
            "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
