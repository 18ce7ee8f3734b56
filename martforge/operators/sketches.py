"""Approximate statistics for sizing and skew detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Theta sketches with 2^14 nominal entries: exact below 16,384 distinct values, and a
# relative standard error of about 0.8% above, so 5% is more than six standard errors.
LG_NOMINAL_ENTRIES = 14


def distinct_estimate(value: str, lg_nominal_entries: int = LG_NOMINAL_ENTRIES) -> Column:
    """Aggregate: the estimated number of distinct non-NULL values of a column.

    Each task builds one small theta sketch per group and only sketches are shuffled, so the
    cost does not depend on how many rows or distinct values a group holds. Sketches skip the
    empty string, which is therefore counted apart.
    """
    empty = F.coalesce(F.max((F.col(value).cast("string") == "").cast("int")), F.lit(0))
    return (F.theta_sketch_estimate(F.theta_sketch_agg(F.col(value), lg_nominal_entries)) + empty).cast("double")


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str = "share") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows (NULL keys are not reported).

    Counts are combined map-side, so a key holding a third of the rows shuffles one
    partial count per task; the total comes from a scalar subquery over the same scan.
    """
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__c"))
    return (counts.select(key, (F.col("__c") / total).cast("double").alias(name))
            .where(F.col(name) >= F.lit(min_share)))
