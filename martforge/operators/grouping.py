"""Grouping operators: collapsing repeats, keeping one row per key, numbering rows.

All of them are written so that a single hot key (for example every row with a NULL ID)
never has to fit in one task: one-row-per-key uses a combinable aggregate, and row
numbering splits each group by a hash of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import write_intermediate

# Pieces that a group is split into when its rows are numbered.
GROUP_PIECES = 64


def collapse(df: DataFrame, keys: Sequence[str], counted: str, name: str) -> DataFrame:
    """``GROUP BY keys`` with ``COUNT(counted) AS name``: NULL ``counted`` values count 0.

    Other columns are dropped; NULL keys group together. The count is combined map-side,
    so repeated rows cost nothing to shuffle.
    """
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias(name))


def _rest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None) -> list[str]:
    first = list(order_by or [])
    return first + [c for c in df.columns if c not in keys and c not in first]


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key; all NULL keys form one group.

    The survivor is the group's smallest row by ``order_by`` and then by every other
    column in schema order, ascending with NULLs first, so the result is deterministic.
    It is computed as ``min(struct(...))`` per key, which Spark combines map-side: a key
    held by a third of all rows still arrives at the final aggregate as one row per task.
    """
    rest = _rest(df, keys, order_by)
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("__row"))
    return picked.select(*[F.col(c) for c in keys],
                         *[F.col("__row").getField(c).alias(c) for c in rest]).select(*df.columns)


def number_rows(df: DataFrame, keys: Sequence[str], name: str = "rn",
                order_by: Sequence[str] | None = None) -> DataFrame:
    """Number the rows of each key group 1..k (NULL keys form one group).

    Equivalent to ``row_number() OVER (PARTITION BY keys ORDER BY ...)`` except that
    rows are ordered by piece first: each group is split into ``GROUP_PIECES`` by a hash of
    the whole row and numbered there, then shifted by the sizes of the earlier pieces. A hot
    group is therefore numbered by many tasks. The piece depends on the row alone, so it is
    the same however Spark lays out the shuffles.
    """
    rest = _rest(df, keys, order_by)
    tagged = (df.withColumn("__g", F.struct(*[F.col(k) for k in keys]))
              .withColumn("__p", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(GROUP_PIECES))))
    local_w = Window.partitionBy("__g", "__p").orderBy(*[F.col(c).asc_nulls_first() for c in rest])
    local = tagged.withColumn("__l", F.row_number().over(local_w))
    sizes = tagged.groupBy("__g", "__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__o", F.sum("__n").over(Window.partitionBy("__g").orderBy("__p")) - F.col("__n")
    ).select("__g", "__p", "__o")
    numbered = local.join(offsets, ["__g", "__p"], "inner")
    return numbered.select(*df.columns, (F.col("__o") + F.col("__l")).cast("int").alias(name))


def ordered_positions(df: DataFrame, order_by: Sequence[Column], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Attach the 1-based place of each row in a global sort, without a one-task window.

    Rows are range-partitioned by the sort key, numbered inside their range, and shifted
    by the row counts of the earlier ranges (a table with one row per range). The ranges
    are drawn from a sample, so they are stored once and both steps read the same ones.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = write_intermediate(
        df.repartitionByRange(n, *order_by).withColumn("__p", F.spark_partition_id()), "ranges")
    local = ranged.withColumn("__l", F.row_number().over(Window.partitionBy("__p").orderBy(*order_by)))
    sizes = ranged.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__o", F.sum("__n").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__p", F.coalesce(F.col("__o"), F.lit(0)).alias("__o"))
    return (local.join(F.broadcast(offsets), "__p")
            .select((F.col("__o") + F.col("__l")).cast("long").alias(name), *df.columns))


def delete_first_n(df: DataFrame, order_by: Sequence[Column], n: int, row_key: str) -> DataFrame:
    """Delete the first ``n`` rows of ``df`` in the given order (``DELETE TOP (n)``).

    ``row_key`` must identify rows (NULL counts as one value). The first rows are found
    with a top-n (each task keeps only n candidates), so the removed set is at most n
    rows and can safely be broadcast to the anti join. Ties are broken by every column.
    """
    if n <= 0:
        return df
    tiebreak = [F.col(c).asc_nulls_first() for c in df.columns]
    firsts = df.orderBy(*order_by, *tiebreak).limit(n).select(F.col(row_key).alias("__k"))
    return df.join(F.broadcast(firsts), F.col(row_key).eqNullSafe(F.col("__k")), "left_anti")
