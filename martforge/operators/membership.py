"""Semi joins, orphan checks, backfills and reference repairs with SQL ``NOT IN`` semantics.

``k NOT IN (S)`` is TRUE when S is empty; otherwise TRUE only when k is not NULL, S holds
no NULL and nothing in S equals k. A ``left_anti`` join differs in both NULL cases, and
Spark's own null-aware anti join broadcasts S whatever its size. Here S is reduced to a
one-row summary (is it empty, does it hold a NULL) evaluated as a scalar subquery, and the
membership test itself is an ordinary shuffle or broadcast join chosen at run time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_summary(parent: DataFrame, key: str) -> tuple[Column, Column]:
    """Scalar columns ``(is_empty, has_null)`` of ``parent[key]``."""
    stats = parent.agg(F.struct(
        (F.count(F.lit(1)) == 0).alias("is_empty"),
        F.coalesce(F.max(F.col(key).isNull()), F.lit(False)).alias("has_null"),
    ).alias("s")).scalar()
    return stats.getField("is_empty"), stats.getField("has_null")


def _parent_keys(parent: DataFrame, key: str) -> DataFrame:
    return parent.select(F.col(key).alias("__pk")).where(F.col("__pk").isNotNull())


def matching(df: DataFrame, other: DataFrame, key: str, other_key: str) -> DataFrame:
    """Rows of ``df`` whose key equals some ``other_key`` (``IN``/``EXISTS``); NULL matches nothing."""
    return df.join(_parent_keys(other, other_key), F.col(key) == F.col("__pk"), "left_semi")


# NULL keys never match, but a hash-partitioned join would still send them all to one
# task; they are spread over this many extra partitions by a hash of the whole row.
NULL_KEY_SPREAD = 64


def mark_members(child: DataFrame, parent: DataFrame, key: str, parent_key: str,
                 flag: str = "__hit") -> DataFrame:
    """``child`` plus a boolean ``flag``: does its key equal some non-NULL parent key?

    One left join against the distinct parent keys (so child rows are never multiplied).
    The join also matches on a salt that is 0 for every parent key and for non-NULL child
    keys, and spreads NULL child keys over ``NULL_KEY_SPREAD`` partitions.
    """
    keys = (_parent_keys(parent, parent_key).distinct()
            .select("__pk", F.lit(0).alias("__ps"), F.lit(True).alias("__m")))
    row_hash = F.xxhash64(*[F.col(c) for c in child.columns])
    salted = child.withColumn(
        "__cs", F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(NULL_KEY_SPREAD)) + 1)
        .otherwise(F.lit(0)))
    joined = salted.join(keys, (F.col(key) == F.col("__pk")) & (F.col("__cs") == F.col("__ps")),
                         "left")
    return joined.select(*[F.col(c) for c in child.columns],
                         F.col("__m").isNotNull().alias(flag))


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str,
            null_aware: bool = True) -> DataFrame:
    """Rows of ``child`` whose key is ``NOT IN`` the parent keys; repeats are kept.

    With ``null_aware=False`` this is ``NOT EXISTS``: rows with no equal parent key,
    NULL keys included, whatever the parent holds.
    """
    marked = mark_members(child, parent, key, parent_key)
    missing = ~F.col("__hit")
    if null_aware:
        is_empty, has_null = set_summary(parent, parent_key)
        missing = missing & (is_empty | (F.col(key).isNotNull() & ~has_null))
    return marked.where(missing).drop("__hit")


def delete_orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str,
                   null_aware: bool = True) -> DataFrame:
    """``DELETE FROM child WHERE key NOT IN (SELECT parent_key FROM parent)``.

    Rows go only where ``NOT IN`` is TRUE: a NULL key survives unless the parent is empty,
    and a NULL among the parent keys keeps every row. With ``null_aware=False`` only rows
    with a matching parent key stay.
    """
    marked = mark_members(child, parent, key, parent_key)
    keep = F.col("__hit")
    if null_aware:
        is_empty, has_null = set_summary(parent, parent_key)
        keep = keep | has_null | (F.col(key).isNull() & ~is_empty)
    return marked.where(keep).drop("__hit")


def backfill_rows(child: DataFrame, parent: DataFrame, column_map: Mapping[str, str],
                  key: str, parent_key: str, distinct: bool = True,
                  null_aware: bool = True) -> DataFrame:
    """Rows that ``INSERT INTO parent (...) SELECT [DISTINCT] ... FROM child WHERE key NOT IN
    (SELECT parent_key FROM parent)`` appends, already in the parent's column names."""
    cols = list(column_map)
    rows = child.select(*cols)
    if distinct:
        rows = rows.distinct()
    missing = orphans(rows, parent, key, parent_key, null_aware=null_aware)
    return missing.select(*[F.col(src).alias(dst) for src, dst in column_map.items()])


def append_rows(parent: DataFrame, rows: DataFrame) -> DataFrame:
    """Bag union in the parent's schema; parent columns the rows lack become NULL."""
    types = {f.name: f.dataType for f in parent.schema.fields}
    rows = rows.select(*[F.col(c).cast(types[c]).alias(c) for c in rows.columns])
    return parent.unionByName(rows, allowMissingColumns=True).select(*parent.columns)


def reconcile(target: DataFrame, source: DataFrame, key: str, source_key: str,
              value: str, source_value: str, on_conflict: str = "error") -> DataFrame:
    """Overwrite ``target.value`` from ``source`` where the source spelling is unknown.

    *Known* is the set of target values at keys that also occur in ``source`` (one global
    set). A key's candidates are the distinct non-NULL source values at that key that are
    ``NOT IN`` Known. Target rows at a key with one candidate take it. With several,
    ``on_conflict="error"`` fails the query and ``"min"`` takes the smallest by code point.
    Every step reads the tables as they were before the update.
    """
    if on_conflict not in ("error", "min"):
        raise ValueError("on_conflict must be 'error' or 'min'")
    known = matching(target, source, key, source_key).select(F.col(value).alias("__known"))
    candidates = (source.select(F.col(source_key).alias("__key"), F.col(source_value).alias("__cand"))
                  .where(F.col("__cand").isNotNull() & F.col("__key").isNotNull())
                  .distinct())
    candidates = orphans(candidates, known, "__cand", "__known")
    picked = candidates.groupBy("__key").agg(F.min("__cand").alias("__min"),
                                             F.count(F.lit(1)).alias("__n"))
    repairs = picked.select("__key", F.col("__min").alias("__new"))
    joined = target.join(repairs, F.col(key) == F.col("__key"), "left")
    repaired = F.coalesce(F.col("__new"), F.col(value))
    if on_conflict == "error":
        worst = picked.agg(F.struct(F.max("__n").alias("n"),
                                    F.min(F.when(F.col("__n") > 1, F.col("__key"))).alias("key"))
                           ).scalar()
        # in a filter, the check also runs for readers that don't need the repaired column
        joined = joined.where(F.when(F.coalesce(worst.getField("n"), F.lit(0)) > 1, F.raise_error(F.concat(
            F.lit("several candidate values for key "), F.coalesce(worst.getField("key"), F.lit("?")))
        ).cast("boolean")).otherwise(F.lit(True)))
    return joined.select(*[repaired.alias(c) if c == value else F.col(c) for c in target.columns])
