"""Audits: queries that return offending rows and change nothing.

Each audit returns a frame; the caller decides whether to count it, save it or fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.grouping import number_rows, ordered_positions


def duplicate_keys(df: DataFrame, key: str, count_name: str = "n") -> DataFrame:
    """Non-NULL key values held by more than one row, with their row counts."""
    return (df.groupBy(key).agg(F.count(F.col(key)).alias(count_name))
            .where(F.col(count_name) > 1))


def multi_valued(df: DataFrame, key: str, value: str, count_name: str = "n") -> DataFrame:
    """Keys (NULL one group) with more than one distinct non-NULL value, and that count."""
    return (df.groupBy(key).agg(F.count_distinct(F.col(value)).alias(count_name))
            .where(F.col(count_name) > 1))


def outside_domain(df: DataFrame, column: str, allowed: Sequence[int],
                   include_null: bool = False) -> DataFrame:
    """Rows whose code is outside ``allowed``: ``WHERE c NOT IN (...)``.

    SQL's test is unknown for a NULL code, so NULL codes are reported only with
    ``include_null=True``.
    """
    cond = ~F.col(column).isin(list(allowed))
    if include_null:
        cond = F.col(column).isNull() | cond
    return df.where(F.coalesce(cond, F.lit(False)))


#: Column that says for how many rows a row stands.
STANDS_FOR = "stands_for"


def excess_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each group of several rows once, standing for all but its first row, for audits that only count:
    no row is numbered, so a hot group costs one counter per task."""
    return (df.groupBy(*keys).agg((F.count(F.lit(1)) - 1).alias(STANDS_FOR)).where(F.col(STANDS_FOR) > 0))


def duplicate_rows(df: DataFrame, keys: Sequence[str], name: str = "rn") -> DataFrame:
    """Every row after the first of each key group, with its row number (2..k)."""
    return number_rows(df, keys, name).where(F.col(name) > 1)


def sorted_keys(df: DataFrame, key: str, name: str = "position") -> DataFrame:
    """The key column in ascending order, NULLs first, with each row's 1-based position."""
    return ordered_positions(df.select(key), [F.col(key).asc_nulls_first()], name)
