"""Row-level deletes and projections with SQL's three-valued logic made explicit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import matches_any
from martforge.functions.ids import blank_expr


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE ... WHERE condition``: a row goes only when the condition is TRUE.

    A plain ``where(~condition)`` would also drop rows where the condition is NULL.
    """
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_matching(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Delete rows whose text in ``column`` matches any pattern; NULL text stays."""
    return delete_where(df, matches_any(column, list(patterns)))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Delete rows where any of ``columns`` is NULL, empty or only spaces."""
    cond = None
    for c in columns:
        cond = blank_expr(c) if cond is None else (cond | blank_expr(c))
    return df.where(~cond)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``; NULLs count as equal."""
    return df.select(*columns).distinct()
