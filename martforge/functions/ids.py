"""Identifier clean-up expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTE = '"'


def strip_quotes_expr(col: str | Column) -> Column:
    """Remove every double-quote character wherever it stands; spaces stay, NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(QUOTE), F.lit(""))


def strip_quotes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip double quotes from the given ID columns, in place and keeping column order."""
    return df.withColumns({c: strip_quotes_expr(c) for c in columns})


def blank_expr(col: str | Column) -> Column:
    """TRUE when the value is NULL, empty or made only of spaces (U+0020)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.rtrim(c) == F.lit(""))
