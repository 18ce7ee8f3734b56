"""Date expressions: junk-date tests on text, strict parsing and calendar attributes."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text tests that mark a review creation date as junk (Java regular expressions).
CREATION_DATE_JUNK: tuple[str, ...] = (
    r"\A *\z",        # empty or only spaces
    r"[xX]",          # contains an x
    r"\A[A-Za-z]",    # starts with a letter
    r'\A[" ]',        # starts with a double quote or a space
    r'\A["0]',        # starts with a double quote or 0
    r"[^0]\z",        # ends in anything but 0
)

# Text tests that mark a review answer time as junk (Java regular expressions).
ANSWER_TIME_JUNK: tuple[str, ...] = (
    r"\A *\z",        # empty or only spaces
    r"\A[A-Za-z]",    # starts with a letter
    r'\A[" ]',        # starts with a double quote or a space
    r'\A[",]',        # starts with a double quote or a comma
    r"[^0-9]\z",      # ends in a non-digit
)

DATETIME_TEXT = r"\A(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"


def matches_any(col: str | Column, patterns: tuple[str, ...] | list[str]) -> Column:
    """TRUE when the text matches any pattern; NULL when the text is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return reduce(lambda a, b: a | b, [c.rlike(p) for p in patterns])


def parse_datetime_text(col: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to a timestamp without time zone.

    Only a whole text of exactly that form naming a real date and time parses; anything
    else, NULL included, gives NULL and never an error. The result does not depend on the
    session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    part = [F.regexp_extract(c, DATETIME_TEXT, i).cast("int") for i in range(1, 7)]
    parsed = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4],
                                      part[5].cast("decimal(16,6)"))
    return F.when(c.rlike(DATETIME_TEXT), parsed).cast("timestamp_ntz")


def date_series(spark: SparkSession, start: dt.date | str, end: dt.date | str,
                column: str = "date_full") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when start > end."""
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = (end_d - start_d).days + 1
    return (spark.range(0, max(days, 0), numPartitions=1)
            .select(F.date_add(F.lit(start_d), F.col("id").cast("int")).alias(column)))


def date_key_expr(col: str | Column) -> Column:
    """Integer key ``yyyyMMdd`` of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def calendar_columns(col: str | Column) -> dict[str, Column]:
    """Calendar attributes of a date: ISO text, year, quarter, month, day, weekday
    number (Sunday 1 to Saturday 7) and English day and month names."""
    c = F.col(col) if isinstance(col, str) else col
    return {
        "iso_date": F.date_format(c, "yyyy-MM-dd"),
        "year": F.year(c),
        "quarter": F.quarter(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "day_of_week": F.dayofweek(c),
        "day_name": F.date_format(c, "EEEE"),
        "month_name": F.date_format(c, "MMMM"),
    }


def with_calendar(df: DataFrame, column: str) -> DataFrame:
    """Add the calendar attributes of a date column."""
    return df.withColumns(calendar_columns(column))
