"""Text expressions for names that people typed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_name(name: str) -> Column:
    """The name in lower case, without accents, and with single spaces between its words only; NULL becomes empty.

    Accents are split off by the Unicode library that Spark ships for its collations, so no Python worker is needed.
    """
    text = F.lower(F.coalesce(F.col(name), F.lit("")))
    split = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False))
    return F.trim(F.regexp_replace(F.regexp_replace(split, r"\p{M}+", ""), r"(?U)\s+", " "))
