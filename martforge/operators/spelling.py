"""Names that differ in a single character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_apart(names: DataFrame, name: str) -> DataFrame:
    """All pairs (``a`` < ``b``) of the distinct values of ``name`` that one inserted, deleted or replaced character
    (code point) turns into each other.

    Each name is written down without each of its characters in turn. Two names of one length that are equal without
    the same character differ only in it, and a name that equals another one without a character lacks only that. So
    names meet by plain equality, and hardly any pair meets that isn't a result. Hashes stand for the shortened names.
    """
    names = names.select(F.col(name).alias("a")).where("a IS NOT NULL").distinct()
    places = F.explode(F.when(F.length("a") > 0, F.sequence(F.lit(1), F.length("a"))).otherwise(F.array().cast("array<int>")))
    before, after = "substring(a, 1, place - 1)", "substring(a, place + 1)"
    shorter = names.select("a", places.alias("place")).selectExpr("a", "place", f"{before} AS head", f"{after} AS tail")
    shorter = shorter.select("a", "place", F.xxhash64(F.concat("head", "tail")).alias("rest"))
    other = shorter.withColumnRenamed("a", "b")
    rest = lambda text: F.concat(F.expr(before.replace("(a,", f"({text},")), F.expr(after.replace("(a,", f"({text},")))
    replaced = shorter.join(other, ["place", "rest"]).where((F.col("a") < F.col("b")) & (rest("a") == rest("b"))).select("a", "b")
    whole = names.select(F.col("a").alias("b"), F.xxhash64("a").alias("rest"))
    inserted = shorter.join(whole, "rest").where(rest("a") == F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return replaced.unionByName(inserted.distinct())
