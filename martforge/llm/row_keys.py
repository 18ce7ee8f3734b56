"""A key for each row of a table whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import write_intermediate


def with_row_keys(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``_row``, a whole number that no two rows share and no row lacks.

    It is the id of all rows whose id is their own. The few others get a hash of their content and, for equal
    rows, their number. So keys don't depend on how rows are stored, and one repeated id changes no other key.
    """
    repeated = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count("*").alias("n")).where("n > 1").select(id_col)
    repeated = write_intermediate(repeated, "repeated-ids")
    if repeated.isEmpty() and docs.where(F.col(id_col).isNull()).isEmpty():
        return docs.withColumn("_row", F.col(id_col))
    own = docs.where(F.col(id_col).isNotNull()).join(repeated, id_col, "left_anti").select(docs.columns).withColumn("_row", F.col(id_col))
    others = docs.where(F.col(id_col).isNull()).unionByName(docs.join(repeated, id_col, "left_semi").select(docs.columns))
    others = others.withColumn("_print", F.xxhash64(*docs.columns))
    copy = F.row_number().over(Window.partitionBy("_print").orderBy("_print"))
    return own.unionByName(others.withColumn("_row", F.xxhash64("_print", copy)).drop("_print"))
