"""Whole-number vectors in tables, and joins of two such tables block by block."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import write_intermediate

#: Components that one block holds, so memory doesn't grow with the tables or the vectors.
BLOCK_COMPONENTS = 1 << 22
#: Blocks of rows that are made where each has enough rows, to keep more cores busy.
BLOCKS, LEAST_ROWS = 32, 2048


def scaled(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024, keep: Sequence[str] = ()) -> DataFrame:
    """``id``, the columns to ``keep`` and ``vector`` with each component x turned into floor(``scale`` * x);
    vectors that are null or hold null or non-finite components are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).alias("id"), *keep, F.transform(vector_col, lambda x: F.floor(scale * x.cast("double"))).alias("vector"))


def stored_once(vectors: DataFrame, columns: Sequence[str] = ("vector",)) -> DataFrame:
    """The rows without nulls in ``id``, ``columns`` or the vector, written once as they are read several
    times. Of rows with the same id, only the smallest stays."""
    given = " and ".join(f"{c} is not null" for c in ("id", *columns))
    rows = vectors.select(F.col("id").cast("long"), *columns).where(f"{given} and not exists(vector, x -> x is null)")
    first = rows.groupBy("id").agg(F.min(F.struct(*columns)).alias("row"))
    return write_intermediate(first.select("id", "row.*"), "vectors")


def list_matrix(vectors: pa.ChunkedArray, length: int) -> np.ndarray:
    """One row per list, filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), length), np.int64)
    out[np.arange(length) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def in_blocks(queries: DataFrame, rows: DataFrame, columns: Sequence[str], find: Callable) -> DataFrame:
    """What ``find(query block, row block, length of the longest vector)`` yields for all pairs of blocks: tuples
    of arrays, one for each of the whole-number ``columns``.

    A block is a pyarrow table with a bounded number of components. Both inputs have an ``id`` and a ``vector``.
    """
    size = lambda df: df.agg(F.count("*"), F.max(F.size("vector"))).first()
    (n_queries, width), (n_rows, other_width) = size(queries), size(rows)
    length = max(width or 1, other_width or 1)
    most = max(1, BLOCK_COMPONENTS // length)
    x_blocks = max(1, -(-n_queries // most))
    y_blocks = max(1, -(-n_rows // most), min(BLOCKS, n_rows // LEAST_ROWS))

    def pair(block: pa.Table, others: pa.Table) -> pa.Table:
        found = list(find(block, others, length)) if block.num_rows and others.num_rows else []
        return pa.table(dict(zip(columns, [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * len(columns))))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.withColumn("x", own(x_blocks)).select("*", every(y_blocks).alias("y"))
    right = rows.withColumn("y", own(y_blocks)).select("*", every(x_blocks).alias("x"))
    return left.groupBy("x", "y").cogroup(right.groupBy("x", "y")).applyInArrow(pair, ", ".join(f"{c} bigint" for c in columns))
