"""A blocked Bloom filter: tells which rows may have a key that is in a list, without moving the list.

A hash picks one block, and all bits of a key lie in that block. A row whose bits are not all set is
certainly not listed. Some others pass too, so an exact join has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most blocks that are sent to all tasks (8 MB).
MOST_SENT = 1 << 18
KEYS_PER_BLOCK = 16
WORDS = 4


def _block_and_bits(key: str, blocks: int) -> list[Column]:
    """The block of a key, and two bits in each of the block's words."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(64)).cast("int"))
            for seed in range(2 * WORDS)]
    return [F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"),
            *[bits[i].bitwiseOR(bits[WORDS + i]).alias(f"bits_{i}") for i in range(WORDS)]]


def _marked(rows: DataFrame, keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """``rows`` with ``_listed``: false only if the key is certainly not listed."""
    bloom = (keys.select(*_block_and_bits(key, blocks)).groupBy("block")
             .agg(*[F.bit_or(f"bits_{i}").alias(f"word_{i}") for i in range(WORDS)]))
    set_bits = " and ".join(f"word_{i} & bits_{i} = bits_{i}" for i in range(WORDS))
    return (rows.select("*", *_block_and_bits(key, blocks)).join(F.broadcast(bloom) if blocks <= MOST_SENT else bloom, "block", "left")
            .select(*rows.columns, F.expr(f"coalesce({set_bits}, false)").alias("_listed")))


def maybe_listed(rows: DataFrame, keys: DataFrame, key: str, move_rows: bool = True) -> DataFrame:
    """``rows`` without most of those whose ``key`` is null or not among the distinct ones of ``keys``.

    The filter grows with the list. Up to 4 million keys it is sent to the rows. A larger one is joined block by
    block, which moves the rows; without ``move_rows`` all rows are returned then.
    """
    blocks = max(1, -(-keys.count() // KEYS_PER_BLOCK))
    if blocks > MOST_SENT and not move_rows:
        return rows
    return _marked(rows.where(F.col(key).isNotNull()), keys, key, blocks).where("_listed").drop("_listed")


def not_listed(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not among the distinct ones of ``keys``, exactly. Up to 4 million keys, only rows that
    may be listed are moved."""
    blocks = max(1, -(-keys.count() // KEYS_PER_BLOCK))
    if blocks > MOST_SENT:
        return rows.join(keys, key, "left_anti")
    marked = _marked(rows, keys, key, blocks)
    return marked.where("NOT _listed").unionByName(marked.where("_listed").join(keys, key, "left_anti").select(marked.columns)).drop("_listed")
