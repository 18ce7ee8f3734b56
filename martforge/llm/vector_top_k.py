"""Exact top-k search by inner product over whole-number vectors.

Each component is a term, and its score for a query is the product of two components. As in
MaxScore, a shard knows the range of each component, so the most that each term can add is known
before any vector is read. Terms are taken in the order of these bounds. The few with the largest
bounds are essential: they are scored for every vector of the shard. The others are probed group
by group, only for vectors that can still reach the shard's k-th best score. The lists of all
shards are then merged. Scores are exact, and ties go to the smaller id.

Queries and candidates meet in blocks of bounded size, so both may be large tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.vectors import in_blocks, list_matrix, stored_once

#: Share of the summed bounds that the essential terms cover, and terms per later probe.
ESSENTIAL = 0.5
PROBED_TERMS = 8


def best_of_shard(query: np.ndarray, terms: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (and scores) of a shard that may be among the ``k`` best for ``query``: all that score as
    much as the k-th. ``terms`` has a row per component; ``low`` and ``high`` are their ranges."""
    most = np.maximum(query * low, query * high)
    spread = most - np.minimum(query * low, query * high)
    order = np.argsort(-spread, kind="stable")
    essential = int(np.searchsorted(np.cumsum(spread[order]), ESSENTIAL * spread.sum())) + 1
    rows = np.arange(terms.shape[1])
    score = query[order[:essential]] @ terms[order[:essential]]
    if len(rows) > k:
        likely = np.argpartition(-score, k - 1)[:k]
        least = (query @ terms[:, likely]).min()
    else:
        least = -np.inf
    done = essential
    while True:
        open_ = score + most[order[done:]].sum() >= least
        rows, score = rows[open_], score[open_]
        if done >= len(order):
            return rows, score
        some = order[done:done + PROBED_TERMS]
        score = score + query[some] @ terms[np.ix_(some, rows)]
        done += PROBED_TERMS


def _search(k: int):
    def search(queries: pa.Table, shard: pa.Table, length: int) -> Iterator[tuple]:
        ids, other_ids = queries["id"].to_numpy(), shard["id"].to_numpy()
        terms = np.ascontiguousarray(list_matrix(shard["vector"], length).T.astype(np.float64))
        low, high = terms.min(1), terms.max(1)
        for query_id, query in zip(ids, list_matrix(queries["vector"], length).astype(np.float64)):
            rows, score = best_of_shard(query, terms, low, high, k + 1)
            other = other_ids[rows] != query_id
            best = np.lexsort((other_ids[rows][other], -score[other]))[:k]
            yield np.full(len(best), query_id), other_ids[rows][other][best], score[other][best].astype(np.int64)

    return search


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` candidates of the highest inner product (all, if there are fewer):
    query_id, rank (from 1), id, score.

    Both inputs have a whole-number ``id`` and a ``vector`` of whole numbers, small enough for
    scores below 2**53. A candidate with the query's own id takes no part, nor do vectors that are
    null or hold nulls. Shorter vectors count as padded with zeros. Of rows with the same id, only
    the smallest counts.
    """
    found = in_blocks(stored_once(queries), stored_once(candidates), ["query_id", "id", "score"], _search(k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
