"""Mines hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact inner products of whole-number vectors, although all matrices are multiplied in
float32. As in a residue number system, every component is reduced modulo a few primes, so small
that each product of the reduced matrices is exact. Chinese remaindering then puts the signed score
together from its remainders.

Anchors and rows meet in blocks of a bounded number of components, so both may be large tables, and
a label may hold most of the rows. The best of each block are merged afterwards. Vectors that are
shorter than others count as padded with zeros. Of rows with the same id, only the smallest counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.vectors import in_blocks, list_matrix, stored_once
from martforge.session import write_intermediate

#: Columns that are multiplied before their sum is reduced again, and anchors scored at a time.
DEPTH = 1024
ANCHORS_AT_ONCE = 128
EXACT_FLOAT32 = 1 << 24


def moduli(length: int, largest: int) -> list[int]:
    """Primes that tell all whole numbers from -``largest`` to ``largest`` apart and whose remainders,
    taken around zero, give exact float32 sums of ``length`` products."""
    top = 2 * int((EXACT_FLOAT32 / (min(length, DEPTH) + 1)) ** 0.5) - 1
    found, product = [], 1
    for n in range(top, 2, -2):
        if product > 4 * largest:  # twice what is needed, as digits may be off by a prime at the edges of their range
            break
        if all(n % d for d in range(3, int(n ** 0.5) + 1, 2)):
            found.append(n)
            product *= n
    if product >= 1 << 63:
        raise ValueError("the vectors' scores may exceed 64-bit numbers")
    return found


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -(``prime`` - 1) / 2 to (``prime`` - 1) / 2, in float32."""
    return x - np.float32(prime) * np.rint(x / np.float32(prime))


def residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    half = prime // 2
    return ((matrix + half) % prime - half).astype(np.float32)


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two matrices, which are given by their residues for each prime."""
    digits, total, weight = [], None, 1
    for prime, a, b in zip(primes, left, right):
        rest = sum(_centred(a[:, i:i + DEPTH] @ b[:, i:i + DEPTH].T, prime) for i in range(0, a.shape[1], DEPTH))
        rest = _centred(rest, prime)
        for other, digit in zip(primes, digits):
            inverse = pow(other, -1, prime)
            rest = _centred((rest - digit) * np.float32(inverse - prime if 2 * inverse > prime else inverse), prime)
        digits.append(rest)
        part = rest.astype(np.int64) * weight
        total, weight = part if total is None else total + part, weight * prime
    return total


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    rows = np.arange(len(score))
    if len(score) > k:
        rows = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
    return rows[np.lexsort((ids[rows], -score[rows]))[:k]]


def _scores_by_label(block: pa.Table, others: pa.Table, length: int, primes: list[int], same: bool) -> Iterator[tuple]:
    """Places of a few anchors with one label, places of all rows that have it too (or that don't), and
    their scores."""
    labels, other_labels = block["label"].to_numpy(), others["label"].to_numpy()
    left, right = ([residues(m, p) for p in primes] for m in (list_matrix(t["vector"], length) for t in (block, others)))
    for label in np.unique(labels):
        rows = np.flatnonzero((other_labels == label) == same)
        anchors = np.flatnonzero(labels == label)
        met = [m[rows] for m in right]
        for first in range(0, len(anchors) if len(rows) else 0, ANCHORS_AT_ONCE):
            some = anchors[first:first + ANCHORS_AT_ONCE]
            yield some, rows, exact_scores([m[some] for m in left], met, primes)


def _nearest(k: int, largest: int) -> Callable:
    """Finds the ``k`` best rows of the same label in a block for each anchor."""
    def find(block: pa.Table, others: pa.Table, length: int) -> Iterator[tuple]:
        ids, other_ids = block["id"].to_numpy(), others["id"].to_numpy()
        for anchors, rows, scores in _scores_by_label(block, others, length, moduli(length, largest), same=True):
            for anchor, score in zip(ids[anchors], scores):
                other = other_ids[rows] != anchor
                near, score = other_ids[rows][other], score[other]
                best = _best(score, near, k)
                yield np.full(len(best), anchor), near[best], score[best]

    return find


def _within_windows(k: int, low: int, high: int, largest: int) -> Callable:
    """Finds the ``k`` best rows of other labels in a block within the window of each anchor's positives."""
    def find(block: pa.Table, others: pa.Table, length: int) -> Iterator[tuple]:
        ids, other_ids, positives = block["id"].to_numpy(), others["id"].to_numpy(), block["positives"].to_pylist()
        for anchors, rows, scores in _scores_by_label(block, others, length, moduli(length, largest), same=False):
            for anchor, score in zip(anchors, scores):
                for positive in positives[anchor]:
                    least, most = -(-low * positive["score"] // 100), high * positive["score"] // 100
                    inside = np.flatnonzero((score >= least) & (score <= most))
                    best = inside[_best(score[inside], other_ids[rows[inside]], k)]
                    yield (np.full(len(best), ids[anchor]), np.full(len(best), positive["id"]), other_ids[rows[best]],
                           np.full(len(best), positive["score"]), score[best])

    return find


def _largest_score(anchors: DataFrame, rows: DataFrame) -> int:
    """A bound on all scores: the product of the longest vectors' lengths. Refuses scores that don't fit."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = [df.agg(F.max(squares)).first()[0] or 0 for df in (anchors, rows)]
    largest = int((longest[0] * longest[1]) ** 0.5) + 1
    moduli(1, largest)
    return largest


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90) -> DataFrame:
    """For each anchor and each of its ``positives`` highest scoring other rows of the same label, the
    ``negatives`` highest scoring rows of other labels whose score is ``low`` to ``high`` percent of the
    positive's: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Both inputs have whole-number columns ``id`` and ``label`` and a ``vector`` of whole numbers. Ties go
    to the smaller id. Rows with nulls in these columns or vectors take no part. A positive with a score
    below 0 has no negatives, and one of 0 only those with 0.
    """
    anchors, rows = (stored_once(df.withColumn("label", F.col("label").cast("long")), ["label", "vector"]) for df in (anchors, rows))
    largest = _largest_score(anchors, rows)
    near = in_blocks(anchors, rows, ["anchor", "id", "score"], _nearest(positives, largest))
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = (near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
            .groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    found = in_blocks(write_intermediate(anchors.join(near, "id"), "positives"), rows,
                      ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"],
                      _within_windows(negatives, low, high, largest))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
