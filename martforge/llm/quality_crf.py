"""Scores the quality of documents with a linear-chain conditional random field over their lines.

Each line is good or bad. Its own measures and those of the lines before and after speak for
either, and neighbouring lines tend to agree. Forward and backward messages give each line's
probability of being good in view of the whole document. The document's score is their mean,
weighted by the lines' lengths, so a short junk line weighs little.

The field is trained on a bounded sample of labelled documents, whose lines all carry the label of
their document. Measures are taken from the text alone, by numpy over whole batches, and every
line of every document is scored. A text without lines gets the share of good documents in the
training sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrow_text import mix, prefix_sums, run_bounds, text_chunks

#: Documents and lines per document that training may use; longer documents are left out of it.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 200
STEPS = 250
PENALTY = 1e-3


def _byte_class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SPACE = _byte_class(b" \t\n\x0b\x0c\r")
_CLASSES = [_byte_class(b"#*$%&|<>{}=_~^"), _byte_class(b"!?"), _byte_class(bytes(range(65, 91))), _byte_class(b"0123456789"),
            _byte_class(b".,;:")]
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C13))
N_MEASURES = 14


def _line_measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures and byte lengths of all lines that aren't empty, and where each text's lines begin."""
    starts, ends = run_bounds(data != 10, offsets)
    length = (ends - starts).astype(np.float64)
    share = [(s[ends] - s[starts]) / np.maximum(length, 1) for s in (prefix_sums(c[data].astype(np.int64)) for c in _CLASSES)]
    word_starts, word_ends = run_bounds(~_SPACE[data], offsets)
    sums = prefix_sums(_CODES[data])
    words = sums[word_ends] - sums[word_starts]
    same = np.zeros(len(words), np.int64)
    same[1:] = words[1:] == words[:-1]
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    n = (last - first).astype(np.float64)
    again = prefix_sums(same)
    again = (again[last] - again[first]) / np.maximum(n, 1)
    symbols, marks, capitals, digits, stops = share
    columns = [np.ones(len(n)), np.minimum(1, 10 * symbols), np.minimum(1, 10 * marks), capitals, np.minimum(1, 5 * digits),
               np.minimum(1, 10 * stops), again, np.log1p(n) / 8, np.minimum(2, length / np.maximum(n, 1) / 10),
               symbols > 0.03, marks > 0.05, capitals > 0.3, again > 0.3, n < 3]
    return np.stack(columns, 1).astype(np.float64), length, np.searchsorted(starts, offsets)


def _with_neighbours(own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's measures next to those of the lines before and after it (0 beyond the text)."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    inner = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[inner] = 0
    after[inner[1:] - 1] = 0
    return np.hstack([own, before, after])


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def _calibrated(share: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn the log odds of a share into those of the label (Newton steps)."""
    known = ~np.isnan(share)
    x = np.stack([_log_odds(share[known]), np.ones(known.sum())], 1)
    theta = np.array([1.0, 0.0])
    for _ in range(25):
        p = _chance(x @ theta)
        slope = x.T @ (good[known] - p) - 0.1 * (theta - [1, 0])
        theta = theta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return max(float(theta[0]), 0.05), float(theta[1])


class LineField:
    """Weights of a field with two labels. ``pull`` holds the potentials of neighbouring labels:
    bad-bad, bad-good, good-bad, good-good."""

    def __init__(self, weights: np.ndarray, pull: np.ndarray, base_rate: float, scale: tuple[float, float] = (1.0, 0.0)):
        self.weights, self.pull, self.base_rate, self.scale = weights, pull, base_rate, scale

    def _pass(self, odds: np.ndarray, pull: np.ndarray) -> np.ndarray:
        """What a line with these log odds of being good says about its neighbour."""
        return (np.logaddexp(pull[1], odds + pull[3]) - np.logaddexp(pull[0], odds + pull[2]))

    def messages(self, odds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Messages that reach each line from before and from after, for all texts at once."""
        forward, backward = np.zeros_like(odds), np.zeros_like(odds)
        n = np.diff(bounds)
        order = np.argsort(-n, kind="stable")
        first, n = bounds[:-1][order], n[order]
        back = self.pull[[0, 2, 1, 3]]
        for step in range(1, int(n[0]) if len(n) else 0):
            at = first[:np.searchsorted(-n, -step)] + step
            forward[at] = self._pass(odds[at - 1] + forward[at - 1], self.pull)
            at = (first + n)[:np.searchsorted(-n, -step)] - 1 - step
            backward[at] = self._pass(odds[at + 1] + backward[at + 1], back)
        return forward, backward

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Per text the chance that it is labelled good, given the share of it that is."""
        share = self.good_share(texts)
        return np.where(np.isnan(share), self.base_rate, _chance(self.scale[0] * _log_odds(share) + self.scale[1]))

    def good_share(self, texts: pa.Array) -> np.ndarray:
        """The expected share of good lines by length; NaN without lines."""
        out = [np.empty(0)]
        for data, offsets in text_chunks(texts):
            own, length, bounds = _line_measures(data, offsets)
            odds = _with_neighbours(own, bounds) @ self.weights
            forward, backward = self.messages(odds, bounds)
            good = length * _chance(odds + forward + backward)
            total, good = (np.diff(prefix_sums(x)[bounds]) for x in (length, good))
            out.append(np.where(total > 0, good / np.maximum(total, 1), np.nan))
        return np.concatenate(out)

    @classmethod
    def fit(cls, texts: list[str], good: np.ndarray) -> LineField:
        """Maximum likelihood by gradient steps with adaptive rates."""
        parts, start = [], 0
        for data, offsets in text_chunks(pa.array(texts, pa.string())):
            own, _, bounds = _line_measures(data, offsets)
            parts.append((_with_neighbours(own, bounds), np.diff(bounds)))
        lines, n = np.vstack([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        bounds = prefix_sums(n)
        label = np.repeat(good.astype(np.float64), n)
        joint = np.flatnonzero(np.diff(np.repeat(np.arange(len(n)), n)) == 0)
        field = cls(np.zeros(lines.shape[1]), np.zeros(4), float(good.mean()))
        theta, m, v = np.zeros(lines.shape[1] + 4), 0.0, 0.0
        seen = np.array([((label[joint] == a) & (label[joint + 1] == b)).sum() for a in (0, 1) for b in (0, 1)], np.float64)
        for step in range(1, STEPS + 1):
            field.weights, field.pull = theta[:-4], theta[-4:]
            odds = lines @ field.weights
            forward, backward = field.messages(odds, bounds)
            p = _chance(odds + forward + backward)
            a, b = (odds + forward)[joint], (odds + backward)[joint + 1]
            both = np.stack([np.zeros_like(a), b, a, a + b]) + field.pull[:, None]
            both = np.exp(both - both.max(0))
            slope = np.concatenate([lines.T @ (label - p), seen - (both / both.sum(0)).sum(1)]) / len(label) - PENALTY * theta
            m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
            theta = theta + 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        field.weights, field.pull = theta[:-4], theta[-4:]
        field.scale = _calibrated(field.good_share(pa.array(texts, pa.string())), good)
        return field


def fit_field(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              good_col: str = "quality") -> LineField:
    """A field trained on a bounded, reproducible sample of the documents that ``labels`` covers."""
    labels = labels.where(F.col(good_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(good_col).alias("good"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    part = F.pmod(F.xxhash64("id", F.lit("training")), F.lit(1 << 20)) < int(share * (1 << 20))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(part & F.col("text").isNotNull())
            .where(F.size(F.split("text", "\n")) <= TRAINING_LINES).join(labels, "id").orderBy("id")
            .limit(2 * TRAINING_DOCUMENTS).collect())
    texts = [r.text for r in rows]
    if not any(t.strip("\n") for t in texts):
        return LineField(np.zeros(3 * N_MEASURES), np.zeros(4), 0.5)
    return LineField.fit(texts, np.array([r.good for r in rows]))


def quality_score(text: Column | str, field: LineField) -> Column:
    """The share of a text, by length, that is likely good (0 to 1)."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(field.scores(texts), pa.float64())

    return score(text)
