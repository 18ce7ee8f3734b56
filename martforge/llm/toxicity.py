"""Finds toxic documents with a chain of linear classifiers, one per category.

The categories are predicted in order, and each later model also sees the probabilities of the
categories before it. For its training rows these come from models that were fitted without
those rows (out-of-fold), so a later model learns how far to trust them.

Features are the distinct words of the whole text and their beginnings, which catch inflected and
compound forms. Only those that are significantly more or less frequent in one category take part.
They are chosen on a bounded, reproducible sample of the labelled rows, on which the models are
then fitted with numpy. Every document is scored with built-in functions. Null and empty texts have
no words and get the probability of a text without any telling word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.session import write_intermediate

#: Labelled documents used for fitting, at most about this many.
TRAINING_ROWS = 8_000
#: Lengths of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6)
#: Features per category, and the least log-likelihood ratio that makes one telling.
MOST_FEATURES = 400
LEAST_RATIO = 15.0
FOLDS = 3
PENALTY = 0.05


def word_features(text: str) -> Column:
    """Distinct lower-cased words (runs of letters, with a closing dot) and word beginnings."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    parts = lambda w: F.array(F.concat(w, F.lit(".")), *[F.left(w, F.lit(n)) for n in BEGINNINGS])
    return F.array_distinct(F.flatten(F.transform(F.filter(words, lambda w: w != ""), parts)))


def _ratio(positive: str, both: str, n_positive: int, n: int) -> Column:
    """How surprising the share of positive documents with a feature is (log-likelihood ratio)."""
    a, n_f = F.col(positive), F.col(both)
    cells = ((a, n_f * (n_positive / n)), (n_f - a, n_f * (1 - n_positive / n)),
             (n_positive - a, (n - n_f) * (n_positive / n)), (n - n_positive - n_f + a, (n - n_f) * (1 - n_positive / n)))
    return sum((F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, the last for the constant (Newton steps). Without any
    positive row, the chance is next to nothing for every text."""
    if not y.any():
        return np.append(np.zeros(x.shape[1]), -20.0)
    x = np.hstack([x, np.ones((len(x), 1))])
    theta, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], PENALTY)
    ridge[-1] = 1e-3
    for _ in range(20):
        p = _chance(x @ theta)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * theta)
        theta = theta + step * min(1.0, 4.0 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return theta


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


class ToxicityChain:
    """A fitted chain: per category the weights of its features, of the probabilities of earlier
    categories, and a constant."""

    def __init__(self, categories: Sequence[str], features: Sequence[str], weights: Sequence[np.ndarray]):
        self.categories, self.features, self.weights = list(categories), list(features), list(weights)

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
            text_col: str = "text") -> ToxicityChain:
        """Fit on the documents that ``labels`` (id and one 0/1 column per category) covers. Rows with a
        null label and repeated texts are left out."""
        labels = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("int") for c in categories]).dropna()
        share = min(1.0, TRAINING_ROWS / max(1, labels.count()))
        part = F.pmod(F.xxhash64("id", F.lit("training")), F.lit(1 << 20)) < int(share * (1 << 20))
        docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(part)
        first = F.min(F.struct("id", *categories))  # of texts with the same words, that of the smallest id
        rows = write_intermediate(docs.join(labels, "id").select("id", *categories, word_features("text").alias("features"))
                                  .groupBy("features").agg(first.alias("first")).select("first.*", "features"), "training")
        totals = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
        counts = (rows.select(*categories, F.explode("features").alias("feature")).groupBy("feature")
                  .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]))
        chosen: set[str] = set()
        for c in categories:
            ratio = _ratio(c, "n", totals[c] or 0, max(1, totals["n"]))
            top = counts.select("feature", ratio.alias("ratio")).where(F.col("ratio") > LEAST_RATIO)
            chosen |= {r.feature for r in top.orderBy(F.desc("ratio"), "feature").limit(MOST_FEATURES).collect()}
        features = sorted(chosen)
        place = {f: i for i, f in enumerate(features)}
        rows = rows.select("id", *categories, _found("features", features).alias("found")).orderBy("id").collect()
        x = np.zeros((len(rows), len(features)))
        for i, row in enumerate(rows):
            x[i, [place[f] for f in row.found]] = 1
        fold, weights = np.arange(len(rows)) % FOLDS, []
        for c in categories:
            y = np.array([row[c] for row in rows], np.float64)
            weights.append(_fit(x, y))
            out_of_fold = np.zeros(len(rows))
            for k in range(FOLDS):
                theta = _fit(x[fold != k], y[fold != k])
                out_of_fold[fold == k] = _chance(x[fold == k] @ theta[:-1] + theta[-1])
            x = np.hstack([x, out_of_fold[:, None]])
        return cls(categories, features, weights)

    def probabilities(self, text_col: str = "text") -> Column:
        """A struct with the probability of each category for a text."""

        def of_found(found: Column) -> Column:
            chances: list[Column] = []
            for theta in self.weights:
                odds = F.lit(float(theta[-1]))
                if self.features:
                    of = F.map_from_arrays(F.lit(self.features), F.lit([float(w) for w in theta[:len(self.features)]]))
                    odds = odds + F.aggregate(found, F.lit(0.0), lambda total, f: total + of[f])
                for chance, weight in zip(chances, theta[len(self.features):-1]):
                    odds = odds + chance * float(weight)
                chances.append(1 / (1 + F.exp(-odds)))
            return F.struct(*[c.alias(f"p_{name}") for name, c in zip(self.categories, chances)])

        return F.transform(F.array(_found(word_features(text_col), self.features)), of_found)[0]


def _found(of_text: Column | str, features: Sequence[str]) -> Column:
    return F.array_intersect(of_text, F.lit(list(features)) if features else F.array().cast("array<string>"))


def judge_toxicity(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: id, ``p_<category>`` for each category, and ``toxic``, whether any of
    them reaches ``threshold``."""
    scored = docs.select(id_col, chain.probabilities(text_col).alias("p")).select(id_col, "p.*")
    return scored.withColumn("toxic", F.greatest(*[f"p_{c}" for c in chain.categories], F.lit(0.0)) >= threshold)


def without_toxic(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents in which no category reaches ``threshold``, with all their columns."""
    worst = F.transform(F.array(chain.probabilities(text_col)), lambda p: F.greatest(*[p[f"p_{c}"] for c in chain.categories], F.lit(0.0)))
    return docs.where(worst[0] < threshold)
