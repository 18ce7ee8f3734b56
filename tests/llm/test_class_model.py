"""The class model against plain counts, on made-up texts in two languages."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martforge.llm import class_model as cm

LANGUAGES = (["der", "die", "und", "Haus", "Baum", "geht", "sieht"], ["the", "and", "house", "tree", "goes", "sees", "a"])
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "new words only"), (904, "The\x0bTHE the the é"), (904, "The"), (None, "und"), (905, "der " * 70000)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(LANGUAGES[i % 2], range(7, 0, -1), k=rng.randrange(1, 60)))) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as score")


@pytest.fixture(scope="module")
def model(docs):
    return cm.fit(docs)


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [w for w in lower.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w] + [None]


def test_counts_are_exact(spark, docs, model):
    counts = Counter(w for r in docs.collect() for w in words(r.text))
    total, kinds = sum(counts.values()), len(counts)
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    rows = cm.score_texts(odd, model).collect()
    found = sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows)
    assert found == sorted((len(words(t)), sum(w in counts for w in words(t)), round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words(t)), 6))
                           for _, t in ODD)
    assert (model.n_tokens, model.n_words) == (total, kinds)
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in ODD) and all(r.score < 0 for r in rows)


def test_languages_get_classes_of_their_own(docs, model):
    group = lambda some: {int(c) for w in some for c in model.classes[model.places.of(next(cm.tokens(pa.array([w])))[0][:1])]}
    assert not group(LANGUAGES[0]) & group(LANGUAGES[1])
    better = cm.score_texts(docs, model).agg(F.sum("score") - F.sum("base_score")).first()[0]
    assert better > 400 * math.log10(2)  # each text's language is told by its words


def test_chances_add_up_to_one(model):
    assert np.allclose((10 ** cm._class_chances(model)).sum(1), 1)
    counts = model.counts.toPandas()
    group = model.classes[model.places.of(counts.key.to_numpy())]
    for c in set(group) - {0}:
        assert math.isclose((counts.n[group == c] - model.discount).sum() + model.unseen[c], model.class_size[c])


def test_joined_counts_give_the_same_scores(docs, model):
    expected = {r.doc_id: r.score for r in cm.score_texts(docs, model).collect()}
    keys, n = model.sent
    least = int(np.median(n))
    keep = (n >= least) | (keys == cm.END)
    few = cm.ClassModel(**{**model.__dict__, "sent": (keys[keep], n[keep]), "least_sent": least})
    assert {r.doc_id: pytest.approx(r.score) for r in cm.score_texts(docs, few).collect()} == expected


def test_empty_tables(docs, model):
    assert cm.score_texts(docs.where("false"), model).count() == 0
    nothing = cm.fit(docs.where("false"))
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in cm.score_texts(docs.limit(3), nothing).collect())
