"""Stages of the corpus pipeline, on small rows made up for the tests."""

import random

import corpus_pipeline
from tests.llm.test_text_operators import brute_components, documents, near_copies


def test_copies_with_a_fifth_of_other_text_are_dropped(spark):
    rng = random.Random(3)
    text = " ".join(f"w{i}" for i in range(200))
    longer = text + "".join(f" v{i}" for i in range(36))
    texts = [text, longer, *near_copies(rng, 40), *near_copies(rng, 40, 120)]
    kept = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, documents(spark, texts), "").collect()}
    assert 1 not in kept
    assert kept == {root for _, root in brute_components(texts, 5, 80).values()}


def test_rows_with_missing_and_repeated_ids_are_kept_once(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(None, a), (7, a), (7, a), (7, b), (None, c), (None, c), (3, d), (9, d), (5, ""), (5, ""), (6, None), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(
        [(7, a), (7, b), (None, c), (3, d), (5, ""), (6, None), (None, ""), (None, None)], key=str)
