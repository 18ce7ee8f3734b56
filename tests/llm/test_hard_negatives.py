"""Hard negatives against a plain search, on made-up vectors."""

import numpy as np
import pytest

from martforge.llm import hard_negatives as hn
from martforge.llm import vectors

KIND = "id long, label int, vector array<long>"


@pytest.mark.parametrize("length, size", [(3, 5), (64, 300), (1100, 40), (8, 1 << 26)])
def test_scores_are_exact(length, size):
    rng = np.random.default_rng(length)
    a, b = (rng.integers(-size, size + 1, (n, length)) for n in (30, 40))
    a[0], b[0], b[1] = size, size, -size
    primes = hn.moduli(length, length * size * size)
    found = hn.exact_scores(*([hn.residues(m, p) for p in primes] for m in (a, b)), primes)
    assert (found == a @ b.T).all()


def test_scores_that_do_not_fit_are_refused():
    with pytest.raises(ValueError, match="64-bit"):
        hn.moduli(64, 1 << 62)


def plain_search(anchors, rows, positives, negatives, low, high):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor, label, vector in anchors:
        scored = sorted((-score(vector, v), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and -low * p <= -100 * s[0] <= -high * p][:negatives]
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(inside, 1)]
    return sorted(found)


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", 600)  # several blocks on both sides
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 7)
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.choice([0, 0, 0, 1, 2])), rng.integers(-6, 7, 5).tolist()) for i in range(400)]
    rows[10] = (10, 1, rows[11][2])  # ties
    rows[12] = (12, 9, rows[11][2])  # no other row of its label
    rows[13], rows[14] = (13, 0, [3, 1]), (14, 0, [])  # shorter vectors
    unusable = [(1000, None, [1] * 5), (1001, 0, None), (1002, 0, [1, None, 1, 1, 1]), (None, 0, [1] * 5)]
    df = spark.createDataFrame(rows + unusable + rows[:20], KIND).selectExpr("*", "'x' as rank")
    anchors = df.where("id % 3 = 0 or id > 900 or id < 15")
    found = sorted(tuple(r) for r in hn.hard_negatives(anchors, df, 4, 6, 30, 90).collect())
    expected = plain_search([r for r in rows if r[0] % 3 == 0 or r[0] < 15], rows, 4, 6, 30, 90)
    assert found == expected and len({r[:2] for r in found}) > 300


def test_empty_tables_have_no_negatives(spark):
    df = spark.createDataFrame([(0, 1, [1, 2]), (1, 1, [1, 2]), (2, 0, [1, 1])], KIND)
    assert [tuple(r) for r in hn.hard_negatives(df.where("id = 0"), df).collect()] == [(0, 1, 1, 2, 5, 3)]
    assert hn.hard_negatives(df.where("false"), df).count() == 0
    assert hn.hard_negatives(df, df.where("false")).count() == 0
