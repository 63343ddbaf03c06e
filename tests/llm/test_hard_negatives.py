"""Hard negatives against a brute-force version."""

from __future__ import annotations

import numpy as np
import pytest

from tidyspark.llm import hard_negatives, split_tree

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, step):
    points = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, v, label, _ in rows if usable(i, v, label)}
    out = set()
    for a, (label, vector) in points.items():
        if a % step:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in points.items() if len(v) == len(vector))
        for p, positive, _ in [s for s in scores if s[2] == label and s[1] != a][:5]:
            found = [s for s in scores if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:10]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(found, 1)}
    return out


def usable(i, v, label):
    return i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)


def mine(spark, rows, step):
    return hard_negatives.mine_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(3), anchor_step=step)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8)) * 0.3
    vectors[300:500] = vectors[300]  # copies, so that scores tie
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    made = [(i, v.tolist(), int(rng.integers(0, 4)), "x") for i, v in enumerate(vectors)]
    odd = [
        (1000, None, 1, "x"), (1020, [None] + [0.1] * 7, 1, "x"), (1040, [float("nan")] * 8, 1, "x"), (1060, [float("inf")] * 8, 2, "x"),
        (1080, [0.1] * 8, None, "x"), (None, [0.1] * 8, 1, "x"), (1100, [0.5, 0.5], 1, "x"), (1101, [0.5, 0.4], 1, "x"), (1102, [0.4, 0.2], 2, "x"),
        (1120, [], 1, "x"), (1140, [0.0] * 8, 9, "x"),
    ]
    return made + odd


@pytest.mark.parametrize("leaf", [4, 256])
def test_equals_brute_force(spark, rows, leaf, monkeypatch):
    monkeypatch.setattr(split_tree, "LEAF", leaf)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    found = mine(spark, rows, 20)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 20)


def test_repeated_rows_and_empty_table(spark, rows):
    assert {tuple(r) for r in mine(spark, rows[:200] * 2, 10).collect()} == brute_force(rows[:200], 10)
    assert mine(spark, rows[:0], 10).count() == 0


def test_search_leaves_out_branches_and_stays_exact():
    rng = np.random.default_rng(1)
    centres = rng.integers(-400, 400, (30, 6))
    vectors = centres[rng.integers(0, 30, 5000)] + rng.integers(-5, 6, (5000, 6))
    queries, labels = vectors[::50], np.zeros(5000, int)
    scores = queries @ vectors.T
    high = np.median(scores, 1)[:, None]
    search = split_tree.Search(vectors, np.arange(5000), labels, queries, np.arange(100), labels[:100] + 1, high - 9e3, high, 7, False)
    compared = []
    plain = search.compare
    search.compare = lambda rows, asked: (compared.append(len(rows) * len(asked)), plain(rows, asked))
    query, _, place, score = search.run()
    assert sum(compared) < 0.5 * scores.size
    for q in range(100):
        inside = np.flatnonzero((scores[q] >= high[q] - 9e3) & (scores[q] <= high[q]))
        best = sorted((-scores[q, i], i) for i in inside)[:7]
        assert sorted(zip(-score[query == q], place[query == q])) == best
