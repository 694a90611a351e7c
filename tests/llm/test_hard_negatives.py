"""Hard negatives against brute force, on vectors made up for the test."""

import numpy as np
import pytest

from cohortlens.llm import hard_negatives, knn

SCHEMA = "vec_id long, embedding array<double>, label int, part string"


def brute_force(rows, is_anchor, positives=5, negatives=10):
    held = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label, *_ in rows
            if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    for anchor, q, own in held:
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i, label) for i, v, label in held if i != anchor)
        for s, positive, _ in [x for x in scores if x[2] == own][:positives]:
            hard = [(i, -n) for n, i, label in scores if label != own and -30 * s <= -100 * n <= -90 * s]
            yield from ((anchor, positive, rank + 1, i, -s, n) for rank, (i, n) in enumerate(hard[:negatives]))


def made_up(kind):
    rng = np.random.default_rng(3)
    if kind == "clusters":
        centres = rng.normal(size=(9, 5)) * 4
        vectors = [centres[i % 9] + rng.normal(size=5) * rng.choice([0, 0.1, 1]) for i in range(500)]
    else:
        vectors = list(rng.normal(size=(300, 8)))
    rows = [(i, v.tolist(), int(rng.integers(0, 3)), "x") for i, v in enumerate(vectors)]
    return rows + [(1000, None, 1, "x"), (1010, [1.0, None], 1, "x"), (1020, [float("nan")] * 5, 1, "x"), (1030, [1.0] * 5, None, "x"),
                   (None, [1.0] * 5, 1, "x"), (1040, [2.5], 1, "x"), (1050, [], 1, "x"), (1060, [0.0] * 5, 2, "x"),
                   (1070, [1e12] * 5, 0, "x")]


@pytest.mark.parametrize("kind", ["clusters", "noise"])
@pytest.mark.parametrize("block_rows", [40, 4096])
def test_equals_brute_force(spark, monkeypatch, kind, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK_ROWS", block_rows // 4)
    monkeypatch.setattr(hard_negatives, "PIVOTS", 6)
    rows = made_up(kind)
    vectors = knn.integer_vectors(spark.createDataFrame(rows, SCHEMA), keep=("label",))
    got = hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows, lambda i: i % 10 == 0))


def test_no_rows_and_repeated_anchors(spark):
    none = knn.integer_vectors(spark.createDataFrame([], SCHEMA), keep=("label",))
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0
    rows = [(1, [1.0], 0, "x"), (1, [1.0], 0, "x"), (2, [1.0], 0, "x"), (3, [0.5], 1, "x"), (3, [0.5], 1, "x")]
    vectors = knn.integer_vectors(spark.createDataFrame(rows, SCHEMA), keep=("label",))
    got = hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id = 1")).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, 3, 65536, 32768), (1, 2, 2, 3, 65536, 32768)]


def test_covering_radii_hold(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(np.concatenate([rng.normal(size=(400, 3)) * 5, np.zeros((60, 3)), rng.normal(size=(90, 3)) + 40]) * 256).astype(int)
    tree = hard_negatives.CoverTree(np.arange(len(vectors)), np.zeros(len(vectors)), vectors)
    assert sorted(np.concatenate(tree.leaf_rows)) == list(range(len(vectors))) and len(tree.levels) > 3
    queries = rng.normal(size=(20, 3)) * 100
    least, greatest = tree.leaf_bounds(queries, np.full(20, -np.inf), np.full(20, np.inf))
    for leaf, rows in enumerate(tree.leaf_rows):
        scores = queries @ vectors[rows].T
        assert (scores >= least[:, leaf, None]).all() and (scores <= greatest[:, leaf, None]).all()
