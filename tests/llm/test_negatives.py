import numpy as np
import pytest

from verdant.llm import negatives
from verdant.llm.negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score int"


def brute_force(rows, anchors):
    """All hard negatives of the anchors, by comparing them with every row."""
    rows = sorted({(i, label, tuple(v)) for i, label, v in rows})
    out = []
    for a, label, v in (r for r in rows if r[0] in anchors):
        near = sorted((-int(np.dot(v, w)), i, other == label) for i, other, w in rows if i != a)
        for p, i, _ in [x for x in near if x[2]][:5]:
            fits = [(s, j) for s, j, own in near if not own and -50 * p <= -100 * s <= -95 * p][:3]
            out += [(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(fits, 1)]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("leaf, clusters", [(20_000, 1), (40, 1), (40, 12)])
def test_matches_brute_force(spark, monkeypatch, leaf, clusters):
    rng = np.random.default_rng(clusters)
    centres = rng.integers(-60, 60, (clusters, 12))
    vectors = centres[np.arange(700) % clusters] + rng.integers(-12, 13, (700, 12))
    vectors[300:420] = vectors[300]
    rows = [(i, int(rng.integers(4)), [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += rows[:30] + [(5, 1, rows[9][2])]
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf)
    monkeypatch.setattr(negatives, "PART_ROWS", 3 * leaf)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", leaf)
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    assert found(hard_negatives(df, df.where("vec_id % 10 = 5"))) == brute_force(rows, range(5, 700, 10))


def test_far_branches_are_left_out():
    rng = np.random.default_rng(2)
    rows = np.repeat(np.eye(8) * 100, 50, axis=0) + rng.normal(size=(400, 8))
    tree = negatives.Tree(rows[::5], float(np.linalg.norm(rows, axis=1).max()), 1)
    lifted = tree.lifted(rows)
    (_, apart, branch), = tree.way(lifted)
    tree.least, tree.most = ([np.array([[[f(apart[branch == b, a]) for b in range(8)] for a in range(8)]])] for f in (np.min, np.max))
    high, none = np.full((1, 1), 1e9), np.full((1, 1), 5000.0)
    _, leaves = tree.visited(rows[:1], none, high)
    assert tree.leaf(lifted[:1])[0] in leaves and len(leaves) <= 3


def test_odd_rows_and_small_tables(spark):
    odd = [(10, None, [1.0, 2.0]), (11, 1, None), (12, 1, [1.0, None]), (13, 1, [float("nan"), 1.0]), (None, 1, [3.0, 3.0]), (14, 1, []), (15, 1, [9.0])]
    rows = [(1, 1, [10.0, 0.0]), (2, 1, [10.0, 1.0]), (3, 2, [9.0, 0.0]), (4, 2, [9.0, 5.0]), (5, 2, [9.9, 0.0]), (6, 3, [-5.0, 0.0])]
    df = spark.createDataFrame([(*r, 1) for r in odd + rows], SCHEMA)
    assert found(hard_negatives(df, df.where("vec_id in (1, 6, 13)"))) == [(1, 2, 1, 3, 100, 90), (1, 2, 2, 4, 100, 90)]
    assert hard_negatives(df.limit(0), df).collect() == hard_negatives(df, df.limit(0)).collect() == []
