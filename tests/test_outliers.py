"""Nearest rows and outlier scores against comparing every row with every other."""

import random

import pytest
from pyspark.sql import functions as F

from verdant.operators.outliers import loop_scores, nearest_rows


@pytest.mark.parametrize("k", [3, 15])
def test_nearest_rows_are_exact(spark, k):
    rng = random.Random(k)
    points = [(i, rng.choice(["a", "a", "b"]), [round(rng.gauss(0, 1) * rng.choice([0.1, 1, 5]), 2) for _ in range(2)], rng.choice([1, 1, 4]))
              for i in range(250)]
    points += [(250 + i, "", [3.0 * i, 0.0], 1) for i in range(3)]
    got = {}
    for r in nearest_rows(spark.createDataFrame(points, "id long, kind string, x array<double>, n long"), k).collect():
        got.setdefault(r["id"], set()).add((r["near"], round(r["apart"], 9), r["n"]))
    for i, kind, x, n in points:
        near = sorted((max(abs(a - b) for a, b in zip(x, y, strict=True)), j, m - (i == j)) for j, other, y, m in points
                      if (kind in ("", other)) and m - (i == j))
        rows = [d for d, _, m in near for _ in range(m)]
        assert got[i] == {(j, round(d, 9), m) for d, j, m in near if d <= rows[k - 1]}


def test_missing_values_copies_and_small_tables(spark):
    rng = random.Random(1)
    rows = [(i, rng.gauss(0, 1), "m") for i in range(100)] + [(200 + i, 0.5, "m") for i in range(40)]
    rows += [(300, None, "m"), (301, float("inf"), None), (302, 60.0, "m")]
    df = spark.createDataFrame(rows, "id long, a double, h string")
    got = {r["id"]: r["score"] for r in loop_scores(df, ["id"], ["a"], ["h"]).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert max(got, key=got.get) == 302 and got[210] == 0
    assert [tuple(r) for r in loop_scores(df.limit(1), ["id"], ["a"], ["h"]).collect()] == [(0, 0.0)]
    assert loop_scores(df.where(F.col("id") < 0), ["id"], ["a"], ["h"]).collect() == []
