import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from verdant.llm import neighbours
from verdant.llm.neighbours import nearest, neighbour_report


def brute_force(ids, vectors, queries, k):
    out = {}
    for q in queries:
        scores = (vectors * vectors[ids.index(q)]).sum(axis=1)
        order = sorted((-s, i) for s, i in zip(scores, ids, strict=True) if i != q)
        out[q] = [(i, -s) for s, i in order[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert len(out[r["query_id"]]) == r["rank"]
    return out


def recall(got, expected):
    hits = sum(len({i for i, _ in got.get(q, [])} & {i for i, _ in e}) for q, e in expected.items())
    return hits / sum(map(len, expected.values()))


def test_recall_on_vectors_of_unequal_length(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1)) + rng.normal(size=(10, 16))[np.arange(3000) % 10]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = found(nearest(df, df.where("vec_id % 20 = 0")))
    assert recall(got, brute_force(list(range(3000)), vectors, range(0, 3000, 20), 20)) >= 0.9


def test_recall_on_embeddings(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").collect()
    ids = [r["vec_id"] for r in rows]
    expected = brute_force(ids, np.array([r["embedding"] for r in rows], dtype=np.float64), [i for i in ids if i % 20 == 0], 20)
    assert recall(found(neighbour_report(spark, sf001)), expected) >= 0.9


def test_copies_odd_rows_and_small_tables(spark):
    same, other = [1.0, 0.0, 1.0], [0.5, 0.5, 0.0]
    odd = [(100, None), (101, [0.0, 0.0, 0.0]), (102, [1.0, None, 1.0]), (103, [float("nan")] * 3),
           (104, [float("inf"), 0.0, 0.0]), (None, same), (105, [])]
    schema = "vec_id long, embedding array<double>"
    df = spark.createDataFrame([(i, same) for i in range(60)] + [(60, other)] + odd, schema)
    got = found(nearest(df, df, k=5))
    assert set(got) == set(range(61))
    assert [i for i, _ in got[2]] == [0, 1, 3, 4, 5] and [i for i, _ in got[59]] == [0, 1, 2, 3, 4]
    few = spark.createDataFrame([(1, same), (2, other), (3, [-1.0, 0.0, 0.0])], schema)
    assert found(nearest(few, few.where("vec_id = 1"))) == {1: [(2, 0.5), (3, -1.0)]}
    assert nearest(df.limit(0), df).collect() == nearest(df, df.limit(0)).collect() == []


def test_queries_of_a_bucket_are_split(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors, largest, apply = rng.normal(size=(600, 8)), [], PandasCogroupedOps.applyInArrow

    def watched(groups, function, schema):
        for side in (groups._gd1, groups._gd2):
            largest.append(side._df.groupBy("bucket").count().agg(F.max("count")).first()[0])
        return apply(groups, function, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", watched)
    df = spark.createDataFrame([(20 * i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = found(nearest(df, df))
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 100, raising=False)
    monkeypatch.setattr(neighbours, "PART_ROWS", 200)
    assert found(nearest(df, df)) == whole
    assert largest[0] > 300 and largest[2] < 150
