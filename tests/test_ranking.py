"""The first-k selection and the splits built on it against brute-force sorting."""

import random

from pyspark.sql import functions as F

from verdant.operators.ranking import flag_first_k, order_key
from verdant.operators.splits import ordered_split, stratified_split


def _rows(n, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        t = rng.choice([None] + list(range(40)))
        out.append((rng.choice(["a", "b", "c"]), t, rng.randrange(10), i % 3))
    # planted copies straddling cut points: identical rows repeated
    out += [("a", 5, 3, 1)] * 7 + [("b", None, 1, 0)] * 5
    return out


def _brute(rows, frac):
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    expected = {}
    for g, items in by_group.items():
        items.sort(key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[2], r[3]))
        k = int(len(items) * frac)
        for i, r in enumerate(items):
            expected[(r, i < k)] = expected.get((r, i < k), 0) + 1
    return expected


def test_first_k_per_group_matches_sort(spark):
    rows = _rows(400)
    df = spark.createDataFrame(rows, "g string, t int, a int, b int").repartition(5)
    out = ordered_split(df, ["t", "a", "b"], 0.7, group=F.col("g"))
    got = {}
    for r in out.collect():
        key = ((r.g, r.t, r.a, r.b), r.side == "baseline")
        got[key] = got.get(key, 0) + 1
    assert got == _brute(rows, 0.7)


def test_first_k_is_independent_of_partitioning(spark):
    rows = _rows(300, seed=3)
    df = spark.createDataFrame(rows, "g string, t int, a int, b int")
    a = ordered_split(df.repartition(1), ["t", "a", "b"], 0.5).groupBy("side").count().collect()
    b = ordered_split(df.repartition(7), ["t", "a", "b"], 0.5).groupBy("side").count().collect()
    assert sorted(a) == sorted(b)
    assert dict((r.side, r["count"]) for r in a)["baseline"] == int(len(rows) * 0.5)


def test_first_k_of_many_distinct_keys(spark):
    df = spark.range(0, 60000).withColumn("k", (F.col("id") * 7919) % 60013)
    flagged = flag_first_k(df, order_key("k"), lambda sizes: sizes.withColumn("k", F.lit(12345)), "f")
    assert flagged.where("f").count() == 12345
    assert flagged.where("f").agg(F.max("k")).first()[0] < flagged.where("not f").agg(F.min("k")).first()[0]


def test_stratified_split_is_disjoint_complete_and_stable(spark):
    rows = [(i, f"2024-01-01 00:00:{i % 60:02d}", i % 3) for i in range(300)]
    df = (spark.createDataFrame(rows, "specimen_id bigint, t string, target int")
          .withColumn("ingested_at", F.to_timestamp("t")).drop("t"))
    a = stratified_split(df, "target", ["specimen_id", "ingested_at"], 0.2)
    b = stratified_split(df.repartition(6), "target", ["specimen_id", "ingested_at"], 0.2)
    ra = sorted((r.specimen_id, r.split) for r in a.collect())
    rb = sorted((r.specimen_id, r.split) for r in b.collect())
    assert ra == rb and len(ra) == 300
    counts = dict(((r.target, r.split), r["count"]) for r in a.groupBy("target", "split").count().collect())
    assert all(counts[(k, "test")] == 20 for k in range(3))


def test_a_null_group_among_many_is_split_like_the_others(spark):
    rows = [(None if g == 0 else g, i) for g in range(150) for i in range(20)]
    out = ordered_split(spark.createDataFrame(rows, "g int, t int"), ["t"], 0.7, group=F.col("g"))
    counts = {(r.g, r.side): r["count"] for r in out.groupBy("g", "side").count().collect()}
    assert len(counts) == 300 and all(n == (14 if side == "baseline" else 6) for (_, side), n in counts.items())


def test_large_table_with_ties_nulls_and_interleaved_copies(spark):
    # two groups whose copies lie side by side in every partition, and a tenth of all times missing
    df = spark.range(90_000, numPartitions=7).selectExpr("id % 2 AS g", "IF(id % 10 < 1, NULL, id div 2 % 3) AS t")
    for fraction in (0.1, 0.7, 0.95):
        out = ordered_split(df, ["t"], fraction, group=F.col("g"))
        sides = out.groupBy("g", "side").agg(F.count("*").alias("n"), F.min(F.coalesce("t", F.lit(9))).alias("lo"),
                                             F.max(F.coalesce("t", F.lit(9))).alias("hi")).collect()
        found = {(r.g, r.side): r for r in sides}
        for g in (0, 1):
            assert found[g, "baseline"].n == int(45_000 * fraction)
            assert found[g, "baseline"].n + found[g, "current"].n == 45_000
            assert found[g, "baseline"].hi <= found[g, "current"].lo
