"""The as-of join finds the version that was known at the time, wherever range borders fall."""

import random
from bisect import bisect_right

import pytest

from verdant.operators.asof import as_of


@pytest.fixture
def many_ranges(spark):
    before = {k: spark.conf.get(k) for k in ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]}
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_as_of_matches_a_search_in_sorted_lists(spark, many_ranges):
    rng = random.Random(3)
    # key 1 has most rows, so it spans several ranges
    key = lambda: rng.choice([1] * 8 + [0, 2, 3])
    versions = sorted({(key(), rng.randrange(400)) for _ in range(150)})
    events = [(i, key(), rng.randrange(-20, 420)) for i in range(600)] + [(600, None, 5), (601, 1, None), (602, 9, 50)]
    left = spark.createDataFrame(events, "id int, k int, t int")
    right = spark.createDataFrame([(k, t, f"{k}@{t}") for k, t in versions] + [(None, 1, "x"), (1, None, "y")],
                                  "k int, t int, label string")
    found = {r.id: r.version and r.version.label for r in as_of(left, right, "k", "t", "t").collect()}

    def expected(k, t):
        times = [] if k is None or t is None else [vt for vk, vt in versions if vk == k]
        i = bisect_right(times, t) if times else 0
        return f"{k}@{times[i - 1]}" if i else None

    assert found == {i: expected(k, t) for i, k, t in events}


def test_as_of_without_versions_or_events(spark):
    left = spark.createDataFrame([(1, 5)], "k int, t int")
    right = spark.createDataFrame([(1, 3)], "k int, t int")
    assert as_of(left, right.limit(0), "k", "t", "t").first().version is None
    assert as_of(left.limit(0), right, "k", "t", "t").count() == 0
