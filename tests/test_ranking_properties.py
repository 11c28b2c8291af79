"""Property test: the exact first-k selection equals sorting, for random tables with nulls,
ties, copies straddling the cut and several groups."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from verdant.operators.splits import ordered_split

rows = st.lists(st.tuples(st.sampled_from(["x", "y"]), st.one_of(st.none(), st.integers(-3, 3)),
                          st.integers(0, 2)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, frac=st.sampled_from([0.0, 0.3, 0.5, 0.7, 1.0]), parts=st.integers(1, 4))
def test_first_rows_match_sorting(spark, data, frac, parts):
    df = spark.createDataFrame(data, "g string, t int, a int").repartition(parts)
    got = {}
    for r in ordered_split(df, ["t", "a"], frac, group=F.col("g")).collect():
        key = ((r.g, r.t, r.a), r.side)
        got[key] = got.get(key, 0) + 1
    want = {}
    for g in {r[0] for r in data}:
        items = sorted((r for r in data if r[0] == g), key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        k = int(len(items) * frac)
        for i, r in enumerate(items):
            key = (r, "baseline" if i < k else "current")
            want[key] = want.get(key, 0) + 1
    assert got == want
