"""Hand-computed cases for the statistics, splits, bins and metrics."""

import math

import pytest
from pyspark.sql import functions as F

from verdant.functions.stats import chi2_sf, kolmogorov_tail, normal_two_sided
from verdant.operators import drift as D
from verdant.operators import metrics as M
from verdant.operators.distribution import box_stats, histogram, numeric_long, two_sample_distances
from verdant.operators.splits import class_quotas
from verdant.plans.drift import statistics_of
from verdant.plans.runs import grade


def sided(spark, base, cur, name="x"):
    rows = [("baseline", float(v)) for v in base] + [("current", float(v)) for v in cur]
    return spark.createDataFrame(rows, f"side string, {name} double")


def test_means_deviations_and_change(spark):
    r = statistics_of(sided(spark, [1, 2, 3, 4], [3, 4, 5, 6]), ["x"]).first()
    assert (r.baseline_mean, r.current_mean) == (2.5, 4.5)
    assert r.baseline_std == r.current_std == pytest.approx(1.291, abs=1e-4)
    assert r.mean_change_pct == 80.0


def test_change_is_null_for_zero_baseline_mean(spark):
    assert statistics_of(sided(spark, [-1, 1], [3]), ["x"]).first().mean_change_pct is None


def test_ks_and_wasserstein(spark):
    df = sided(spark, [1, 2, 3, 4], [3, 4, 5, 6])
    r = two_sample_distances(numeric_long(df, ["x"]), ["feature"]).first()
    assert r.statistic == pytest.approx(0.5)
    assert r.distance == pytest.approx(2.0)
    w = D.wasserstein_drift(numeric_long(df, ["x"]), ["feature"]).first()
    assert w.score == pytest.approx(1.788854, abs=1e-6)


def test_zero_drift_from_itself(spark):
    df = sided(spark, [1, 5, 2, 2, 9], [1, 5, 2, 2, 9])
    r = two_sample_distances(numeric_long(df, ["x"]), ["feature"]).first()
    assert r.statistic == 0 and r.distance == 0


def test_new_category_gives_zero_p_value(spark):
    rows = [("baseline", "a"), ("baseline", "b"), ("current", "a"), ("current", "z")]
    r = D.chi_square_drift(D.category_counts(spark.createDataFrame(rows, "side string, c string"), ["c"])).first()
    assert r.statistic is None and r.p_value == 0.0


def test_tail_probabilities():
    assert kolmogorov_tail(0.0) == 1.0
    assert kolmogorov_tail(1.36) == pytest.approx(0.0494, abs=1e-3)
    assert chi2_sf(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(25.0, 1) == pytest.approx(5.733e-7, rel=1e-3)
    assert normal_two_sided(1.959964) == pytest.approx(0.05, abs=1e-6)


def test_histogram_edges(spark):
    df = spark.createDataFrame([("baseline", float(v)) for v in [0, 1, 2, 3, 4]], "side string, x double")
    bins = [r.n for r in histogram(numeric_long(df, ["x"]), ["side", "feature"], 4).orderBy("bin").collect()]
    assert bins == [1, 1, 1, 2]
    const = spark.createDataFrame([("baseline", 7.0), ("baseline", 7.0)], "side string, x double")
    rows = histogram(numeric_long(const, ["x"]), ["side", "feature"], 4).orderBy("bin").collect()
    assert [r.n for r in rows] == [0, 0, 2, 0]
    assert rows[0].lower == 6.5 and rows[-1].upper == 7.5


def test_box_statistics(spark):
    df = spark.createDataFrame([("baseline", float(v)) for v in [*range(1, 10), 100]], "side string, x double")
    r = box_stats(numeric_long(df, ["x"]), ["side", "feature"]).first()
    assert (r.q1, r.median, r.q3) == (3.25, 5.5, 7.75)
    assert (r.whisker_low, r.whisker_high, r.mean, r.n_outliers) == (1.0, 9.0, 14.5, 1)


def test_weighted_metrics(spark):
    rows = list(zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 1, 1]))
    df = spark.createDataFrame(rows, "actual int, predicted int").withColumn("g", F.lit(1))
    r = M.weighted(M.confusion(df, ["g"]), ["g"]).first()
    assert r.accuracy == pytest.approx(4 / 6) and r.recall == pytest.approx(4 / 6)
    assert r.precision == pytest.approx(0.666667, abs=1e-6)
    assert r.f1 == pytest.approx(0.622222, abs=1e-6)


def test_grades(spark):
    df = spark.createDataFrame([(0,), (2,), (3,)], "n int")
    assert [r.g for r in df.select(grade(F.col("n")).alias("g")).collect()] == [
        "excellent", "good", "needs improvement"]


def test_class_quotas(spark):
    def quotas(sizes, fraction):
        df = spark.createDataFrame(list(sizes.items()), "group int, n long")
        return {r.group: r.k for r in class_quotas(df, fraction).collect()}

    assert quotas({0: 50, 1: 50, 2: 50}, 0.2) == {0: 10, 1: 10, 2: 10}
    assert quotas({0: 7, 1: 5, 2: 3}, 0.2) == {0: 1, 1: 1, 2: 1}
    assert sum(quotas({0: 5, 1: 3, 2: 1}, 0.2).values()) == math.ceil(9 * 0.2)


def test_column_building_blocks(spark):
    from verdant.operators.columns import add_gaussian_noise, array_to_columns, attach_label, scale_columns, \
        select_features

    df = spark.createDataFrame([(1, [0.1, 0.9], 2.0, 0), (2, None, 3.0, 1), (3, [0.5], 4.0, 1)],
                               "id int, p array<double>, x double, y int")
    cols = {r.id: (r.a, r.b) for r in array_to_columns(df, "p", ["a", "b"], ["id"]).collect()}
    assert cols == {1: (0.1, 0.9), 2: (None, None), 3: (0.5, None)}
    features, labels = select_features(df, "y", ["id"])
    assert "y" not in features.columns
    assert sorted(attach_label(features, labels, ["id"]).select("id", "y").collect()) == \
        sorted(df.select("id", "y").collect())
    scaled = {r.id: r.x for r in scale_columns(df, {"x": 1.5}, where=F.col("y") == 1).collect()}
    assert scaled == {1: 2.0, 2: 4.5, 3: 6.0}
    a = add_gaussian_noise(df, "x", 0.1, [F.col("id")]).orderBy("id").collect()
    b = add_gaussian_noise(df.repartition(3), "x", 0.1, [F.col("id")]).orderBy("id").collect()
    assert a == b and all(abs(r.x - s) < 1 for r, s in zip(a, [2.0, 3.0, 4.0]))
