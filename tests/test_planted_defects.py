"""Checks fire on planted defects and stay quiet on clean input."""

import random

from pyspark.sql import functions as F

from verdant.operators import integrity as I
from verdant.operators.outliers import loop_scores
from verdant.plans import suites


def _labelled(spark, n=400, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = i % 3
        rows.append((i, y, float(y) * 10 + rng.random(), rng.random(), rng.choice(["a", "b", "c"])))
    return spark.createDataFrame(rows, "id bigint, target int, leak double, noise double, cat string")


def test_label_power_flags_a_leaked_feature(spark):
    df = _labelled(spark)
    values = I.binned_values(df.withColumn("_fold", F.col("id") % 4), ["leak", "noise"], ["cat"],
                             extra=["target", "_fold"])
    power = {r.feature: r.power for r in I.label_power(values, "target", F.col("_fold")).collect()}
    assert power["leak"] == 1.0
    assert power["noise"] < 0.3 and power["cat"] < 0.3


def test_conflicting_labels_fire_only_on_conflicts(spark):
    clean = spark.createDataFrame([(1.0, 0), (2.0, 1), (1.0, 0)], "x double, target int")
    dirty = clean.union(spark.createDataFrame([(1.0, 1)], "x double, target int"))
    assert I.conflicting_labels(clean, ["x"], "target").first().status == "pass"
    r = I.conflicting_labels(dirty, ["x"], "target").first()
    assert r.status == "fail" and r.n_conflicting_rows == 3 and r.n_conflicting_groups == 1


def test_planted_outlier_ranks_first(spark):
    rng = random.Random(9)
    rows = [(i, 5 + rng.gauss(0, 0.2), 3 + rng.gauss(0, 0.2), "meadow") for i in range(300)]
    rows.append((999, 40.0, -20.0, "wetland"))
    df = spark.createDataFrame(rows, "id bigint, a double, b double, h string")
    scores = loop_scores(df, ["id"], ["a", "b"], ["h"])
    top = scores.orderBy(F.col("score").desc()).first()
    assert top.id == 999 and top.score > 0.9
    assert scores.count() == 301
    assert scores.where("score < 0 or score > 1").count() == 0


def test_mixed_nulls_and_special_characters(spark):
    # made-up messy category values for the test
    df = spark.createDataFrame([("a",), ("N/A",), ("null",), (" NULL ",), (None,), ("?!",), ("-",)], "c string")
    forms = {r.null_form: r.n for r in I.mixed_nulls(df).collect()}
    assert forms == {"null": 1, " NULL ": 1, "<NULL>": 1}
    sc = I.special_characters(df, ["c"]).first()
    assert sc.n_special == 2 and sc.status == "warn"


def test_drift_report_has_every_section(spark, sf0001):
    sections = {r.section for r in suites.drift_report(spark, sf0001).select("section").distinct().collect()}
    assert sections == {"column_drift", "dataset_drift", "numeric_summary", "categorical_summary",
                        "missing_values", "dataset_summary", "datetime_summary", "correlation"}
