"""Edge cases of statistics, files, streams and stored tables."""

import math

import pytest
from pyspark.sql import functions as F

from verdant.functions.stats import ks_pvalue
from verdant.plans import model, runs
from verdant.sources import keyed_table, sinks
from verdant.streaming import jobs


def test_kolmogorov_tail_at_small_and_large_values(spark):
    known = {0.0005: 1.0, 0.02: 1.0, 0.5: 0.963945, 0.999: 0.271071, 1.001: 0.268929, 1.36: 0.049486, 3.0: 3.04600e-08}
    rows = spark.createDataFrame([(x,) for x in known], "x double").select("x", ks_pvalue(F.col("x")).alias("p")).collect()
    for r in rows:
        assert r.p == pytest.approx(known[r.x], rel=1e-3, abs=1e-9)


def test_csv_keeps_text_that_looks_like_a_null(spark, tmp_path):
    # texts made up for this test
    texts = [None, "", "\\N", "\\\\N", "N", "a\\N", "\\N\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    sinks.write_csv(df, f"{tmp_path}/csv")
    back = {r.id: r.text for r in sinks.read_csv(spark, f"{tmp_path}/csv", df.schema).collect()}
    assert back == dict(enumerate(texts))


def test_a_pointer_is_never_missing_between_merges(spark, tmp_path):
    path = f"{tmp_path}/table"
    for n in (1, 2):
        keyed_table.merge(spark, path, spark.createDataFrame([(n, n), (0, n)], "k int, v int"), ["k"], ["v"])
        assert keyed_table.read(spark, path).count() == n + 1
    assert len(keyed_table._pointers(spark, path)) == 2


STREAMS = {
    "daily": (jobs.run_daily_feature_stats, jobs.daily_feature_stats_table, jobs.streaming_daily_feature_stats, ["specimens"]),
    "accuracy": (jobs.run_online_accuracy, jobs.online_accuracy_table, jobs.streaming_online_accuracy, ["scoring_log", "feedback"]),
}


@pytest.mark.parametrize("name", STREAMS)
def test_streams_take_files_in_any_order_and_go_on_after_a_stop(spark, sf0001, tmp_path, name):
    run, table, whole, inputs = STREAMS[name]
    folder, order = f"{tmp_path}/tables", {"specimens": "ingested_at", "scoring_log": "scored_at", "feedback": "received_at"}
    rows = {t: spark.read.parquet(f"{sf0001}/{t}.parquet") for t in inputs}
    middle = {t: df.select(F.median(F.unix_seconds(order[t]))).first()[0] for t, df in rows.items()}
    for late in (True, False):
        for t, df in rows.items():
            half = (F.unix_seconds(order[t]) >= middle[t]) == late
            df.where(half).repartition(2, order[t]).write.mode("append").parquet(f"{folder}/{t}.parquet")
        run(spark, folder, f"{tmp_path}/base")
    rounded = lambda df: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.fillna(-1).collect())
    assert rounded(table(spark, f"{tmp_path}/base")) == rounded(whole(spark, sf0001))


def test_run_records_follow_the_run(spark, sf0001, tmp_path):
    folder = f"{tmp_path}/tables"
    for t in ("experiments", "run_params", "run_metrics", "run_tags"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    table = spark.read.parquet(f"{sf0001}/runs.parquet")
    for status, name in ((1, "RUNNING"), (3, "FINISHED")):
        table.withColumn("status", F.lit(status).cast(table.schema["status"].dataType)).write.mode("overwrite").parquet(f"{folder}/runs.parquet")
        assert {r.status_name for r in runs.run_record_table(spark, folder).select("status_name").distinct().collect()} == {name}


def test_reloaded_model_predicts_the_same(spark, sf0001):
    rows = model.model_roundtrip(spark, sf0001)
    assert rows.count() > 0 and rows.where("prediction_before != prediction_after").count() == 0
    assert math.isfinite(rows.count())
