"""Round trips, idempotent tables and the streaming jobs against batch recomputation."""

import uuid

from pyspark.sql import functions as F

from verdant.session import shared_path
from verdant.sources import keyed_table
from verdant.sources.sinks import append_new, load_or_materialize, read_csv, write_csv
from verdant.sources.tables import SPECIMENS, specimens
from verdant.streaming import jobs


def _scratch(spark, name):
    return shared_path(spark, "test-scratch", f"{name}-{uuid.uuid4().hex}")


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_every_value(spark, tables_root):
    df = specimens(spark, f"{tables_root}/odd")
    # made-up edge values for the test: quotes, commas, line breaks, blanks and non-ASCII text
    extra = spark.createDataFrame(
        [(1, ' a,"b"\n c ', None, None, float("nan"), None, 0.0, None, "", "  ", "é", None, "x\r\ny", None)],
        SPECIMENS)
    data = df.unionByName(extra)
    path = _scratch(spark, "csv")
    write_csv(data, path)
    write_csv(data, path)
    back = read_csv(spark, path, SPECIMENS)
    assert back.schema == SPECIMENS
    assert _same_multiset(data, back)


def test_load_or_materialize_writes_once(spark, sf0001):
    path = _scratch(spark, "saved")
    df = specimens(spark, sf0001)
    first = load_or_materialize(spark, path, df)
    assert _same_multiset(first, df)
    second = load_or_materialize(spark, path, df.limit(3))
    assert second.count() == df.count()


def test_keyed_merge_is_order_and_replay_independent(spark, sf0001):
    df = specimens(spark, sf0001)
    early = df.where(F.col("ingested_at") < F.lit("2024-06-01").cast("timestamp"))
    late = df.where(F.col("ingested_at") >= F.lit("2024-06-01").cast("timestamp"))
    a, b = _scratch(spark, "merge-a"), _scratch(spark, "merge-b")
    keyed_table.merge(spark, a, early, ["specimen_id"], ["ingested_at"])
    keyed_table.merge(spark, a, late, ["specimen_id"], ["ingested_at"])
    keyed_table.merge(spark, b, late, ["specimen_id"], ["ingested_at"])
    keyed_table.merge(spark, b, early, ["specimen_id"], ["ingested_at"])
    keyed_table.merge(spark, b, df, ["specimen_id"], ["ingested_at"])
    ta, tb = keyed_table.read(spark, a), keyed_table.read(spark, b)
    assert _same_multiset(ta, tb)
    assert ta.count() == df.select("specimen_id").distinct().count()


def test_append_new_adds_nothing_on_repeat(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/check_log.parquet")
    path = _scratch(spark, "results")
    n = append_new(spark, path, rows, ["result_id"], ["suite"]).count()
    assert append_new(spark, path, rows.limit(5), ["result_id"], ["suite"]).count() == n
    assert n == rows.select("result_id").distinct().count()


def test_daily_stats_stream_equals_batch_and_survives_restart(spark, sf0001):
    base = _scratch(spark, "daily")
    jobs.run_daily_feature_stats(spark, sf0001, base)
    jobs.run_daily_feature_stats(spark, sf0001, base)
    got = jobs.daily_feature_stats_table(spark, base)
    rows = (specimens(spark, sf0001).where(F.col("collected_at").isNotNull()
                                           & (F.col("ingested_at") <= F.col("collected_at") + F.expr("INTERVAL 7 DAYS")))
            .dropDuplicates(["specimen_id", "ingested_at"]))
    long = rows.select(F.to_date("collected_at").alias("day"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in
        ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]])).alias("kv")).select("day", "kv.*")
    ok = F.when(~F.isnan("v"), F.col("v"))
    want = long.groupBy("day", "feature").agg(F.count(ok).alias("n"), F.avg(ok).alias("mean"),
                                              F.stddev_samp(ok).alias("std"))
    joined = got.join(want, ["day", "feature"], "full")
    assert joined.count() == want.count() == got.count()
    assert joined.where((got.n != want.n) | (F.abs(got["mean"] - want["mean"]) > 1e-9)).count() == 0
