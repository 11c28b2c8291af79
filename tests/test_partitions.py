"""The work of one task stays the same when a table grows."""

import pytest
from pyspark.sql import functions as F

from verdant import session
from verdant.operators import integrity, outliers
from verdant.operators.profile import distinct_counts
from verdant.plans import model, monitoring, training_data, validation
from verdant.session import shared_path
from verdant.sources import fs, sinks
from verdant.sources.tables import FEEDBACK, MEASUREMENTS, SCORING_LOG, SPECIMENS, specimens
from verdant.streaming import jobs


@pytest.fixture
def deliveries(spark, tmp_path):
    """A thousand specimens, each delivered twice, as a stored table."""
    rows = spark.range(2000).select((F.col("id") % 1000).alias("specimen_id"), F.lit(0).cast("timestamp").alias("ingested_at"),
                                    *[((F.col("id") % 1000) / 100 + 1).alias(m) for m in MEASUREMENTS], (F.col("id") % 2).cast("int").alias("target"))
    rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SPECIMENS]).write.parquet(
        f"{tmp_path}/specimens.parquet")
    return specimens(spark, str(tmp_path))


def test_csv_files_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FILE_ROWS", 300)
    path = f"{tmp_path}/csv"
    sinks.write_csv(spark.range(1000).coalesce(1), path)
    assert len([n for n in fs.list_names(spark, path) if n.endswith(".csv")]) == 4
    assert sinks.read_csv(spark, path, spark.range(1).schema).count() == 1000


def test_a_long_history_is_one_batch(spark, tmp_path):
    at = F.lit("2024-03-01 12:00:00").cast("timestamp")
    scores = spark.range(90).select(F.col("id").alias("score_id"), F.lit("r").alias("run_id"), at.alias("scored_at"), F.lit(1).alias("predicted"))
    answers = spark.range(60).select(F.col("id").alias("score_id"), (F.col("id") % 2).cast("int").alias("actual"), at.alias("received_at"))
    for name, rows, schema in (("scoring_log", scores, SCORING_LOG), ("feedback", answers, FEEDBACK)):
        full = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        full.repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    base = shared_path(spark, "test-scratch", tmp_path.name)
    jobs.run_online_accuracy(spark, str(tmp_path), base)
    assert [n for n in fs.list_names(spark, f"{base}/updates") if n.startswith("batch_id")] == ["batch_id=0"]
    assert [tuple(r)[2:] for r in jobs.online_accuracy_table(spark, base).collect()] == [(90, 60, 30, 0.5)]


def test_training_rows_keep_their_partitions(spark, deliveries, monkeypatch):
    monkeypatch.setattr(model, "PART_ROWS", 100)
    rows = model.training_rows(deliveries.withColumn("split", F.lit("train")))
    assert rows.rdd.getNumPartitions() == 20 and rows.count() == 2000


def test_grouping_follows_the_number_of_rows(spark, deliveries, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    spark.createDataFrame([("a",)], "station_code string").write.parquet(f"{tmp_path}/stations.parquet")
    for rows in (integrity.equal_rows(deliveries), training_data.clean_specimens(deliveries), validation.labelled_rows(deliveries),
                 monitoring.validate_deliveries(spark, str(tmp_path))):
        assert rows.rdd.getNumPartitions() == 20 and rows.count() == 1000


def test_neighbours_are_never_broadcast(spark):
    points = spark.range(50).select("id", F.lit("1").alias("kind"), F.array(F.col("id") / 10, F.lit(0.0)).alias("x"), F.lit(1).cast("long").alias("n"))
    near = outliers._near(points, points, 0.5, 2)
    assert near.count() > 0 and "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_distinct_values_are_counted_column_by_column(spark):
    df = spark.createDataFrame([(1, float("nan"), "a"), (2, float("nan"), None), (2, 0.0, "a"), (None, -0.0, "")], "i int, x double, s string")
    counts = distinct_counts(df, df.columns)
    assert dict(map(tuple, counts.collect())) == {"i": 2, "x": 2, "s": 2}
    # one aggregate over all columns would copy each row for every column
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_repeated_deliveries_are_dropped_before_the_split(spark, deliveries, tmp_path):
    split = model.forest_split(spark, str(tmp_path))
    assert dict(map(tuple, split.groupBy("split").count().collect())) == {"train": 800, "test": 200}
    # the split reads rows that are distinct already
    assert "Aggregate" not in split._jdf.queryExecution().optimizedPlan().toString()


def test_verdicts_follow_the_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    at = F.timestamp_seconds(F.col("id"))
    scores = spark.range(2000).select((F.col("id") % 1000).alias("score_id"), (F.col("id") % 500).alias("specimen_id"))
    answers = spark.range(1000).select(F.col("id").alias("score_id"), (F.col("id") >= 500).cast("int").alias("actual"), at.alias("received_at"))
    for name, rows, schema in (("scoring_log", scores, SCORING_LOG), ("feedback", answers, FEEDBACK)):
        rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).write.parquet(
            f"{tmp_path}/{name}.parquet")
    verdicts = training_data.latest_verdicts(spark, str(tmp_path))
    assert verdicts.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, verdicts.collect())) == [(i, 1) for i in range(500)]


def test_rows_are_compared_without_moving_them(spark):
    at = F.timestamp_micros(F.lit(1) + F.col("i"))
    df = spark.createDataFrame([(0, 0.0, "a", None), (0, -0.0, "a", None), (0, float("nan"), "a", ""), (0, float("nan"), "a", ""), (0, None, "a", ""),
                                (1, None, "a", ""), (0, 1.0, 'a","c3":"b', None), (0, 1.0, "a", "b")], "i int, x double, s string, t string").withColumn("at", at)
    rows = integrity.equal_rows(df, "i")
    assert sorted(map(tuple, rows.collect())) == [(0, 1), (0, 1), (0, 1), (0, 2), (0, 2), (1, 1)]
    moved = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "RepartitionByExpression" in line]
    assert len(moved) == 1 and rows.columns == ["i", "_c"]
    wide = integrity.data_duplicates(df.withColumn("notes", F.repeat(F.lit("long"), 100)))
    assert "notes" not in wide._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[0]
    assert tuple(wide.first())[:2] == (8, 6)


def test_ranges_of_an_order_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(session, "RANGE_ROWS", 100)
    ranges = session.settle_ranges(spark.range(2000).repartition(3), "id").groupBy("_range").agg(
        F.count("*").alias("n"), F.min("id").alias("first"), F.max("id").alias("last")).orderBy("_range").collect()
    assert len(ranges) >= 15 and max(r.n for r in ranges) <= 300
    assert all(a.last < b.first for a, b in zip(ranges, ranges[1:], strict=False))
