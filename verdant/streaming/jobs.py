"""Streaming jobs with checkpointed, idempotent sinks.

Both jobs read their tables as file streams with declared schemas. All files that came since the
last run form one micro-batch, so a long history is worked through once. A micro-batch first lands
its rows by month, then computes the days it touches anew from all landed rows, so that files may
come in any order. Both are written under the batch id (overwriting that batch's folder): a batch
replayed after a restart replaces itself instead of adding rows, and the checkpoint makes sure no
input file is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.distribution import finite
from verdant.plans.monitoring import folder_tag
from verdant.session import shared_path
from verdant.sources import fs, keyed_table
from verdant.sources.tables import FEEDBACK, MEASUREMENTS, SCORING_LOG, SPECIMENS

LATE_DAYS = 7
FEEDBACK_DAYS = 30


def read_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A file stream of one table (``<folder>/<name>.parquet``) with its declared schema."""
    stream = spark.readStream.schema(schema)
    path = f"{folder}/{name}.parquet"
    if fs.is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _landed(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """All rows that batches have landed in ``path``, with the columns of ``like``."""
    return spark.read.schema(like.schema).parquet(path)


def _dated(time: str) -> list[Column]:
    """The day of a time, and the month by which rows are landed."""
    return [F.to_date(time).alias("day"), F.trunc(time, "month").alias("month")]


def _write(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{path}/batch_id={batch_id}")


def _latest(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The latest result of every key."""
    return keyed_table.latest_per_key(spark.read.parquet(path), key, ["batch_id"])


def _run(stream: DataFrame, base: str, batch) -> None:
    """Work through all files that the checkpoint doesn't know yet."""
    (stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(batch)
     .trigger(availableNow=True).start().awaitTermination())


def run_daily_feature_stats(spark: SparkSession, folder: str, base: str) -> None:
    """Per-day measurement statistics by collection day, accepting rows up to 7 days late."""
    rows = (read_stream(spark, folder, "specimens", SPECIMENS)
            .where(F.col("ingested_at") <= F.col("collected_at") + F.expr(f"INTERVAL {LATE_DAYS} DAYS"))
            .select("specimen_id", "ingested_at", *MEASUREMENTS, *_dated("collected_at")))

    def batch(accepted: DataFrame, batch_id: int) -> None:
        _write(accepted, f"{base}/accepted", batch_id, "month")
        touched = _landed(accepted.sparkSession, f"{base}/accepted/batch_id={batch_id}", accepted).select("month", "day").distinct()
        every = _landed(accepted.sparkSession, f"{base}/accepted", accepted).join(touched, ["month", "day"], "left_semi")
        long = every.dropDuplicates(["specimen_id", "ingested_at"]).select("day", F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in MEASUREMENTS])).alias("_kv"))
        v = F.when(finite(F.col("_kv.value")), F.col("_kv.value"))
        _write(long.groupBy("day", "_kv.feature").agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std")),
               f"{base}/updates", batch_id)

    _run(rows, base, batch)


def daily_feature_stats_table(spark: SparkSession, base: str) -> DataFrame:
    """The latest statistics of every (day, feature)."""
    return _latest(spark, f"{base}/updates", ["day", "feature"]).select("day", "feature", "n", "mean", "std")


def streaming_daily_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily statistics stream (idempotent on restart) and return the day results."""
    base = shared_path(spark, "streams", folder_tag(folder), "daily_feature_stats")
    run_daily_feature_stats(spark, folder, base)
    return daily_feature_stats_table(spark, base)


def daily_accuracy(predictions: DataFrame, feedback: DataFrame, horizon_days: int = FEEDBACK_DAYS) -> DataFrame:
    """Daily accuracy per model: each prediction labelled by its latest feedback within the horizon."""
    preds = predictions.dropDuplicates(["score_id"])
    timely = (feedback.join(preds.select("score_id", "scored_at"), "score_id")
              .where(F.col("received_at") <= F.col("scored_at") + F.expr(f"INTERVAL {horizon_days} DAYS"))
              .groupBy("score_id").agg(F.max_by("actual", "received_at").alias("actual")))
    daily = preds.join(timely, "score_id", "left").groupBy("run_id", "day").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count("actual").alias("n_labelled"),
        F.count_if(F.col("actual") == F.col("predicted")).alias("n_correct"))
    return daily.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_labelled")))


def run_online_accuracy(spark: SparkSession, folder: str, base: str) -> None:
    """Join the streams of predictions and feedback, and update the days that new rows of either touch."""
    scores = read_stream(spark, folder, "scoring_log", SCORING_LOG).select(
        "score_id", "run_id", "scored_at", "predicted", *_dated("scored_at"))
    answers = read_stream(spark, folder, "feedback", FEEDBACK).select("score_id", "actual", "received_at")
    both = (scores.withColumn("is_score", F.lit(True))
            .unionByName(answers.withColumn("is_score", F.lit(False)), allowMissingColumns=True))

    def batch(rows: DataFrame, batch_id: int) -> None:
        new, own = {}, rows.sparkSession
        for name, columns, is_score in (("scoring_log", scores.columns, True), ("feedback", answers.columns, False)):
            part = rows.where(F.col("is_score") == is_score).select(*columns)
            _write(part, f"{base}/{name}", batch_id, *(["month"] if is_score else []))
            new[name] = _landed(own, f"{base}/{name}/batch_id={batch_id}", part)
        known, answered = (_landed(own, f"{base}/{name}", part) for name, part in new.items())
        # feedback counts for predictions of the days before it, so older months need not be read
        oldest = new["feedback"].agg(F.to_date(F.min("received_at")) - FEEDBACK_DAYS).first()[0]
        labelled = known.where(F.col("month") >= F.trunc(F.lit(oldest), "month")).join(new["feedback"], "score_id", "left_semi")
        touched = new["scoring_log"].select("month", "day").union(labelled.select("month", "day")).distinct()
        _write(daily_accuracy(known.join(touched, ["month", "day"], "left_semi"), answered), f"{base}/updates", batch_id)

    _run(both, base, batch)


def online_accuracy_table(spark: SparkSession, base: str) -> DataFrame:
    """The latest accuracy of every model and day."""
    return _latest(spark, f"{base}/updates", ["run_id", "day"]).select(
        "run_id", "day", "n_scored", "n_labelled", "n_correct", "accuracy")


def streaming_online_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Run the accuracy stream (idempotent on restart) and return daily accuracy per model."""
    base = shared_path(spark, "streams", folder_tag(folder), "online_accuracy")
    run_online_accuracy(spark, folder, base)
    return online_accuracy_table(spark, base)
