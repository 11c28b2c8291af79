"""Monitoring of deployed models and of specimen deliveries.

Predictions (``scoring_log``) are joined with the latest lab feedback to measure
each deployed model; deliveries are validated, de-duplicated and merged into a
current-state table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.text import normalised_station, trim_spaces
from verdant.operators import drift as D
from verdant.operators import metrics as M
from verdant.operators.columns import array_to_columns, attach_label
from verdant.operators.distribution import running_totals
from verdant.operators.integrity import equal_rows
from verdant.operators.splits import ordered_split
from verdant.session import settle, shared_path, spread
from verdant.sources import keyed_table
from verdant.sources.tables import MEASUREMENTS, SPECIMENS, read_table, specimens

MAX_BROADCAST_STATIONS = 1_000_000


def folder_tag(folder: str) -> str:
    """A short stable name for the tables of one input folder."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def distinct_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One row per score_id (retries are identical rows)."""
    return read_table(spark, folder, "scoring_log").dropDuplicates(["score_id"])


def latest_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """The feedback row with the greatest receipt time per score (a null verdict stays null)."""
    fb = read_table(spark, folder, "feedback")
    return (fb.groupBy("score_id")
            .agg(F.max_by(F.struct("actual", "received_at"), F.col("received_at")).alias("_f"))
            .select("score_id", "_f.actual", "_f.received_at"))


def labelled_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct prediction with its latest feedback, if any."""
    scores = distinct_scores(spark, folder).select("score_id", "specimen_id", "run_id", "scored_at", "predicted")
    return attach_label(scores, latest_feedback(spark, folder), ["score_id"])


def label_delay_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and week of scoring, the share of predictions with feedback within 7, 14 and 30 days."""
    first = read_table(spark, folder, "feedback").groupBy("score_id").agg(F.min("received_at").alias("first"))
    scores = distinct_scores(spark, folder).select("score_id", "run_id", "scored_at").join(first, "score_id", "left")
    week = F.to_date(F.date_trunc("week", "scored_at")).alias("week")
    share = lambda days: (F.count_if(F.col("first") <= F.col("scored_at") + F.expr(f"INTERVAL {24 * days} HOURS"))
                          / F.count("*")).alias(f"share_{days}d")
    return scores.groupBy("run_id", week).agg(F.count("*").alias("n_scored"), share(7), share(14), share(30))


def feedback_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Latest feedback per logged prediction, merged into a persistent table keyed by score_id."""
    path = shared_path(spark, "tables", folder_tag(folder), "labelled_predictions")
    return keyed_table.merge(spark, path, labelled_predictions(spark, folder), ["score_id"], ["received_at"])


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_predictions(spark, folder).where(F.col("actual").isNotNull())


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled predictions per deployed model by true and predicted class."""
    conf = M.confusion(_labelled(spark, folder), ["run_id"])
    return conf.select("run_id", "actual", "predicted", F.col("n").cast("bigint"))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per deployed model."""
    return M.weighted(M.confusion(_labelled(spark, folder), ["run_id"]), ["run_id"])


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per deployed model and class."""
    pc = M.per_class(M.confusion(_labelled(spark, folder), ["run_id"]), ["run_id"])
    return pc.select("run_id", "class", "support", "n_predicted", "precision", "recall", "f1")


def probabilities_to_columns(spark: SparkSession, folder: str, classes: int = 3) -> DataFrame:
    """One column per class probability of each logged prediction."""
    log = read_table(spark, folder, "scoring_log")
    return array_to_columns(log, "probabilities", [f"prob_{i}" for i in range(classes)], ["score_id", "predicted"])


def feedback_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile feedback delay per source."""
    fb = read_table(spark, folder, "feedback").distinct()
    scores = distinct_scores(spark, folder).select("score_id", "scored_at")
    delays = (fb.join(scores, "score_id")
              .select(F.lower(trim_spaces(F.col("source"))).alias("source"),
                      ((F.unix_micros("received_at") - F.unix_micros("scored_at")) / 3.6e9).alias("delay_hours")))
    q = delays.groupBy("source").agg(F.count(F.lit(1)).alias("n"),
                                     F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("source", F.col("n").cast("bigint"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def prediction_drift(spark: SparkSession, folder: str, threshold: float = 0.1) -> DataFrame:
    """Jensen-Shannon distance of each later month's predicted-class shares from the first 70%."""
    scores = distinct_scores(spark, folder)
    pair = ordered_split(scores, ["scored_at", "score_id"], 0.7)
    later = pair.where(F.col("side") == "current").withColumn("month", F.trunc("scored_at", "month"))
    base = pair.where(F.col("side") == "baseline").groupBy(F.col("predicted").alias("value")).agg(
        F.count(F.lit(1)).alias("nb"))
    months = later.groupBy("month", F.col("predicted").alias("value")).agg(F.count(F.lit(1)).alias("nc"))
    js = D.jensen_shannon_against(months, base, ["month"], threshold)
    return js.select(F.col("month").cast("date").alias("month"), "n", "distance", "drifted")


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    st = read_table(spark, folder, "stations").select("station_code").distinct()
    # the station list is a reference table; broadcast it only while it stays small
    return F.broadcast(st) if st.count() <= MAX_BROADCAST_STATIONS else st


def station_quality_report(spark: SparkSession, folder: str, late_days: int = 7) -> DataFrame:
    """Volume, repeats, missing measurements, unlabelled and late rows per station."""
    df = specimens(spark, folder).withColumn("_station", normalised_station(F.col("station_code")))
    missing = sum((F.col(c).isNull() | F.isnan(F.col(c))).cast("int") for c in MEASUREMENTS)
    late = F.col("collected_at").isNotNull() & (
        F.col("ingested_at") > F.col("collected_at") + F.expr(f"INTERVAL {late_days} DAYS"))
    per = df.groupBy("_station").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(missing).alias("_miss"),
        F.count_if(F.col("target").isNull()).alias("n_unlabelled"), F.count_if(late).alias("n_late"))
    distinct = equal_rows(df, "_station").groupBy("_station").agg(F.count(F.lit(1)).alias("_distinct"))
    known = _stations(spark, folder).select(F.col("station_code").alias("_station"), F.lit(True).alias("_known"))
    return (per.join(distinct, "_station").join(known, "_station", "left")
            .select(F.col("_station").alias("station_code"), F.coalesce("_known", F.lit(False)).alias("known"),
                    F.col("n_rows").cast("bigint"), (F.col("n_rows") - F.col("_distinct")).cast("bigint")
                    .alias("n_repeated_rows"), (F.col("_miss") / (4 * F.col("n_rows"))).alias("missing_share"),
                    F.col("n_unlabelled").cast("bigint"), F.col("n_late").cast("bigint")))


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct deliveries with a normalised station code and the first invalid reason (or null)."""
    df = spread(specimens(spark, folder), "specimen_id", "ingested_at").dropDuplicates(["specimen_id", "ingested_at"])
    known = _stations(spark, folder).select(F.col("station_code").alias("_code"), F.lit(True).alias("_known"))
    bad = None
    for c in MEASUREMENTS:
        cond = F.col(c).isNull() | F.isnan(F.col(c)) | (F.col(c) <= 0)
        bad = cond if bad is None else bad | cond
    tagged = (df.withColumn("_raw_station", F.col("station_code"))
              .withColumn("_code", normalised_station(F.col("station_code")))
              .join(known, "_code", "left")
              .withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown_station"))
                          .when(F.col("collected_at").isNull(), F.lit("missing_time"))
                          .when(bad, F.lit("bad_measurement"))))
    return tagged.withColumn("station_code", F.col("_code")).drop("_known")


def specimen_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Accept valid deliveries, quarantine invalid ones with a reason, count rows per reason."""
    base = shared_path(spark, "tables", folder_tag(folder))
    tagged = settle(validate_deliveries(spark, folder))
    invalid = tagged.where(F.col("reason").isNotNull()).withColumn("station_code", F.col("_raw_station"))
    invalid.select(*SPECIMENS.fieldNames(), "reason").write.mode("overwrite").parquet(f"{base}/quarantine")
    accepted = tagged.where(F.col("reason").isNull()).select(*SPECIMENS.fieldNames())
    accepted.write.mode("overwrite").parquet(f"{base}/accepted")
    counts = tagged.groupBy(F.coalesce("reason", F.lit("accepted")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    counts.write.mode("overwrite").parquet(f"{base}/ingest_counts")
    return spark.read.schema(SPECIMENS).parquet(f"{base}/accepted")


def specimen_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge deliveries into the current-state table keyed by specimen_id (latest ingest wins)."""
    path = shared_path(spark, "tables", folder_tag(folder), "specimens_current")
    rows = specimens(spark, folder)
    return keyed_table.merge(spark, path, rows, ["specimen_id"], ["ingested_at"], n_rows=rows.count())


def calibration_error(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Expected calibration error of each deployed model's logged confidence.

    Confidence is the logged probability of the predicted class; a prediction is
    correct when it equals the latest feedback. Predictions fall in ``bins``
    equal-width confidence bins; the error is the row-weighted mean gap between
    accuracy and mean confidence per bin, and ``max_gap`` the largest bin gap.
    """
    probs = distinct_scores(spark, folder).select(
        "score_id", F.try_element_at("probabilities", F.col("predicted") + 1).alias("confidence"))
    rows = (_labelled(spark, folder).join(probs, "score_id")
            .where(F.col("confidence").isNotNull() & ~F.isnan("confidence"))
            .withColumn("bin", F.least(F.greatest(F.floor(F.col("confidence") * bins), F.lit(0)), F.lit(bins - 1)))
            .withColumn("correct", (F.col("predicted") == F.col("actual")).cast("double")))
    per_bin = rows.groupBy("run_id", "bin").agg(F.count(F.lit(1)).alias("nb"), F.avg("correct").alias("acc"),
                                               F.avg("confidence").alias("conf"))
    totals = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.avg("correct").alias("accuracy"),
                                        F.avg("confidence").alias("mean_confidence"))
    gap = F.abs(F.col("acc") - F.col("conf"))
    return (per_bin.join(totals, "run_id")
            .groupBy("run_id").agg(F.first("n").alias("n"), F.first("accuracy").alias("accuracy"),
                                   F.first("mean_confidence").alias("mean_confidence"),
                                   F.sum(gap * F.col("nb") / F.col("n")).alias("ece"), F.max(gap).alias("max_gap"))
            .select("run_id", F.col("n").cast("bigint"), "accuracy", "mean_confidence", "ece", "max_gap"))


def scoring_latency_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per deployed model and month of scoring: count, mean and approximate percentiles of latency."""
    s = distinct_scores(spark, folder).where(~F.isnan("latency_ms"))
    q = s.groupBy("run_id", F.trunc("scored_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("mean_ms"),
        F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("run_id", F.col("month").cast("date"), F.col("n").cast("bigint"), "mean_ms",
                    F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms"))


def roc_auc(spark: SparkSession, folder: str, classes: int = 3) -> DataFrame:
    """Per deployed model and class, how often a row of the class has a higher probability for it than another row.

    Equal probabilities count half. Rows are counted per probability, and running totals give the number of
    lower ones, so that no pairs are formed. ``auc`` is null where only one of both kinds of row exists.
    """
    probabilities = distinct_scores(spark, folder).select("score_id", "probabilities")
    rows = _labelled(spark, folder).join(probabilities, "score_id").select("run_id", "actual", F.explode(F.array(*[
        F.struct(F.lit(c).alias("class_label"), (F.get("probabilities", F.lit(c)) + F.lit(0.0)).alias("score"))
        for c in range(classes)])).alias("_p")).select("run_id", "actual", "_p.*")
    positive = F.col("actual") == F.col("class_label")
    counts = rows.where(F.col("score").isNotNull() & ~F.isnan("score")).groupBy("run_id", "class_label", "score").agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"))
    steps = running_totals(counts, ["run_id", "class_label"], "score", ["pos", "neg"])
    wins = F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2))
    return (steps.groupBy("run_id", "class_label")
            .agg(F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"), wins.alias("_wins"))
            .select("run_id", "class_label", "n_positive", "n_negative",
                    F.try_divide("_wins", F.col("n_positive").cast("double") * F.col("n_negative")).alias("auc")))
