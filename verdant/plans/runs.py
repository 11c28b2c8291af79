"""Queries over the experiment store: runs, params, metrics, tags and check outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.session import shared_path
from verdant.sources.sinks import append_new
from verdant.sources.tables import CHECK_LOG, read_table
from verdant.plans.monitoring import folder_tag

STATUS_NAMES = {1: "RUNNING", 3: "FINISHED", 4: "FAILED", 5: "KILLED"}


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and key, the value with the greatest step, then timestamp, then value (NaN highest)."""
    m = read_table(spark, folder, "run_metrics")
    return (m.groupBy("run_id", "key")
            .agg(F.max_by("value", F.struct("step", "timestamp", "value")).alias("value")))


def _as_map(kv: DataFrame, name: str) -> DataFrame:
    return kv.groupBy("run_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias(name))


def run_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per run: experiment, status, times, and params, metrics and tags as maps."""
    runs = read_table(spark, folder, "runs")
    exps = read_table(spark, folder, "experiments").select("experiment_id", F.col("name").alias("experiment_name"))
    params = _as_map(read_table(spark, folder, "run_params"), "params")
    tags = _as_map(read_table(spark, folder, "run_tags"), "tags")
    metrics = _as_map(latest_metrics(spark, folder), "metrics")
    status = F.create_map(*[x for k, v in STATUS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    empty_s = F.create_map().cast("map<string,string>")
    empty_d = F.create_map().cast("map<string,double>")
    return (runs.join(exps, "experiment_id", "left").join(params, "run_id", "left")
            .join(metrics, "run_id", "left").join(tags, "run_id", "left")
            .select("run_id", "experiment_id", "experiment_name",
                    F.try_element_at(status, F.col("status")).alias("status_name"),
                    F.timestamp_millis("start_time").alias("start_at"),
                    F.timestamp_millis("end_time").alias("end_at"),
                    (F.col("end_time") - F.col("start_time")).alias("duration_ms"),
                    F.coalesce("params", empty_s).alias("params"), F.coalesce("metrics", empty_d).alias("metrics"),
                    F.coalesce("tags", empty_s).alias("tags")))


def run_record_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current run records; runs seen for the first time are also appended to a persistent table."""
    path = shared_path(spark, "tables", folder_tag(folder), "run_records")
    records = run_records(spark, folder)
    append_new(spark, path, records, ["run_id"])
    return records


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    runs = read_table(spark, folder, "runs").where((F.col("status") == 3) & (F.col("lifecycle_stage") == "active"))
    acc = latest_metrics(spark, folder).where((F.col("key") == "test_accuracy") & ~F.isnan("value"))
    return runs.join(acc.select("run_id", F.col("value").alias("test_accuracy")), "run_id")


def best_run_per_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """The finished active run with the highest test accuracy per experiment."""
    c = _candidates(spark, folder)
    return (c.groupBy("experiment_id")
            .agg(F.min_by(F.struct("run_id", "test_accuracy"),
                          F.struct(-F.col("test_accuracy"), F.col("start_time"), F.col("run_id"))).alias("_b"),
                 F.count(F.lit(1)).alias("n_candidates"))
            .select("experiment_id", F.col("_b.run_id").alias("run_id"), F.col("_b.test_accuracy").alias("test_accuracy"),
                    F.col("n_candidates").cast("bigint")))


def metric_regression_between_runs(spark: SparkSession, folder: str, max_drop: float = 0.02) -> DataFrame:
    """Test-accuracy change of each finished run against the previous one of its experiment."""
    c = _candidates(spark, folder)
    w = Window.partitionBy("experiment_id").orderBy("start_time", "run_id")
    chained = c.select("experiment_id", "run_id", "test_accuracy",
                       F.lag("run_id").over(w).alias("previous_run_id"),
                       F.lag("test_accuracy").over(w).alias("previous_test_accuracy"))
    delta = F.col("test_accuracy") - F.col("previous_test_accuracy")
    return (chained.where(F.col("previous_run_id").isNotNull())
            .select("experiment_id", "run_id", "previous_run_id", "test_accuracy", "previous_test_accuracy",
                    delta.alias("delta"), (delta < -max_drop).alias("regressed")))


def _param_int(name: str) -> F.Column:
    v = F.col(f"_p.{name}")
    return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("int"))


def run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Params and headline metrics of every training run side by side."""
    runs = read_table(spark, folder, "runs")
    params = read_table(spark, folder, "run_params").groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_pm"))
    metrics = latest_metrics(spark, folder).groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_mm"))
    t = (runs.join(params, "run_id").where(F.map_contains_key("_pm", "n_estimators"))
         .join(metrics, "run_id", "left"))
    t = t.withColumn("_p", F.struct(*[F.try_element_at("_pm", F.lit(k)).alias(k) for k in
                                      ["n_estimators", "max_depth", "min_samples_split", "criterion"]]))
    return t.select("run_id", "experiment_id", "status", _param_int("n_estimators").alias("n_estimators"),
                    _param_int("max_depth").alias("max_depth"),
                    _param_int("min_samples_split").alias("min_samples_split"),
                    F.col("_p.criterion").alias("criterion"),
                    F.try_element_at("_mm", F.lit("test_accuracy")).alias("test_accuracy"),
                    F.try_element_at("_mm", F.lit("f1_score")).alias("f1_score"))


def stale_running_runs(spark: SparkSession, folder: str, max_age_ms: int = 86_400_000) -> DataFrame:
    """Runs still marked running more than a day before the latest run start."""
    runs = read_table(spark, folder, "runs")
    ref = runs.agg(F.max("start_time")).first()[0]
    if ref is None:
        return runs.select("run_id", "experiment_id", "user_id", F.timestamp_millis("start_time").alias("start_at"),
                           F.lit(None).cast("double").alias("age_hours")).limit(0)
    return (runs.where((F.col("status") == 1) & (F.col("start_time") < F.lit(ref) - max_age_ms))
            .select("run_id", "experiment_id", "user_id", F.timestamp_millis("start_time").alias("start_at"),
                    ((F.lit(ref) - F.col("start_time")) / 3_600_000.0).alias("age_hours")))


def run_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run durations per experiment purpose and status."""
    runs = read_table(spark, folder, "runs").where(F.col("end_time").isNotNull())
    exps = read_table(spark, folder, "experiments").select("experiment_id", "name")
    purpose = F.when(F.col("name").rlike(r"_[0-9]{8}_[0-9]{6}$"),
                     F.regexp_replace("name", r"_[0-9]{8}_[0-9]{6}$", "")).otherwise(F.col("name"))
    d = (runs.join(exps, "experiment_id")
         .select(purpose.alias("purpose"), "status", ((F.col("end_time") - F.col("start_time")) / 1000.0).alias("d")))
    s = d.groupBy("purpose", "status").agg(F.count(F.lit(1)).alias("n_runs"), F.avg("d").alias("mean_s"),
                                           F.percentile("d", F.array(F.lit(0.5), F.lit(0.9))).alias("_q"),
                                           F.max("d").alias("max_s"))
    return s.select("purpose", "status", F.col("n_runs").cast("bigint"), "mean_s", F.col("_q")[0].alias("p50_s"),
                    F.col("_q")[1].alias("p90_s"), "max_s")


def distinct_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check outcomes with identical re-uploads counted once."""
    return read_table(spark, folder, "check_log").distinct()


def check_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Failure share of logged check outcomes per check and month."""
    c = distinct_checks(spark, folder).withColumn("month", F.trunc("evaluated_at", "month"))
    s = c.groupBy("suite", "check_name", "month").agg(
        F.count(F.lit(1)).alias("n_outcomes"), F.count_if(F.col("priority") == 1).alias("n_failed"),
        F.count_if(F.col("priority") == 2).alias("n_warned"), F.count_distinct("run_id").alias("n_runs"))
    return s.select("suite", "check_name", F.col("month").cast("date"), F.col("n_outcomes").cast("bigint"),
                    F.col("n_failed").cast("bigint"), F.col("n_warned").cast("bigint"),
                    (F.col("n_failed") / F.col("n_outcomes")).alias("failure_share"), F.col("n_runs").cast("bigint"))


def check_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passed, warning, failed and skipped outcomes per check run and suite."""
    c = distinct_checks(spark, folder)
    p = F.col("priority")
    s = c.groupBy("run_id", "suite").agg(
        F.count_if(p.isNull() | ~p.isin(1, 2)).alias("_all_other"), F.count_if(p == 2).alias("warnings"),
        F.count_if(p == 1).alias("failed"), F.count_if(p.isNull()).alias("skipped"))
    return s.select("run_id", "suite", (F.col("_all_other") - F.col("skipped")).cast("bigint").alias("passed"),
                    F.col("warnings").cast("bigint"), F.col("failed").cast("bigint"), F.col("skipped").cast("bigint"))


def grade(failures: F.Column) -> F.Column:
    """excellent without failures, good for 1 or 2, needs improvement from 3."""
    return (F.when(failures == 0, F.lit("excellent")).when(failures <= 2, F.lit("good"))
            .otherwise(F.lit("needs improvement")))


def quality_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Grade of each check run from its failures over both suites."""
    c = distinct_checks(spark, folder)
    s = c.groupBy("run_id").agg(F.count_if(F.col("priority") == 1).alias("n_failed"))
    return s.select("run_id", F.col("n_failed").cast("bigint"), grade(F.col("n_failed")).alias("grade"))


def orphan_run_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of run-keyed tables that point to a run missing from the run table."""
    runs = read_table(spark, folder, "runs").select("run_id").distinct()
    parts = []
    for name in ["run_params", "run_metrics", "run_tags", "check_log", "scoring_log"]:
        t = read_table(spark, folder, name).select("run_id")
        lost = F.col("_known").isNull()
        s = (t.join(runs.withColumn("_known", F.lit(True)), "run_id", "left")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(lost).alias("n_orphaned"),
                  F.count_distinct(F.when(lost, F.col("run_id"))).alias("n_orphan_runs")))
        parts.append(s.select(F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"),
                                               F.col("n_orphaned").cast("bigint"), F.col("n_orphan_runs").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_results_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Store check outcomes once per result_id, partitioned by suite, and read them back."""
    path = shared_path(spark, "tables", folder_tag(folder), "check_results")
    stored = append_new(spark, path, read_table(spark, folder, "check_log"), ["result_id"], ["suite"])
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in CHECK_LOG.fields])
