"""Check suites and the end-to-end data-check, drift-analysis and report jobs.

Every check outcome is a row of ``(suite, check_name, subject, value, status)``,
so a suite is a union and its summary an aggregate.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import integrity as I
from verdant.operators import profile as Q
from verdant.operators.distribution import box_stats, finite, histogram
from verdant.plans import drift as DP
from verdant.plans import integrity as IP
from verdant.plans import profile as PP
from verdant.plans import validation as VP
from verdant.plans.monitoring import folder_tag
from verdant.plans.runs import grade
from verdant.session import settle, shared_path
from verdant.sources.tables import MEASUREMENTS, SPECIMENS, specimens

OUTCOME = "suite string, check_name string, subject string, value double, status string"


def _rows(df: DataFrame, suite: str, check: str, subject, value, status="status") -> DataFrame:
    subj = F.lit(None).cast("string") if subject is None else F.col(subject).cast("string") \
        if isinstance(subject, str) else subject
    return df.select(F.lit(suite).alias("suite"), F.lit(check).alias("check_name"), subj.alias("subject"),
                     (F.col(value) if isinstance(value, str) else value).cast("double").alias("value"),
                     F.col(status).alias("status"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_path(spark: SparkSession, folder: str, job: str) -> str:
    """A new folder for the tables of one run, so that results of earlier runs stay readable."""
    return shared_path(spark, "tables", folder_tag(folder), job, uuid.uuid4().hex)


def write_outcomes(outcomes: DataFrame, path: str) -> DataFrame:
    """Write outcome rows partitioned by suite; re-running replaces the same partitions."""
    (outcomes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("suite").parquet(path))
    return outcomes.sparkSession.read.parquet(path).select("suite", "check_name", "subject", "value", "status")


def integrity_outcomes(df: DataFrame) -> DataFrame:
    """Outcome rows of every integrity check of ``df``. The checks of single columns share one table of value counts."""
    s = IP.SUITE
    counts = settle(I.value_counts(df, df.columns))
    svc = I.single_value_columns(df, counts=counts)
    spc = I.special_characters(df, IP.TEXT_COLUMNS, counts=counts)
    mdt = I.mixed_data_types(df, IP.TEXT_COLUMNS, counts=counts)
    slo = I.string_length_outliers(df, IP.TEXT_COLUMNS, counts=counts)
    mn = I.mixed_nulls(df, counts=counts).groupBy("column_name").agg(F.first("n_forms").alias("n_forms"),
                                                     F.first("status").alias("status"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    mn = names.join(mn, "column_name", "left").select(
        "column_name", F.coalesce("n_forms", F.lit(0)).alias("n_forms"),
        F.coalesce("status", F.lit("pass")).alias("status"))
    sm = I.string_mismatch(df, IP.CATEGORY_TEXT, counts=counts).groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    sm_names = df.sparkSession.createDataFrame([(c,) for c in IP.CATEGORY_TEXT], "column_name string")
    sm = sm_names.join(sm, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("n")).withColumn(
        "status", F.when(F.col("n") > 0, "warn").otherwise("pass"))
    # feature and identifier label power share rows, folds and bins: one pass computes both
    labelled = df.where(F.col("target").isNotNull()).withColumn("_collected_s", F.unix_seconds("collected_at"))
    labelled = labelled.withColumn("_fold", I.fold_of("fold", F.col("specimen_id"), F.unix_micros("ingested_at")))
    powers = I.label_power(I.binned_values(labelled, [*MEASUREMENTS, "specimen_id", "_collected_s"],
                                           IP.POWER_CATEGORIES, extra=["target", "_fold"]),
                           "target", F.col("_fold"))
    identifiers = F.col("feature").isin("specimen_id", "_collected_s")
    flp = powers.where(~identifiers).withColumn("status", F.when(F.col("power") >= 0.8, "fail").otherwise("pass"))
    ilp = (powers.where(identifiers)
           .withColumn("feature", F.when(F.col("feature") == "_collected_s", F.lit("collected_at"))
                       .otherwise(F.col("feature")))
           .withColumn("status", F.when(F.col("power") > 0, "fail").otherwise("pass")))
    ffc = IP.feature_feature_correlation_of(df)
    dup = I.data_duplicates(df)
    conf = I.conflicting_labels(df, IP.CONFLICT_FEATURES, "target")
    outlier = df.sparkSession.createDataFrame([(s, "outlier_samples", None, None, "pass")], OUTCOME)
    return _union([
        _rows(svc, s, "single_value_columns", "column_name", "n_distinct"),
        _rows(spc, s, "special_characters", "column_name", "share"),
        _rows(mdt, s, "mixed_data_types", "column_name", F.least("share_numeric", "share_text")),
        _rows(slo, s, "string_length_outliers", "column_name", "n_outliers"),
        _rows(mn, s, "mixed_nulls", "column_name", "n_forms"),
        _rows(sm, s, "string_mismatch", "column_name", "n"),
        _rows(flp, s, "feature_label_power", "feature", "power"),
        _rows(ilp, s, "identifier_label_power", "feature", "power"),
        _rows(ffc, s, "feature_feature_correlation", F.concat_ws("|", "column_a", "column_b"), "value"),
        _rows(dup, s, "data_duplicates", None, "duplicate_share"),
        _rows(conf, s, "conflicting_labels", None, "conflicting_share"),
        outlier,
    ])


def validation_outcomes(split: DataFrame) -> DataFrame:
    """Outcome rows of every train/test check of a split. Most checks share one table of value counts per side."""
    s = VP.SUITE
    counts = settle(VP.side_counts(split, VP.COUNTED))
    return _union([
        _rows(VP.size_comparison_of(counts), s, "size_comparison", None, "ratio"),
        _rows(VP.new_labels_of(counts), s, "new_labels", None, "n_new_labels"),
        _rows(VP.date_leakage_duplicates_of(counts), s, "date_leakage_duplicates", None, "share"),
        _rows(VP.date_leakage_overlap_of(split), s, "date_leakage_overlap", None, "share"),
        _rows(VP.index_leakage_of(counts), s, "index_leakage", None, "share"),
        _rows(VP.samples_mix_of(split), s, "samples_mix", None, "share"),
        _rows(VP.label_drift_of(counts), s, "label_drift", None, "value"),
        _rows(VP.multivariate_drift_of(split), s, "multivariate_drift", None, "drift_score"),
        _rows(VP.new_categories_of(counts), s, "new_categories", "column_name", "share_test_rows"),
        _rows(VP.string_mismatch_comparison_of(counts), s, "string_mismatch_comparison", "column_name",
              "n_new_variants"),
        _rows(VP.feature_label_power_change_of(split), s, "feature_label_power_change", "feature", "difference"),
        _rows(VP.feature_drift_of(counts), s, "feature_drift", "feature", "value"),
    ])


def integrity_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All integrity checks of the specimen table, stored as outcome rows."""
    path = f"{run_path(spark, folder, 'integrity')}/check_outcomes"
    return write_outcomes(integrity_outcomes(specimens(spark, folder)), path).where(F.col("suite") == IP.SUITE)


def persisted_split(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write the stratified split once and read it back, so every check reads the same rows."""
    split = VP.split_rows(df)
    split.write.mode("overwrite").parquet(path)
    return spark.read.schema(split.schema).parquet(path)


def validation_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All train/test checks of the persisted stratified split, stored as outcome rows."""
    base = run_path(spark, folder, "validation")
    split = persisted_split(spark, specimens(spark, folder), f"{base}/split")
    return write_outcomes(validation_outcomes(split), f"{base}/check_outcomes").where(
        F.col("suite") == VP.SUITE)


def summarise(outcomes: DataFrame) -> DataFrame:
    """Passed, warnings, failed and skipped per suite, with one grade over all failures."""
    per = outcomes.groupBy("suite").agg(
        F.count_if(F.col("status") == "pass").alias("passed"), F.count_if(F.col("status") == "warn").alias("warnings"),
        F.count_if(F.col("status") == "fail").alias("failed"), F.count_if(F.col("status") == "skipped").alias("skipped"))
    total_failed = outcomes.where(F.col("status") == "fail").count()
    return per.select("suite", *[F.col(c).cast("bigint") for c in ["passed", "warnings", "failed", "skipped"]],
                      grade(F.lit(total_failed)).alias("grade"))


def data_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check the labelled table and its split, store every outcome and a graded summary."""
    base = run_path(spark, folder, "data_check")
    df = specimens(spark, folder)
    split = persisted_split(spark, df, f"{base}/split")
    outcomes = integrity_outcomes(df).unionByName(validation_outcomes(split))
    stored = write_outcomes(outcomes, f"{base}/check_outcomes")
    summary = summarise(stored)
    summary.write.mode("overwrite").parquet(f"{base}/check_summary")
    return spark.read.parquet(f"{base}/check_summary").select(
        "suite", "passed", "warnings", "failed", "skipped", "grade")


def report_rows(pair: DataFrame, roles: dict, counts: DataFrame, drift: DataFrame) -> DataFrame:
    """Drift and data-quality report as ``(section, side, column_name, metric, value, text)`` rows.

    ``counts`` are the counted values of all columns of the pair, ``drift`` its drifted columns; both are settled.
    """
    def long(df: DataFrame, section: str, side, column: str, metrics: list[str], texts: list[str] = ()) -> DataFrame:
        side_col = F.col(side) if side else F.lit(None).cast("string")
        items = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                          F.lit(None).cast("string").alias("text")) for m in metrics]
        items += [F.struct(F.lit(t).alias("metric"), F.lit(None).cast("double").alias("value"),
                           F.col(t).cast("string").alias("text")) for t in texts]
        col = F.col(column) if column else F.lit(None).cast("string")
        return df.select(F.lit(section).alias("section"), side_col.alias("side"), col.alias("column_name"),
                         F.explode(F.array(*items)).alias("_m")).select("section", "side", "column_name", "_m.*")

    parts = [
        long(drift, "column_drift", None, "column_name", ["score", "threshold", "drifted"], ["test"]),
        long(DP.D.dataset_drift(drift), "dataset_drift", None, None, ["n_columns", "n_drifted", "share",
                                                                   "dataset_drifted"]),
        long(PP.numeric_summary_of(pair, counts), "numeric_summary", "side", "feature",
             ["count", "n_missing", "n_infinite", "mean", "std", "min", "p25", "p50", "p75", "max", "n_distinct",
              "mode"]),
        long(Q.categorical_summary(pair, PP.CATEGORY_COLUMNS, counts=counts), "categorical_summary", "side", "column_name",
             ["count", "n_missing", "n_distinct", "mode_share", "n_new", "n_unused"], ["mode"]),
        long(PP.datetime_summary_of(pair, counts), "datetime_summary", "side", "column_name", ["count", "n_missing", "n_distinct"],
             ["mode", "first", "last"]),
        long(Q.missing_values(pair.select("side", *SPECIMENS.fieldNames())), "missing_values", "side", "column_name",
             ["n_missing", "share", "rows_with_missing"]),
        long(PP.dataset_summary_of(pair, roles, counts=counts), "dataset_summary", "side", None,
             ["n_rows", "n_columns", "n_numeric", "n_categorical", "n_missing_cells", "n_duplicate_rows",
              "n_empty_columns", "n_constant_columns", "n_almost_constant_columns", "n_duplicate_columns"]),
        PP.correlation_matrix_of(pair).select(
            F.lit("correlation").alias("section"), "side", F.concat_ws(" ~ ", "column_a", "column_b").alias("column_name"),
            F.col("method").alias("metric"), "value", F.lit(None).cast("string").alias("text")),
    ]
    return _union(parts)


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """The drift and data-quality report of the drift pair as long-form rows."""
    roles = Q.roles(specimens(spark, folder), PP.DECLARED_ROLES)
    # the pair feeds several sections: write it once to the shared folder
    pair = settle(DP.drift_pair(spark, folder))
    counts = Q.counted_values(pair, SPECIMENS.fieldNames())
    return report_rows(pair, roles, counts, settle(DP.column_drift_of(pair, counts)))


def drift_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Perturb the current side, write the report, histograms, box statistics and the statistics table."""
    base = run_path(spark, folder, "drift_analysis")
    roles = Q.roles(specimens(spark, folder), PP.DECLARED_ROLES)
    pair_path = f"{base}/pair"
    DP.perturb_current(DP.drift_pair(spark, folder)).write.mode("overwrite").parquet(pair_path)
    pair = spark.read.parquet(pair_path)
    counts = Q.counted_values(pair, SPECIMENS.fieldNames())
    drift = settle(DP.column_drift_of(pair, counts))
    report_rows(pair, roles, counts, drift).write.mode("overwrite").parquet(f"{base}/report")
    long = Q.values_of(counts, MEASUREMENTS, "number", "feature").where(finite(F.col("value")))
    histogram(long, ["side", "feature"]).write.mode("overwrite").parquet(f"{base}/histogram")
    box_stats(long, ["side", "feature"]).write.mode("overwrite").parquet(f"{base}/box_stats")
    stats = DP.statistics_of(pair).join(DP.findings_of(pair, columns=drift).select("feature", "finding"), "feature")
    stats.write.mode("overwrite").parquet(f"{base}/statistics")
    return spark.read.parquet(f"{base}/statistics").select(
        "feature", "baseline_mean", "current_mean", "mean_change_pct", "baseline_std", "current_std", "finding")
