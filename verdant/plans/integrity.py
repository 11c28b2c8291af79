"""Integrity checks of the labelled specimen table and the suite that runs them all."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import association as A
from verdant.operators import integrity as I
from verdant.operators.outliers import loop_scores
from verdant.sources.tables import MEASUREMENTS, specimens

TEXT_COLUMNS = ["station_code", "habitat", "soil_ph", "collector", "batch_id", "notes"]
CATEGORY_TEXT = ["station_code", "habitat", "soil_ph", "collector"]
CONFLICT_FEATURES = [*MEASUREMENTS, "habitat", "soil_ph", "station_code", "collector"]
POWER_CATEGORIES = ["habitat", "station_code"]
SUITE = "data_integrity"


def single_value_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Specimen columns holding one value or none."""
    return I.single_value_columns(specimens(spark, folder))


def special_characters(spark: SparkSession, folder: str) -> DataFrame:
    """Share of text values made only of symbols, per text column."""
    return I.special_characters(specimens(spark, folder), TEXT_COLUMNS)


def mixed_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of missing values per specimen column."""
    return I.mixed_nulls(specimens(spark, folder))


def mixed_data_types(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns mixing numbers written as text with words."""
    return I.mixed_data_types(specimens(spark, folder), TEXT_COLUMNS)


def string_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Category values written in several spellings of one base form."""
    return I.string_mismatch(specimens(spark, folder), CATEGORY_TEXT)


def data_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of exactly repeated specimen rows."""
    return I.data_duplicates(specimens(spark, folder))


def string_length_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text values whose length lies far outside the usual range of their column."""
    return I.string_length_outliers(specimens(spark, folder), TEXT_COLUMNS)


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows whose features also occur with another label."""
    return I.conflicting_labels(specimens(spark, folder), CONFLICT_FEATURES, "target")


def power_values(df: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Bins of the four measurements and values of two categories, with label and fold, for each labelled row."""
    labelled = df.where(F.col("target").isNotNull())
    fold = I.fold_of("fold", F.col("specimen_id"), F.unix_micros("ingested_at"))
    return I.binned_values(labelled.withColumn("_fold", fold), MEASUREMENTS, POWER_CATEGORIES,
                           extra=[*(group_cols or []), "target", "_fold"])


def feature_power_of(df: DataFrame) -> DataFrame:
    """Label power of the four measurements and two categories over labelled rows."""
    return I.label_power(power_values(df), "target", F.col("_fold"))


def feature_label_power(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Predictive power of each feature alone for the label; high power signals leakage."""
    p = feature_power_of(specimens(spark, folder))
    return p.withColumn("status", F.when(F.col("power") >= threshold, "fail").otherwise("pass"))


def identifier_label_power(spark: SparkSession, folder: str) -> DataFrame:
    """Predictive power of the specimen key and the collection time for the label."""
    df = specimens(spark, folder).where(F.col("target").isNotNull())
    df = df.withColumn("_collected_s", F.unix_seconds("collected_at")).withColumn(
        "_fold", I.fold_of("fold", F.col("specimen_id"), F.unix_micros("ingested_at")))
    values = I.binned_values(df, ["specimen_id", "_collected_s"], [], extra=["target", "_fold"])
    p = I.label_power(values, "target", F.col("_fold"))
    return p.select(F.when(F.col("feature") == "_collected_s", F.lit("collected_at")).otherwise(F.col("feature"))
                    .alias("column_name"), "power",
                    F.when(F.col("power") > 0, "fail").otherwise("pass").alias("status"))


def feature_feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise association of specimen features; near-duplicates fail."""
    return feature_feature_correlation_of(specimens(spark, folder))


def feature_feature_correlation_of(df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Spearman, symmetric Theil's U or correlation ratio per feature pair of ``df``."""
    features = sorted([*MEASUREMENTS, *POWER_CATEGORIES])
    pairs = list(combinations(features, 2))
    num_pairs = [(a, b) for a, b in pairs if a in MEASUREMENTS and b in MEASUREMENTS]
    cat_pairs = [(a, b) for a, b in pairs if a in POWER_CATEGORIES and b in POWER_CATEGORIES]
    mixed = [(a, b, a if a in MEASUREMENTS else b) for a, b in pairs
             if (a in MEASUREMENTS) != (b in MEASUREMENTS)]
    spearman = A.rank_correlation_table(A.pair_grid(df, num_pairs, []), [], kendall=False).select(
        "column_a", "column_b", F.lit("spearman").alias("method"), F.col("spearman").alias("value"))
    theil = A.theil_u_symmetric(A.contingency(df, cat_pairs, []), []).select(
        "column_a", "column_b", F.lit("theil_u").alias("method"), "value")
    ratio = A.correlation_ratio(df, mixed, []).select(
        "column_a", "column_b", F.lit("correlation_ratio").alias("method"), "value")
    out = spearman.unionByName(theil).unionByName(ratio)
    return out.withColumn("status", F.when(F.abs(F.col("value")) > threshold, "fail").otherwise("pass"))


def outlier_samples(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The ``top`` specimen rows with the highest local outlier probability (all rows are scored)."""
    df = specimens(spark, folder).dropDuplicates(["specimen_id", "ingested_at"])
    scores = loop_scores(df, ["specimen_id", "ingested_at"], MEASUREMENTS, ["habitat"])
    ranked = scores.orderBy(F.col("score").desc(), "specimen_id", "ingested_at").limit(top)
    return ranked.join(df, ["specimen_id", "ingested_at"]).select(
        "specimen_id", "ingested_at", "station_code", *MEASUREMENTS, "habitat", "score")
