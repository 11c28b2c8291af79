"""Profiles of the specimen table and of each side of its drift pair."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.operators import association as A
from verdant.operators import profile as Q
from verdant.operators.distribution import BASELINE, CURRENT, finite, quantiles_from_counts
from verdant.operators.integrity import equal_rows
from verdant.plans.drift import drift_pair
from verdant.session import settle
from verdant.sources.tables import MEASUREMENTS, SPECIMENS, specimens

DECLARED_ROLES = {"specimen_id": "key", "collected_at": "time", "target": "label"}
CATEGORY_COLUMNS = ["habitat", "station_code", "soil_ph", "collector", "target"]
TIME_COLUMNS = ["collected_at", "ingested_at"]
SIDES = (BASELINE, CURRENT)


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role, type and distinct values of every specimen column."""
    return Q.column_roles(specimens(spark, folder), DECLARED_ROLES)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of each side of the drift pair and of the whole table."""
    pair = drift_pair(spark, folder)
    n_cols = len(SPECIMENS.fields)
    agg = pair.agg(F.count_if(F.col("side") == BASELINE).alias("b"),
                   F.count_if(F.col("side") == CURRENT).alias("c"), F.count(F.lit(1)).alias("a"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("baseline").alias("side"), F.col("b").alias("n_rows")),
        F.struct(F.lit("current").alias("side"), F.col("c").alias("n_rows")),
        F.struct(F.lit("all").alias("side"), F.col("a").alias("n_rows")))).alias("_r")).select(
        "_r.side", F.col("_r.n_rows").cast("bigint").alias("n_rows"), F.lit(n_cols).alias("n_columns"))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each measurement per side of the drift pair."""
    return numeric_summary_of(drift_pair(spark, folder))


def numeric_summary_of(pair: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Count, missing, moments, quartiles, extremes, distinct values and mode per side and measurement."""
    keys = ["side", "feature"]
    vc = Q.values_of(Q.counted_values(pair, MEASUREMENTS) if counts is None else counts, MEASUREMENTS, "number", "feature")
    v, n = F.col("value"), F.col("n")
    ok = finite(v)
    stats = vc.groupBy(*keys).agg(
        F.sum(F.when(ok, n).otherwise(0)).alias("count"), F.sum(F.when(v.isNull() | F.isnan(v), n).otherwise(0)).alias("n_missing"),
        F.sum(F.when(F.abs(v) == F.lit(float("inf")), n).otherwise(0)).alias("n_infinite"),
        (F.sum(F.when(ok, v * n)) / F.sum(F.when(ok, n))).alias("mean"),
        F.min(F.when(ok, v)).alias("min"), F.max(F.when(ok, v)).alias("max"), F.count_if(ok).alias("n_distinct"),
        F.min_by(F.when(ok, v), F.when(ok, F.struct(-n, v))).alias("mode"))
    present = vc.where(ok)
    spread = (present.join(stats.select(*keys, "mean"), keys).groupBy(*keys)
              .agg(F.sqrt(F.try_divide(F.sum(n * (v - F.col("mean")) ** 2), F.sum(n) - 1)).alias("std")))
    quartiles = quantiles_from_counts(present, keys, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return (stats.join(spread, keys, "left").join(quartiles, keys, "left")
            .select(*keys, F.col("count").cast("bigint"), F.col("n_missing").cast("bigint"), F.col("n_infinite").cast("bigint"),
                    "mean", "std", "min", "p25", "p50", "p75", "max", F.col("n_distinct").cast("bigint"), "mode"))


def categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each category column per side, with new and unused values."""
    return Q.categorical_summary(drift_pair(spark, folder), CATEGORY_COLUMNS)


def datetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the time columns per side of the drift pair."""
    return datetime_summary_of(drift_pair(spark, folder))


def datetime_summary_of(pair: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Count, missing and distinct values, mode, first and last of each time column per side."""
    vc = Q.values_of(Q.counted_values(pair, TIME_COLUMNS) if counts is None else counts, TIME_COLUMNS, "time")
    present = F.col("value").isNotNull()
    s = vc.groupBy("side", "column_name").agg(
        F.sum(F.when(present, F.col("n")).otherwise(0)).alias("count"),
        F.sum(F.when(~present, F.col("n")).otherwise(0)).alias("n_missing"),
        F.count_if(present).alias("n_distinct"),
        F.min_by(F.when(present, F.col("value")),
                 F.when(present, F.struct(-F.col("n"), F.col("value")))).alias("mode"),
        F.min("value").alias("first"), F.max("value").alias("last"))
    return s.select("side", "column_name", F.col("count").cast("bigint"), F.col("n_missing").cast("bigint"),
                    F.col("n_distinct").cast("bigint"), "mode", "first", "last")


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per side and column, and rows with any missing cell."""
    return Q.missing_values(drift_pair(spark, folder).select("side", *SPECIMENS.fieldNames()))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, column kinds, missing cells, repeats and degenerate columns per side."""
    return dataset_summary_of(settle(drift_pair(spark, folder)), Q.roles(specimens(spark, folder), DECLARED_ROLES))


def dataset_summary_of(pair: DataFrame, roles: dict, almost: float = 0.95, counts: DataFrame | None = None) -> DataFrame:
    """Rows, columns by role, missing cells, repeated rows and empty, constant,
    almost constant and duplicate columns, per side."""
    cols = SPECIMENS.fieldNames()
    n_numeric = sum(1 for r in roles.values() if r == "numeric")
    n_categorical = sum(1 for r in roles.values() if r == "categorical")
    miss = {c: Q.missing_cell(pair, c) for c in cols}
    dup_checks = []
    for i, c in enumerate(cols):
        earlier = [e for e in cols[:i] if pair.schema[e].dataType == pair.schema[c].dataType]
        if earlier:
            dup_checks.append(reduce(lambda a, b: a | b,
                                     [F.bool_and(F.col(c).eqNullSafe(F.col(e))) for e in earlier]))
    base = pair.groupBy("side").agg(
        F.count(F.lit(1)).alias("n_rows"),
        reduce(lambda a, b: a + b, [F.count_if(m) for m in miss.values()]).alias("n_missing_cells"),
        *[F.count_if(m).alias(f"_m{i}") for i, m in enumerate(miss.values())],
        *[d.cast("int").alias(f"_d{i}") for i, d in enumerate(dup_checks)])
    distinct_rows = equal_rows(pair.select("side", *cols), "side").groupBy("side").agg(F.count(F.lit(1)).alias("_distinct"))
    counts = Q.counted_values(pair, cols) if counts is None else counts
    present = finite(F.col("number")) | F.col("time").isNotNull() | (F.col("text") != "")
    per_col = (counts.where(present)
               .groupBy("side", "column_name").agg(F.count(F.lit(1)).alias("_k"), F.max("n").alias("_top"),
                                                   F.sum("n").alias("_present")))
    col_flags = per_col.groupBy("side").agg(
        F.count_if(F.col("_k") == 1).alias("n_constant_columns"),
        F.count_if(F.col("_top") >= almost * F.col("_present")).alias("n_almost_constant_columns"))
    n_empty = reduce(lambda a, b: a + b, [(F.col(f"_m{i}") == F.col("n_rows")).cast("int") for i in range(len(cols))])
    n_dup = reduce(lambda a, b: a + b, [F.col(f"_d{i}") for i in range(len(dup_checks))]) if dup_checks else F.lit(0)
    return (base.join(distinct_rows, "side").join(col_flags, "side", "left")
            .select("side", F.col("n_rows").cast("bigint"), F.lit(len(cols)).alias("n_columns"),
                    F.lit(n_numeric).alias("n_numeric"), F.lit(n_categorical).alias("n_categorical"),
                    F.col("n_missing_cells").cast("bigint"),
                    (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_duplicate_rows"),
                    n_empty.cast("int").alias("n_empty_columns"),
                    F.coalesce("n_constant_columns", F.lit(0)).cast("int").alias("n_constant_columns"),
                    F.coalesce("n_almost_constant_columns", F.lit(0)).cast("int").alias("n_almost_constant_columns"),
                    n_dup.cast("int").alias("n_duplicate_columns")))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations of column pairs on each side of the drift pair."""
    return correlation_matrix_of(drift_pair(spark, folder))


def correlation_matrix_of(pair: DataFrame) -> DataFrame:
    """Pearson, Spearman and Kendall tau-b for measurement pairs, Cramer's V for category pairs."""
    num_pairs = list(combinations(sorted(MEASUREMENTS), 2))
    cat_pairs = list(combinations(sorted(["habitat", "station_code", "target"]), 2))
    both = {(a, b): finite(F.col(a)) & finite(F.col(b)) for a, b in num_pairs}
    pearson = (pair.groupBy("side").agg(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.corr(F.when(ok, F.col(a)), F.when(ok, F.col(b))).alias("v"),
                 F.count_if(ok).alias("_n")).alias(f"{a}~{b}") for (a, b), ok in both.items()])
               .select("side", F.explode(F.array(*[F.col(f"{a}~{b}") for a, b in num_pairs])).alias("_p")).select("side", "_p.*")
               .where("_n > 0")
               .select("side", "column_a", "column_b", F.lit("pearson").alias("method"),
                       F.when((F.col("_n") >= 2) & ~F.isnan(F.col("v")), F.col("v")).alias("value")))
    ranks = A.rank_correlation_table(A.pair_grid(pair, num_pairs, ["side"]), ["side"])
    rank_rows = ranks.select("side", "column_a", "column_b", F.explode(F.array(
        F.struct(F.lit("spearman").alias("method"), F.col("spearman").alias("value")),
        F.struct(F.lit("kendall").alias("method"), F.col("kendall").alias("value")))).alias("_m")).select(
        "side", "column_a", "column_b", "_m.method", "_m.value")
    cramers = A.cramers_v(settle(A.contingency(pair, cat_pairs, ["side"])), ["side"]).select(
        "side", "column_a", "column_b", F.lit("cramers_v").alias("method"), "value")
    return pearson.unionByName(rank_rows).unionByName(cramers)


def approx_distinct_counts(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column."""
    df = specimens(spark, folder)
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in df.columns])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("approx_distinct"))
        for c in df.columns])).alias("_r")).select("_r.*")
