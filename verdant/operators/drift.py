"""Two-sample drift tests between a baseline and a current side.

Inputs carry a ``side`` column (``baseline`` / ``current``). Numeric tests run on
the long form of :mod:`distribution`; categorical tests on value counts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.stats import chi2_pvalue, ks_pvalue, normal_pvalue
from verdant.operators.distribution import (BASELINE, CURRENT, finite, numeric_long, side_counts,
                                            two_sample_distances)
from verdant.operators.profile import counted_values, values_of
from verdant.session import settle

P_VALUE_TESTS = ("z_test", "chi_square", "ks")


def ks_drift(long: DataFrame, group_cols: list[str], alpha: float = 0.05) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic with the asymptotic p-value."""
    d = two_sample_distances(long, group_cols)
    n, m = F.col("n_baseline").cast("double"), F.col("n_current").cast("double")
    lam = F.col("statistic") * F.sqrt(n * m / (n + m))
    return (d.withColumn("p_value", ks_pvalue(lam))
            .select(*group_cols, F.col("n_baseline").cast("bigint").alias("n_baseline"),
                    F.col("n_current").cast("bigint").alias("n_current"), "statistic", "p_value",
                    (F.col("p_value") < alpha).alias("drifted")))


def wasserstein_drift(long: DataFrame, group_cols: list[str], threshold: float = 0.1,
                      baseline: DataFrame | None = None) -> DataFrame:
    """Wasserstein-1 distance over the baseline population standard deviation (at least 0.001).

    ``baseline`` optionally supplies the baseline values when they come from another
    frame than ``long`` (for example per month against one baseline).
    """
    d = two_sample_distances(long, group_cols)
    base = baseline if baseline is not None else long.where(F.col("side") == BASELINE)
    spread_keys = [c for c in group_cols if c in base.columns]
    spread = base.groupBy(*spread_keys).agg(F.stddev_pop("value").alias("_sd"))
    return (d.join(spread, spread_keys, "left")
            .withColumn("score", F.col("distance") / F.greatest(F.coalesce(F.col("_sd"), F.lit(0.0)), F.lit(0.001)))
            .select(*group_cols, "distance", "score", (F.col("score") >= threshold).alias("drifted")))


def category_counts(df: DataFrame, columns: list[str], side_col: str = "side",
                    keep_nulls: bool = False) -> DataFrame:
    """``(column_name, value, nb, nc)`` over the text form of ``columns``."""
    stacked = df.select(F.col(side_col).alias("side"),
                        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                     F.col(c).cast("string").alias("value"))
                                            for c in columns])).alias("_kv"))
    long = stacked.select("side", "_kv.column_name", "_kv.value")
    if not keep_nulls:
        long = long.where(F.col("value").isNotNull())
    return side_counts(long, ["column_name"])


def chi_square_drift(counts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Goodness of fit of current counts to baseline shares; a new category gives p = 0."""
    tot = counts.groupBy("column_name").agg(F.sum("nb").alias("_NB"), F.sum("nc").alias("_NC"))
    e = F.col("nb") / F.col("_NB") * F.col("_NC")
    s = (counts.join(tot, "column_name")
         .groupBy("column_name")
         .agg(F.sum(F.when(F.col("nb") > 0, (F.col("nc") - e) * (F.col("nc") - e) / e)).alias("_stat"),
              F.count_if(F.col("nb") > 0).alias("_k"),
              F.count_if((F.col("nb") == 0) & (F.col("nc") > 0)).alias("_new"),
              F.first("_NB").alias("_NB"), F.first("_NC").alias("_NC")))
    dof = (F.col("_k") - 1).cast("bigint")
    stat = F.when(F.col("_new") > 0, F.lit(None).cast("double")).otherwise(F.col("_stat"))
    p = F.when(F.col("_new") > 0, F.lit(0.0)).otherwise(chi2_pvalue(F.col("_stat"), dof))
    return (s.where((F.col("_NB") > 0) & (F.col("_NC") > 0))
            .select("column_name", stat.alias("statistic"), dof.alias("dof"), p.alias("p_value"))
            .withColumn("drifted", F.col("p_value") < alpha))


def jensen_shannon_drift(counts: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Jensen-Shannon distance (natural logarithms) of the two sides' value shares."""
    tot = counts.groupBy("column_name").agg(F.sum("nb").alias("_NB"), F.sum("nc").alias("_NC"))
    p = F.col("nb") / F.col("_NB")
    q = F.col("nc") / F.col("_NC")
    mix = (p + q) / 2
    kl_p = F.when(p > 0, p * F.ln(p / mix)).otherwise(F.lit(0.0))
    kl_q = F.when(q > 0, q * F.ln(q / mix)).otherwise(F.lit(0.0))
    return (counts.join(tot, "column_name")
            .where((F.col("_NB") > 0) & (F.col("_NC") > 0))
            .groupBy("column_name").agg(F.sum(kl_p).alias("_kp"), F.sum(kl_q).alias("_kq"))
            .select("column_name", F.sqrt(F.greatest((F.col("_kp") + F.col("_kq")) / 2, F.lit(0.0))).alias("distance"))
            .withColumn("drifted", F.col("distance") >= threshold))


def jensen_shannon_against(groups: DataFrame, reference: DataFrame, group_cols: list[str],
                           threshold: float = 0.1) -> DataFrame:
    """Jensen-Shannon distance of each group's value shares from one reference.

    ``groups`` holds ``(group..., value, nc)`` and ``reference`` ``(value, nb)``.
    Reference values absent from a group add ``p ln 2`` to KL(P, M), so only the
    group's own values are joined to the reference (an equi-join on the value).
    """
    total = reference.agg(F.sum("nb")).first()[0] or 0
    ref = reference.withColumn("_p", F.col("nb") / F.lit(float(total)) if total else F.lit(None).cast("double"))
    tot = groups.groupBy(*group_cols).agg(F.sum("nc").alias("n"))
    j = groups.join(tot, group_cols).join(ref.select("value", "_p"), "value", "left")
    p = F.coalesce(F.col("_p"), F.lit(0.0))
    q = F.col("nc") / F.col("n")
    kl_q = q * F.ln(2 * q / (p + q))
    kl_p = F.when(p > 0, p * F.ln(2 * p / (p + q))).otherwise(F.lit(0.0))
    s = j.groupBy(*group_cols).agg(F.first("n").alias("n"), F.sum(kl_q).alias("_kq"), F.sum(kl_p).alias("_kp"),
                                   F.sum(p).alias("_pin"))
    kl_p_total = F.col("_kp") + F.lit(math.log(2.0)) * F.greatest(F.lit(0.0), 1 - F.col("_pin"))
    dist = F.sqrt(F.greatest((kl_p_total + F.col("_kq")) / 2, F.lit(0.0)))
    return s.select(*group_cols, F.col("n").cast("bigint").alias("n"), dist.alias("distance"),
                    (dist >= threshold).alias("drifted"))


def two_proportion_z(x1: Column, n1: Column, x2: Column, n2: Column) -> tuple[Column, Column, Column, Column]:
    """Pooled two-proportion z-test: (p1, p2, z, two-sided p-value)."""
    p1 = x1.cast("double") / n1
    p2 = x2.cast("double") / n2
    pooled = (x1 + x2).cast("double") / (n1 + n2)
    degenerate = (pooled <= 0) | (pooled >= 1)
    z = F.when(degenerate, F.lit(0.0)).otherwise(
        (p1 - p2) / F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    pv = F.when(degenerate, F.lit(1.0)).otherwise(normal_pvalue(z))
    return p1, p2, z, pv


def z_test_drift(df: DataFrame, indicator: Column, name: str, alpha: float = 0.05,
                 side_col: str = "side") -> DataFrame:
    """z-test on the share of rows where ``indicator`` holds."""
    agg = df.agg(F.count_if(F.col(side_col) == BASELINE).alias("n1"),
                 F.count_if(F.col(side_col) == CURRENT).alias("n2"),
                 F.count_if((F.col(side_col) == BASELINE) & indicator).alias("x1"),
                 F.count_if((F.col(side_col) == CURRENT) & indicator).alias("x2"))
    p1, p2, z, pv = two_proportion_z(F.col("x1"), F.col("n1"), F.col("x2"), F.col("n2"))
    return agg.select(F.lit(name).alias("column_name"), p1.alias("p_baseline"), p2.alias("p_current"),
                      z.alias("z"), pv.alias("p_value"), (pv < alpha).alias("drifted"))


def select_drift_test(df: DataFrame, numeric: list[str], categorical: list[str],
                      side_col: str = "side", small_baseline: int = 1000,
                      discrete_max: int = 5, counts: DataFrame | None = None) -> DataFrame:
    """Pick the test per column from its kind, distinct values and baseline size."""
    cols = [*numeric, *categorical]
    counts = counted_values(df, cols, side_col) if counts is None else counts
    kinds = [("numeric", numeric, "number"), ("categorical", categorical, "text")]
    present = counts.where(F.col("text").isNotNull() | (F.col("number").isNotNull() & ~F.isnan("number")))
    parts = [side_counts(values_of(present, names, field), ["column_name"]).select("column_name", F.lit(kind).alias("kind"), "nb")
             for kind, names, field in kinds if names]
    per_value = reduce(DataFrame.unionByName, parts)
    s = per_value.groupBy("column_name", "kind").agg(F.count(F.lit(1)).alias("n_distinct"),
                                                     F.sum("nb").alias("n_baseline"))
    names = df.sparkSession.createDataFrame([(c, "numeric" if c in numeric else "categorical") for c in cols],
                                            "column_name string, kind string")
    s = (names.join(s, ["column_name", "kind"], "left")
         .select("column_name", "kind", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                 F.coalesce("n_baseline", F.lit(0)).cast("bigint").alias("n_baseline")))
    discrete = (F.col("kind") == "categorical") | (F.col("n_distinct") <= discrete_max)
    test = (F.when(F.col("n_baseline") <= small_baseline,
                   F.when(discrete, F.when(F.col("n_distinct") <= 2, F.lit("z_test")).otherwise(F.lit("chi_square")))
                   .otherwise(F.lit("ks")))
            .otherwise(F.when(discrete, F.lit("jensen_shannon")).otherwise(F.lit("wasserstein"))))
    return (s.withColumn("test", test)
            .withColumn("threshold", F.when(F.col("test").isin(*P_VALUE_TESTS), F.lit(0.05)).otherwise(F.lit(0.1))))


def column_drift(df: DataFrame, numeric: list[str], categorical: list[str],
                 side_col: str = "side", counts: DataFrame | None = None) -> DataFrame:
    """Test, score, threshold and verdict for every column, each with its chosen test.

    The choice (one small row per column) is read first, so only the tests that
    some column needs are computed. All of them read ``counts``, the result of `counted_values`.
    """
    counts = counted_values(df, [*numeric, *categorical], side_col) if counts is None else counts
    chosen = settle(select_drift_test(df, numeric, categorical, side_col, counts=counts))
    plan = {r["column_name"]: r["test"] for r in chosen.select("column_name", "test").collect()}
    by_test: dict[str, list[str]] = {}
    for c, t in plan.items():
        by_test.setdefault(t, []).append(c)
    spark = df.sparkSession
    parts = []
    num_cols = [c for c in numeric if plan.get(c) in ("ks", "wasserstein")]
    if num_cols:
        long = values_of(counts, num_cols, "number", "feature").where(finite(F.col("value")))
        if by_test.get("ks"):
            parts.append(ks_drift(long.where(F.col("feature").isin(*by_test["ks"])), ["feature"]).select(
                F.col("feature").alias("column_name"), F.lit("ks").alias("test"), F.col("p_value").alias("score")))
        if by_test.get("wasserstein"):
            base = numeric_long(df.where(F.col(side_col) == BASELINE), by_test["wasserstein"], side_col)
            parts.append(wasserstein_drift(long.where(F.col("feature").isin(*by_test["wasserstein"])), ["feature"], baseline=base)
                         .select(F.col("feature").alias("column_name"), F.lit("wasserstein").alias("test"), "score"))
    discrete = [c for c, t in plan.items() if t in ("chi_square", "jensen_shannon", "z_test")]
    if discrete:
        value = F.coalesce("text", F.when(~F.isnan("number"), F.col("number")).cast("string"))
        values = counts.where(F.col("column_name").isin(*discrete)).select("side", "column_name", value.alias("value"), "n")
        counts = settle(side_counts(values.where(F.col("value").isNotNull()), ["column_name"]))
        if by_test.get("chi_square"):
            parts.append(chi_square_drift(counts.where(F.col("column_name").isin(*by_test["chi_square"])))
                         .select("column_name", F.lit("chi_square").alias("test"), F.col("p_value").alias("score")))
        if by_test.get("jensen_shannon"):
            parts.append(jensen_shannon_drift(counts.where(F.col("column_name").isin(*by_test["jensen_shannon"])))
                         .select("column_name", F.lit("jensen_shannon").alias("test"),
                                 F.col("distance").alias("score")))
        if by_test.get("z_test"):
            # binary columns: share of the smaller value, two-proportion z-test
            zc = counts.where(F.col("column_name").isin(*by_test["z_test"]))
            ref = zc.groupBy("column_name").agg(F.min("value").alias("_ref"), F.sum("nb").alias("n1"),
                                                F.sum("nc").alias("n2"))
            z = (zc.join(ref, "column_name").where(F.col("value") == F.col("_ref"))
                 .select("column_name", F.col("nb").alias("x1"), F.col("nc").alias("x2"), "n1", "n2"))
            _, _, _, zp = two_proportion_z(F.col("x1"), F.col("n1"), F.col("x2"), F.col("n2"))
            parts.append(z.select("column_name", F.lit("z_test").alias("test"), zp.alias("score")))
    scores = parts[0] if parts else spark.createDataFrame([], "column_name string, test string, score double")
    for p in parts[1:]:
        scores = scores.unionByName(p)
    drifted = F.when(F.col("test").isin(*P_VALUE_TESTS), F.col("score") < F.col("threshold")) \
        .otherwise(F.col("score") >= F.col("threshold"))
    return (chosen.join(scores, ["column_name", "test"], "left")
            .select("column_name", "test", "score", "threshold", F.coalesce(drifted, F.lit(False)).alias("drifted")))


def dataset_drift(column_results: DataFrame, share_threshold: float = 0.5) -> DataFrame:
    """Count and share of drifted columns; the table drifts at ``share_threshold`` or more."""
    return (column_results.agg(F.count(F.lit(1)).alias("n_columns"),
                               F.count_if("drifted").alias("n_drifted"))
            .select(F.col("n_columns").cast("bigint"), F.col("n_drifted").cast("bigint"),
                    (F.col("n_drifted") / F.col("n_columns")).alias("share"))
            .withColumn("dataset_drifted", F.coalesce(F.col("share") >= share_threshold, F.lit(False))))
