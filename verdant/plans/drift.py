"""Drift analysis of specimen measurements between a baseline and a current side.

The drift pair is the ordered split of specimens: rows ordered by collection time
(nulls last), then specimen id and ingest time; the first 70% are the baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.text import normalised_station
from verdant.operators import drift as D
from verdant.operators.columns import add_gaussian_noise, scale_columns
from verdant.operators.distribution import (BASELINE, CURRENT, box_stats, finite, histogram,
                                            distances_from_counts, numeric_long)
from verdant.operators.splits import ordered_split as _ordered_split
from verdant.sources.tables import MEASUREMENTS, specimens

ORDER = ["collected_at", "specimen_id", "ingested_at"]
CATEGORIES = ["habitat", "station_code", "target"]


def drift_pair(spark: SparkSession, folder: str, fraction: float = 0.7) -> DataFrame:
    """Specimens with ``side`` from the ordered split."""
    return _ordered_split(specimens(spark, folder), ORDER, fraction)


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Specimen keys with their side of the drift pair: the first 70% in collection order are the baseline."""
    return drift_pair(spark, folder).select("specimen_id", "ingested_at", "collected_at", "side")


def perturb_current(pair: DataFrame, seed: int = 42) -> DataFrame:
    """Scale two measurements and add seeded noise to a third, on the current side only."""
    cur = F.col("side") == CURRENT
    scaled = scale_columns(pair, {"sepal_length_cm": 1.15, "petal_width_cm": 1.2}, where=cur)
    return add_gaussian_noise(scaled, "sepal_width_cm", 0.1, [F.col("specimen_id"), F.unix_micros("ingested_at")],
                              where=cur, seed=seed)


def drift_scenario(spark: SparkSession, folder: str) -> DataFrame:
    """The drift pair with the current side perturbed: two measurements scaled, one with seeded noise."""
    return perturb_current(drift_pair(spark, folder)).select(
        "specimen_id", "ingested_at", "side", *MEASUREMENTS, "target")


def statistics_of(pair: DataFrame, features: list[str] = MEASUREMENTS, rounded: bool = True) -> DataFrame:
    """Means and sample deviations per side and the signed relative change of the mean."""
    long = numeric_long(pair, features)
    b, c = F.col("side") == BASELINE, F.col("side") == CURRENT
    s = long.groupBy("feature").agg(
        F.avg(F.when(b, F.col("value"))).alias("bm"), F.avg(F.when(c, F.col("value"))).alias("cm"),
        F.stddev_samp(F.when(b, F.col("value"))).alias("bs"),
        F.stddev_samp(F.when(c, F.col("value"))).alias("cs"))
    names = pair.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    s = names.join(s, "feature", "left")
    change = F.try_divide(F.col("cm") - F.col("bm"), F.col("bm")) * 100
    r4 = (lambda x: F.round(x, 4)) if rounded else (lambda x: x)
    r2 = (lambda x: F.round(x, 2)) if rounded else (lambda x: x)
    return s.select("feature", r4(F.col("bm")).alias("baseline_mean"), r4(F.col("cm")).alias("current_mean"),
                    r2(change).alias("mean_change_pct"), r4(F.col("bs")).alias("baseline_std"),
                    r4(F.col("cs")).alias("current_std"))


def drift_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline and current mean and deviation of each measurement, with the relative mean change."""
    return statistics_of(drift_pair(spark, folder))


def ks_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of each measurement between the sides of the drift pair."""
    return D.ks_drift(numeric_long(drift_pair(spark, folder), MEASUREMENTS), ["feature"])


def wasserstein_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Wasserstein-1 distance of each measurement between the sides, scaled by the baseline spread."""
    return D.wasserstein_drift(numeric_long(drift_pair(spark, folder), MEASUREMENTS), ["feature"])


def chi_square_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square goodness of fit of current category counts to baseline shares."""
    return D.chi_square_drift(D.category_counts(drift_pair(spark, folder), CATEGORIES))


def jensen_shannon_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Jensen-Shannon distance between baseline and current category shares."""
    return D.jensen_shannon_drift(D.category_counts(drift_pair(spark, folder), CATEGORIES))


def z_test_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Two-proportion z-test on the share of unlabelled specimens between the sides."""
    return D.z_test_drift(drift_pair(spark, folder), F.col("target").isNull(), "target_missing")


def select_drift_test(spark: SparkSession, folder: str) -> DataFrame:
    """The drift test each specimen column gets from its kind, distinct values and baseline size."""
    return D.select_drift_test(drift_pair(spark, folder), MEASUREMENTS, CATEGORIES)


def column_drift_of(pair: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Chosen test, score, threshold and verdict per column of a drift pair."""
    return D.column_drift(pair, MEASUREMENTS, CATEGORIES, counts=counts)


def column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen test, score, threshold and verdict for every specimen column, label included."""
    return column_drift_of(drift_pair(spark, folder))


def dataset_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of drifted columns; the table drifts when at least half of them do."""
    return D.dataset_drift(column_drift(spark, folder))


def findings_of(pair: DataFrame, minor_pct: float = 1.0, columns: DataFrame | None = None) -> DataFrame:
    """significant when the column's drift test flags it, minor when the mean moved by 1% or more.

    ``columns`` is the result of `column_drift_of` where it is known already.
    """
    flags = (column_drift_of(pair) if columns is None else columns).select(F.col("column_name").alias("feature"), "drifted")
    change = statistics_of(pair, rounded=False).select("feature", "mean_change_pct")
    finding = (F.when(F.col("drifted"), F.lit("significant"))
               .when(F.abs(F.col("mean_change_pct")) >= minor_pct, F.lit("minor"))
               .otherwise(F.lit("none")))
    return change.join(flags, "feature", "left").select("feature", finding.alias("finding"), "mean_change_pct")


def drift_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Each measurement's drift labelled significant, minor or none."""
    return findings_of(drift_pair(spark, folder))


def feature_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Counts of each measurement in 20 equal-width bins per side, each side on its own range."""
    return histogram(numeric_long(drift_pair(spark, folder), MEASUREMENTS), ["side", "feature"], bins)


def box_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of each measurement per side: quartiles, mean, whiskers and outliers."""
    return box_stats(numeric_long(drift_pair(spark, folder), MEASUREMENTS), ["side", "feature"])


def approx_feature_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Percentiles from Spark's mergeable quantile summaries (rank error about 1/accuracy)."""
    levels = [0.05, 0.25, 0.5, 0.75, 0.95]
    long = numeric_long(drift_pair(spark, folder), MEASUREMENTS)
    q = long.groupBy("side", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", levels, accuracy).alias("_q"))
    return q.select("side", "feature", F.col("n").cast("bigint").alias("n"),
                    *[F.col("_q")[i].alias(name) for i, name in enumerate(["p05", "p25", "p50", "p75", "p95"])])


def approx_ks_drift(spark: SparkSession, folder: str, grid: int = 1000, accuracy: int = 10_000) -> DataFrame:
    """KS statistic estimated from per-side quantile summaries.

    Each side is reduced to ``grid + 1`` quantiles; both empirical distribution
    functions are read off those summaries at every summary point, so the error
    is at most about ``1 / grid`` plus the summaries' rank error.
    """
    levels = [i / grid for i in range(grid + 1)]
    long = numeric_long(drift_pair(spark, folder), MEASUREMENTS)
    b, c = F.col("side") == BASELINE, F.col("side") == CURRENT
    s = long.groupBy("feature").agg(
        F.count_if(b).alias("n_baseline"), F.count_if(c).alias("n_current"),
        F.percentile_approx(F.when(b, F.col("value")), levels, accuracy).alias("qb"),
        F.percentile_approx(F.when(c, F.col("value")), levels, accuracy).alias("qc"))

    def cdf(qs, x):
        return (F.size(F.filter(qs, lambda v: v <= x)) - 1).cast("double") / F.lit(float(grid))

    points = F.array_distinct(F.concat("qb", "qc"))
    gaps = F.transform(points, lambda x: F.abs(F.greatest(cdf(F.col("qb"), x), F.lit(0.0))
                                              - F.greatest(cdf(F.col("qc"), x), F.lit(0.0))))
    stat = F.array_max(gaps)
    return (s.where((F.col("n_baseline") > 0) & (F.col("n_current") > 0))
            .select("feature", F.col("n_baseline").cast("bigint"), F.col("n_current").cast("bigint"),
                    F.least(F.greatest(stat, F.lit(0.0)), F.lit(1.0)).alias("statistic")))


def monthly_drift_trend(spark: SparkSession, folder: str, threshold: float = 0.1) -> DataFrame:
    """Each month of current rows against the whole baseline (Wasserstein score).

    The baseline enters as value counts, joined on the feature to each month that
    has current values, so the comparison grid grows with distinct values, not rows.
    """
    pair = drift_pair(spark, folder)
    base = numeric_long(pair.where(F.col("side") == BASELINE), MEASUREMENTS)
    cur = numeric_long(pair.where((F.col("side") == CURRENT) & F.col("collected_at").isNotNull())
                       .withColumn("month", F.trunc("collected_at", "month")), MEASUREMENTS, extra=["month"])
    base_counts = base.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("nb"))
    cur_counts = cur.groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("nc"))
    month_features = cur_counts.select("month", "feature").distinct()
    vc = (cur_counts.withColumn("nb", F.lit(0).cast("bigint"))
          .unionByName(month_features.join(base_counts, "feature").withColumn("nc", F.lit(0).cast("bigint")))
          .groupBy("month", "feature", "value").agg(F.sum("nb").alias("nb"), F.sum("nc").alias("nc")))
    d = distances_from_counts(vc, ["month", "feature"])
    spread = base.groupBy("feature").agg(F.stddev_pop("value").alias("_sd"))
    score = F.col("distance") / F.greatest(F.coalesce(F.col("_sd"), F.lit(0.0)), F.lit(0.001))
    return (d.join(spread, "feature")
            .select(F.col("month").cast("date").alias("month"), "feature",
                    F.col("n_current").cast("bigint").alias("n"), score.alias("score"))
            .withColumn("drifted", F.col("score") >= threshold))


def drift_by_station(spark: SparkSession, folder: str, min_values: int = 50) -> DataFrame:
    """KS test per station between its own first 70% and the rest, in collection order."""
    df = specimens(spark, folder).withColumn("_station", normalised_station(F.col("station_code")))
    pair = _ordered_split(df, ORDER, 0.7, group=F.col("_station"))
    long = numeric_long(pair, MEASUREMENTS, extra=["_station"]).withColumnRenamed("_station", "station_code")
    res = D.ks_drift(long, ["station_code", "feature"])
    return res.where((F.col("n_baseline") >= min_values) & (F.col("n_current") >= min_values))


def drift_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Split each measurement's mean shift into changed shares of classes or stations and changed values within them."""
    return drift_causes_of(drift_pair(spark, folder))


def drift_causes_of(pair: DataFrame) -> DataFrame:
    """``mean_change`` per measurement and grouping, as the sum of ``mix_effect`` and ``within_effect``.

    A group that one side lacks takes the other side's mean; all three are null if a side has no values.
    """
    station = normalised_station(F.col("station_code"))
    # sums per side, class and station: all groupings are added up from these few rows
    cells = pair.groupBy("side", F.col("target").cast("string").alias("target"), station.alias("station_code")).agg(*[
        F.struct(F.count_if(finite(F.col(m))).alias("n"), F.sum(F.when(finite(F.col(m)), F.col(m))).alias("total")).alias(m)
        for m in MEASUREMENTS])
    long = cells.select("side", F.explode(F.array(*[
        F.struct(F.lit(m).alias("feature"), F.lit(g).alias("grouping"), F.col(g).alias("value"), F.col(f"{m}.n").alias("n"),
                 F.col(f"{m}.total").alias("total")) for m in MEASUREMENTS for g in ("target", "station_code")])).alias("_c"))
    of = lambda side, c: F.sum(F.when(F.col("side") == side, F.col(f"_c.{c}")))
    groups = long.groupBy("_c.feature", "_c.grouping", "_c.value").agg(*[
        F.coalesce(of(side, c), F.lit(0)).alias(f"{c}_{side}") for side in (BASELINE, CURRENT) for c in ("n", "total")])
    totals = groups.groupBy("feature", "grouping").agg(*[
        F.sum(f"{c}_{side}").alias(f"all_{c}_{side}") for side in (BASELINE, CURRENT) for c in ("n", "total")])
    mean = {side: F.try_divide(F.col(f"total_{side}"), F.col(f"n_{side}")) for side in (BASELINE, CURRENT)}
    mb, mc = F.coalesce(mean[BASELINE], mean[CURRENT]), F.coalesce(mean[CURRENT], mean[BASELINE])
    b, c = (F.try_divide(F.col(f"n_{side}"), F.col(f"all_n_{side}")) for side in (BASELINE, CURRENT))
    overall = {side: F.try_divide(F.first(f"all_total_{side}"), F.first(f"all_n_{side}")) for side in (BASELINE, CURRENT)}
    return (groups.join(totals, ["feature", "grouping"]).groupBy("feature", "grouping")
            .agg((overall[CURRENT] - overall[BASELINE]).alias("mean_change"),
                 F.sum((c - b) * (mb + mc) / 2).alias("mix_effect"), F.sum((mc - mb) * (b + c) / 2).alias("within_effect")))
