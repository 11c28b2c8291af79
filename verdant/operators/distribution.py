"""Distribution shapes shared by drift tests and profiles.

* long form: one ``(side, feature, value)`` row per finite measurement, or one for equal
  measurements, with their number as ``n``;
* value counts: ``(feature, value, n_baseline, n_current)``, one shuffle with
  map-side combining, so a hot value never lands whole in one task;
* running totals: cumulative counts over sorted distinct values without a window over a
  whole feature; distinct values are dealt to ranges, as many as their number asks for,
  range totals become offsets, and the window runs within one range. Ranks, quantiles and
  distances between distributions follow from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import settle, settle_ranges

BASELINE, CURRENT = "baseline", "current"


def finite(c: Column) -> Column:
    """Not null, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def numeric_long(df: DataFrame, features: list[str], side_col: str = "side",
                 extra: list[str] | None = None) -> DataFrame:
    """``(side, feature, value)`` for every finite, non-null value of ``features``."""
    extra = extra or []
    stacked = df.select(F.col(side_col).alias("side"), *extra,
                        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                     F.col(f).cast("double").alias("value"))
                                            for f in features])).alias("_kv"))
    return (stacked.select("side", *extra, "_kv.feature", "_kv.value")
            .where(finite(F.col("value"))))


def weight(long: DataFrame) -> Column:
    """How many values a row of the long form stands for."""
    return F.col("n") if "n" in long.columns else F.lit(1).cast("bigint")


def side_counts(long: DataFrame, group_cols: list[str], value_col: str = "value") -> DataFrame:
    """Counts per group and value, one column per side."""
    of = lambda side: F.sum(F.when(F.col("side") == side, weight(long)).otherwise(0))
    return long.groupBy(*group_cols, value_col).agg(of(BASELINE).alias("nb"), of(CURRENT).alias("nc"))


def running_totals(vc: DataFrame, group_cols: list[str], value_col: str, count_cols: list[str]) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sums in value order), ``all_<c>`` (sums of the group) and ``next_value``.

    ``vc`` holds one row per group and distinct value.
    """
    ranges = settle_ranges(vc, *group_cols, value_col)
    totals = ranges.groupBy(*group_cols, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in count_cols],
                                                       F.min(value_col).alias("_first"))
    group = Window.partitionBy(*group_cols)
    by_range = group.orderBy("_range")
    offsets = totals.select(*group_cols, "_range", F.lead("_first").over(by_range).alias("_next_first"),
                            *[F.sum(f"_t_{c}").over(group).alias(f"all_{c}") for c in count_cols],
                            *[(F.sum(f"_t_{c}").over(by_range) - F.col(f"_t_{c}")).alias(f"_o_{c}") for c in count_cols])
    inside = Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    return (ranges.join(offsets, [*group_cols, "_range"])
            .select(*vc.columns, *[f"all_{c}" for c in count_cols],
                    *[(F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"cum_{c}") for c in count_cols],
                    F.coalesce(F.lead(value_col).over(inside), F.col("_next_first")).alias("next_value")))


def quantiles_from_counts(vc: DataFrame, group_cols: list[str], levels: dict[str, float]) -> DataFrame:
    """Quantiles per group from ``(group, value, n)`` counts, one column for each named level.

    A quantile is interpolated linearly at position level x (n - 1) of the ordered values.
    """
    steps = running_totals(vc.select(*group_cols, "value", "n"), group_cols, "value", ["n"])
    parts, out = [], []
    for name, level in levels.items():
        place = (F.col("all_n") - 1) * F.lit(level)
        parts += [F.min(F.when(F.col("cum_n") > F.floor(place), F.col("value"))).alias(f"_{name}"),
                  F.min(F.when(F.col("cum_n") > F.ceil(place), F.col("value"))).alias(f"_{name}_next"),
                  F.max(place - F.floor(place)).alias(f"_{name}_share")]
        out.append((F.col(f"_{name}") * (1 - F.col(f"_{name}_share")) + F.col(f"_{name}_next") * F.col(f"_{name}_share")).alias(name))
    return steps.groupBy(*group_cols).agg(*parts).select(*group_cols, *out)


def two_sample_distances(long: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: n_baseline, n_current, KS statistic D, Wasserstein-1 distance W.

    ``long`` has ``side``, the group columns and a finite ``value``.
    """
    return distances_from_counts(side_counts(long, group_cols), group_cols)


def distances_from_counts(vc: DataFrame, group_cols: list[str]) -> DataFrame:
    """KS statistic and Wasserstein-1 distance from ``(group, value, nb, nc)`` counts."""
    steps = running_totals(vc, group_cols, "value", ["nb", "nc"])
    gap = F.abs(F.col("cum_nb") / F.col("all_nb") - F.col("cum_nc") / F.col("all_nc"))
    return (steps.where((F.col("all_nb") > 0) & (F.col("all_nc") > 0))
            .groupBy(*group_cols)
            .agg(F.max("all_nb").alias("n_baseline"), F.max("all_nc").alias("n_current"),
                 F.max(gap).alias("statistic"),
                 F.sum(F.coalesce(gap * (F.col("next_value") - F.col("value")), F.lit(0.0))).alias("distance")))


def histogram(long: DataFrame, group_cols: list[str], bins: int = 20) -> DataFrame:
    """Equal-width bins over each group's own range; all bins present.

    A constant group spans ``v - 0.5`` to ``v + 0.5``; a value on an inner edge goes
    to the upper bin and the maximum to the last bin.
    """
    rng = long.groupBy(*group_cols).agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    rng = (rng.withColumn("_lo", F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")))
              .withColumn("_hi", F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")))
              .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))))
    inner = F.sequence(F.lit(1), F.lit(bins - 1))
    binned = (long.join(F.broadcast(rng.select(*group_cols, "_lo", "_w")), group_cols)
              .withColumn("bin", (F.lit(1) + F.size(F.filter(
                  inner, lambda b: F.col("value") >= F.col("_lo") + b.cast("double") * F.col("_w")))).cast("int"))
              .groupBy(*group_cols, "bin").agg(F.sum(weight(long)).alias("n")))
    grid = (rng.select(*group_cols, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .withColumn("lower", F.col("_lo") + (F.col("bin") - 1).cast("double") * F.col("_w"))
            .withColumn("upper", F.col("_lo") + F.col("bin").cast("double") * F.col("_w")))
    return (grid.join(binned, [*group_cols, "bin"], "left")
            .select(*group_cols, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def box_stats(long: DataFrame, group_cols: list[str]) -> DataFrame:
    """Quartiles, mean, whiskers (most extreme values within 1.5 IQR) and outliers."""
    vc = settle(long.groupBy(*group_cols, "value").agg(F.sum(weight(long)).alias("n")))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    quartiles = quantiles_from_counts(vc, group_cols, {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumns(
        {"_flo": F.col("q1") - reach, "_fhi": F.col("q3") + reach})
    v, n = F.col("value"), F.col("n")
    return (vc.join(quartiles, group_cols)
            .groupBy(*group_cols, "q1", "median", "q3")
            .agg((F.sum(v * n) / F.sum(n)).alias("mean"), F.sum(n).alias("n"),
                 F.min(F.when(v >= F.col("_flo"), v)).alias("_wl"), F.max(F.when(v <= F.col("_fhi"), v)).alias("_wh"),
                 F.sum(F.when((v < F.col("_flo")) | (v > F.col("_fhi")), n).otherwise(0)).alias("n_outliers"))
            .select(*group_cols, "q1", "median", "q3", "mean",
                    F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
                    F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"),
                    F.col("n_outliers").cast("bigint").alias("n_outliers"),
                    F.col("n").cast("bigint").alias("n")))
