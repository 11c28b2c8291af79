"""Reproducible splits: ordered (first fraction in a total order) and stratified.

Both are exact and independent of partitioning: the ordered split finds the cut row with
:mod:`ranking`, and the stratified split ranks rows within each class by a seeded hash of their key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.hashing import seeded_hash
from verdant.operators.ranking import flag_first_k, order_key


def ordered_split(df: DataFrame, order: list[str], fraction: float = 0.7,
                  group: Column | None = None, side_col: str = "side",
                  first: str = "baseline", rest: str = "current") -> DataFrame:
    """Label the first ``floor(n * fraction)`` rows (per group) in ``order`` as ``first``.

    ``order`` lists columns, ascending with nulls last. The product is taken in double
    precision, so 70% of 90 rows are 62.
    """
    share = lambda sizes: sizes.withColumn("k", F.floor(F.col("n") * F.lit(float(fraction))))
    flagged = flag_first_k(df, order_key(*order), share, "_first", group=group)
    return (flagged.withColumn(side_col, F.when(F.col("_first"), F.lit(first)).otherwise(F.lit(rest)))
            .drop("_first"))


def class_quotas(sizes: DataFrame, fraction: float) -> DataFrame:
    """Add ``k``, the test rows of each class, to ``sizes`` (``group``, ``n``; one row per class).

    Of all n rows, t = ceil(n * fraction) are for testing. A class of n_k rows gives floor(n_k t / n);
    the largest remainders get the rows still missing, ties going to the smaller label.
    """
    everything = Window.partitionBy()
    exact = "decimal(18,0)"
    shares = (sizes.withColumn("_all", F.sum("n").over(everything))
              .withColumn("_test", F.ceil(F.col("_all") * F.lit(float(fraction))))
              .withColumn("_product", F.col("n").cast(exact) * F.col("_test").cast(exact))
              .withColumn("_whole", F.expr("_product div _all"))
              .withColumn("_missing", F.col("_test") - F.sum("_whole").over(everything))
              .withColumn("_place", F.row_number().over(Window.orderBy(F.desc(F.col("_product") % F.col("_all")), "group"))))
    k = F.col("_whole") + (F.col("_place") <= F.col("_missing")).cast("long")
    return shares.withColumn("k", k).drop("_all", "_test", "_product", "_whole", "_missing", "_place")


def stratified_split(df: DataFrame, label: str, key: list[str], test_fraction: float = 0.2,
                     seed: int = 42, salt: str = "split", split_col: str = "split") -> DataFrame:
    """Seeded stratified train/test split of distinct rows keyed by ``key``.

    Within each class the rows with the smallest ``h = seeded_hash(salt, key)`` go
    to test (ties by the key columns). The key's time columns enter the hash as
    epoch microseconds.
    """
    parts = [F.unix_micros(F.col(k)) if str(df.schema[k].dataType).startswith("Timestamp") else F.col(k)
             for k in key]
    hashed = df.withColumn("_h", seeded_hash(salt, *parts, seed=seed))
    flagged = flag_first_k(hashed, order_key("_h", *key), lambda sizes: class_quotas(sizes, test_fraction), "_test",
                           group=F.col(label))
    return (flagged.withColumn(split_col, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")))
            .drop("_test", "_h"))
