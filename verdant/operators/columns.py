"""Column-level building blocks: feature/label separation, label attachment,
array-to-column expansion, scaling and seeded noise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.hashing import standard_normal


def select_features(df: DataFrame, label: str, key: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a labelled table into its features and a ``(key..., label)`` table."""
    key = key or []
    return df.drop(label), df.select(*key, label)


def attach_label(features: DataFrame, labels: DataFrame, key: list[str]) -> DataFrame:
    """Left-join labels kept in another table back onto the feature rows by key."""
    return features.join(labels, key, "left")


def array_to_columns(df: DataFrame, array_col: str, names: list[str], keep: list[str]) -> DataFrame:
    """One named column per array element (null beyond the array's end or for a null array)."""
    return df.select(*keep, *[F.try_element_at(array_col, F.lit(i + 1)).alias(n) for i, n in enumerate(names)])


def scale_columns(df: DataFrame, factors: dict[str, float], where: Column | None = None) -> DataFrame:
    """Multiply columns by constant factors, on the rows where ``where`` holds (all rows if None)."""
    cond = F.lit(True) if where is None else where
    return df.withColumns({c: F.when(cond, F.col(c) * k).otherwise(F.col(c)) for c, k in factors.items()})


def add_gaussian_noise(df: DataFrame, column: str, std: float, key: list[Column], where: Column | None = None,
                       salts: tuple[str, str] = ("noise1", "noise2"), seed: int = 42) -> DataFrame:
    """Add seeded normal noise (Box-Muller over two key hashes), independent of partitioning."""
    cond = F.lit(True) if where is None else where
    z = standard_normal(salts[0], salts[1], *key, seed=seed)
    return df.withColumn(column, F.when(cond, F.col(column) + std * z).otherwise(F.col(column)))
