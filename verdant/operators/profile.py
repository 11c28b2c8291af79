"""Column roles and per-side data profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.session import settle

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
TIMES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct non-null values per column (NaN one value): ``column_name``, ``n_distinct``.

    Each column is counted by itself, so that no task holds a wide row for each value of every column.
    """
    counts = [df.agg(F.lit(c).alias("column_name"), F.count_distinct(F.col(c)).alias("n_distinct")) for c in columns]
    return reduce(DataFrame.unionByName, counts)


def roles(df: DataFrame, declared: dict[str, str], categorical_max: int = 5, counts: dict[str, int] | None = None) -> dict[str, str]:
    """The role of each column; declared roles win.

    Only whole numbers without a declared role depend on their distinct values, so only these are counted if ``counts`` lacks.
    """
    if counts is None:
        unclear = [f.name for f in df.schema.fields if f.name not in declared and isinstance(f.dataType, INTEGRAL)]
        counts = dict(map(tuple, distinct_counts(df, unclear).collect())) if unclear else {}
    found = {}
    for f in df.schema.fields:
        if f.name in declared:
            role = declared[f.name]
        elif isinstance(f.dataType, (T.StringType, T.BooleanType)):
            role = "categorical"
        elif isinstance(f.dataType, INTEGRAL):
            role = "categorical" if counts[f.name] <= categorical_max else "numeric"
        elif isinstance(f.dataType, FRACTIONAL):
            role = "numeric"
        elif isinstance(f.dataType, TIMES):
            role = "datetime"
        else:
            role = "other"
        found[f.name] = role
    return found


def column_roles(df: DataFrame, declared: dict[str, str], categorical_max: int = 5) -> DataFrame:
    """``(column_name, data_type, role, n_distinct)``; declared roles win."""
    counts = dict(map(tuple, distinct_counts(df, df.columns).collect()))
    role = roles(df, declared, categorical_max, counts)
    rows = [(f.name, f.dataType.simpleString(), role[f.name], int(counts[f.name])) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, role string, n_distinct bigint")


def counted_values(df: DataFrame, columns: list[str], side_col: str = "side") -> DataFrame:
    """``(side, column_name, number, time, text, n)``: rows per side and distinct value, null included.

    Fractional numbers are in ``number``, timestamps in ``time`` and all others in ``text``. Each column is counted by
    itself, so no row is taken apart into one for each column. The result is settled, for many profiles share it.
    """
    kinds = {"number": "double", "time": "timestamp", "text": "string"}

    def counts(c: str) -> DataFrame:
        dtype = df.schema[c].dataType
        own = "number" if isinstance(dtype, FRACTIONAL) else "time" if isinstance(dtype, T.TimestampType) else "text"
        per_value = df.groupBy(F.col(side_col).alias("side"), F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("n"))
        return per_value.select("side", F.lit(c).alias("column_name"), *[
            (F.col("_v") if k == own else F.lit(None)).cast(t).alias(k) for k, t in kinds.items()], "n")

    return settle(reduce(DataFrame.unionByName, map(counts, columns)))


def values_of(counts: DataFrame, columns: list[str], kind: str, name: str = "column_name") -> DataFrame:
    """``(side, column_name, value, n)`` of some columns of one kind from `counted_values`."""
    return counts.where(F.col("column_name").isin(*columns)).select("side", F.col("column_name").alias(name), F.col(kind).alias("value"), "n")


def missing_cell(df: DataFrame, name: str):
    """Null; NaN or infinite for fractional columns; the empty string for text."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    if isinstance(dtype, T.StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def missing_values(df: DataFrame, side_col: str = "side") -> DataFrame:
    """Missing cells per side and column, and rows with any missing cell."""
    cols = [c for c in df.columns if c != side_col]
    miss = {c: missing_cell(df, c) for c in cols}
    any_missing = reduce(lambda a, b: a | b, miss.values())
    agg = df.groupBy(side_col).agg(F.count(F.lit(1)).alias("_rows"),
                                   F.count_if(any_missing).alias("rows_with_missing"),
                                   *[F.count_if(m).alias(f"_m_{c}") for c, m in miss.items()])
    stacked = agg.select(side_col, "_rows", "rows_with_missing", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m_{c}").alias("n_missing")) for c in cols])).alias("_kv"))
    return stacked.select(F.col(side_col).alias("side"), "_kv.column_name",
                          F.col("_kv.n_missing").cast("bigint").alias("n_missing"),
                          (F.col("_kv.n_missing") / F.col("_rows")).alias("share"),
                          F.col("rows_with_missing").cast("bigint").alias("rows_with_missing"))


def categorical_summary(df: DataFrame, columns: list[str], side_col: str = "side",
                        baseline: str = "baseline", current: str = "current", counts: DataFrame | None = None) -> DataFrame:
    """Count, missing, distinct, mode (ties to the smallest) and new or unused values per side."""
    vc = values_of(counted_values(df, columns, side_col) if counts is None else counts, columns, "text")
    present = vc.where(F.col("value").isNotNull())
    per_side = present.groupBy("side", "column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("n_distinct"),
        F.min_by(F.struct("value", "n"), F.struct(-F.col("n"), F.col("value"))).alias("_mode"))
    missing = vc.where(F.col("value").isNull()).select("side", "column_name", F.col("n").alias("n_missing"))
    wide = present.groupBy("column_name", "value").agg(
        F.max(F.when(F.col("side") == baseline, 1).otherwise(0)).alias("_inb"),
        F.max(F.when(F.col("side") == current, 1).otherwise(0)).alias("_inc"))
    novelty = wide.groupBy("column_name").agg(
        F.count_if((F.col("_inc") == 1) & (F.col("_inb") == 0)).alias("_new"),
        F.count_if((F.col("_inb") == 1) & (F.col("_inc") == 0)).alias("_unused"))
    base = df.sparkSession.createDataFrame([(s, c) for s in (baseline, current) for c in columns],
                                           "side string, column_name string")
    out = (base.join(per_side, ["side", "column_name"], "left")
           .join(missing, ["side", "column_name"], "left")
           .join(novelty, "column_name", "left"))
    is_cur = F.col("side") == current
    return out.select(
        "side", "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.col("_mode.value").alias("mode"), (F.col("_mode.n") / F.col("count")).alias("mode_share"),
        F.when(is_cur, F.coalesce("_new", F.lit(0))).cast("bigint").alias("n_new"),
        F.when(is_cur, F.coalesce("_unused", F.lit(0))).cast("bigint").alias("n_unused"))
