"""Integrity checks of one table. Each returns its own result shape; the suite
maps them onto ``(suite, check_name, subject, value, status)`` rows.

Checks of single columns look at distinct values only. They count these themselves, or take
``counts``, the result of `value_counts`, so that several checks share one pass over the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.hashing import seeded_hash
from verdant.functions.text import NULL_SPELLINGS, base_form, is_numeric_text, is_special, trim_spaces
from verdant.operators.distribution import finite
from verdant.operators.metrics import weighted
from verdant.session import settle, spread


def as_text(df: DataFrame, column: str) -> Column:
    """The value as text, equal for equal values only: times in microseconds, and zero without a sign."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(column).cast("string")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return (F.col(column) + F.lit(0.0)).cast("string")
    return F.col(column).cast("string")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, n)``: rows per distinct value, given as text; null is a value too."""
    return (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("value")) for c in columns])).alias("_kv"))
        .groupBy("_kv.column_name", "_kv.value").agg(F.count(F.lit(1)).alias("n")))


def _present(df: DataFrame, columns: list[str], counts: DataFrame | None) -> DataFrame:
    counts = value_counts(df, columns) if counts is None else counts.where(F.col("column_name").isin(*columns))
    return counts.where(F.col("value").isNotNull())


def _rows_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def _names(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")


def single_value_columns(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Distinct non-null values per column (NaN one value); one or none fails."""
    distinct = _present(df, df.columns, counts).groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return _names(df, df.columns).join(distinct, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")).withColumn(
        "status", F.when(F.col("n_distinct") <= 1, "fail").otherwise("pass"))


def special_characters(df: DataFrame, columns: list[str], threshold: float = 0.001,
                       counts: DataFrame | None = None) -> DataFrame:
    """Share of non-null values made only of symbols; above ``threshold`` warns."""
    s = _present(df, columns, counts).groupBy("column_name").agg(
        F.sum("n").alias("_n"), _rows_if(is_special(F.col("value"))).alias("n_special"))
    out = _names(df, columns).join(s, "column_name", "left").select(
        "column_name", F.coalesce("n_special", F.lit(0)).cast("bigint").alias("n_special"),
        (F.col("n_special") / F.col("_n")).alias("share"))
    return out.withColumn("status", F.when(F.col("share") > threshold, "warn").otherwise("pass"))


def _null_form(c: Column, kind: T.DataType) -> Column:
    form = F.when(c.isNull(), F.lit("<NULL>"))
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return form.when(F.isnan(c.cast("double")), F.lit("<NaN>"))
    if isinstance(kind, T.StringType):
        return form.when(F.lower(trim_spaces(c)).isin(*NULL_SPELLINGS), c)
    return form


def mixed_nulls(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Null forms per column: real nulls, NaN, and null-like text as stored."""
    if counts is None:
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), _null_form(F.col(f.name), f.dataType).alias("null_form"))
            for f in df.schema.fields])).alias("_kv")).select("_kv.*", F.lit(1).alias("n"))
    else:
        form = F.coalesce(*[F.when(F.col("column_name") == f.name, _null_form(F.col("value"), f.dataType))
                            for f in df.schema.fields])
        stacked = counts.select("column_name", form.alias("null_form"), "n")
    forms = stacked.where(F.col("null_form").isNotNull()).groupBy("column_name", "null_form").agg(F.sum("n").alias("n"))
    n_forms = forms.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_forms"))
    return (forms.join(n_forms, "column_name")
            .select("column_name", "null_form", F.col("n").cast("bigint"), F.col("n_forms").cast("bigint"),
                    F.when(F.col("n_forms") > 1, "fail").otherwise("pass").alias("status")))


def mixed_data_types(df: DataFrame, columns: list[str], low: float = 0.01, high: float = 0.10,
                     counts: DataFrame | None = None) -> DataFrame:
    """Shares of numeric and word values among trimmed, non-empty text values."""
    filled = _present(df, columns, counts).where(trim_spaces(F.col("value")) != "")
    s = filled.groupBy("column_name").agg(F.sum("n").alias("n_values"),
                                          _rows_if(is_numeric_text(F.col("value"))).alias("_num"))
    out = _names(df, columns).join(s, "column_name", "left").select(
        "column_name", F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        (F.col("_num") / F.col("n_values")).alias("share_numeric"))
    out = out.withColumn("share_text", 1 - F.col("share_numeric"))
    smaller = F.least("share_numeric", "share_text")
    return out.withColumn("status", F.when((smaller >= low) & (smaller <= high), "warn").otherwise("pass"))


def string_mismatch(df: DataFrame, columns: list[str], counts: DataFrame | None = None) -> DataFrame:
    """Base forms with at least two raw spellings per column."""
    per_value = (_present(df, columns, counts).withColumn("base_form", base_form(F.col("value")))
                 .where(F.col("base_form") != ""))
    return (per_value.groupBy("column_name", "base_form")
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_rows"))
            .where(F.col("n_variants") >= 2)
            .select("column_name", "base_form", F.col("n_variants").cast("bigint"), F.col("n_rows").cast("bigint"),
                    F.lit("warn").alias("status")))


def equal_rows(df: DataFrame, *keep: str) -> DataFrame:
    """For each distinct row of ``df`` the columns ``keep`` and ``_c``, how often it occurs (null equals null, NaN equals NaN).

    Rows are told apart by 128 bits of their SHA-256, so that wide rows need not be moved to be compared.
    """
    nested = (T.ArrayType, T.MapType, T.StructType)
    values = [F.to_json(F.struct(f"`{f.name}`")) if isinstance(f.dataType, nested) else as_text(df, f.name) for f in df.schema]
    # each value follows its length, so that different rows never give the same text
    text = F.concat(*[F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])
    rows = df.select(*keep, F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("_row"))
    return spread(rows, "_row").groupBy("_row", *keep).agg(F.count(F.lit(1)).alias("_c")).drop("_row")


def data_duplicates(df: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Exact repeats over all columns (null equals null, NaN equals NaN)."""
    s = equal_rows(df).agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
                   F.max("_c").alias("most_repeated"))
    share = 1 - F.col("n_distinct_rows") / F.col("n_rows")
    return s.select(F.col("n_rows").cast("bigint"), F.col("n_distinct_rows").cast("bigint"),
                    share.alias("duplicate_share"), F.col("most_repeated").cast("bigint"),
                    F.when(share > threshold, "warn").otherwise("pass").alias("status"))


def string_length_outliers(df: DataFrame, columns: list[str], spans: float = 4.0,
                           counts: DataFrame | None = None) -> DataFrame:
    """Values whose length is more than ``spans`` spans outside the 3rd-97th percentile range."""
    lengths = (_present(df, columns, counts).groupBy("column_name", F.length("value").cast("double").alias("len"))
               .agg(F.sum("n").alias("n")))
    q = lengths.groupBy("column_name").agg(
        F.percentile("len", F.array(F.lit(0.03), F.lit(0.97)), F.col("n")).alias("_q")).select(
        "column_name", F.col("_q")[0].alias("p03"), F.col("_q")[1].alias("p97"))
    span = F.col("p97") - F.col("p03")
    bounds = q.select("column_name", "p03", "p97", (F.col("p03") - spans * span).alias("_lo"),
                      (F.col("p97") + spans * span).alias("_hi"))
    n = (lengths.join(F.broadcast(bounds.select("column_name", "_lo", "_hi")), "column_name")
         .groupBy("column_name").agg(_rows_if((F.col("len") < F.col("_lo")) | (F.col("len") > F.col("_hi")))
                                     .alias("n_outliers")))
    return (bounds.join(n, "column_name")
            .select("column_name", "p03", "p97", F.col("n_outliers").cast("bigint"),
                    F.when(F.col("n_outliers") > 0, "warn").otherwise("pass").alias("status")))


def conflicting_labels(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Groups of equal features holding several labels, and their rows."""
    labelled = df.where(F.col(label).isNotNull())
    groups = labelled.groupBy(*features).agg(F.count(F.lit(1)).alias("_n"),
                                             F.count_distinct(label).alias("_labels"))
    s = groups.agg(F.sum("_n").alias("n_labelled"),
                   F.count_if(F.col("_labels") >= 2).alias("n_conflicting_groups"),
                   F.sum(F.when(F.col("_labels") >= 2, F.col("_n")).otherwise(0)).alias("n_conflicting_rows"))
    share = F.col("n_conflicting_rows") / F.col("n_labelled")
    return s.select(F.coalesce("n_labelled", F.lit(0)).cast("bigint").alias("n_labelled"),
                    F.coalesce("n_conflicting_groups", F.lit(0)).cast("bigint").alias("n_conflicting_groups"),
                    F.coalesce("n_conflicting_rows", F.lit(0)).cast("bigint").alias("n_conflicting_rows"),
                    share.alias("conflicting_share"),
                    F.when(share > 0, "fail").otherwise("pass").alias("status"))


def binned_values(df: DataFrame, numeric: list[str], categorical: list[str], bins: int = 32,
                  extra: list[str] | None = None) -> DataFrame:
    """``(extra..., feature, value)`` where numbers become one of ``bins`` equal-width
    bins over the finite range (last bin closed; null and NaN one more bin) and
    categories keep their raw text (null one category)."""
    extra = extra or []
    rng = df.agg(*[F.min(F.when(finite(F.col(c).cast("double")), F.col(c).cast("double"))).alias(f"_lo_{c}")
                   for c in numeric],
                 *[F.max(F.when(finite(F.col(c).cast("double")), F.col(c).cast("double"))).alias(f"_hi_{c}")
                   for c in numeric]).first() if numeric else {}
    parts = []
    for c in numeric:
        v = F.col(c).cast("double")
        lo, hi = F.lit(rng[f"_lo_{c}"]).cast("double"), F.lit(rng[f"_hi_{c}"]).cast("double")
        b = F.when(v.isNull() | F.isnan(v), F.lit("missing")).otherwise(
            F.when(hi == lo, F.lit(0)).otherwise(
                F.least(F.greatest(F.floor((v - lo) / (hi - lo) * F.lit(float(bins))), F.lit(0)),
                        F.lit(bins - 1))).cast("string"))
        parts.append(F.struct(F.lit(c).alias("feature"), b.alias("value")))
    for c in categorical:
        parts.append(F.struct(F.lit(c).alias("feature"),
                              F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("<NULL>")).alias("value")))
    return df.select(*extra, F.explode(F.array(*parts)).alias("_kv")).select(*extra, "_kv.*")


def label_power(values: DataFrame, label: str, fold: Column, group_cols: list[str] | None = None,
                folds: int = 4) -> DataFrame:
    """Predictive power of each feature alone: the majority label of its bin or
    category among the other folds predicts each row; the weighted F1 is compared
    with a naive score. Works on ``(group..., feature, value, label, fold)``."""
    g = list(group_cols or [])
    base = values.withColumn("_fold", fold)
    # every later step reads these few counts, so they are settled
    cells = settle(base.groupBy(*g, "feature", "value", "_fold", F.col(label).alias("_y")).agg(F.count(F.lit(1)).alias("n")))
    totals = cells.groupBy(*g, "feature", "value", "_y").agg(F.sum("n").alias("_t"))
    need = cells.select(*g, "feature", "value", "_fold").distinct()
    others = (need.join(totals, [*g, "feature", "value"])
              .join(cells, [*g, "feature", "value", "_fold", "_y"], "left")
              .withColumn("_o", F.col("_t") - F.coalesce(F.col("n"), F.lit(0)))
              .where(F.col("_o") > 0))
    majority = others.groupBy(*g, "feature", "value", "_fold").agg(
        F.max_by("_y", F.struct(F.col("_o"), -F.col("_y"))).alias("_pred"))
    label_fold = cells.groupBy(*g, "feature", "_fold", "_y").agg(F.sum("n").alias("_lf"))
    label_all = cells.groupBy(*g, "feature", "_y").agg(F.sum("n").alias("_la"))
    fallback = (label_all.join(label_fold.select(*g, "feature", "_fold").distinct(), [*g, "feature"])
                .join(label_fold, [*g, "feature", "_fold", "_y"], "left")
                .withColumn("_o", F.col("_la") - F.coalesce(F.col("_lf"), F.lit(0)))
                .where(F.col("_o") > 0)
                .groupBy(*g, "feature", "_fold").agg(F.max_by("_y", F.struct(F.col("_o"), -F.col("_y"))).alias("_fb")))
    predicted = (cells.join(majority, [*g, "feature", "value", "_fold"], "left")
                 .join(fallback, [*g, "feature", "_fold"], "left")
                 .withColumn("predicted", F.coalesce("_pred", "_fb"))
                 .withColumn("actual", F.col("_y")))
    conf = predicted.groupBy(*g, "feature", "actual", "predicted").agg(F.sum("n").alias("n"))
    f1 = weighted(conf, [*g, "feature"]).select(*g, "feature", F.col("f1").alias("_f1"), F.col("n").alias("_n"))
    shares = (label_all.join(f1, [*g, "feature"])
              .withColumn("_p", F.col("_la") / F.col("_n"))
              .groupBy(*g, "feature").agg(F.first("_f1").alias("_f1"),
                                          F.sum(F.col("_p") * F.col("_p")).alias("_sq"),
                                          F.max(2 * F.col("_p") * F.col("_p") / (1 + F.col("_p"))).alias("_maj")))
    naive = F.greatest("_sq", "_maj")
    power = F.when(naive >= 1, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), (F.col("_f1") - naive) / (1 - naive)))
    return shares.select(*g, "feature", power.alias("power"))


def fold_of(salt: str, *parts: Column, folds: int = 4, seed: int = 42) -> Column:
    """Fold number from the seeded hash of the key."""
    return F.pmod(seeded_hash(salt, *parts, seed=seed), F.lit(folds))
