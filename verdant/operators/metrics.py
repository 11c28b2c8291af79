"""Classification metrics from confusion counts ``(group..., actual, predicted, n)``.

Counting is one aggregate over labelled rows; everything after it runs on the
small confusion table. Classes are all values seen as actual or predicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, group_cols: list[str], actual: str = "actual",
              predicted: str = "predicted") -> DataFrame:
    """Counts per group, actual and predicted class."""
    return (df.groupBy(*group_cols, F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def per_class(conf: DataFrame, group_cols: list[str]) -> DataFrame:
    """support, n_predicted, precision, recall and F1 per group and class."""
    sup = conf.groupBy(*group_cols, F.col("actual").alias("class")).agg(F.sum("n").alias("support"))
    pred = conf.groupBy(*group_cols, F.col("predicted").alias("class")).agg(F.sum("n").alias("n_predicted"))
    hit = (conf.where(F.col("actual") == F.col("predicted"))
           .groupBy(*group_cols, F.col("actual").alias("class")).agg(F.sum("n").alias("correct")))
    keys = [*group_cols, "class"]
    t = (sup.join(pred, keys, "full").join(hit, keys, "left")
         .select(*keys, F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
                 F.coalesce("n_predicted", F.lit(0)).cast("bigint").alias("n_predicted"),
                 F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct")))
    precision = F.when(F.col("n_predicted") > 0, F.col("correct") / F.col("n_predicted")).otherwise(F.lit(0.0))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(F.lit(0.0))
    t = t.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return t.withColumn("f1", f1)


def weighted(conf: DataFrame, group_cols: list[str]) -> DataFrame:
    """n, accuracy and support-weighted precision, recall and F1 per group."""
    pc = per_class(conf, group_cols)
    agg = pc.groupBy(*group_cols).agg(
        F.sum("support").alias("n"), F.sum("correct").alias("_correct"),
        F.sum(F.col("precision") * F.col("support")).alias("_p"),
        F.sum(F.col("recall") * F.col("support")).alias("_r"),
        F.sum(F.col("f1") * F.col("support")).alias("_f"))
    n = F.col("n")
    return agg.select(*group_cols, n.cast("bigint").alias("n"), (F.col("_correct") / n).alias("accuracy"),
                      (F.col("_p") / n).alias("precision"), (F.col("_r") / n).alias("recall"),
                      (F.col("_f") / n).alias("f1"))
