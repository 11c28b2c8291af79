"""Exact first-k selection in a total order, per group, without sorting whole rows or one task per group.

Rows are counted per distinct key, and the counts are dealt to ranges of the order. The totals of the
ranges say in which one the k-th row lies; running totals inside that range give its key, the cut.
Rows are then flagged by comparing their key with the cut of their group.

Where copies of one key straddle the cut, they are numbered within the partitions that hold them, so
that exactly k rows are flagged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import settle, settle_ranges


def order_key(*order: str) -> Column:
    """A struct that sorts ascending by the columns ``order``, nulls last."""
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(
        part for name in order for part in (F.col(name).isNull(), F.col(name)))])


def find_cuts(df: DataFrame, key: Column, k_of: Callable[[DataFrame], DataFrame], group: Column) -> DataFrame:
    """Per group with k > 0: ``_cut``, the key of its k-th row, the ``_copies`` of that key and how many to ``_take``.

    ``k_of`` gets one row per group (``group``, ``n``) and adds ``k``. A k above n counts as n.
    """
    # inside a struct, a null group equals another null in joins
    keys = df.select(F.struct(group.alias("group")).alias("_group"), key.alias("_key"))
    counts = keys.groupBy("_group", "_key").agg(F.count("*").alias("_n"))
    ranges = settle_ranges(counts, "_group", "_key")
    totals = ranges.groupBy("_group", "_range").agg(F.sum("_n").alias("_total"))
    before = F.sum("_total").over(Window.partitionBy("_group").orderBy("_range")) - F.col("_total")
    wanted = k_of(totals.groupBy("_group").agg(F.sum("_total").alias("n")).select("_group", "_group.group", "n"))
    home = (totals.withColumn("_before", before)
            .join(wanted.select("_group", F.least("k", "n").alias("_k")), "_group")
            .where("_k > _before AND _k <= _before + _total")
            .select("_group", "_range", (F.col("_k") - F.col("_before")).alias("_rank")))
    upto = F.sum("_n").over(Window.partitionBy("_group", "_range").orderBy("_key"))
    # settled, so that Spark sees how small it is and moves only the ranges that hold a cut
    cuts = (ranges.join(settle(home), ["_group", "_range"]).withColumn("_upto", upto)
            .where("_rank <= _upto AND _rank > _upto - _n")
            .select("_group", F.col("_key").alias("_cut"), (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_take"),
                    F.col("_n").alias("_copies")))
    return settle(cuts)


def flag_first_k(df: DataFrame, key: Column, k_of: Callable[[DataFrame], DataFrame], flag: str,
                 group: Column | None = None) -> DataFrame:
    """Add boolean ``flag``: the row is among the first k rows of its group in the order of ``key``.

    Of rows with equal keys, any may come first.
    """
    own = F.struct((F.lit(0) if group is None else group).alias("group"))
    cuts = find_cuts(df, key, k_of, own["group"])
    tagged = df.withColumns({"_group": own, "_key": key})
    if group is None:
        cut = cuts.select(F.struct("_cut", "_take", "_copies")).scalar()
        tagged = tagged.withColumn("_found", cut).select("*", "_found.*").drop("_found")
    else:
        tagged = tagged.join(cuts, "_group", "left")
    columns = [F.col(f"`{c}`") for c in df.columns]
    first = F.coalesce(F.col("_key") <= F.col("_cut"), F.lit(False)).alias(flag)
    if cuts.where("_take < _copies").isEmpty():
        return tagged.select(*columns, first)

    straddles = F.coalesce((F.col("_key") == F.col("_cut")) & (F.col("_take") < F.col("_copies")), F.lit(False))
    copies = settle(tagged.where(straddles).withColumns(
        {"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    parts = copies.groupBy("_group", "_part").agg(F.count("*").alias("_n"))
    parts = parts.select("_group", "_part", (F.sum("_n").over(
        Window.partitionBy("_group").orderBy("_part")) - F.col("_n")).alias("_before"))
    number = F.col("_before") + F.row_number().over(Window.partitionBy("_group", "_part").orderBy("_at"))
    numbered = copies.join(parts, ["_group", "_part"]).withColumn("_number", number)
    return tagged.where(~straddles).select(*columns, first).unionByName(
        numbered.select(*columns, (F.col("_number") <= F.col("_take")).alias(flag)))
