"""As-of join: for each row of one table, the latest row of another that existed at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import settle


def as_of(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str,
          name: str = "version") -> DataFrame:
    """Add to each event a struct ``name``: the row of ``versions`` with the same ``key`` and the greatest
    ``version_time`` that is not later than ``event_time``.

    The struct is null where there is no such row, also for events with a null key or time. Of versions
    equal in key and time any one is taken. Versions with a null key or time never match.

    Both tables are sorted together into ranges of key and time, so a key with very many rows spreads over
    several tasks. Only the first key of a range can continue from the range before; its last earlier
    version is looked up for each range.
    """
    order = ["_key", "_time", "_is_event"]
    left = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(1).alias("_is_event"),
                         F.struct(*events.columns).alias("_event"), F.lit(None).cast(versions.schema).alias("_version"))
    right = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(version_time).alias("_time"), F.lit(0).alias("_is_event"),
        F.lit(None).cast(events.schema).alias("_event"), F.struct(*versions.columns).alias("_version"))
    ranges = settle(left.unionByName(right).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))

    starts = ranges.groupBy("_range").agg(F.min("_key").alias("_key"))
    earlier = ranges.where(F.col("_is_event") == 0).select("_key", "_time", "_version", F.col("_range").alias("_from"))
    # one row for each partition of the sorted table
    carried = (earlier.join(F.broadcast(starts), "_key").where(F.col("_from") < F.col("_range"))
               .groupBy("_range", "_key").agg(F.max_by("_version", "_time").alias("_carried")))
    so_far = Window.partitionBy("_range", "_key").orderBy("_time", "_is_event").rowsBetween(Window.unboundedPreceding, 0)
    found = ranges.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where(F.col("_is_event") == 1)
    return (found.join(F.broadcast(carried), ["_range", "_key"], "left")
            .select("_event.*", F.when(F.col("_time").isNotNull(), F.coalesce("_version", "_carried")).alias(name)))
