"""Session set-up and the shared working folder.

Jobs that persist a split, a model or a result table write below the folder the
cluster names in ``spark.checkpoint.dir``, or below the warehouse where that is unset;
the folder must be visible to every executor (HDFS, an object store or a shared mount).
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "verdant", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or one below the session's warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    return root.rstrip("/")


# Bumped whenever the layout of persisted tables or stream checkpoints changes, so
# that a new layout never resumes from state written by an older one.
LAYOUT_VERSION = "layout-2"


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder."""
    return "/".join([checkpoint_root(spark), "verdant", LAYOUT_VERSION, *parts])


#: rows that one task groups or sorts at a time
TASK_ROWS = 50_000


def spread(df: DataFrame, *keys: str, n_rows: int | None = None) -> DataFrame:
    """Deal the rows to partitions by ``keys``, as many as their number asks for.

    A task that groups or sorts whole rows then needs the same memory for any size of table. ``n_rows`` saves
    counting them. Keys must not be fractional numbers, for grouping by these would deal the rows once more.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return df.repartition(max(1, math.ceil(n_rows / TASK_ROWS)), *keys)


#: rows of one range of an order
RANGE_ROWS = 200_000


def settle(df: DataFrame) -> DataFrame:
    """Write an intermediate result below the shared working folder and read it from there.

    Later steps then see the same rows in each use, and Spark knows the size of the result.
    """
    spark = df.sparkSession
    path = shared_path(spark, "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settle_ranges(df: DataFrame, *order: str) -> DataFrame:
    """Settle the rows in ranges of ``order``, numbered by ``_range``, as many as the number of rows asks for.

    A task that sorts one range then has the same work for any size of table.
    """
    rows = settle(df)
    parts = max(1, math.ceil(rows.count() / RANGE_ROWS))
    return settle(rows.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()))
