"""Row numbers and small helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.session import checkpoint_root

#: rows that may be sent to every executor, about 30 MB of ids and hashes
SENT_ROWS = 1_000_000


def fresh(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def column(df: DataFrame, name: str) -> Column:
    """The column of that exact name, whatever characters the name holds."""
    return df["`" + name.replace("`", "``") + "`"]


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Give each row its own number, so that null or repeated keys never merge rows.

    The numbers follow from the partitions of ``df``: read it from files or from a checkpoint, so
    that each use of the result numbers the rows alike. Spark cuts files by the number of cores it
    has at the time; that number is held for the session, for executors may come and go.
    """
    conf, cut = df.sparkSession.conf, "spark.sql.files.minPartitionNum"
    if not conf.get(cut, None):
        conf.set(cut, conf.get("spark.sql.leafNodeDefaultParallelism", None) or str(df.sparkSession.sparkContext.defaultParallelism))
    return df.withColumn(name, F.monotonically_increasing_id())


def settle(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it from there.

    What reads it starts from files, however long the plan that made them. The files stay in the
    folder ``steps`` there and may be deleted once no result that rests on them is read any more.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent(table: DataFrame) -> DataFrame:
    """Let a settled table of few, short rows go to every executor; a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table
