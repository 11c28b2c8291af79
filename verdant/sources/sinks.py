"""File sinks: CSV round trips, write-once tables and idempotent result tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.sources import fs

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "encoding": "UTF-8"}


# Nulls are written as this unquoted marker so that they stay distinct from empty text.
# Text that equals it, with any number of backslashes, gets one more when written.
NULL_MARK = "\\N"

#: rows of a CSV file; values may hold line breaks, so each file is read by one task
FILE_ROWS = 100_000


def _marked(df: DataFrame, pattern: str, change) -> DataFrame:
    return df.withColumns({f.name: F.when(F.col(f"`{f.name}`").rlike(pattern), change(F.col(f"`{f.name}`")))
                          .otherwise(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, T.StringType)})


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that keep nulls, empty text, quotes and line breaks."""
    writer = _marked(df, r"\A\\+N\z", lambda c: F.concat(F.lit("\\"), c)).write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        if v is not None:
            writer = writer.option(k, v)
    writer.option("nullValue", NULL_MARK).option("emptyValue", '""').option("maxRecordsPerFile", FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema (no inference)."""
    reader = spark.read.schema(schema).option("enforceSchema", "false").option("mode", "FAILFAST")
    for k, v in CSV_OPTIONS.items():
        if v is not None:
            reader = reader.option(k, v)
    rows = reader.option("nullValue", NULL_MARK).option("emptyValue", "").option("nanValue", "NaN").csv(path)
    return _marked(rows, r"\A\\{2,}N\z", lambda c: F.substring(c, 2, 1 << 30))


def load_or_materialize(spark: SparkSession, path: str, build: DataFrame) -> DataFrame:
    """Return the table at ``path``; if there is none, write ``build`` there first.

    The data is written to a staging folder beside the target and renamed into
    place, so an interrupted run leaves no partial table at ``path``.
    """
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
        build.write.mode("errorifexists").parquet(staging)
        if not fs.exists(spark, path):
            fs.rename(spark, staging, path)
        else:
            fs.remove_own(spark, staging)
    return spark.read.parquet(path)


def append_new(spark: SparkSession, path: str, rows: DataFrame, key: list[str],
               partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows whose key is not yet stored; repeats and subsets add nothing."""
    fresh = rows.dropDuplicates(key)
    if fs.exists(spark, path):
        stored = spark.read.parquet(path).select(*key)
        fresh = fresh.join(stored, key, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*rows.columns)
