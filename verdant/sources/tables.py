"""Declared schemas of the monitoring tables and readers that never infer types.

A table named ``name`` lives at ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEASUREMENTS = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]

SPECIMENS = T.StructType([
    T.StructField("specimen_id", T.LongType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("sepal_length_cm", T.DoubleType()),
    T.StructField("sepal_width_cm", T.DoubleType()),
    T.StructField("petal_length_cm", T.DoubleType()),
    T.StructField("petal_width_cm", T.DoubleType()),
    T.StructField("habitat", T.StringType()),
    T.StructField("soil_ph", T.StringType()),
    T.StructField("collector", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("target", T.IntegerType()),
])

STATIONS = T.StructType([
    T.StructField("station_code", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.IntegerType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("active", T.BooleanType()),
])

SCORING_LOG = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("specimen_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("predicted", T.IntegerType()),
    T.StructField("probabilities", T.ArrayType(T.DoubleType())),
    T.StructField("latency_ms", T.DoubleType()),
])

FEEDBACK = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("actual", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

EXPERIMENTS = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("artifact_location", T.StringType()),
    T.StructField("lifecycle_stage", T.StringType()),
    T.StructField("creation_time", T.LongType()),
    T.StructField("last_update_time", T.LongType()),
])

RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment_id", T.LongType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("start_time", T.LongType()),
    T.StructField("end_time", T.LongType()),
    T.StructField("lifecycle_stage", T.StringType()),
    T.StructField("artifact_uri", T.StringType()),
    T.StructField("source_type", T.IntegerType()),
])

KEY_VALUE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

RUN_METRICS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("step", T.LongType()),
])

CHECK_LOG = T.StructType([
    T.StructField("result_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("suite", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("evaluated_at", T.TimestampType()),
])

SCHEMAS = {
    "specimens": SPECIMENS,
    "stations": STATIONS,
    "scoring_log": SCORING_LOG,
    "feedback": FEEDBACK,
    "experiments": EXPERIMENTS,
    "runs": RUNS,
    "run_params": KEY_VALUE,
    "run_metrics": RUN_METRICS,
    "run_tags": KEY_VALUE,
    "check_log": CHECK_LOG,
}


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def specimens(spark: SparkSession, folder: str) -> DataFrame:
    """The specimen deliveries with their declared schema."""
    return read_table(spark, folder, "specimens")
