"""Storage round trips of the specimen table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.plans.monitoring import folder_tag
from verdant.session import shared_path
from verdant.sources.sinks import load_or_materialize as _load_or_materialize
from verdant.sources.sinks import read_csv, write_csv
from verdant.sources.tables import SPECIMENS, specimens


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write specimens as CSV with a header (overwriting) and read them back with the declared schema."""
    path = shared_path(spark, "exports", folder_tag(folder), "specimens_csv")
    write_csv(specimens(spark, folder), path)
    return read_csv(spark, path, SPECIMENS)


def load_or_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """The saved specimen table, written first when it does not exist yet."""
    path = shared_path(spark, "tables", folder_tag(folder), "specimens_saved")
    return _load_or_materialize(spark, path, specimens(spark, folder)).select(*SPECIMENS.fieldNames())
