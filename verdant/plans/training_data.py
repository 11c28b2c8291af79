"""From deliveries and lab feedback to the rows that the next model is trained on.

Specimens are cleaned into one row each, predictions are joined with the measurements known when they
were made, and lab verdicts replace the labels that came with the specimens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.text import base_form, normalised_station, trim_spaces
from verdant.operators.asof import as_of
from verdant.operators.distribution import finite, running_totals
from verdant.plans.monitoring import folder_tag, labelled_predictions
from verdant.session import shared_path, spread
from verdant.sources.keyed_table import latest_per_key
from verdant.sources.tables import MEASUREMENTS, SPECIMENS, read_table, specimens

HABITATS = ["meadow", "forest edge", "riverbank", "roadside", "rocky slope", "wetland"]
UNKNOWN = "unknown"


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a result to a table of its own run and read it from there."""
    path = shared_path(df.sparkSession, "tables", folder_tag(folder), name, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_habitat(c: Column) -> Column:
    """The habitat that the text spells in any case, spacing or punctuation; null for anything else."""
    return F.coalesce(*[F.when(base_form(c) == base_form(F.lit(h)), F.lit(h)) for h in HABITATS])


def clean_number(c: Column) -> Column:
    """Digits with an optional decimal point or comma as a number; null for anything else."""
    text = trim_spaces(c)
    return F.when(F.regexp_like(text, F.lit(r"\A[0-9]+([.,][0-9]+)?\z")), F.regexp_replace(text, ",", ".").cast("double"))


def clean_specimens(df: DataFrame) -> DataFrame:
    """The latest delivery of each specimen with uniform codes and habitats, numeric soil readings and real nulls."""
    latest = latest_per_key(spread(df, "specimen_id"), ["specimen_id"], ["ingested_at"])
    return latest.withColumns({
        "station_code": normalised_station(F.col("station_code")),
        "collector": F.lower(trim_spaces(F.col("collector"))),
        "habitat": clean_habitat(F.col("habitat")),
        "soil_ph": clean_number(F.col("soil_ph")),
        **{m: F.when(finite(F.col(m)) & (F.col(m) > 0), F.col(m)) for m in MEASUREMENTS},
    }).select(*SPECIMENS.fieldNames())


def specimen_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write one cleaned row per specimen to a table and return it."""
    return _stored(clean_specimens(specimens(spark, folder)), folder, "clean_specimens")


def scored_versions(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Each prediction with lab feedback, and as ``version`` the specimen as it was known when scored."""
    predictions = labelled_predictions(spark, folder).where(F.col("actual").isNotNull()).select(
        "score_id", "run_id", "specimen_id", "scored_at", "predicted", "actual")
    versions = specimens(spark, folder).select("specimen_id", "ingested_at", *columns)
    return as_of(predictions, versions, "specimen_id", "scored_at", "ingested_at")


def feedback_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled predictions with the measurements as they were known when the model scored them."""
    return scored_versions(spark, folder, MEASUREMENTS).select(
        "score_id", "run_id", "specimen_id", "scored_at", "version.ingested_at",
        *[f"version.{m}" for m in MEASUREMENTS], "actual")


def accuracy_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each deployed model per station, region and habitat, and its gap to the model's overall accuracy."""
    rows = scored_versions(spark, folder, ["station_code", "habitat"])
    # few rows remain after this count; regions are looked up for them only
    cells = rows.groupBy("run_id", normalised_station(F.col("version.station_code")).alias("station_code"),
                         clean_habitat(F.col("version.habitat")).alias("habitat")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("actual")).alias("right"))
    regions = read_table(spark, folder, "stations").select("station_code", "region")
    parts = cells.join(regions, "station_code", "left").select("run_id", "n", "right", F.explode(F.array(*[
        F.struct(F.lit(segment).alias("segment"), F.coalesce(F.col(column), F.lit(UNKNOWN)).alias("value"))
        for segment, column in [("station", "station_code"), ("region", "region"), ("habitat", "habitat")]])).alias("_s"))
    overall = cells.groupBy("run_id").agg((F.sum("right") / F.sum("n")).alias("_overall"))
    return (parts.groupBy("run_id", "_s.segment", "_s.value")
            .agg(F.sum("n").alias("n"), (F.sum("right") / F.sum("n")).alias("accuracy")).join(overall, "run_id")
            .select("run_id", "segment", "value", "n", "accuracy", (F.col("accuracy") - F.col("_overall")).alias("gap")))


def latest_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The class in the latest feedback for any prediction of a specimen; a null verdict stays null."""
    scores = read_table(spark, folder, "scoring_log").select("score_id", "specimen_id")
    feedback = read_table(spark, folder, "feedback")
    # both sides are dealt alike, so the join deals neither again
    n_rows = max(scores.count(), feedback.count())
    found = spread(feedback, "score_id", n_rows=n_rows).join(
        spread(scores, "score_id", n_rows=n_rows).dropDuplicates(["score_id"]), "score_id")
    return (spread(found, "specimen_id", n_rows=n_rows).groupBy("specimen_id")
            .agg(F.max_by(F.struct("actual"), F.struct("received_at", "score_id")).alias("_v"))
            .select("specimen_id", F.col("_v.actual").alias("verdict")))


def later_share(df: DataFrame, time: str, parts: int = 5) -> DataFrame:
    """Add ``side``: 'test' for the latest ``1 / parts`` of the rows and all that share the earliest time among them, else 'train'."""
    steps = running_totals(df.groupBy(time).agg(F.count(F.lit(1)).alias("n")), [], time, ["n"])
    first = steps.where(F.col("cum_n") > F.col("all_n") - F.ceil(F.col("all_n") / parts)).agg(F.min(time)).first()[0]
    return df.withColumn("side", F.when(F.col(time) >= F.lit(first), "test").otherwise("train"))


def training_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table for the next training: cleaned specimens, lab verdicts before delivered labels, later rows for the test."""
    rows = clean_specimens(specimens(spark, folder)).dropna(subset=["collected_at", *MEASUREMENTS])
    labelled = rows.join(latest_verdicts(spark, folder), "specimen_id", "left").select(
        "specimen_id", "collected_at", *MEASUREMENTS, F.coalesce("verdict", "target").alias("label"),
        F.when(F.col("verdict").isNotNull(), "feedback").otherwise("specimen").alias("label_source"))
    settled = _stored(labelled.where(F.col("label").isNotNull()), folder, "training_candidates")
    return _stored(later_share(settled, "collected_at"), folder, "training_table")
