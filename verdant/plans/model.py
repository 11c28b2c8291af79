"""Training, scoring and persistence of the specimen classifier (MLlib random forest)."""

from __future__ import annotations

import math
import uuid
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import metrics as M
from verdant.operators.splits import stratified_split
from verdant.plans.monitoring import folder_tag
from verdant.plans.validation import labelled_rows
from verdant.session import settle, shared_path, spread
from verdant.sources import fs
from verdant.sources.sinks import append_new
from verdant.sources.tables import MEASUREMENTS, specimens, table_path

FOREST = {"numTrees": 100, "maxDepth": 5, "impurity": "gini", "seed": 42, "bootstrap": True,
          "featureSubsetStrategy": "sqrt", "minInstancesPerNode": 1, "cacheNodeIds": False}
PARAMS = {"n_estimators": "100", "max_depth": "5", "random_state": "42", "criterion": "gini",
          "min_samples_split": "2"}
#: training rows of a partition, and most partitions
PART_ROWS, MOST_PARTS = 50_000, 10_000
#: rows up to which a forest takes each by itself; more are counted in bins, and about this many weighted rows remain
SINGLE_ROWS = 500_000
#: bins of a measurement, as many as a tree tells apart, and the rows whose quantiles part them
BINS, BIN_ROWS = 32, 100_000
TAGS = {"model_type": "RandomForest", "dataset": "specimens"}


def complete(df: DataFrame) -> DataFrame:
    """Rows whose four measurements are all present and not NaN."""
    cond = None
    for c in MEASUREMENTS:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def forest_pipeline(columns: list[str] = MEASUREMENTS, **settings) -> Pipeline:
    """Assembler and random forest (100 trees, depth 5, Gini, seed 42)."""
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", **FOREST, **settings)
    return Pipeline(stages=[assembler, forest])


def forest_split(spark: SparkSession, folder: str) -> DataFrame:
    """The stratified split of the labelled specimens with what a forest needs. Repeated deliveries are dropped once, before
    the split, which reads the rows several times."""
    rows = labelled_rows(specimens(spark, folder).select("specimen_id", "ingested_at", *MEASUREMENTS, "target"))
    return stratified_split(settle(rows), "target", ["specimen_id", "ingested_at"])


def complete_train_side(split: DataFrame) -> DataFrame:
    """Keys, measurements and label of the complete train-side rows, settled for the steps that read them."""
    return settle(complete(split.where(F.col("split") == "train")).select("specimen_id", "ingested_at", *MEASUREMENTS, "target")
                  .withColumn("label", F.col("target").cast("double")))


def deal(rows: DataFrame, *order: str) -> DataFrame:
    """Deal rows to partitions and sort them there by ``order``, which tells them apart, so that seeded fits repeat on any
    cluster and no task's share grows with the table."""
    parts = min(MOST_PARTS, max(1, math.ceil(rows.count() / PART_ROWS)))
    # not settled once more: reading files would pack many of these partitions into one
    return rows.repartition(parts, *order).sortWithinPartitions(*order)


def training_rows(split: DataFrame) -> DataFrame:
    """The complete train-side rows as a forest takes them one by one."""
    return deal(complete_train_side(split), "specimen_id", "ingested_at")


def binner(rows: DataFrame, n_rows: int) -> Bucketizer:
    """Puts each measurement into one of ``BINS`` bins with about equally many rows.

    Like a forest's own candidates for splits, the bounds are quantiles of some rows; all rows are then counted.
    """
    chosen = F.pmod(F.xxhash64("specimen_id", "ingested_at"), F.lit(max(1, n_rows // BIN_ROWS))) == 0
    levels = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    bounds = rows.where(chosen).agg(*[F.percentile(m, levels).alias(m) for m in MEASUREMENTS]).first()
    inner = [sorted({b for b in bounds[m] or [] if math.isfinite(b)}) or [0.0] for m in MEASUREMENTS]
    return Bucketizer(splitsArray=[[-math.inf, *b, math.inf] for b in inner], inputCols=MEASUREMENTS,
                      outputCols=[f"{m}_bin" for m in MEASUREMENTS])


def weighted_bins(rows: DataFrame, bins: Bucketizer, n_rows: int) -> DataFrame:
    """Binned rows with a ``weight``, the number of rows that each stands for.

    Trees can't tell rows of one label and the same bins apart. Such rows are counted and shared out among rows of about
    equal weight, so that the bootstrap still draws from ``SINGLE_ROWS`` or more of them.
    """
    keys = [*bins.getOutputCols(), "label"]
    # without their metadata, by which a forest would take the bins for categories and forget their order
    binned = bins.transform(rows).select(*[F.col(c).alias(c, metadata={}) for c in keys])
    cells = binned.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    shares = F.ceil(F.col("n") * F.lit(SINGLE_ROWS / n_rows)).cast("int")
    return settle(cells.withColumn("shares", shares).select(
        *keys, (F.col("n") / F.col("shares")).alias("weight"), F.explode(F.sequence(F.lit(1), "shares")).alias("share")))


def fit_rows(rows: DataFrame) -> PipelineModel:
    """Fit the forest on complete train-side rows. Its work grows with the rows only up to ``SINGLE_ROWS``."""
    n_rows = rows.count()
    if n_rows <= SINGLE_ROWS:
        return forest_pipeline().fit(deal(rows, "specimen_id", "ingested_at"))
    bins = binner(rows, n_rows)
    columns = bins.getOutputCols()
    forest = forest_pipeline(columns, weightCol="weight").fit(deal(weighted_bins(rows, bins, n_rows), *columns, "label", "share"))
    return PipelineModel([bins, *forest.stages])


def fit_forest(split: DataFrame) -> PipelineModel:
    """Fit the forest on the complete train-side rows of a split."""
    return fit_rows(complete_train_side(split))


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``probability`` by running every tree on every row."""
    scored = model.transform(rows)
    probs = vector_to_array("probability")
    return (scored.withColumn("prediction", F.col("prediction").cast("int"))
            .withColumn("probability", F.element_at(probs, F.col("prediction") + 1))
            .drop("features", "rawPrediction", *[f"{m}_bin" for m in MEASUREMENTS]))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` (int) and ``probability`` of that class.

    A forest on counted bins can't tell rows of the same bins apart. It scores each of the at most ``BINS ** 4``
    combinations of bins once, and rows look up theirs, so that the trees' work doesn't grow with the rows.
    """
    bins = model.stages[0]
    if not isinstance(bins, Bucketizer):
        return score_rows(model, rows)
    cell, digits, size = F.lit(0).cast("bigint"), [], 1
    for column, splits in zip(bins.getOutputCols(), bins.getSplitsArray(), strict=True):
        digits.append((F.expr(f"_cell div {size}") % (len(splits) - 1)).cast("double").alias(column))
        cell, size = cell + F.col(column).cast("bigint") * size, size * (len(splits) - 1)
    cells = rows.sparkSession.range(size).withColumnRenamed("id", "_cell").select("_cell", *digits)
    scores = score_rows(PipelineModel(model.stages[1:]), cells)
    return (bins.transform(rows).withColumn("_cell", cell).join(F.broadcast(scores), "_cell")
            .drop("_cell", *bins.getOutputCols()))


def random_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the forest on the training side and describe the fitted model."""
    split = forest_split(spark, folder)
    train = complete_train_side(split)
    model = fit_rows(train)
    forest = model.stages[-1]
    scored = predict(model, train)
    acc = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("target")).cast("double"))
                     .alias("a"), F.count_distinct("target").alias("k")).first()
    return spark.createDataFrame(
        [(forest.getNumTrees, forest.getOrDefault("maxDepth"), forest.numFeatures, int(acc["k"]), int(acc["n"]),
          float(acc["a"]))],
        "n_trees int, max_depth int, n_features int, n_classes int, n_training_rows bigint, train_accuracy double")


def model_path(spark: SparkSession, folder: str, run_id: str) -> str:
    """Where the model of one training run is saved."""
    return shared_path(spark, "models", folder_tag(folder), run_id)


def _pointer(spark: SparkSession, folder: str) -> str:
    """File that names the latest model for the specimen files as they are now."""
    files = spark.read.parquet(table_path(folder, "specimens")).select(
        "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0] or 0
    return shared_path(spark, "models", folder_tag(folder), f"_LATEST-{state % (1 << 64):016x}")


def latest_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The model of the latest training job for the specimens in ``folder``; trains one if there is none or they have changed."""
    pointer = _pointer(spark, folder)
    run_id = fs.read_text(spark, pointer)
    if not run_id:
        train_and_evaluate_job(spark, folder)
        run_id = fs.read_text(spark, pointer)
    return PipelineModel.load(model_path(spark, folder, run_id.strip()))


def record_run(spark: SparkSession, folder: str, run_id: str, experiment: str, start: datetime,
               metrics: dict[str, float | None], tags: dict[str, str] | None = None) -> None:
    """Add the run, with its settings, metrics, tags and the place of its model, to the run records."""
    record = spark.createDataFrame(
        [(run_id, f"{experiment}_{start:%Y%m%d_%H%M%S}", "FINISHED", start, datetime.now(timezone.utc),
          PARAMS, {k: v for k, v in metrics.items() if v is not None},
          {**TAGS, "training_date": start.strftime("%Y-%m-%d %H:%M:%S"), **(tags or {})},
          model_path(spark, folder, run_id))],
        "run_id string, experiment_name string, status_name string, start_at timestamp, end_at timestamp, "
        "params map<string,string>, metrics map<string,double>, tags map<string,string>, model_uri string")
    append_new(spark, run_records(spark, folder), record, ["run_id"])


def run_records(spark: SparkSession, folder: str) -> str:
    """Where the records of training runs are kept."""
    return shared_path(spark, "tables", folder_tag(folder), "training_runs")


def train_and_evaluate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the split, fit the forest, score both sides, record the run and save the model."""
    tag = folder_tag(folder)
    run_id = uuid.uuid4().hex
    start = datetime.now(timezone.utc)
    split_path = shared_path(spark, "splits", tag, run_id)
    pointer = _pointer(spark, folder)
    forest_split(spark, folder).write.parquet(split_path)
    split = spark.read.parquet(split_path)
    model = fit_forest(split)
    scored = predict(model, complete(split).withColumn("label", F.col("target").cast("double")))
    # settled, because the metrics read these counts several times and would score all rows anew
    conf = settle(M.confusion(scored, ["split"], actual="target", predicted="prediction"))
    w = {r["split"]: r for r in M.weighted(conf, ["split"]).collect()}
    train, test = w.get("train"), w.get("test")
    metrics = {"train_accuracy": float(train["accuracy"]) if train else None,
               "test_accuracy": float(test["accuracy"]) if test else None,
               "precision": float(test["precision"]) if test else None,
               "recall": float(test["recall"]) if test else None,
               "f1_score": float(test["f1"]) if test else None}
    model.write().overwrite().save(model_path(spark, folder, run_id))
    fs.write_text(spark, pointer, run_id)
    record_run(spark, folder, run_id, "specimen_classification", start, metrics)
    return spark.createDataFrame(
        [(run_id, metrics["train_accuracy"], metrics["test_accuracy"], metrics["precision"], metrics["recall"],
          metrics["f1_score"])],
        "run_id string, train_accuracy double, test_accuracy double, precision double, recall double, "
        "f1_score double")


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score every complete distinct specimen delivery with the latest trained forest."""
    model = latest_model(spark, folder)
    needed = specimens(spark, folder).select("specimen_id", "ingested_at", *MEASUREMENTS)
    rows = complete(spread(needed, "specimen_id", "ingested_at").dropDuplicates(["specimen_id", "ingested_at"]))
    return predict(model, rows).select("specimen_id", "ingested_at", "prediction", "probability")


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test side with the fitted model and with a copy reloaded in a fresh session."""
    split = forest_split(spark, folder)
    model = fit_forest(split)
    path = shared_path(spark, "models", folder_tag(folder), f"roundtrip-{uuid.uuid4().hex}")
    model.write().save(path)
    # the other session shares no SQL state with this one and knows the model only from its files
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(path)
    test = complete(split.where(F.col("split") == "test")).select("specimen_id", "ingested_at", *MEASUREMENTS)
    before = predict(model, test).select("specimen_id", "ingested_at", F.col("prediction").alias("prediction_before"))
    test.write.parquet(f"{path}-rows")
    predict(reloaded, other.read.parquet(f"{path}-rows")).select(
        "specimen_id", "ingested_at", F.col("prediction").alias("prediction_after")).write.parquet(f"{path}-scores")
    after = spark.read.parquet(f"{path}-scores")
    return before.join(after, ["specimen_id", "ingested_at"])
