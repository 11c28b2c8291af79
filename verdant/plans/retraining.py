"""Decisions taken with freshly trained forests: whether to replace the current one, and which labels to doubt."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import metrics as M
from verdant.operators.integrity import fold_of
from verdant.operators.ranking import flag_first_k, order_key
from verdant.plans.model import complete, fit_forest, model_path, predict, record_run
from verdant.session import settle, spread
from verdant.sources.keyed_table import latest_per_key
from verdant.sources.tables import MEASUREMENTS, specimens


def labelled_specimens(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivery of each specimen, where it has a label and all measurements."""
    needed = specimens(spark, folder).select("specimen_id", "ingested_at", "collected_at", *MEASUREMENTS, "target")
    return complete(latest_per_key(spread(needed, "specimen_id"), ["specimen_id"], ["ingested_at"])).where(F.col("target").isNotNull())


def fit_on(rows: DataFrame, condition: F.Column):
    """The forest fitted on the rows that meet the condition."""
    return fit_forest(rows.withColumn("split", F.when(condition, "train").otherwise("other")))


def retraining_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the forest of the first 70% of specimens with one that knows all but the newest fifth.

    Both are judged on that newest fifth, in order of collection. The retrained forest is chosen only if it is more
    accurate. Both runs are recorded, with the tag ``chosen``, and the chosen model is saved at the record's ``model_uri``.
    """
    order = order_key("collected_at", "specimen_id")
    rows = settle(labelled_specimens(spark, folder).where(F.col("collected_at").isNotNull()))
    rows = flag_first_k(rows, order, lambda sizes: sizes.withColumn("k", F.expr("7 * n div 10")), "current")
    rows = settle(flag_first_k(rows, order, lambda sizes: sizes.withColumn("k", F.expr("n - (n + 4) div 5")), "retrained"))
    test = rows.where(~F.col("retrained"))
    results, models = {}, {}
    for name in ("current", "retrained"):
        start = datetime.now(timezone.utc)
        models[name] = fit_on(rows, F.col(name))
        score = M.weighted(settle(M.confusion(predict(models[name], test), [], actual="target", predicted="prediction")), []).first()
        results[name] = (start, rows.where(name).count(), score["n"], score["accuracy"], score["f1"])
    chosen = "retrained" if results["retrained"][3] > results["current"][3] else "current"
    for name, (start, _, _, accuracy, f1) in results.items():
        run_id = uuid.uuid4().hex
        if name == chosen:
            models[name].write().save(model_path(spark, folder, run_id))
        record_run(spark, folder, run_id, f"specimen_retraining_{name}", start, {"test_accuracy": accuracy, "f1_score": f1},
                   {"chosen": str(name == chosen).lower()})
    return spark.createDataFrame([(name, *values[1:], name == chosen) for name, values in results.items()],
                                 "model string, n_train bigint, n_test bigint, accuracy double, f1_score double, chosen boolean")


def suspect_labels_job(spark: SparkSession, folder: str, folds: int = 3) -> DataFrame:
    """Compare each specimen's label with the prediction of a forest that never saw the specimen.

    The specimens are dealt to ``folds`` parts by a hash of their id, and each part is scored by the forest of the
    others. ``label_probability`` is 0 for a class that the forest never saw.
    """
    rows = settle(labelled_specimens(spark, folder).withColumn("fold", fold_of("suspects", F.col("specimen_id"), folds=folds)))
    scored = None
    for fold in range(folds):
        model = fit_on(rows, F.col("fold") != fold)
        part = model.transform(rows.where(F.col("fold") == fold)).select(
            "specimen_id", "target", F.col("prediction").cast("int").alias("predicted"),
            F.coalesce(F.get(vector_to_array("probability"), F.col("target")), F.lit(0.0)).alias("label_probability"))
        scored = part if scored is None else scored.unionByName(part)
    return scored.withColumn("suspect", F.col("predicted") != F.col("target"))
