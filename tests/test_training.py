"""The training job, its record and batch scoring with the model it leaves."""

from pyspark.sql import functions as F

from verdant.plans import model, validation
from verdant.sources.tables import MEASUREMENTS, specimens


def test_fit_describes_the_forest(spark, sf0001):
    got = model.random_forest_fit(spark, sf0001).first()
    assert (got.n_trees, got.max_depth, got.n_features) == (100, 5, 4)
    split = model.complete(validation.specimen_split(spark, sf0001).where("split = 'train'"))
    assert got.n_training_rows == split.count() and got.n_classes == split.select("target").distinct().count()
    assert 0.5 < got.train_accuracy <= 1


def test_a_changed_table_gets_a_new_model(spark, sf0001, tmp_path):
    folder = f"{tmp_path}/tables"
    rows = specimens(spark, sf0001)
    rows.write.parquet(f"{folder}/specimens.parquet")
    first = model.train_and_evaluate_job(spark, folder).first()
    assert 0.5 < first.test_accuracy <= 1 and 0 < first.f1_score <= 1
    pointer = model._pointer(spark, folder)
    scored = model.batch_predict(spark, folder)
    complete = model.complete(rows.dropDuplicates(["specimen_id", "ingested_at"]))
    assert scored.count() == complete.count() and model._pointer(spark, folder) == pointer
    assert scored.where("probability < 0.25 OR probability > 1").count() == 0
    # all labels become one class, so a model of the changed table can predict nothing else
    rows.withColumn("target", F.lit(1)).write.mode("overwrite").parquet(f"{folder}/specimens.parquet")
    assert {r.prediction for r in model.batch_predict(spark, folder).select("prediction").distinct().collect()} == {1}


def test_a_forest_of_counted_bins_predicts_like_one_of_single_rows(spark, sf001, monkeypatch):
    rows = model.complete_train_side(model.forest_split(spark, sf001).withColumn("split", F.lit("train")))
    n_rows = rows.count()
    single = model.predict(model.fit_rows(rows), rows).select("specimen_id", "ingested_at", F.col("prediction").alias("single"))
    monkeypatch.setattr(model, "SINGLE_ROWS", n_rows // 20)
    bins = model.binner(rows, n_rows)
    packed = model.weighted_bins(rows, bins, n_rows)
    cells = packed.select(*bins.getOutputCols(), "label").distinct().count()
    assert packed.count() <= n_rows // 20 + cells < n_rows
    assert abs(packed.agg(F.sum("weight")).first()[0] - n_rows) < 1e-6 * n_rows
    fitted, again = model.fit_rows(rows), model.fit_rows(rows)
    assert fitted.stages[-1].toDebugString.split("\n", 1)[1] == again.stages[-1].toDebugString.split("\n", 1)[1]
    scored = model.predict(fitted, rows)
    assert scored.columns == [*rows.columns, "probability", "prediction"]
    same = scored.join(single, ["specimen_id", "ingested_at"]).agg(
        F.avg((F.col("prediction") == F.col("single")).cast("double")).alias("same"),
        F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("right"),
        F.avg((F.col("single") == F.col("target")).cast("double")).alias("right_single")).first()
    assert same.same > 0.97 and abs(same.right - same.right_single) < 0.01


def test_a_forest_of_counted_bins_scores_each_combination_of_bins_once(spark, sf0001, monkeypatch):
    rows = model.complete_train_side(model.forest_split(spark, sf0001))
    monkeypatch.setattr(model, "SINGLE_ROWS", 100)
    fitted, scored, score = model.fit_rows(rows), [], model.score_rows
    monkeypatch.setattr(model, "score_rows", lambda forest, cells: scored.append(cells) or score(forest, cells))
    keys = ["specimen_id", "ingested_at", "prediction", "probability"]
    found = model.predict(fitted, rows).select(keys)
    assert not {"specimen_id", *MEASUREMENTS} & set(scored[0].columns) and scored[0].count() <= model.BINS ** 4
    expected = score(fitted, rows).select(keys)
    assert found.count() == rows.count() and found.exceptAll(expected).isEmpty()
