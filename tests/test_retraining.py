"""Choosing between forests and finding wrong labels, on specimens made up for the test."""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel

from verdant.plans import model, retraining
from verdant.sources.tables import MEASUREMENTS, SPECIMENS


def made_up_tables(spark, path, n, swapped_from=10**6, wrong=()):
    """One specimen a day of two classes that look different; from one day on they swap their looks."""
    rows = []
    for i in range(n):
        looks = i % 2
        label = looks if (i < swapped_from) != (i in wrong) else 1 - looks
        at = datetime(2024, 1, 1) + timedelta(days=i)
        row = dict.fromkeys(SPECIMENS.fieldNames())
        row.update(specimen_id=i, station_code="S", collected_at=at, ingested_at=at, target=label,
                   **{m: 1.0 + 4 * looks for m in MEASUREMENTS})
        rows += [row, {**row, "ingested_at": at - timedelta(days=1), "target": 0}]  # an older delivery, without effect
    rows.append({**rows[0], "specimen_id": 900, "target": None})
    rows.append({**rows[0], "specimen_id": 901, MEASUREMENTS[0]: float("nan")})
    spark.createDataFrame([tuple(r[c] for c in SPECIMENS.fieldNames()) for r in rows], SPECIMENS).write.parquet(
        f"{path}/specimens.parquet")
    return path


def test_the_retrained_forest_wins_where_classes_changed_their_looks(spark, tmp_path):
    folder = made_up_tables(spark, f"{tmp_path}/tables", 203, swapped_from=76)
    got = {r.model: tuple(r)[1:] for r in retraining.retraining_job(spark, folder).collect()}
    assert got == {"current": (142, 41, 0.0, 0.0, False), "retrained": (162, 41, 1.0, 1.0, True)}
    records = spark.read.parquet(model.run_records(spark, folder)).collect()
    chosen = [r for r in records if r.tags["chosen"] == "true"]
    assert len(records) == 2 and len(chosen) == 1 and chosen[0].metrics["test_accuracy"] == 1.0
    rows = retraining.labelled_specimens(spark, folder)
    assert model.predict(PipelineModel.load(chosen[0].model_uri), rows).count() == 203


def test_the_current_forest_stays_on_a_tie(spark, tmp_path):
    folder = made_up_tables(spark, f"{tmp_path}/tables", 40)
    got = {r.model: (r.accuracy, r.chosen) for r in retraining.retraining_job(spark, folder).collect()}
    assert got == {"current": (1.0, True), "retrained": (1.0, False)}


def test_planted_wrong_labels_are_suspect(spark, tmp_path):
    folder = made_up_tables(spark, f"{tmp_path}/tables", 120, wrong=(7, 50))
    rows = retraining.suspect_labels_job(spark, folder).collect()
    assert sorted(r.specimen_id for r in rows) == list(range(120))
    assert {r.specimen_id for r in rows if r.suspect} == {7, 50}
    assert all(0 <= r.label_probability <= 1 and (r.suspect or r.label_probability > 0) for r in rows)
