"""Physical plans: no unpartitioned window, cartesian product or row-at-a-time Python UDF,
and scans read only the columns a query needs."""

import re

import pytest

from verdant.plans import drift, integrity, monitoring, profile, runs, validation

QUERIES = [drift.drift_statistics, drift.ks_drift, drift.wasserstein_drift, drift.feature_histogram,
           drift.box_statistics, drift.monthly_drift_trend, drift.drift_by_station, profile.correlation_matrix,
           profile.numeric_summary, integrity.feature_label_power, integrity.feature_feature_correlation,
           validation.stratified_split, validation.samples_mix, validation.feature_drift,
           monitoring.classification_metrics, monitoring.prediction_drift, runs.metric_regression_between_runs,
           runs.run_records]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_is_distributed(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if re.search(r"\bWindow\b", line):
            assert "SinglePartition" not in "\n".join(lines[i + 1:i + 3])
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_measurement_scan_is_pruned(spark, sf0001):
    plan = _plan(drift.drift_statistics(spark, sf0001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("notes" not in s and "batch_id" not in s for s in scans)
