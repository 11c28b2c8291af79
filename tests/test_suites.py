"""Suites report exactly the values of the individual checks they run."""

import pytest

from verdant.operators import drift
from verdant.plans import integrity, profile, suites, validation
from verdant.sources.tables import SPECIMENS, specimens


def test_integrity_suite_matches_individual_checks(spark, sf0001):
    out = {(r.check_name, r.subject): (r.value, r.status)
           for r in suites.integrity_outcomes(specimens(spark, sf0001)).collect()}
    assert len(out) == 76
    for r in integrity.feature_label_power(spark, sf0001).collect():
        value, status = out[("feature_label_power", r.feature)]
        assert value == pytest.approx(r.power) and status == r.status
    for r in integrity.identifier_label_power(spark, sf0001).collect():
        value, status = out[("identifier_label_power", r.column_name)]
        assert value == pytest.approx(r.power) and status == r.status
    for r in integrity.single_value_columns(spark, sf0001).collect():
        value, status = out[("single_value_columns", r.column_name)]
        assert value == pytest.approx(float(r.n_distinct)) and status == r.status
    dup = integrity.data_duplicates(spark, sf0001).first()
    value, status = out[("data_duplicates", None)]
    assert value == pytest.approx(dup.duplicate_share) and status == dup.status


def test_validation_suite_matches_individual_checks(spark, sf0001):
    split = validation.specimen_split(spark, sf0001)
    out = {(r.check_name, r.subject): (r.value, r.status) for r in suites.validation_outcomes(split).collect()}
    assert len(out) == 28
    for r in validation.feature_drift(spark, sf0001).collect():
        value, status = out[("feature_drift", r.feature)]
        assert value == pytest.approx(r.value) and status == r.status
    idx = validation.index_leakage(spark, sf0001).first()
    value, status = out[("index_leakage", None)]
    assert value == pytest.approx(idx.share) and status == idx.status
    assert out[("multivariate_drift", None)][1] == "pass"


def test_results_of_an_earlier_run_stay_readable(spark, sf0001):
    first = suites.integrity_suite(spark, sf0001)
    second = suites.integrity_suite(spark, sf0001)
    assert first.count() == second.count() == 76
    assert not set(first.inputFiles()) & set(second.inputFiles())


def test_drift_report_holds_time_columns_and_correlations(spark, sf0001):
    out = {(r.section, r.side, r.column_name, r.metric): r.text if r.value is None else r.value
           for r in suites.drift_report(spark, sf0001).collect()}
    for r in profile.datetime_summary(spark, sf0001).collect():
        assert out["datetime_summary", r.side, r.column_name, "n_distinct"] == r.n_distinct
    pairs = profile.correlation_matrix(spark, sf0001).collect()
    assert pairs
    for r in pairs:
        assert out["correlation", r.side, f"{r.column_a} ~ {r.column_b}", r.method] == pytest.approx(r.value)


@pytest.mark.parametrize("job", [suites.drift_report, suites.drift_analysis_job])
def test_sections_of_the_report_share_one_count_of_values(spark, sf0001, monkeypatch, job):
    counted, count = [], profile.Q.counted_values
    for module in (profile.Q, drift):
        monkeypatch.setattr(module, "counted_values", lambda df, columns, *rest: counted.append(columns) or count(df, columns, *rest))
    assert job(spark, sf0001).count() > 0
    assert counted == [SPECIMENS.fieldNames()]
