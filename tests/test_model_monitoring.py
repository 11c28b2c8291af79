"""Calibration and latency summaries of deployed models against brute-force pandas."""

import numpy as np
import pandas as pd
import pytest

from verdant.plans import monitoring


def _labelled(sf):
    scores = pd.read_parquet(f"{sf}/scoring_log.parquet").drop_duplicates("score_id")
    fb = pd.read_parquet(f"{sf}/feedback.parquet").sort_values("received_at")
    latest = fb.groupby("score_id").tail(1)[["score_id", "actual"]]
    return scores.merge(latest, on="score_id")


def test_calibration_error_matches_pandas(spark, sf0001):
    d = _labelled(sf0001)
    d = d[d["actual"].notna() & d["probabilities"].notna()].copy()
    d["conf"] = [p[int(k)] if p is not None and int(k) < len(p) else np.nan
                 for p, k in zip(d["probabilities"], d["predicted"])]
    d = d[d["conf"].notna()]
    d["bin"] = np.clip(np.floor(d["conf"] * 10), 0, 9)
    d["ok"] = (d["predicted"] == d["actual"]).astype(float)
    want = {}
    for run, g in d.groupby("run_id"):
        b = g.groupby("bin").agg(n=("ok", "size"), acc=("ok", "mean"), conf=("conf", "mean"))
        want[run] = float(((b["acc"] - b["conf"]).abs() * b["n"] / len(g)).sum())
    got = {r.run_id: r.ece for r in monitoring.calibration_error(spark, sf0001).collect()}
    assert set(got) == set(want)
    for run, v in want.items():
        assert got[run] == pytest.approx(v, abs=1e-9)


def test_latency_quantiles_within_rank_error(spark, sf0001):
    s = pd.read_parquet(f"{sf0001}/scoring_log.parquet").drop_duplicates("score_id")
    s["month"] = s["scored_at"].dt.tz_convert("UTC").dt.tz_localize(None).dt.to_period("M").dt.start_time.dt.date
    rows = monitoring.scoring_latency_quantiles(spark, sf0001).collect()
    assert len(rows) == s.groupby(["run_id", "month"]).ngroups
    for r in rows:
        v = np.sort(s[(s["run_id"] == r.run_id) & (s["month"] == r.month)]["latency_ms"].to_numpy())
        assert r.n == len(v)
        for q, est in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            lo, hi = np.searchsorted(v, est, "left") + 1, np.searchsorted(v, est, "right")
            assert lo - 1 <= q * len(v) + 0.01 * len(v) + 1 and hi + 1 >= q * len(v) - 0.01 * len(v) - 1
