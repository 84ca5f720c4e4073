"""Learned models on made-up runs, judged on the later runs they were not trained on."""

from __future__ import annotations

import datetime as dt
import random

from runscope.operators import models as md

T0 = dt.datetime(2025, 1, 6, 8, 0)
TIDY = (
    "instrument string, filename string, start_time timestamp_ntz, status string, "
    "method_simplified string, process_type string, run_duration_minutes double"
)


def _runs(spark, n=800, seed=2):
    """Made-up runs: instrument R2 aborts often, method 'long' takes about four times as long."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        inst = rng.choice(["R1", "R2", "R3"])
        method = rng.choice(["short", "long"])
        aborted = rng.random() < (0.7 if inst == "R2" else 0.05)
        minutes = (120.0 if method == "long" else 30.0) + rng.gauss(0, 5)
        start = T0 + dt.timedelta(hours=3 * i + rng.randint(0, 2))
        rows.append((inst, f"run{i}", start, "aborted" if aborted else "complete", method, "Prep", minutes))
    return spark.createDataFrame(rows, TIDY)


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_abort_risk_ranks_held_out_runs(spark):
    scored = md.abort_risk_model(_runs(spark)).collect()
    # Only the latest fifth of the runs is scored.
    assert 120 <= len(scored) <= 200
    assert _auc([r["abort_probability"] for r in scored], [r["aborted"] for r in scored]) > 0.8
    assert all(0.0 <= r["abort_probability"] <= 1.0 for r in scored)


def test_duration_forecast_beats_the_mean_on_held_out_runs(spark):
    runs = _runs(spark)
    forecast = md.run_duration_forecast(runs).collect()
    mean = sum(r["run_duration_minutes"] for r in runs.collect()) / runs.count()
    model_error = sum(abs(r["predicted_minutes"] - r["actual_minutes"]) for r in forecast) / len(forecast)
    mean_error = sum(abs(mean - r["actual_minutes"]) for r in forecast) / len(forecast)
    assert model_error < 0.25 * mean_error
