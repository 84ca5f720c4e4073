"""Run and status reports on made-up rows, checked against direct Python computations."""

import datetime as dt
import statistics

from runscope.operators import run_reports as rr
from runscope.operators import status as stt

T = dt.datetime
TIDY = ("instrument string, start_time timestamp_ntz, run_date date, status string, "
        "method_simplified string, run_duration_minutes double")


def _tidy(spark, rows):
    full = [(i, s, s.date() if s else None, st, m, d) for i, s, st, m, d in rows]
    return spark.createDataFrame(full, TIDY)


def test_instrument_daily_runs_counts_outcomes_per_day(spark):
    rows = [
        ("A", T(2025, 5, 1, 9), "complete", "M", 10.0),
        ("A", T(2025, 5, 1, 23, 59), "aborted", "M", 1.0),
        ("A", T(2025, 5, 2, 0, 1), "incomplete", "M", None),
        ("B", T(2025, 5, 1, 9), "complete", "M", 5.0),
        ("B", None, "complete", "M", None),
        (None, T(2025, 5, 1, 9), "aborted", "M", 2.0),
    ]
    got = {(r["instrument"], r["run_date"]): (r["runs"], r["complete"], r["aborted"])
           for r in rr.instrument_daily_runs(_tidy(spark, rows)).collect()}
    assert got == {
        ("A", dt.date(2025, 5, 1)): (2, 1, 1),
        ("A", dt.date(2025, 5, 2)): (1, 0, 0),
        ("B", dt.date(2025, 5, 1)): (1, 1, 0),
        (None, dt.date(2025, 5, 1)): (1, 0, 1),
    }


def test_method_duration_drift_uses_the_calendar_week_before(spark):
    rows = [
        # week of Mon 2025-04-28
        ("A", T(2025, 4, 28, 9), "complete", "M", 10.0),
        ("A", T(2025, 5, 4, 23), "complete", "M", 20.0),
        ("A", T(2025, 5, 1, 9), "aborted", "M", 99.0),
        # week of Mon 2025-05-05
        ("A", T(2025, 5, 5, 0), "complete", "M", 30.0),
        ("B", T(2025, 5, 6, 0), "complete", "M", 31.0),
        ("B", T(2025, 5, 7, 0), "complete", "M", None),
        # week of Mon 2025-05-19: the week before has no completed run
        ("A", T(2025, 5, 19, 9), "complete", "M", 40.0),
        ("A", T(2025, 5, 12, 9), "aborted", "M", 5.0),
        ("A", T(2025, 5, 20, 9), "complete", "N", 7.0),
    ]
    got = {(r["method_simplified"], r["week"]): tuple(r[c] for c in (
        "complete_runs", "median_minutes", "previous_median_minutes", "change_minutes"))
        for r in rr.method_duration_drift(_tidy(spark, rows)).collect()}
    first = statistics.median([10.0, 20.0])
    second = statistics.median([30.0, 31.0])
    assert got == {
        ("M", dt.date(2025, 4, 28)): (2, first, None, None),
        ("M", dt.date(2025, 5, 5)): (2, second, first, second - first),
        ("M", dt.date(2025, 5, 19)): (1, 40.0, None, None),
        ("N", dt.date(2025, 5, 19)): (1, 7.0, None, None),
    }


def test_state_time_sums_closed_spells(spark):
    log = spark.createDataFrame(
        [
            ("A", "Running", 60),
            ("A", "Error", 600),
            ("A", "Running", 30),
            ("A", "Error", None),
            ("B", "Idle", None),
        ],
        "instrument string, state string, duration_to_next_seconds bigint",
    )
    got = {(r["instrument"], r["state"]): (r["spells"], r["closed_spells"], r["total_seconds"], r["longest_seconds"])
           for r in stt.state_time_by_instrument(log).collect()}
    assert got == {
        ("A", "Running"): (2, 2, 90, 60),
        ("A", "Error"): (2, 1, 600, 600),
        ("B", "Idle"): (1, 0, 0, None),
    }
