"""Restarts, monitoring gaps, incidents and the use of methods on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from runscope.operators import log_reports as lr
from runscope.operators import method_use as mu
from runscope.operators import monitoring as mo

NIGHT = dt.datetime(2025, 3, 1, 23, 59, 0)


def _t(seconds):
    return NIGHT + dt.timedelta(seconds=seconds)


def _polls(spark, *seconds):
    return spark.createDataFrame([("h", _t(s)) for s in seconds], "host string, poll_ts timestamp_ntz")


def _detected(spark, *rows):
    columns = "host string, poll_ts timestamp_ntz, script string, pid bigint, create_time timestamp_ntz"
    return spark.createDataFrame([("h", _t(s), script, pid, NIGHT) for s, script, pid in rows], columns)


def test_a_restart_between_two_polls_is_unnoticed(spark):
    polls = _polls(spark, 0, 20, 20, 40, 80, 100)
    seen = _detected(spark, (0, "a", 1), (20, "a", 1), (40, "a", 2), (0, "b", 3), (80, "b", 4), (100, "A", 9))
    found = {(r.script, r.pid): (r.polls, r.unnoticed) for r in mo.script_restarts(polls, seen).collect()}
    assert found == {("a", 1): (2, False), ("a", 2): (1, True), ("b", 3): (1, False), ("b", 4): (1, False), ("A", 9): (1, False)}


def test_gaps_count_the_scripts_lost_in_them(spark):
    polls = _polls(spark, 0, 60, 60, 121, 300)
    seen = _detected(spark, (60, "a", 1), (60, "b", 2), (121, "b", 3), (300, "b", 3))
    found = {(r.gap_start, r.gap_end): (r.gap_seconds, r.scripts_lost) for r in mo.monitoring_gaps(polls, seen).collect()}
    assert found == {(_t(60), _t(121)): (61.0, 1), (_t(121), _t(300)): (179.0, 0)}


def test_seen_scripts_are_never_sent_whole_to_every_task(spark):
    """Rows given as values have a small known size, which alone would have them broadcast."""
    polls = _polls(spark, 0, 60, 121)
    seen = spark.sql(
        "select * from values ('h', timestamp_ntz'2025-03-02 00:00:00', 'a', 1L), ('h', timestamp_ntz'2025-03-02 00:01:01', 'b', 3L) as t(host, poll_ts, script, pid)"
    )
    found = mo.monitoring_gaps(polls, seen)
    assert [r.scripts_lost for r in found.collect()] == [1]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan
    assert not [line for line in plan.splitlines() if "Broadcast" in line and ("LeftAnti" in line or "Inner" in line)]


def test_incidents_go_on_past_midnight(spark):
    rows = [("h", "a", 0, 100), ("i", "a", 20, 90), ("i", "b", 40, None), ("h", "c", 60, 70), ("h", "c", 81, 82), ("h", "c", 86500, 86501)]
    outages = spark.createDataFrame(
        [(h, s, _t(a), None if b is None else _t(b)) for h, s, a, b in rows],
        "host string, script string, offline_at timestamp_ntz, recovered_at timestamp_ntz",
    )
    found = {tuple(r) for r in mo.outage_incidents(outages).collect()}
    assert found == {
        (_t(0), _t(60), None, 4, 2, 3),
        (_t(81), _t(81), _t(82), 1, 1, 1),
        (_t(86500), _t(86500), _t(86501), 1, 1, 1),
    }


TIDY = "instrument string, filename string, start_time timestamp_ntz, end_time timestamp_ntz, status string, sim_mode string, method_simplified string"


def test_transitions_stay_within_a_day_and_skip_repeats(spark):
    def run(name, seconds, method):
        return ("I", name, _t(seconds), None, "complete", None, method)

    rows = [run("1", 0, "A"), run("1", 0, "A"), run("2", 10, None), run("3", 20, "A"), run("4", 30, "A"), run("5", 70, "B")]
    found = {tuple(r) for r in mu.method_transitions(spark.createDataFrame(rows, TIDY)).collect()}
    assert found == {("A", "Unknown", 1, 0.5), ("Unknown", "A", 1, 1.0), ("A", "A", 1, 0.5)}


def test_fallback_is_the_most_practised_other_instrument(spark):
    def runs(instrument, n, method="M", sim=None):
        return [(instrument, f"{method}{i}{sim}", None, None, "Complete", sim, method) for i in range(n)]

    rows = runs("A", 3) + runs("B", 2) + runs("C", 2) + runs("B", 9, sim="Sim") + runs("A", 1, "alone") + runs("A", 1, "Unknown")
    tidy = spark.createDataFrame(rows + rows[:1], TIDY)
    found = {tuple(r) for r in mu.method_fallbacks(tidy).collect()}
    assert found == {("A", "M", 3, 2, "B", 2), ("B", "M", 2, 2, "A", 3), ("C", "M", 2, 2, "A", 3), ("A", "alone", 1, 0, None, 0)}


def test_clues_are_kinds_that_aborted_runs_have_more_often(spark):
    line = "2025-05-01 10:00:00> {}".format
    runs = [
        ("Aborted", [line("start"), line("clot 1"), line("clot 22"), line("mix"), line("abort")]),
        ("Aborted", [line("start"), line("abort")]),
        ("Complete", [line("start"), line("mix"), line("wash"), line("end")]),
        ("Incomplete", [line("start"), line("clot 1"), line("x")]),
    ]
    found = {tuple(r) for r in lr.abort_clues(spark.createDataFrame(runs, "status string, run_lines array<string>")).collect()}
    assert found == {("> clot #", 1, 0, 0.5, 0.0, None), ("> mix", 1, 1, 0.5, 1.0, 0.5)}
