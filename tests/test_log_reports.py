"""Reports on trace logs, the ledger audit and the backfill, on made-up log files with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from runscope.functions import parse_session_ts
from runscope.operators import log_reports as lr
from runscope.operators import runs as rn
from runscope.operators.dialects import SESSION, TRACE
from runscope.plans import jobs, logs, sinks
from runscope.sources import logs as lg
from tests.helpers import ROOT, corpus

START = "System : Start method - Complete;"
END = "System : End method - Start;"
ABORT = "System : Abort method - Start;"
METHOD = r"System : Analyze method - Start; method file C:\Methods\Sub\DILUTE_A.hsl"


def _trace(*lines: str) -> str:
    """Made-up trace lines, each ``mm:ss text``, on one morning."""
    return "\n".join(f"2025-05-01 10:{line[:5]}> {line[6:]}" for line in lines)


@pytest.fixture(scope="module")
def taxonomy(spark):
    rows = [("dilute_a", "Dilution", "DILUTE", 1)]
    return spark.createDataFrame(rows, "variant string, process_type string, method_simplified string, priority int")


def _files(spark, texts):
    return lg.select_log_files(corpus(spark, texts), TRACE, ROOT)


def _runs(spark, texts):
    return rn.summarise_traces(_files(spark, texts), TRACE, with_lines=True)


def test_message_kinds_ignore_numbers_and_count_files_once(spark):
    files = {
        "I1/a.trc": "2025-05-01 10:00:05> Mix : tip 12 of 96\n2025-05-01 10:00:01> Mix : tip 1 of 8\nMix 7\n \n2025-99-01 10:00:00> Mix",
        "I2/a.trc": "2025-05-02 10:00:00> Mix : tip 3 of 5\n2025-05-02 10:00:00",
    }
    found = {r.kind: tuple(r)[1:] for r in lr.log_message_kinds(_files(spark, files)).collect()}
    assert found == {
        "> Mix : tip # of #": (3, 2, 2, dt.datetime(2025, 5, 1, 10, 0, 1), dt.datetime(2025, 5, 2, 10)),
        "Mix #": (1, 1, 1, None, None),
        "#-#-# #:#:#> Mix": (1, 1, 1, None, None),
    }


def test_abort_points_name_the_last_step_inside_the_run(spark, taxonomy):
    runs = {
        "I1/a.trc": _trace(f"00:00 {METHOD}", f"00:01 {START}", "00:02 X :  Aspirate  - go", "00:03 no marks", f"00:04 {ABORT}", "00:05 X : Mix - late"),
        "I2/b.trc": _trace(f"00:00 {METHOD}", f"00:01 {START}", "00:02 X : aspirate - go", f"00:04 {ABORT}"),
        "I2/c.trc": _trace(f"00:00 {METHOD}", f"00:01 {START}", f"00:04 {ABORT}"),
        "I2/d.trc": _trace(f"00:01 {START}", "00:02 X : Mix - go", f"00:04 {END}"),
    }
    found = {tuple(r) for r in lr.abort_points(_runs(spark, runs), taxonomy).collect()}
    assert found == {("DILUTE", "aspirate", 2, 2, 2 / 3), ("DILUTE", "none", 1, 1, 1 / 3)}


def test_step_times_of_a_run_add_up_to_its_length(spark, taxonomy):
    runs = {
        "I1/a.trc": _trace(
            f"00:00 {METHOD}", f"00:10 {START}", "00:15 X : Mix - go", "00:12 X : Mix - back in time", "00:40 no marks", f"01:00 {END}", "09:00 X : Mix - late"
        ),
        "I1/b.trc": _trace(f"00:10 {START}", "00:15 X : Mix - go", f"00:20 {ABORT}"),
    }
    found = {tuple(r) for r in lr.step_time_by_method(_runs(spark, runs), taxonomy).collect()}
    assert found == {("DILUTE", "mix", 1, 2, 2), ("DILUTE", "other", 1, 1, 28), ("DILUTE", "end method", 1, 1, 20)}


def test_only_the_run_with_another_order_of_steps_is_unusual(spark, taxonomy):
    def run(*steps):
        return _trace(f"00:00 {METHOD}", f"00:01 {START}", *[f"00:{i + 2:02d} X : {s} - go" for i, s in enumerate(steps)], f"00:59 {END}")

    usual = ("load", "aspirate", "dispense", "mix", "aspirate", "dispense", "wash")
    files = {f"I1/{i}.trc": run(*usual) for i in range(12)} | {"I1/odd.trc": run("wash", "mix", "load", "dispense", "aspirate", "mix")}
    found = lr.unusual_runs(_runs(spark, files), taxonomy).collect()
    assert len(found) == 13
    assert [r.filename for r in found if r.unusual] == ["odd.trc"]


def test_ledger_audit_needs_one_agreeing_pair(spark):
    def at(minute, second=0):
        return dt.datetime(2025, 5, 1, 10, minute, second)

    schema = "instrument string, filename string, status string, start_time timestamp_ntz, end_time timestamp_ntz"
    in_logs = [
        ("I1", "agrees", "Complete", at(1, 30), None),
        ("I1", "agrees", "Aborted", at(2), at(3)),
        ("I1", "differs", "Complete", at(1), at(5)),
        ("I1", "new", "Complete", at(1), at(5)),
        ("I1", None, "Complete", at(1), at(5)),
        (None, "agrees", "Complete", at(1), at(5)),
    ]
    stored = [
        ("I1", "agrees", " COMPLETE ", at(1), None),
        ("I1", "differs", "incomplete", at(1), at(5)),
        ("I1", "differs", "complete", at(1), None),
        ("I2", "differs", "complete", at(1), at(5)),
        ("I1", "old", None, None, None),
        ("I1", "old", None, None, None),
    ]
    found = lr.reconcile_ledger(spark.createDataFrame(in_logs, schema), spark.createDataFrame(stored, schema)).collect()
    assert {tuple(r) for r in found} == {
        ("I1", "differs", "differs", 1, 2),
        ("I1", "new", "not in ledger", 1, 0),
        (None, "agrees", "not in ledger", 1, 0),
        ("I2", "differs", "no log", 0, 1),
        ("I1", "old", "no log", 0, 2),
    }


def test_days_are_revised_only_by_runs_that_came_late(spark, tmp_path):
    def run(start, end):
        return f"2025-05-{start}> {START}\n2025-05-{end}> x\n2025-05-{end}> x\n2025-05-{end}> {END}".encode()

    def row(name, start, end, known):
        return (f"{ROOT}I1/{name}.trc", dt.datetime(2025, 5, *known), 0, bytearray(run(start, end)))

    rows = [
        row("in-time", "03 10:00:00", "03 11:00:00", (4, 23, 59)),
        row("copied-late", "03 10:00:00", "03 11:00:00", (9, 0)),
        row("late", "03 10:30:00", "04 00:10:00", (5, 0)),
    ]
    spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content binary").write.parquet(str(tmp_path / "log_files.parquet"))
    found = {tuple(r) for r in logs.utilisation_revisions(spark, str(tmp_path)).collect()}
    assert found == {("I1", dt.date(2025, 5, 3), 3600, 14 * 3600)}
    found = {tuple(r) for r in logs.utilisation_revisions(spark, str(tmp_path), grace_days=0).collect()}
    assert found == {("I1", dt.date(2025, 5, 3), 0, 14 * 3600), ("I1", dt.date(2025, 5, 4), 0, 600)}


def _history(spark, folder, files, ledger=("known.trc",)):
    """A made-up corpus of one-line traces ``(path, day of May, content)`` and a ledger of file names."""
    rows = [(ROOT + path, dt.datetime(2025, 5, day, 12), 0, content and bytearray(content)) for path, day, content in files]
    spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content binary").write.parquet(f"{folder}/log_files.parquet")
    names = [("I1", name, None, None, "complete", None, None) for name in ledger]
    columns = "instrument string, filename string, start_time string, end_time string, status string, sim_mode string, method string"
    spark.createDataFrame(names, columns).write.parquet(f"{folder}/run_ledger.parquet")


def test_backfill_equals_loading_night_by_night_and_adds_nothing_twice(spark, tmp_path):
    tables, ws = str(tmp_path / "tables"), str(tmp_path / "ws")
    no_method = b"1/5/2025 10:00:00\tMain Protocol Starting\n"
    _history(
        spark,
        tables,
        [
            ("I1/known.trc", 1, b"x"),
            ("I1/a.trc", 1, b"x"),
            ("I2/a.trc", 1, b"x"),
            ("I3/a.trc", 2, b"x"),
            ("I3/b.trc", 2, b"x"),
            ("I3/keyless.log", 4, no_method),
            ("I3/empty.log", 5, b"nothing"),
        ],
    )
    found = {(r.load_date.day, *r[1:]) for r in jobs.backfill_nightly_loads(spark, tables, ws).collect()}
    assert found == {(1, 3, 3, 2, 1, 0), (2, 2, 2, 1, 1, 0), (4, 1, 1, 0, 0, 1), (5, 1, 0, 0, 0, 0)}
    assert sorted(r.filename for r in jobs.open_workspace(spark, tables, "test", ws).ledger("run_ledger").collect()) == ["a.trc", "a.trc", "b.trc", "known.trc"]
    again = jobs.backfill_nightly_loads(spark, tables, ws).collect()
    assert sum(r.appended_runs for r in again) == 0 and sum(r.known_runs for r in again) == 5
    assert sinks.read_parts(spark, f"{ws}/run_rejects", "reason string").count() == 1


def test_an_unreadable_file_fails_a_load_unless_it_may_be_skipped(spark, tmp_path):
    tables, ws = str(tmp_path / "tables"), str(tmp_path / "ws")
    _history(spark, tables, [("I1/a.trc", 1, b"x"), ("I1/broken.trc", 1, None)])
    with pytest.raises(Exception, match="unreadable log file .*broken.trc"):
        jobs.load_trace_runs(spark, tables, str(tmp_path / "strict")).collect()
    assert [r.filename for r in jobs.load_trace_runs(spark, tables, ws, skip_unreadable=True).collect()] == ["a.trc"]
    assert [r.path for r in sinks.read_parts(spark, f"{ws}/unreadable_files", "path string").collect()] == [f"{ROOT}I1/broken.trc"]


def test_two_digit_session_years_reach_from_1969_to_2068(spark):
    texts = ["3-May-69 1:02:03 PM", "3-5-99 1:02:03 AM", "3-May-68 1:02:03 PM", "3-May-00 1:02:03 PM", "3/5/2099 1:02:03", "29-Feb-96 1:02:03 AM"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_session_ts("t").alias("ts"))
    years = {r.t: r.ts.year for r in df.collect()}
    assert [years[t] for t in texts] == [1969, 1999, 2068, 2000, 2099, 1996]


def test_tagged_lines_carry_independent_flags(spark):
    trace = f"2025-05-01 10:00:00> {START}\n2025-05-01 10:00:01> {ABORT} {END}\nbad time> {METHOD}"
    lines = lg.scan_log_lines(corpus(spark, {"I1/a.trc": trace}), TRACE, ROOT)
    found = {r.line_no: r for r in rn.tag_events(lines, TRACE).collect()}
    assert [(r.is_start, r.is_end, r.is_abort) for _, r in sorted(found.items())] == [(True, False, False), (False, True, True), (False, False, False)]
    assert (found[1].ts, found[3].ts, found[3].method) == (dt.datetime(2025, 5, 1, 10), None, "DILUTE_A")

    session = "3-May-99 1:02:03 PM\tStartup Protocol Starting\n3-May-25 1:02:03 PM\tMAIN protocol starting\tC:\\p\\Wash A.PRO\nx\tmain protocol aborted"
    lines = lg.scan_log_lines(corpus(spark, {"I1/a.log": session}), SESSION, ROOT)
    found = {r.line_no: r for r in rn.tag_events(lines, SESSION).collect()}
    assert [(r.is_start, r.is_end, r.is_abort) for _, r in sorted(found.items())] == [(False, False, False), (True, False, False), (False, False, True)]
    assert (found[1].ts, found[2].method, found[2].serial) == (dt.datetime(1999, 5, 3, 13, 2, 3), "Wash A.PRO", None)
