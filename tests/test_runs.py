"""Trace and session-log parsing on made-up log files."""

import datetime as dt
import random

from runscope.operators import runs as rn
from runscope.operators.dialects import SESSION, TRACE
from runscope.sources import logs as lg
from tests.helpers import ROOT, corpus, rows_by

T = dt.datetime


def _trace_line(ts: str, text: str) -> str:
    return f"{ts}> {text}"


START = "System : Start method - Complete;"
END = "System : End method - Start;"
ABORT = "System : Abort method - Start;"
METHOD = r"System : Analyze method - Start; method file C:\Methods\Sub\DILUTE_A_V1.2.hsl"


def serial(s):
    return f"STAR : Start method command - Progress; Serial number of instrument: {s}"


def _traces(spark, files):
    return rows_by(rn.summarise_traces(lg.select_log_files(corpus(spark, files), TRACE, ROOT), TRACE), "filename")


def test_trace_statuses_and_end_lookback(spark):
    complete = "\r\n".join(
        [
            _trace_line("2025-05-01 10:00:00", "System : Initialize - Complete;"),
            _trace_line("2025-05-01 10:00:05", serial("1000001")),
            _trace_line("2025-05-01 10:00:10", METHOD),
            _trace_line("2025-05-01 10:01:00", START),
            _trace_line("2025-05-01 10:30:00", "Aspirate : Aspirate - Complete;"),
            _trace_line("2025-05-01 10:40:00", "Dispense : Dispense - Complete;"),
            _trace_line("2025-05-01 10:45:00", END),
        ]
    ) + "\r\n"
    aborted = "\n".join(
        [
            _trace_line("2025-05-01 11:00:00", serial("0000")),
            _trace_line("2025-05-01 11:01:00", START),
            _trace_line("2025-05-01 11:02:00", ABORT),
        ]
    )
    incomplete = "\n".join(
        [
            _trace_line("2025-05-01 12:00:00", serial("")),
            _trace_line("2025-05-01 12:01:00", START),
            _trace_line("2025-05-01 12:09:00", "Mix : Mix - Complete;"),
            "",
        ]
    )
    blank_last = incomplete + "\n"
    bad_start = "\n".join(["garbage line", "not a time> " + START, _trace_line("2025-05-01 13:00:00", START), END])
    runs = _traces(
        spark,
        {
            "LHT-1/a_Trace.trc": complete,
            "LHT-1/b_Trace.trc": aborted,
            "LHT-1/c_Trace.trc": incomplete,
            "LHT-1/d_Trace.trc": bad_start,
            "LHT-1/e_Trace.trc": b"",
            "LHT-1/f_Trace.trc": blank_last,
        },
    )
    a = runs["a_Trace.trc"]
    assert (a["status"], a["start_time"], a["end_time"]) == ("Complete", T(2025, 5, 1, 10, 1), T(2025, 5, 1, 10, 30))
    assert (a["method"], a["sim_mode"], a["instrument"]) == ("DILUTE_A_V1.2", "Live", "LHT-1")
    b = runs["b_Trace.trc"]
    # the line two before the abort is the serial line, before the start line
    assert (b["status"], b["end_time"], b["sim_mode"]) == ("Aborted", T(2025, 5, 1, 11, 0), "Sim")
    c = runs["c_Trace.trc"]
    # the empty piece after the final line break is not a line
    assert (c["status"], c["end_time"], c["sim_mode"]) == ("Incomplete", T(2025, 5, 1, 12, 9), "undefined")
    # a blank last line has no time
    assert (runs["f_Trace.trc"]["status"], runs["f_Trace.trc"]["end_time"]) == ("Incomplete", None)
    d = runs["d_Trace.trc"]
    assert (d["status"], d["start_time"], d["end_time"]) == ("No Start Found", None, None)
    assert runs["e_Trace.trc"]["status"] == "No Start Found"


def test_scan_rules(spark):
    files = {
        "LHT-1/ok_Trace.TRC": "x",
        "LHT-1/HxUsbComm_1.trc": "x",
        "Archive/LHT-1/old_Trace.trc": "x",
        "root_Trace.trc": "x",
        "LHT-1/notes.txt": "x",
        "LHT-1/sub/deep_Trace.trc": "x",
    }
    found = {r["filename"]: r["instrument"] for r in lg.scan_log_files(corpus(spark, files), TRACE, ROOT).collect()}
    assert found == {"ok_Trace.TRC": "LHT-1", "deep_Trace.trc": "sub"}


def test_lines_drop_invalid_bytes_and_keep_blank_lines(spark):
    files = {"B-1/x.log": b"a\r\n\r\nb\xffc\rd\n"}
    lines = lg.scan_log_lines(corpus(spark, files), SESSION, ROOT).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [(1, "a"), (2, ""), (3, "bc"), (4, "d")]


def _session_line(ts, text):
    return f"{ts}\t{text}"


def test_session_runs(spark):
    text = "\r\n".join(
        [
            _session_line("20/4/2025 9:00:00", "Startup protocol starting"),
            _session_line("20/4/2025 9:00:01", "Main protocol starting"),
            _session_line("20/4/2025 9:01:00", "Loading protocol\tC:\\P\\MIX_V1.pro"),
            _session_line("20/4/2025 9:30:00", "Main protocol complete"),
            _session_line("20/4/2025 10:00:00", "Main protocol starting"),
            _session_line("20/4/2025 10:05:00", "Main protocol starting"),
            _session_line("20/4/2025 10:06:00", "Loading protocol\tC:\\P\\WASH.pro"),
            _session_line("20/4/2025 10:07:00", "Main protocol aborted"),
            _session_line("20/4/2025 11:00:00", "Main protocol starting"),
            _session_line("20/4/2025 11:01:00", "Loading NOPATH.pro"),
            _session_line("bad time", "still running"),
        ]
    )
    runs = sorted(
        rn.sessionise_runs(lg.select_log_files(corpus(spark, {"LHB-1/s.log": text}), SESSION, ROOT), SESSION).collect(),
        key=lambda r: r["run_no"],
    )
    got = [(r["status"], r["start_time"], r["end_time"], r["method"], r["filename"]) for r in runs]
    assert got == [
        ("Complete", T(2025, 4, 20, 9, 0, 1), T(2025, 4, 20, 9, 30), "MIX_V1.pro", "LHB-1_20250420_090001_MIX_V1.pro"),
        ("Aborted", T(2025, 4, 20, 10, 5), T(2025, 4, 20, 10, 7), "WASH.pro", "LHB-1_20250420_100500_WASH.pro"),
        (
            "Incomplete",
            T(2025, 4, 20, 11, 0),
            None,
            "20/4/2025 11:01:00\tLoading NOPATH.pro",
            "LHB-1_20250420_110000_20/4/2025 11:01:00\tLoading NOPATH.pro",
        ),
    ]
    assert all(r["sim_mode"] is None for r in runs)


def _model_sessions(marks):
    """Sequential reading of session markers: returns (start index, close index or None, status)."""
    runs, open_at = [], None
    for i, m in enumerate(marks):
        if "S" in m:
            open_at = i
        if open_at is not None and ("E" in m or "A" in m):
            runs.append((open_at, i, "Complete" if "E" in m else "Aborted"))
            open_at = None
    if open_at is not None:
        runs.append((open_at, None, "Incomplete"))
    return runs


def test_session_runs_match_a_sequential_reading(spark):
    rnd = random.Random(7)
    words = {"S": "Main protocol starting", "E": "Main protocol complete", "A": "Main protocol aborted", ".": "Mix"}
    choices = ["S", "E", "A", ".", "SE", "SA", "EA"]
    files, expected = {}, {}
    for f in range(60):
        marks = [rnd.choice(choices) for _ in range(rnd.randint(0, 7))]
        lines = []
        for i, m in enumerate(marks):
            text = " ; ".join(words[c] for c in m)
            lines.append(_session_line(f"1/5/2025 10:{i:02d}:00", text))
        files[f"B-1/f{f:02d}.log"] = "\n".join(lines)
        expected[ROOT + f"B-1/f{f:02d}.log"] = [
            (T(2025, 5, 1, 10, s), T(2025, 5, 1, 10, c if c is not None else len(marks) - 1), st)
            for s, c, st in _model_sessions(marks)
        ]
    got = {}
    for r in rn.sessionise_runs(lg.select_log_files(corpus(spark, files), SESSION, ROOT), SESSION).collect():
        got.setdefault(r["path"], []).append((r["run_no"], (r["start_time"], r["end_time"], r["status"])))
    for path, want in expected.items():
        have = [v for _, v in sorted(got.get(path, []))]
        assert have == want, path
