"""Jobs that change stored ledger rows, and fleet reports, on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from runscope.operators import fleet_report as fr
from runscope.plans import jobs, upkeep
from runscope.sources.ledgers import RAW_COLUMNS, TIDY_COLUMNS
from runscope.streaming import status as streams
from tests.helpers import ROOT

TAXONOMY = "variant string, process_type string, method_simplified string, priority int"
DONE = "\n".join(
    [
        r"2025-05-01 10:00:00> System : Analyze method - Start; method file C:\Methods\Sub\DILUTE_A.hsl",
        "2025-05-01 10:00:01> System : Start method - Complete;",
        "2025-05-01 10:30:00> X : Mix - go",
        "2025-05-01 10:30:01> X : Mix - go",
        "2025-05-01 10:30:02> System : End method - Start;",
    ]
)


def _text(columns):
    return ", ".join(f"{c} string" for c in columns)


@pytest.fixture
def tables(spark, tmp_path):
    """A raw ledger with runs that were unfinished when loaded, their logs as they are now, and a tidy ledger."""
    folder = str(tmp_path / "tables")

    def write(name, rows, columns):
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}.parquet")

    logs = [(f"{ROOT}I1/{n}.trc", dt.datetime(2025, 5, 2), 0, bytearray(text.encode())) for n, text in [("a", DONE), ("b", DONE), ("c", "still nothing")]]
    write("log_files", logs, "path string, modified_at timestamp_ntz, length bigint, content binary")
    raw = [
        ("I1", "a.trc", "1/5/2025 10:00", None, " Incomplete ", None, "old"),
        ("I1", "b.trc", "x", None, "Read Error", None, None),
        ("I1", "c.trc", None, None, "No Start Found", None, None),
        ("I2", "a.trc", None, None, "incomplete", None, None),
        ("I1", None, None, None, "incomplete", None, None),
        ("I1", "a.trc", "odd text", None, "Complete", None, "old"),
    ]
    write("run_ledger", raw, _text(RAW_COLUMNS))
    tidy = [
        ("I1", "a.trc", None, None, "incomplete", None, "old", None, None, "Unknown", "Unknown"),
        ("I1", "z.trc", None, None, "complete", None, " Dilute_A\t", None, None, None, "DILUTE"),
        ("I1", "y.trc", None, None, "complete", None, "dilute_a", None, None, "Dilution", " DILUTE "),
        ("I1", "x.trc", None, None, "complete", None, "gone", None, None, "Wash", "WASH"),
        (" ", None, None, None, None, None, None, None, None, None, None),
    ]
    write("tidy_ledger", tidy, _text(TIDY_COLUMNS))
    write("method_taxonomy", [("DILUTE_A", "Dilution", "DILUTE", 1)], TAXONOMY)
    return folder


def test_unfinished_runs_are_repaired_once_and_cleaned_anew(spark, tables, tmp_path):
    ws = str(tmp_path / "ws")
    found = sorted(upkeep.repair_run_ledger(spark, tables, ws).collect(), key=repr)
    assert len(found) == 6
    repaired = {(r.instrument, r.filename): (r.start_time, r.status, r.method) for r in found if r.repaired}
    assert set(repaired) == {("I1", "a.trc"), ("I1", "b.trc")}
    assert repaired["I1", "a.trc"] == ("2025-05-01 10:00:01", "Complete", "DILUTE_A")
    assert [r.start_time for r in found if r.start_time == "odd text"] == ["odd text"]
    held = jobs.open_workspace(spark, tables, "test", ws)
    tidy = [(r.filename, r.status, r.method_simplified) for r in held.ledger("tidy_ledger").collect()]
    # The repaired run and the other row of its key; the one never cleaned stays pending.
    assert sorted(t for t in tidy if t[0] == "a.trc") == [("a.trc", "complete", "DILUTE"), ("a.trc", "complete", "Unknown")]
    assert len(tidy) == 6 and not [t for t in tidy if t[0] == "b.trc"]
    again = upkeep.repair_run_ledger(spark, tables, ws)
    assert again.count() == 6 and again.where("repaired").isEmpty()


def test_ledgers_stay_whole_when_a_repair_fails(spark, tables, tmp_path, monkeypatch):
    ws = str(tmp_path / "ws")
    publish = jobs.sinks.export_snapshot

    def fail(rows, path, *args, **kwargs):
        if path.endswith("run_ledger_replaced"):
            raise OSError("made-up failure")
        return publish(rows, path, *args, **kwargs)

    monkeypatch.setattr(jobs.sinks, "export_snapshot", fail)
    with pytest.raises(OSError):
        upkeep.repair_run_ledger(spark, tables, ws)
    monkeypatch.undo()
    held = jobs.open_workspace(spark, tables, "test", ws)
    assert held.ledger("run_ledger").count() == 6 and held.ledger("tidy_ledger").count() == 6
    assert upkeep.repair_run_ledger(spark, tables, ws).where("repaired").count() == 2
    assert held.ledger("tidy_ledger").count() == 6


def test_classes_follow_the_taxonomy_and_move_once(spark, tables, tmp_path):
    ws = str(tmp_path / "ws")
    moves = {tuple(r) for r in upkeep.reclassify_tidy_ledger(spark, tables, ws).collect()}
    assert moves == {(None, "DILUTE", "Dilution", "DILUTE", 1, 1), ("Wash", "WASH", "Unknown", "Unknown", 1, 1)}
    held = {r.filename: r for r in jobs.open_workspace(spark, tables, "test", ws).ledger("tidy_ledger").collect()}
    assert len(held) == 5 and held["z.trc"].process_type == "Dilution" and held["z.trc"].method == " Dilute_A\t"
    assert held["y.trc"].method_simplified == " DILUTE " and held[None].instrument == " "
    assert upkeep.reclassify_tidy_ledger(spark, tables, ws).isEmpty()


def _at(day, hour=0):
    return dt.datetime(2025, 5, day, hour)


def test_errors_are_followed_to_the_first_card_while_they_last(spark):
    errors = spark.createDataFrame(
        [("p1", "A", _at(1, 8), _at(3)), ("p2", "A", _at(3, 1), _at(3, 2)), ("p3", "A", _at(9), None), ("p4", "B", _at(1), None)],
        "path string, instrument string, at timestamp_ntz, resolved_at timestamp_ntz",
    )
    cards = spark.createDataFrame(
        [("A", _at(1, 7), "0"), ("A", _at(2, 5), "2"), ("A", _at(2, 5), "1"), ("A", _at(3, 2), "3"), ("A", _at(9), "4")],
        "instrument string, at timestamp_ntz, message_id string",
    )
    responses = spark.createDataFrame([("1", _at(2, 6)), ("4", None)], "message_id string, claimed_at timestamp_ntz")
    found = {r.path: (r.message_id, r.posted_at, r.claimed_at) for r in fr.error_response_times(errors, cards, responses).collect()}
    assert found == {"p1": ("1", _at(2, 5), _at(2, 6)), "p2": (None, None, None), "p3": ("4", _at(9), None), "p4": (None, None, None)}


def test_weekly_report_counts_each_source_once(spark):
    tidy = spark.createDataFrame(
        [("A", _at(5), "Aborted"), ("A", _at(11), "complete"), ("A", None, "complete"), (None, _at(5), "complete")],
        "instrument string, start_time timestamp_ntz, status string",
    )
    busy = spark.createDataFrame([("A", dt.date(2025, 5, 6), 60), ("A", dt.date(2025, 5, 12), 5)], "instrument string, date date, busy_seconds bigint")
    errors = spark.createDataFrame([("B", _at(6)), ("B", _at(7))], "instrument string, at timestamp_ntz")
    cards = spark.createDataFrame([("A", _at(6), "1"), ("A", _at(6), "2")], "instrument string, at timestamp_ntz, message_id string")
    responses = spark.createDataFrame([("1", _at(30)), ("2", None)], "message_id string, claimed_at timestamp_ntz")
    found = {tuple(r) for r in fr.weekly_fleet_report(tidy, busy, errors, cards, responses).collect()}
    monday = dt.date(2025, 5, 5)
    assert found == {("A", monday, 2, 1, 60, 0, 2, 1), ("A", dt.date(2025, 5, 12), 0, 0, 5, 0, 0, 0), ("B", monday, 0, 0, 0, 2, 0, 0)}


def test_stuck_runs_are_flagged_once_however_updates_arrive(spark, tmp_path):
    tables, ws = str(tmp_path / "tables"), str(tmp_path / "ws")
    updates = [("1", "Running", 0), ("2", "running", 5), ("2", "Idle", 25), ("3", "Running", 10), ("3", "Idle", 31), ("4", "Idle", 12), ("5", "Running", 11)]

    def write(chosen):
        rows = [
            (f"{serial}-{minute}", _at(1) + dt.timedelta(minutes=minute), f"Instrument,State,Method,Start,User\n{serial},{state},dilute_a,x,y\n")
            for serial, state, minute in chosen
        ]
        spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, content string").coalesce(1).write.mode("append").parquet(f"{tables}/status_files.parquet")

    runs = [("I", f"{m}", None, None, "Complete", None, None, str(m), None, "Dilution", "DILUTE") for m in (8, 12)]
    spark.createDataFrame(runs, _text(TIDY_COLUMNS)).write.parquet(f"{tables}/tidy_ledger.parquet")
    spark.createDataFrame([("DILUTE_A", "Dilution", "DILUTE", 1)], TAXONOMY).write.parquet(f"{tables}/method_taxonomy.parquet")
    # Runs of this method take 10 minutes, so after 20 without an update they are stuck.
    write([u for u in updates if u[2] <= 12])
    assert streams.stream_stuck_runs(spark, tables, workspace=ws).isEmpty()
    write([u for u in updates if u[2] > 12])
    found = {(r.path, r.usual_minutes) for r in streams.stream_stuck_runs(spark, tables, workspace=ws).collect()}
    assert found == {("1-0", 10.0), ("3-10", 10.0), ("5-11", 10.0)}
    assert {r.path for r in streams.stream_stuck_runs(spark, tables).collect()} == {path for path, _ in found}
    # The run due at the very time of the latest update still waits: another update may come then.
    alerts = jobs.sinks.read_parts(spark, f"{ws}/stuck_run_alerts", "path string")
    assert sorted(r.path for r in alerts.collect()) == ["1-0", "3-10"]


def test_load_audit_counts_every_file_and_row(spark, tmp_path):
    folder = str(tmp_path)
    files = {
        "I1/new.trc": DONE,
        "I1/known.trc": DONE,
        "I2/keyless.log": "1/5/2025 10:00:00\tMain Protocol Starting\n",
        "outside.trc": DONE,
        "I1/notes.txt": DONE,
    }
    logs = [(ROOT + path, dt.datetime(2025, 5, 2), 0, bytearray(text.encode())) for path, text in files.items()]
    spark.createDataFrame(logs, "path string, modified_at timestamp_ntz, length bigint, content binary").write.parquet(f"{folder}/log_files.parquet")
    raw = [("I1", f"{name}.trc", None, None, status, None, None) for name, status in [("known", "complete"), ("blank", " "), ("bad", "Read Error"), ("late", "Aborted")]]
    spark.createDataFrame(raw, _text(RAW_COLUMNS)).write.parquet(f"{folder}/run_ledger.parquet")
    tidy = [("I1", "known.trc", *[None] * 9)]
    spark.createDataFrame(tidy, _text(TIDY_COLUMNS)).write.parquet(f"{folder}/tidy_ledger.parquet")
    spark.createDataFrame([("DILUTE_A", "Dilution", "DILUTE", 1)], TAXONOMY).write.parquet(f"{folder}/method_taxonomy.parquet")
    assert jobs.load_audit(spark, folder).first().asDict() == {
        "files_found": 4,
        "files_skipped": 1,
        "files_parsed": 3,
        "runs_parsed": 3,
        "distinct_keys": 2,
        "new_keys": 1,
        "raw_rows_appended": 1,
        "tidy_rows_appended": 2,
        "rows_dropped": 1,
        "rows_rejected": 2,
        "instruments_reported": 1,
    }
