"""Micro-batches that fail half-way and run again, and streams that are started again, give the result of an unbroken run."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import datetime

import pytest

from runscope import streaming
from runscope.plans import jobs, sinks
from runscope.sources.logs import text_lines
from runscope.streaming import log_ingest


class Interrupted(Exception):
    """A made-up failure between two writes."""


def _failing_after(monkeypatch, writes: int) -> None:
    """Let ``writes`` more parts be written, then fail."""
    write, left = sinks.write_part, [writes]

    def limited(df, path, part):
        if not left[0]:
            raise Interrupted(path)
        left[0] -= 1
        return write(df, path, part)

    monkeypatch.setattr(sinks, "write_part", limited)


def _rows(df):
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_replayed_hand_off_keeps_names_apart(spark, monkeypatch, tmp_path, writes):
    day = datetime(2025, 3, 1)
    schema = "batch_id long, path string, filename string, modified_at timestamp, length long, copied boolean, archived boolean"
    batches = [spark.createDataFrame([(i, f"/drop/{i}/r.csv", "r.csv", day, 1, True, True)], schema) for i in (1, 2)]
    spark.createDataFrame([], "folder_id string, name string, created_at timestamp").write.parquet(f"{tmp_path}/drive_catalogue.parquet")
    ws = jobs.open_workspace(spark, str(tmp_path), "replay")
    with monkeypatch.context() as patch:
        _failing_after(patch, writes)
        with pytest.raises(Interrupted):
            jobs.hand_off(ws, batches[0], "f", "batch-0")
    for number, rows in enumerate(batches):
        jobs.hand_off(ws, rows, "f", f"batch-{number}")
    jobs.hand_off(ws, batches[1], "f", "batch-1")
    assert {r.batch_id: r.dest_name for r in jobs.assigned_names(ws).collect()} == {1: "r.csv", 2: "r_(1).csv"}


def test_log_batch_that_fails_after_each_write_appends_its_runs_once(spark, odd, monkeypatch):
    files = spark.read.parquet(os.path.join(odd, "log_files.parquet"))
    ws = jobs.open_workspace(spark, odd, "replay")
    for writes in range(8):
        with monkeypatch.context() as patch:
            _failing_after(patch, writes)
            with pytest.raises(Interrupted):
                log_ingest.ingest_batch(ws, files, "batch-0")
    log_ingest.ingest_batch(ws, files, "batch-0")
    loaded = jobs.load_trace_runs(spark, odd).unionByName(jobs.load_session_runs(spark, odd))
    added = sinks.read_parts(spark, ws.path("run_ledger"), "")
    assert _rows(jobs.ledger_text_as_runs(added)) == _rows(loaded)
    assert sinks.read_parts(spark, ws.path("tidy_ledger"), "").count() > 0
    assert jobs.clean_run_ledger(spark, odd, ws.root).count() == 0


STREAMS = {
    "dropped_files": streaming.handoff.stream_file_handoff,
    "responses": streaming.status.stream_response_summary,
    "status_files": streaming.status.stream_latest_status,
    "log_files": streaming.log_ingest.stream_log_ingest,
    "polls": streaming.liveness.stream_outage_alerts,
}


@pytest.mark.parametrize("table", STREAMS)
def test_a_stream_started_again_goes_on_where_it_ended(spark, small, tmp_path, table):
    tables, ws = tmp_path / "tables", str(tmp_path / "ws")
    os.mkdir(tables)
    for name in os.listdir(small):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(small, name), tables / name)
    os.mkdir(tables / f"{table}.parquet")
    shutil.copy(os.path.join(small, f"{table}.parquet"), tables / f"{table}.parquet" / "1.parquet")
    first = _rows(STREAMS[table](spark, str(tables), workspace=ws))
    assert first and _rows(STREAMS[table](spark, str(tables), workspace=ws)) == first
    # The same rows arriving once more change nothing.
    shutil.copy(os.path.join(small, f"{table}.parquet"), tables / f"{table}.parquet" / "2.parquet")
    assert _rows(STREAMS[table](spark, str(tables), workspace=ws)) == first


def test_lines_keep_a_genuine_replacement_character(spark):
    content = "a\ufffdb\n".encode() + b"c\xffd"
    rows = spark.createDataFrame([(bytearray(content),)], "content binary")
    assert rows.select(text_lines(rows.content)).first()[0] == ["a\ufffdb", "cd"]
