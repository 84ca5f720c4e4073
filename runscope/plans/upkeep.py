"""Upkeep jobs that change stored ledger rows, and the weekly fleet report.

A ledger is changed by writing it anew in the workspace and then pointing to the
new rows, so it stays whole when a job fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.operators import cleaning as cl
from runscope.operators import fleet_report as fr
from runscope.operators import intervals as iv
from runscope.operators import runs as rn
from runscope.operators import status as stt
from runscope.operators import upkeep as up
from runscope.operators import utilisation as ut
from runscope.operators.dialects import SESSION, TRACE
from runscope.plans import jobs, sinks
from runscope.plans.logs import LOG_ROOT
from runscope.sources import ledgers as lgr
from runscope.sources import logs as lg
from runscope.sources.tables import materialize, read_table


def _log_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of both dialects as ledger text, with their file's time and their place in it."""
    corpus = read_table(spark, tables_dir, "log_files")
    traces = rn.summarise_traces(lg.select_log_files(corpus, TRACE, LOG_ROOT), TRACE, keep=("modified_at",))
    sessions = rn.sessionise_runs(lg.select_log_files(corpus, SESSION, LOG_ROOT), SESSION)
    sessions = sessions.join(corpus.select("path", "modified_at"), "path")
    runs = traces.withColumn("run_no", F.lit(1)).unionByName(sessions)
    times = {c: F.date_format(c, jobs.TEXT_TIME) for c in ("start_time", "end_time")}
    return runs.withColumns(times)


def repair_run_ledger(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Bring stored runs up to date that had no end, no start or an unreadable log when they were loaded.

    Loads never look at a known run again.  Returns the raw ledger after the repair;
    the tidy rows of repaired runs are made anew.  Run again, the job repairs nothing.
    """
    ws = jobs.open_workspace(spark, tables_dir, "repair", workspace)
    raw, raw_parts = ws.ledger_and_parts("run_ledger")
    tidy, tidy_parts = ws.ledger_and_parts("tidy_ledger")
    repaired = sinks.write_part(up.repair_runs(raw, _log_runs(spark, tables_dir)), ws.path("repaired_runs"), uuid.uuid4().hex[:12])
    if repaired.where("repaired").isEmpty():
        return repaired
    untouched, stale = up.stale_tidy_rows(tidy, repaired)
    anew = jobs.tidy_as_ledger_text(cl.tidy_runs(stale, read_table(spark, tables_dir, "method_taxonomy")))
    ws.replace_ledger("tidy_ledger", untouched.unionByName(anew), tidy_parts)
    # Last, as these rows no longer ask for a repair.
    ws.replace_ledger("run_ledger", repaired, raw_parts)
    return repaired


def reclassify_tidy_ledger(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Apply today's taxonomy to the runs already in the tidy ledger; returns how many moved between which classes."""
    ws = jobs.open_workspace(spark, tables_dir, "reclassify", workspace)
    part = uuid.uuid4().hex[:12]
    tidy, parts = ws.ledger_and_parts("tidy_ledger")
    judged = sinks.write_part(up.judge_classes(tidy, read_table(spark, tables_dir, "method_taxonomy")), ws.path("judged_classes"), part)
    moves = sinks.write_part(up.class_moves(judged), ws.path("class_moves"), part)
    if not moves.isEmpty():
        ws.replace_ledger("tidy_ledger", up.reclassified_rows(judged), parts)
    return moves


def _errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    updates = materialize(stt.read_status_updates(read_table(spark, tables_dir, "status_files")))
    return fr.instrument_errors(stt.state_changes(updates), read_table(spark, tables_dir, "instruments"))


def error_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported instrument error with the card posted about it, its claim and the next state."""
    jobs.prepare_session(spark)
    cards = fr.instrument_cards(read_table(spark, tables_dir, "chat_messages"))
    return fr.error_response_times(_errors(spark, tables_dir), cards, stt.response_summary(read_table(spark, tables_dir, "responses")))


def weekly_fleet_report(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """One line for each instrument and week: runs, busy time, errors and requests for help; published as a replaced snapshot."""
    ws = jobs.open_workspace(spark, tables_dir, "fleet-report", workspace)
    tidy = lgr.read_typed_csv(ws.ledger("tidy_ledger"))
    report = fr.weekly_fleet_report(
        tidy,
        iv.busy_time_union(ut.valid_intervals(tidy)),
        _errors(spark, tables_dir),
        fr.instrument_cards(read_table(spark, tables_dir, "chat_messages")),
        stt.response_summary(read_table(spark, tables_dir, "responses")),
    )
    return sinks.export_snapshot(report, ws.path("fleet_report"))
