"""Whole jobs with their sinks: loads, cleaning, reports, exports and the nightly run.

Every job reads the tables of ``tables_dir`` and writes only below its
workspace.  With ``workspace``, a shared folder that lasts between calls, a
job goes on from what earlier calls left there: loads append only what is new,
snapshots are replaced, and a dataset to be created must not exist yet.
Without it a job gets a fresh folder below the session's checkpoint folder.

A ledger is the table of ``tables_dir`` together with the rows that jobs added
in the workspace, so no job copies or changes the tables.  Each job returns
what its sink received, read back from storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.operators import cleaning as cl
from runscope.operators import handoff as ho
from runscope.operators import liveness as lv
from runscope.operators import runs as rn
from runscope.operators import staleness as st
from runscope.operators import status as stt
from runscope.operators import utilisation as ut
from runscope.operators.dialects import SESSION, TRACE
from runscope.plans import sinks
from runscope.plans.logs import DEFAULT_AS_OF, LOG_ROOT
from runscope.sources import ledgers as lgr
from runscope.sources import logs as lg
from runscope.sources.csv_ledgers import read_csv_ledger
from runscope.sources.tables import prepare_session, read_table, work_dir

UTILISATION_DISPLAY = {
    "instrument": "Instrument",
    "date": "Date",
    "hour": "Hour",
    "hour_start": "Hour Start",
    "run_minutes": "Run Minutes",
    "available_minutes": "Available Minutes",
    "utilisation": "Utilisation",
}
TEXT_TIME = "yyyy-MM-dd HH:mm:ss"


LEDGERS = {"run_ledger": lgr.RAW_COLUMNS, "tidy_ledger": lgr.TIDY_COLUMNS}


@dataclass
class Workspace:
    """What jobs keep: rows added to the ledgers of ``tables_dir``, staged batches and published datasets."""

    spark: SparkSession
    root: str
    tables_dir: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ledger(self, name: str) -> DataFrame:
        """The ledger table, where there is one, with the rows added in this workspace."""
        return self.ledger_and_parts(name)[0]

    def ledger_and_parts(self, name: str) -> tuple[DataFrame, list[str]]:
        """The ledger, and the names of the parts added to it so far, for :meth:`replace_ledger`."""
        added = sinks.finished_parts(self.spark, self.path(name))
        if sinks.latest_version(self.spark, self.path(f"{name}_replaced")):
            last = sinks.read_snapshot(self.spark, self.path(f"{name}_replaced")).first()
            folders = [sinks.finished_parts(self.spark, self.path(f"{name}_rows"))[last.rows]]
            folders += [folder for part, folder in added.items() if part not in last.parts]
        else:
            table = f"{self.tables_dir.rstrip('/')}/{name}.parquet"
            folders = [table] if sinks.path_exists(self.spark, table) else []
            folders += added.values()
        if not folders:
            return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in LEDGERS[name])), []
        return self.spark.read.parquet(*folders), list(added)

    def replace_ledger(self, name: str, rows: DataFrame, parts: list[str]) -> None:
        """Put ``rows`` in place of the ledger table and the ``parts`` they were made from.

        Readers see the old ledger until the new rows are complete and one last small
        write points to them.  Parts added in the meantime stay in the ledger.
        """
        part = _new_part()
        sinks.write_part(rows.select(*LEDGERS[name]), self.path(f"{name}_rows"), part)
        pointer = self.spark.createDataFrame([(part, parts)], "rows string, parts array<string>")
        sinks.export_snapshot(pointer, self.path(f"{name}_replaced"))


def open_workspace(spark: SparkSession, tables_dir: str, purpose: str, workspace: str | None = None) -> Workspace:
    """The lasting folder ``workspace``, or a fresh one named for ``purpose``."""
    prepare_session(spark)
    return Workspace(spark, workspace.rstrip("/") if workspace else work_dir(spark, purpose), tables_dir)


def _new_part() -> str:
    return uuid.uuid4().hex[:12]


def runs_as_ledger_text(runs: DataFrame) -> DataFrame:
    """Parsed runs in the raw ledger's text layout (times as yyyy-MM-dd HH:mm:ss)."""
    return runs.select(
        "instrument",
        "filename",
        F.date_format("start_time", TEXT_TIME).alias("start_time"),
        F.date_format("end_time", TEXT_TIME).alias("end_time"),
        "status",
        "sim_mode",
        "method",
    )


def ledger_text_as_runs(rows: DataFrame) -> DataFrame:
    """Raw ledger text rows written by a load, typed back to run columns."""
    return rows.select(
        "instrument",
        "filename",
        cl.parse_run_time("start_time").alias("start_time"),
        cl.parse_run_time("end_time").alias("end_time"),
        "status",
        "sim_mode",
        "method",
    )


def tidy_as_ledger_text(tidy: DataFrame) -> DataFrame:
    """Typed tidy runs in the tidy ledger's text layout."""
    return tidy.select(
        "instrument",
        "filename",
        F.date_format("start_time", TEXT_TIME).alias("start_time"),
        F.date_format("end_time", TEXT_TIME).alias("end_time"),
        "status",
        "sim_mode",
        "method",
        F.col("run_duration_minutes").cast("string").alias("run_duration_minutes"),
        F.date_format("run_date", "yyyy-MM-dd").alias("run_date"),
        "process_type",
        "method_simplified",
    )


# ---------------------------------------------------------------- loads


def _parsed(spark: SparkSession, tables_dir: str, dialect, skip_unreadable: bool = False) -> DataFrame:
    prepare_session(spark)
    corpus = lg.readable_files(read_table(spark, tables_dir, "log_files"), skip_unreadable)
    files = lg.select_log_files(corpus, dialect, LOG_ROOT)
    if dialect is TRACE:
        return rn.summarise_traces(files, TRACE)
    return rn.sessionise_runs(files, SESSION)


def load_runs(ws: Workspace, parsed: DataFrame, part: str) -> DataFrame:
    """Append parsed runs with new keys to the raw ledger; NULL keys go to rejects.

    ``part`` names the load: a load of the same name that finished is not repeated.
    """
    rejects = parsed.where(F.col("filename").isNull())
    sinks.write_part(rejects.select(*rn.RUN_COLUMNS, F.lit("no run id").alias("reason")), ws.path("run_rejects"), part)
    batch = runs_as_ledger_text(parsed.select(*rn.RUN_COLUMNS))
    return ledger_text_as_runs(sinks.append_new_keys(batch, ws.ledger("run_ledger"), ws.path("run_ledger"), part))


def _keep_files(ws: Workspace, dialects, archive: str | None, skip_unreadable: bool, part: str) -> None:
    """Copy the parsed files to ``archive``, and list the files that could not be read."""
    corpus = read_table(ws.spark, ws.tables_dir, "log_files")
    for d in dialects:
        files = lg.select_log_files(corpus, d, LOG_ROOT)
        if skip_unreadable:
            skipped = files.where("content is null").select("path", "modified_at", "length")
            sinks.write_part(skipped, ws.path("unreadable_files"), f"{part}-{d.name}")
        if archive:
            parsed = files.where("content is not null").select("path").distinct()
            sinks.write_part(corpus.join(parsed, "path", "left_semi"), archive.rstrip("/"), f"{part}-{d.name}")


def _load_dialect(
    spark: SparkSession, tables_dir: str, dialect, ws: Workspace, archive: str | None, skip_unreadable: bool
) -> DataFrame:
    part = _new_part()
    appended = load_runs(ws, _parsed(spark, tables_dir, dialect, skip_unreadable), part)
    _keep_files(ws, [dialect], archive, skip_unreadable, part)
    return appended


def new_runs(spark: SparkSession, tables_dir: str, dialect: str = "trace") -> DataFrame:
    """Parsed runs whose key is not yet in the raw ledger (read-only; nothing is written)."""
    d = TRACE if dialect == "trace" else SESSION
    return cl.new_runs(_parsed(spark, tables_dir, d), read_table(spark, tables_dir, "run_ledger"))


def load_trace_runs(
    spark: SparkSession,
    tables_dir: str,
    workspace: str | None = None,
    archive: str | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Scan traces, summarise one run per file and append runs with new keys to the raw ledger.

    With ``archive``, a folder outside the tables, the parsed files are kept there too.
    A file that can't be read fails the load; with ``skip_unreadable`` it is listed in
    ``unreadable_files`` instead.
    """
    ws = open_workspace(spark, tables_dir, "trace-load", workspace)
    return _load_dialect(spark, tables_dir, TRACE, ws, archive, skip_unreadable)


def load_session_runs(
    spark: SparkSession,
    tables_dir: str,
    workspace: str | None = None,
    archive: str | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Cut session logs into runs and append runs with new ids to the raw ledger.

    With ``archive``, a folder outside the tables, the parsed files are kept there too.
    A file that can't be read fails the load; with ``skip_unreadable`` it is listed in
    ``unreadable_files`` instead.
    """
    ws = open_workspace(spark, tables_dir, "session-load", workspace)
    return _load_dialect(spark, tables_dir, SESSION, ws, archive, skip_unreadable)


def backfill_nightly_loads(
    spark: SparkSession,
    tables_dir: str,
    workspace: str | None = None,
    archive: str | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Load the whole log history as nightly loads would have, and report what each night added.

    A file belongs to the night of its modification date.  A run whose key the
    ledger had by then is known; all runs that share a new key on its first night
    are appended.  That first night is one minimum per key, so all nights are
    settled in one pass instead of one load after another.  Runs without a key go
    to ``run_rejects``.  Run again, also after an interruption, the job appends
    only what is missing.
    """
    ws = open_workspace(spark, tables_dir, "backfill", workspace)
    part = _new_part()
    corpus = read_table(spark, tables_dir, "log_files")
    files = lg.scan_log_files(corpus, TRACE, LOG_ROOT).unionByName(lg.scan_log_files(corpus, SESSION, LOG_ROOT))
    nights = files.select("path", F.to_date("modified_at").alias("load_date"))
    parsed = [_parsed(spark, tables_dir, d, skip_unreadable).select("path", *rn.RUN_COLUMNS) for d in (TRACE, SESSION)]
    runs = sinks.write_part(parsed[0].unionByName(parsed[1]).join(nights, "path"), ws.path("backfill_runs"), part)
    first = cl.new_runs(runs, ws.ledger("run_ledger")).groupBy("filename").agg(F.min("load_date").alias("first_night"))
    fate = F.when(F.col("filename").isNull(), "rejected").when(F.col("load_date") == F.col("first_night"), "appended").otherwise("known")
    judged = sinks.write_part(runs.join(first, "filename", "left").withColumn("fate", fate), ws.path("backfill_fates"), part)

    rejects = judged.where("fate = 'rejected'").select(*rn.RUN_COLUMNS, F.lit("no run id").alias("reason"))
    sinks.write_part(rejects.exceptAll(sinks.read_parts(spark, ws.path("run_rejects"), rejects.schema)), ws.path("run_rejects"), part)
    _keep_files(ws, [TRACE, SESSION], archive, skip_unreadable, part)
    # Last, as these rows mark the runs as loaded.
    sinks.write_part(runs_as_ledger_text(judged.where("fate = 'appended'")), ws.path("run_ledger"), part)

    counts = judged.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("runs"), *[F.count_if(F.col("fate") == f).alias(f"{f}_runs") for f in ("appended", "known", "rejected")]
    )
    report = nights.groupBy("load_date").agg(F.count(F.lit(1)).alias("files")).join(counts, "load_date", "left").fillna(0)
    return sinks.write_part(report, ws.path("backfill_report"), part)


def import_csv_ledger(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Import the tidy ledger from the CSV files below ``folder`` as a typed dataset.

    A file with another header or a record of another width stops the import
    before anything is written.
    """
    ws = open_workspace(spark, folder, "import", workspace)
    return sinks.export_snapshot(read_csv_ledger(spark, folder), ws.path("imported_tidy_runs"))


def append_ledger(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The raw ledger after appending the parsed traces with new keys (all existing rows kept)."""
    ws = open_workspace(spark, tables_dir, "append", workspace)
    load_runs(ws, _parsed(spark, tables_dir, TRACE), _new_part())
    return ws.ledger("run_ledger")


# ---------------------------------------------------------------- cleaning


def clean_runs(ws: Workspace, part: str) -> dict[str, DataFrame]:
    """Clean the raw rows not yet in the tidy ledger and append them as ``part``.

    Blank-status rows go to ``tidy_rejects`` with a reason, and ``clean_counts``
    gets one row: how many rows were appended, dropped and rejected.
    """
    pending = sinks.write_part(cl.pending_runs(ws.ledger("run_ledger"), ws.ledger("tidy_ledger")), ws.path("pending"), part)
    rejects = sinks.write_part(cl.tidy_rejects(pending), ws.path("tidy_rejects"), part)
    dropped = cl.dropped_rows(pending)
    tidy = cl.tidy_runs(pending, read_table(ws.spark, ws.tables_dir, "method_taxonomy"))
    tidy = sinks.write_part(tidy, ws.path("tidy_batches"), part)
    counts = {f"rows_{k}": v.select(F.count(F.lit(1))).scalar() for k, v in [("appended", tidy), ("dropped", dropped), ("rejected", rejects)]}
    sinks.write_part(_single_row(ws.spark, **counts), ws.path("clean_counts"), part)
    # Last, as these rows mark the raw ones as cleaned.
    sinks.write_part(tidy_as_ledger_text(tidy), ws.path("tidy_ledger"), part)
    return {"appended": tidy, "rejects": rejects, "dropped": dropped}


def tidy_runs(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Tidy runs of the whole raw ledger; rows with a blank status are set aside in ``tidy_rejects`` with the reason."""
    ws = open_workspace(spark, tables_dir, "tidy", workspace)
    raw = read_table(spark, tables_dir, "run_ledger")
    sinks.write_part(cl.tidy_rejects(raw), ws.path("tidy_rejects"), _new_part())
    return cl.tidy_runs(raw, read_table(spark, tables_dir, "method_taxonomy"))


def clean_run_ledger(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Clean raw rows not yet in the tidy ledger and append them; returns the appended rows."""
    return clean_runs(open_workspace(spark, tables_dir, "clean", workspace), _new_part())["appended"]


def read_typed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return lgr.read_typed_csv(read_table(spark, tables_dir, "tidy_ledger"))


def validate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return lgr.validate_table(read_table(spark, tables_dir, "tidy_ledger"))


# ---------------------------------------------------------------- reports and exports


def _utilisation_report(tidy_text: DataFrame, days: int = 40) -> DataFrame:
    return ut.exclude_weekends(ut.hourly_utilisation(ut.valid_intervals(lgr.read_typed_csv(tidy_text)), days))


def refresh_report(ws: Workspace, csv: bool = False) -> DataFrame:
    """Publish the utilisation report of the workspace's tidy ledger, as CSV with display headers too if asked."""
    report = _utilisation_report(ws.ledger("tidy_ledger"))
    published = sinks.export_snapshot(report, ws.path("utilisation"), "replace", order_by=["instrument", "hour_start"])
    if csv:
        version = sinks.latest_version(ws.spark, ws.path("utilisation"))
        sinks.write_display_csv(published, ws.path(f"utilisation_csv/{version}"), UTILISATION_DISPLAY)
    return published


def refresh_utilisation_report(
    spark: SparkSession, tables_dir: str, csv: bool = True, workspace: str | None = None
) -> DataFrame:
    """Weekday hourly utilisation over the last 40 days, published as a replaced snapshot."""
    return refresh_report(open_workspace(spark, tables_dir, "utilisation", workspace), csv)


def export_snapshot(
    spark: SparkSession, tables_dir: str, mode: str = "replace", workspace: str | None = None
) -> DataFrame:
    """Hourly utilisation published as a typed dataset and read back; mode 'create' refuses to replace one."""
    ws = open_workspace(spark, tables_dir, "snapshot", workspace)
    tidy = lgr.read_typed_csv(ws.ledger("tidy_ledger"))
    return sinks.export_snapshot(ut.hourly_utilisation(ut.valid_intervals(tidy)), ws.path("hourly_utilisation"), mode)


def report_stale(ws: Workspace, as_of: str = DEFAULT_AS_OF, stale_days: int = st.DEFAULT_STALE_DAYS) -> DataFrame:
    """Publish the roster instruments silent for over ``stale_days`` days and their warning report."""
    logs = read_table(ws.spark, ws.tables_dir, "log_files")
    members = st.roster(read_table(ws.spark, ws.tables_dir, "instruments"), logs, LOG_ROOT)
    last = st.last_seen(ws.ledger("tidy_ledger"))
    stale = sinks.export_snapshot(st.stale_instruments(members, last, as_of, stale_days), ws.path("stale"))
    sinks.write_report(stale, ws.path("stale_report"), st.REPORT_TITLE.format(days=stale_days), "instrument")
    return stale


def stale_instrument_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    stale_days: int = st.DEFAULT_STALE_DAYS,
    workspace: str | None = None,
) -> DataFrame:
    """Roster instruments silent for over ``stale_days`` days, with the warning report written."""
    return report_stale(open_workspace(spark, tables_dir, "stale", workspace), as_of, stale_days)


def _export_tidy(tidy_text: DataFrame, ws: Workspace, strict: bool, mode: str) -> DataFrame:
    violations = sinks.stage(lgr.validate_table(tidy_text), ws.path("violations"))
    if strict and violations.limit(1).count() > 0:
        raise ValueError(f"tidy ledger has type violations; see {ws.path('violations')}")
    numbered = lgr._file_order_numbers(tidy_text)
    clean = numbered.join(violations.select("row_number").distinct(), "row_number", "left_anti").drop("row_number")
    return sinks.export_snapshot(lgr.read_typed_csv(clean), ws.path("tidy_runs_export"), mode)


def export_tidy_runs(
    spark: SparkSession, tables_dir: str, strict: bool = False, mode: str = "replace", workspace: str | None = None
) -> DataFrame:
    """Validate the tidy ledger and publish its valid rows as a typed dataset."""
    ws = open_workspace(spark, tables_dir, "export", workspace)
    return _export_tidy(ws.ledger("tidy_ledger"), ws, strict, mode)


# ---------------------------------------------------------------- nightly run


def _single_row(spark: SparkSession, **counts) -> DataFrame:
    """One row of counts, each a number or a scalar subquery."""
    columns = {name: c if isinstance(c, Column) else F.lit(c) for name, c in counts.items()}
    return spark.range(1).select(*[c.cast("bigint").alias(name) for name, c in columns.items()])


def _run_loads(spark: SparkSession, tables_dir: str, ws: Workspace) -> dict:
    corpus = read_table(spark, tables_dir, "log_files")
    traces = sinks.stage(_parsed(spark, tables_dir, TRACE).select("path", *rn.RUN_COLUMNS), ws.path("parsed_trace"))
    sessions = sinks.stage(_parsed(spark, tables_dir, SESSION).select("path", *rn.RUN_COLUMNS), ws.path("parsed_session"))
    parsed = traces.unionByName(sessions)
    trace_new = load_runs(ws, traces, _new_part())
    session_new = load_runs(ws, sessions, _new_part())
    appended = trace_new.unionByName(session_new)
    cleaned = clean_runs(ws, _new_part())
    report = refresh_report(ws)
    low = F.lower(F.col("path"))
    found = corpus.where(low.endswith(".trc") | low.endswith(".log"))
    parsed_files = lg.scan_log_files(corpus, TRACE, LOG_ROOT).unionByName(lg.scan_log_files(corpus, SESSION, LOG_ROOT))
    n_found, n_parsed = found.count(), parsed_files.count()
    rows, keys = F.count(F.lit(1)).alias("rows"), F.count_distinct("filename").alias("keys")
    runs = parsed.agg(rows, keys, F.count_if(F.col("filename").isNull()).alias("keyless")).first()
    added = appended.agg(rows, keys).first()
    counts = dict(
        files_found=n_found,
        files_skipped=n_found - n_parsed,
        files_parsed=n_parsed,
        runs_parsed=runs.rows,
        distinct_keys=runs["keys"],
        new_keys=added["keys"],
        raw_rows_appended=added.rows,
        tidy_rows_appended=cleaned["appended"].select(F.count(F.lit(1))).scalar(),
        rows_dropped=cleaned["dropped"].select(F.count(F.lit(1))).scalar(),
        rows_rejected=cleaned["rejects"].select(F.count(F.lit(1))).scalar() + runs.keyless,
        instruments_reported=report.select(F.count_distinct("instrument")).scalar(),
    )
    return counts


def load_audit(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Counters of one load of both dialects, followed by cleaning and the utilisation refresh."""
    ws = open_workspace(spark, tables_dir, "audit", workspace)
    audit = _single_row(spark, **_run_loads(spark, tables_dir, ws))
    return sinks.stage(audit, ws.path("audit"))


def nightly_log_analysis(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    strict_export: bool = False,
    workspace: str | None = None,
) -> DataFrame:
    """Load both dialects, clean, refresh utilisation, export the tidy runs, check staleness.

    Steps run in order on the ledgers left by the step before; a failing step
    raises and stops the run.  Returns the load counters.
    """
    ws = open_workspace(spark, tables_dir, "nightly", workspace)
    counts = _run_loads(spark, tables_dir, ws)
    audit = sinks.stage(_single_row(spark, **counts), ws.path("audit"))
    _export_tidy(ws.ledger("tidy_ledger"), ws, strict_export, "replace")
    report_stale(ws, as_of)
    return audit


# ---------------------------------------------------------------- status, liveness, hand-off jobs


def log_status_runs(ws: Workspace, updates: DataFrame, part: str) -> None:
    """Append the run log of updates that it does not hold yet, once each."""
    logged = sinks.read_parts(ws.spark, ws.path("status_run_log"), "path string").select("path")
    sinks.write_part(stt.status_run_log(updates).distinct().join(logged, "path", "left_anti"), ws.path("status_run_log"), part)


def live_status_board(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Newest enriched status per instrument (published), superseded cards and the run log."""
    ws = open_workspace(spark, tables_dir, "status-board", workspace)
    updates = sinks.stage(stt.read_status_updates(read_table(spark, tables_dir, "status_files")), ws.path("updates"))
    board = stt.enrich_status(stt.latest_status(updates), read_table(spark, tables_dir, "instruments"))
    published = sinks.export_snapshot(board, ws.path("latest_status"), "replace")
    cards = stt.superseded_messages(read_table(spark, tables_dir, "chat_messages"), published)
    sinks.export_snapshot(cards, ws.path("superseded"), "replace")
    # Last, as these rows mark the updates as consumed.
    log_status_runs(ws, updates, _new_part())
    return published


def liveness_dashboard(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Each script's colour history and first start (published), with outage alerts and status bars."""
    ws = open_workspace(spark, tables_dir, "liveness", workspace)
    detected = lv.detect_scripts(read_table(spark, tables_dir, "processes"))
    beats = sinks.stage(lv.heartbeat_status(read_table(spark, tables_dir, "polls"), detected), ws.path("heartbeat"))
    sinks.export_snapshot(lv.outage_alerts(beats), ws.path("outage_alerts"), "replace")
    sinks.export_snapshot(lv.throttled_history(beats), ws.path("status_bars"), "replace")
    return sinks.export_snapshot(lv.status_history(beats), ws.path("dashboard"), "replace")


NAMED_FILES = "batch_id bigint, path string, filename string, dest_name string, copied boolean"


def hand_off(ws: Workspace, dropped: DataFrame, folder_id: str, part: str) -> None:
    """Name the files of new drop-folder batches and write their summaries and failures as ``part``.

    Names that earlier parts gave to copied files stay taken.  A file that was
    not copied is listed in ``retry``; it stays in the drop folder and is named
    anew in the next batch that lists it.
    """
    named = sinks.read_parts(ws.spark, ws.path("names"), NAMED_FILES)
    done = named.select(F.col("batch_id").alias("done_batch"), F.col("path").alias("done_path"))
    same = F.col("batch_id").eqNullSafe(F.col("done_batch")) & F.col("path").eqNullSafe(F.col("done_path"))
    eligible = ho.scan_drop_folder(dropped, keep_outcome=True).join(done, same, "left_anti")
    taken = read_table(ws.spark, ws.tables_dir, "drive_catalogue").select("folder_id", "name").unionByName(
        named.where("copied").select(F.lit(folder_id).alias("folder_id"), F.col("dest_name").alias("name"))
    )
    copied = eligible.where("copied").select("batch_id", "path").distinct().withColumn("copied", F.lit(True))
    names = ho.assign_unique_names(eligible, taken, folder_id).join(copied, ["batch_id", "path"], "left")
    sinks.write_part(ho.transfer_summary(eligible), ws.path("summaries"), part)
    sinks.write_part(ho.failed_transfers(eligible), ws.path("retry"), part)
    # Last, as these rows mark the files as handed off.
    sinks.write_part(names.withColumn("copied", F.coalesce("copied", F.lit(False))), ws.path("names"), part)


def assigned_names(ws: Workspace) -> DataFrame:
    """Every name given in the workspace so far."""
    return sinks.read_parts(ws.spark, ws.path("names"), NAMED_FILES).select("batch_id", "path", "filename", "dest_name")


def drop_folder_handoff(
    spark: SparkSession, tables_dir: str, folder_id: str = ho.DEFAULT_FOLDER, workspace: str | None = None
) -> DataFrame:
    """Destination names for every batch, with per-batch summaries and the files to retry."""
    ws = open_workspace(spark, tables_dir, "handoff", workspace)
    hand_off(ws, read_table(spark, tables_dir, "dropped_files"), folder_id, _new_part())
    return assigned_names(ws)
