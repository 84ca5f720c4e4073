"""Streaming log ingest: arriving log files -> raw ledger -> tidy ledger -> reports.

Every micro-batch of new files is parsed with both dialects; runs whose key
is new go to the raw ledger, new raw rows are cleaned into the tidy ledger,
and the utilisation snapshot and staleness report are refreshed.  What a
micro-batch appends is one part of the ledger named for it, so a micro-batch
that runs again after a failure finds its part or writes it, and the stream's
result is read from these parts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runscope.operators import runs as rn
from runscope.operators.dialects import SESSION, TRACE
from runscope.plans import jobs, sinks
from runscope.plans.logs import LOG_ROOT
from runscope.sources import logs as lg
from runscope.sources.tables import read_table
from runscope.streaming.common import file_stream, run_batches


def ingest_batch(ws: jobs.Workspace, files: DataFrame, part: str, archive: str | None = None) -> None:
    """Process one micro-batch of log files into the ledgers and refresh the reports."""
    traces = rn.summarise_traces(lg.select_log_files(files, TRACE, LOG_ROOT), TRACE).select(*rn.RUN_COLUMNS)
    sessions = rn.sessionise_runs(lg.select_log_files(files, SESSION, LOG_ROOT), SESSION).select(*rn.RUN_COLUMNS)
    parsed = sinks.write_part(traces.unionByName(sessions), ws.path("parsed"), part)
    jobs.load_runs(ws, parsed, part)
    jobs.clean_runs(ws, part)
    jobs.refresh_report(ws)
    jobs.report_stale(ws)
    if archive:
        sinks.write_part(files, archive.rstrip("/"), part)


def stream_log_ingest(
    spark: SparkSession,
    tables_dir: str,
    max_files: int | None = None,
    workspace: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Run the ingest stream over the log-file table until it has read every file.

    Returns the raw-ledger rows appended over the whole stream.  With
    ``workspace`` a later call reads only files that arrived since; with
    ``archive``, a folder outside the tables, the files read are kept there too.
    """
    ws = jobs.open_workspace(spark, tables_dir, "log-stream", workspace)
    schema = read_table(spark, tables_dir, "log_files").schema
    stream = file_stream(spark, f"{tables_dir.rstrip('/')}/log_files.parquet", schema, max_files)
    run_batches(stream, ws.path("log_stream_checkpoint"), lambda files, part: ingest_batch(ws, files, part, archive))
    parts = sinks.finished_parts(spark, ws.path("run_ledger"))
    streamed = [folder for part, folder in parts.items() if part.startswith("batch-")]
    text = spark.read.parquet(*streamed) if streamed else ws.ledger("run_ledger").limit(0)
    return jobs.ledger_text_as_runs(text)
