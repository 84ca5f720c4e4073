"""Log corpus jobs over the ``log_files`` table of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.functions import seconds_between
from runscope.operators import intervals as iv
from runscope.operators import log_reports as lr
from runscope.operators import runs as rn
from runscope.operators.cleaning import derive_run_metrics
from runscope.operators.dialects import SESSION, TRACE
from runscope.sources import logs as lg
from runscope.sources.tables import prepare_session, read_table

# Root of the shared log folder as recorded in the corpus paths.
LOG_ROOT = "file:/srv/labshare/logs/"
DEFAULT_AS_OF = "2025-07-01 00:00:00"


def log_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "log_files")


def scan_log_files(spark: SparkSession, tables_dir: str, dialect: str = "trace") -> DataFrame:
    return lg.scan_log_files(log_corpus(spark, tables_dir), dialect, LOG_ROOT)


def scan_log_lines(spark: SparkSession, tables_dir: str, dialect: str = "trace") -> DataFrame:
    return lg.scan_log_lines(log_corpus(spark, tables_dir), dialect, LOG_ROOT)


def tag_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.tag_events(scan_log_lines(spark, tables_dir, "trace"), TRACE)


def tag_session_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.tag_events(scan_log_lines(spark, tables_dir, "session"), SESSION)


def summarise_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = lg.select_log_files(log_corpus(spark, tables_dir), TRACE, LOG_ROOT)
    return rn.summarise_traces(files, TRACE)


def sessionise_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = lg.select_log_files(log_corpus(spark, tables_dir), SESSION, LOG_ROOT)
    return rn.sessionise_runs(files, SESSION)


def parsed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of both dialects in one table (session runs carry their run id as filename)."""
    cols = ["path"] + rn.RUN_COLUMNS
    return summarise_traces(spark, tables_dir).select(*cols).unionByName(
        sessionise_runs(spark, tables_dir).select(*cols)
    )


def files_modified_since(
    spark: SparkSession, tables_dir: str, last_success_date=None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    return lg.files_modified_since(log_corpus(spark, tables_dir), as_of, last_success_date)


def trace_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and status, how many trace and session runs ended that way."""
    return (
        parsed_runs(spark, tables_dir)
        .groupBy("instrument", "status")
        .agg(F.count(F.lit(1)).alias("runs"))
    )


def late_log_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, trace files that reached the share more than a day after their run ended."""
    files = lg.select_log_files(log_corpus(spark, tables_dir), TRACE, LOG_ROOT)
    runs = rn.summarise_traces(files, TRACE, keep=("modified_at",))
    delay = seconds_between(F.col("end_time"), F.col("modified_at"))
    return (
        runs.where(F.col("end_time").isNotNull() & (delay > 86400))
        .groupBy("instrument")
        .agg(F.count(F.lit(1)).alias("late_files"), (F.max(delay) / F.lit(3600.0)).alias("max_delay_hours"))
    )


def _runs_with_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = lg.select_log_files(log_corpus(spark, tables_dir), TRACE, LOG_ROOT)
    return rn.summarise_traces(files, TRACE, with_lines=True)


def log_message_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lr.log_message_kinds(lg.select_log_files(log_corpus(spark, tables_dir), TRACE, LOG_ROOT))


def abort_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lr.abort_points(_runs_with_lines(spark, tables_dir), read_table(spark, tables_dir, "method_taxonomy"))


def abort_clues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lr.abort_clues(_runs_with_lines(spark, tables_dir))


def step_time_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lr.step_time_by_method(_runs_with_lines(spark, tables_dir), read_table(spark, tables_dir, "method_taxonomy"))


def unusual_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lr.unusual_runs(_runs_with_lines(spark, tables_dir), read_table(spark, tables_dir, "method_taxonomy"))


def utilisation_revisions(spark: SparkSession, tables_dir: str, grace_days: int = 1) -> DataFrame:
    """Days whose busy time changed after their report, as logs reached the share late."""
    files = lg.select_log_files(log_corpus(spark, tables_dir), TRACE, LOG_ROOT)
    runs = rn.summarise_traces(files, TRACE, keep=("modified_at",)).where("end_time > start_time")
    return iv.utilisation_revisions(runs.withColumnRenamed("modified_at", "known_at"), grace_days)


def reconcile_ledger_with_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs missing from the ledger or from the logs, and stored runs that their log contradicts."""
    return lr.reconcile_ledger(parsed_runs(spark, tables_dir), derive_run_metrics(read_table(spark, tables_dir, "run_ledger")))
