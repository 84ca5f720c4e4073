"""Cleaning, classification, run reports and staleness over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runscope.operators import cleaning as cl
from runscope.operators import run_reports as rr
from runscope.operators import staleness as st
from runscope.plans.logs import DEFAULT_AS_OF, LOG_ROOT
from runscope.sources.tables import prepare_session, read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "run_ledger")


def _taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "method_taxonomy")


def tidy_over_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidy runs of the whole raw ledger."""
    return cl.tidy_runs(_raw(spark, tables_dir), _taxonomy(spark, tables_dir))


def drop_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.drop_statuses(_raw(spark, tables_dir))


def derive_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.derive_run_metrics(_raw(spark, tables_dir))


def classify_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.classify_methods(_raw(spark, tables_dir), _taxonomy(spark, tables_dir))


def pending_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.pending_runs(_raw(spark, tables_dir), read_table(spark, tables_dir, "tidy_ledger"))


def duplicate_run_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rr.duplicate_run_keys(_raw(spark, tables_dir))


def unknown_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rr.unknown_methods(tidy_over_raw(spark, tables_dir))


def suggest_method_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rr.suggest_method_classes(unknown_methods(spark, tables_dir), _taxonomy(spark, tables_dir))


def top_methods_per_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rr.top_methods_per_instrument(tidy_over_raw(spark, tables_dir))


def approx_distinct_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rr.approx_distinct_methods(_raw(spark, tables_dir))


def approx_run_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rr.approx_run_duration_quantiles(tidy_over_raw(spark, tables_dir))


def method_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rr.method_run_stats(tidy_over_raw(spark, tables_dir))


def abort_rate_by_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rr.abort_rate_by_instrument(tidy_over_raw(spark, tables_dir))


def sim_vs_live_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rr.sim_vs_live_runs(tidy_over_raw(spark, tables_dir))


def instrument_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rr.instrument_daily_runs(tidy_over_raw(spark, tables_dir))


def method_duration_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rr.method_duration_drift(tidy_over_raw(spark, tables_dir))


def last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return st.last_seen(read_table(spark, tables_dir, "tidy_ledger"))


def stale_instruments(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, stale_days: int = st.DEFAULT_STALE_DAYS
) -> DataFrame:
    prepare_session(spark)
    members = st.roster(read_table(spark, tables_dir, "instruments"), read_table(spark, tables_dir, "log_files"), LOG_ROOT)
    return st.stale_instruments(members, last_seen(spark, tables_dir), as_of, stale_days)
