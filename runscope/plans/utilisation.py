"""Utilisation reports over the tidy run ledger of a folder of tables.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runscope.operators import forecast as fc
from runscope.operators import intervals as iv
from runscope.operators import method_use as mu
from runscope.operators import utilisation as ut
from runscope.sources.ledgers import read_typed_csv, typed_columns
from runscope.sources.tables import prepare_session, read_table

DEFAULT_DAYS = 40


def typed_tidy_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_typed_csv(read_table(spark, tables_dir, "tidy_ledger"))


def valid_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Valid intervals have non-NULL cells, so only these columns need reading.
    prepare_session(spark)
    ledger = read_table(spark, tables_dir, "tidy_ledger")
    return ut.valid_intervals(typed_columns(ledger, ["instrument", "start_time", "end_time"]))


def trailing_window(spark: SparkSession, tables_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    return ut.trailing_window(valid_intervals(spark, tables_dir), days)


def split_by_hour(spark: SparkSession, tables_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    return ut.split_by_hour(trailing_window(spark, tables_dir, days))


def densify_hours(
    spark: SparkSession, tables_dir: str, days: int = DEFAULT_DAYS, include_idle: bool = False
) -> DataFrame:
    return ut.densify_hours(valid_intervals(spark, tables_dir), days, include_idle)


def hourly_utilisation(
    spark: SparkSession, tables_dir: str, days: int = DEFAULT_DAYS, include_idle: bool = False
) -> DataFrame:
    """Capped run minutes per instrument and hour over the last ``days`` days of data."""
    return ut.hourly_utilisation(valid_intervals(spark, tables_dir), days, include_idle)


def exclude_weekends(spark: SparkSession, tables_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    return ut.exclude_weekends(hourly_utilisation(spark, tables_dir, days))


def daily_utilisation(spark: SparkSession, tables_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    return ut.daily_utilisation(hourly_utilisation(spark, tables_dir, days))


def peak_hour_profile(spark: SparkSession, tables_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    return ut.peak_hour_profile(hourly_utilisation(spark, tables_dir, days))


def utilisation_by_process_type(spark: SparkSession, tables_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    prepare_session(spark)
    ledger = read_table(spark, tables_dir, "tidy_ledger")
    runs = typed_columns(ledger, ["instrument", "start_time", "end_time", "process_type"])
    return ut.utilisation_by_process_type(runs, days)


def busy_time_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.busy_time_union(valid_intervals(spark, tables_dir))


def run_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.run_overlaps(valid_intervals(spark, tables_dir))


def instrument_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.instrument_idle_gaps(valid_intervals(spark, tables_dir))


def fleet_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.fleet_concurrency(valid_intervals(spark, tables_dir))


def utilisation_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.utilisation_forecast(busy_time_union(spark, tables_dir))


def method_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mu.method_transitions(typed_tidy_runs(spark, tables_dir))


def method_fallbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mu.method_fallbacks(typed_tidy_runs(spark, tables_dir))
