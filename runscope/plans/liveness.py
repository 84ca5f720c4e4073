"""Liveness jobs over the poll and process snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runscope.operators import liveness as lv
from runscope.operators import monitoring as mo
from runscope.sources.tables import materialize, prepare_session, read_table


def detect_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return lv.detect_scripts(read_table(spark, tables_dir, "processes"))


def heartbeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heartbeat rows with their previous-poll links, shared by the liveness reports.

    The detected scripts feed both the known-script list and the presence
    marks, and the reports read the heartbeat several times (day links,
    latest-n cuts), so both are computed once into the checkpoint folder
    instead of rescanning the process snapshots for every use.
    """
    detected = materialize(detect_scripts(spark, tables_dir))
    return materialize(lv.heartbeat_status(read_table(spark, tables_dir, "polls"), detected))


def heartbeat_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heartbeat(spark, tables_dir).select(*lv.HEARTBEAT_COLUMNS)


def outage_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lv.outage_alerts(heartbeat(spark, tables_dir))


def outage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lv.outage_durations(heartbeat(spark, tables_dir))


def status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    detected = materialize(detect_scripts(spark, tables_dir))
    return lv.status_history(lv.newest_heartbeat(read_table(spark, tables_dir, "polls"), detected))


def script_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.script_restarts(read_table(spark, tables_dir, "polls"), materialize(detect_scripts(spark, tables_dir)))


def monitoring_gaps(spark: SparkSession, tables_dir: str, max_gap_seconds: float = 60) -> DataFrame:
    detected = materialize(detect_scripts(spark, tables_dir))
    return mo.monitoring_gaps(read_table(spark, tables_dir, "polls"), detected, max_gap_seconds)


def outage_incidents(spark: SparkSession, tables_dir: str, gap_seconds: float = 20) -> DataFrame:
    return mo.outage_incidents(materialize(outage_durations(spark, tables_dir)), gap_seconds)


def throttled_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lv.throttled_history(heartbeat(spark, tables_dir))


def script_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lv.script_uptime(heartbeat(spark, tables_dir))
