"""Drop-folder hand-off jobs over the dropped_files and drive_catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runscope.operators import handoff as ho
from runscope.sources.tables import prepare_session, read_table


def _eligible(spark: SparkSession, tables_dir: str, keep_outcome: bool) -> DataFrame:
    prepare_session(spark)
    return ho.scan_drop_folder(read_table(spark, tables_dir, "dropped_files"), keep_outcome)


def scan_drop_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _eligible(spark, tables_dir, False)


def assign_unique_names(spark: SparkSession, tables_dir: str, folder_id: str = ho.DEFAULT_FOLDER) -> DataFrame:
    return ho.assign_unique_names(
        _eligible(spark, tables_dir, True), read_table(spark, tables_dir, "drive_catalogue"), folder_id
    )


def transfer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ho.transfer_summary(_eligible(spark, tables_dir, True))


def failed_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ho.failed_transfers(_eligible(spark, tables_dir, True))


def transfer_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ho.transfer_outcomes(_eligible(spark, tables_dir, True))


def handoff_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ho.handoff_latency(_eligible(spark, tables_dir, False), read_table(spark, tables_dir, "transfer_attempts"))
