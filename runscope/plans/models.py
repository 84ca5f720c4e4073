"""Learned-model jobs over the raw run ledger.

The cleaned runs are stored once, as finding the cutoff, fitting and scoring each read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runscope.operators import models as md
from runscope.plans.cleaning import tidy_over_raw
from runscope.sources.tables import materialize


def abort_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.abort_risk_model(materialize(tidy_over_raw(spark, tables_dir)))


def run_duration_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.run_duration_forecast(materialize(tidy_over_raw(spark, tables_dir)))
