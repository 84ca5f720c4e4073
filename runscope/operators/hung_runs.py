"""Instruments that report a run and then nothing for longer than such runs take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.operators.cleaning import TAXONOMY_BROADCAST_ROWS, UNKNOWN, classify
from runscope.operators.joins import broadcast_if_small
from runscope.operators.sequences import neighbours

UPDATE = (
    "path string, instrument string, method string, method_simplified string, updated_at timestamp_ntz, "
    "usual_minutes double, deadline timestamp_ntz"
)


def usual_minutes(tidy: DataFrame) -> DataFrame:
    """Median minutes of completed runs by simplified method."""
    done = tidy.where((F.lower("status") == "complete") & (F.col("run_duration_minutes") > 0))
    return done.groupBy(F.coalesce("method_simplified", F.lit(UNKNOWN)).alias("method_simplified")).agg(
        F.median("run_duration_minutes").alias("usual_minutes")
    )


def with_deadlines(updates: DataFrame, taxonomy: DataFrame, usual: DataFrame, factor: float) -> DataFrame:
    """Status updates as ``UPDATE`` rows; ``deadline`` is when a reported run should have been followed by another update.

    Updates that report no run, or one of unknown length, have no deadline.
    """
    known = classify(updates, taxonomy).join(broadcast_if_small(usual, TAXONOMY_BROADCAST_ROWS), "method_simplified", "left")
    wait = F.round(F.col("usual_minutes") * factor * 60_000_000).cast("bigint")
    deadline = F.when(F.lower("state") == "running", F.timestamp_add("MICROSECOND", wait, F.col("updated_at")))
    return known.select("path", "instrument", "method", "method_simplified", "updated_at", "usual_minutes", deadline.alias("deadline"))


def silent_runs(updates: DataFrame) -> DataFrame:
    """Rows with a deadline up to which their instrument sent no later update."""
    times = neighbours(
        updates.select("instrument", "updated_at").distinct(), ["instrument"], ["updated_at"], ["updated_at"], prev=False, nxt=True
    )
    followed = updates.where("deadline is not null").join(times, ["instrument", "updated_at"])
    return followed.where("next_updated_at is null or next_updated_at > deadline").select(*updates.columns)
