"""Which methods follow each other, and which instruments can stand in for one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.operators.cleaning import UNKNOWN
from runscope.sources.tables import materialize


def method_transitions(tidy: DataFrame) -> DataFrame:
    """How often a method is followed by another on the same instrument and day, as count and share.

    Runs loaded twice count once.  Only one instrument's runs of one day are put in order together.
    """
    runs = tidy.where("instrument is not null and start_time is not null").distinct()
    method = F.coalesce("method_simplified", F.lit(UNKNOWN))
    order = [F.col(c).asc_nulls_last() for c in ("start_time", "end_time", "filename", "from_method")]
    in_day = Window.partitionBy("instrument", F.to_date("start_time")).orderBy(*order)
    pairs = (
        runs.select("instrument", "start_time", "end_time", "filename", method.alias("from_method"))
        .withColumn("to_method", F.lead("from_method").over(in_day))
        .where("to_method is not null")
    )
    counted = materialize(pairs.groupBy("from_method", "to_method").agg(F.count(F.lit(1)).alias("transitions")))
    totals = counted.groupBy("from_method").agg(F.sum("transitions").alias("total"))
    return counted.join(totals, "from_method").select(
        "from_method", "to_method", "transitions", (F.col("transitions") / F.col("total")).alias("share")
    )


def method_fallbacks(tidy: DataFrame) -> DataFrame:
    """For each instrument and method, the other instrument with most completed live runs of that method.

    Ties go to the name that comes first.  The ordered rows are counts, one for each instrument and method.
    """
    done = tidy.where(
        (F.lower("status") == "complete")
        & F.col("instrument").isNotNull()
        & (F.col("method_simplified") != UNKNOWN)
        & ~F.lower("sim_mode").eqNullSafe("sim")
    ).distinct()
    counts = done.groupBy("instrument", "method_simplified").agg(F.count(F.lit(1)).alias("runs"))
    ranked = (
        Window.partitionBy("method_simplified")
        .orderBy(F.col("runs").desc(), "instrument")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    entry = F.struct("instrument", "runs")
    placed = counts.select(
        "*",
        F.first(entry).over(ranked).alias("best"),
        F.nth_value(entry, 2).over(ranked).alias("second"),
        (F.count(F.lit(1)).over(ranked) - 1).alias("alternatives"),
    )
    other = F.when(F.col("best.instrument") == F.col("instrument"), F.col("second")).otherwise(F.col("best"))
    return placed.withColumn("other", other).select(
        "instrument",
        "method_simplified",
        "runs",
        "alternatives",
        F.col("other.instrument").alias("fallback"),
        F.coalesce("other.runs", F.lit(0)).cast("bigint").alias("fallback_runs"),
    )
