"""Reports over run ledgers: key quality, taxonomy gaps, method and outcome statistics.

All are grouped aggregates with map-side partial aggregation, so a busy
instrument or method costs one partial row per task before the shuffle.
Ranked outputs rank already-aggregated rows, whose number per group is
bounded by the distinct values in it (methods per instrument).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions import monday_of, strip_ws
from runscope.operators.cleaning import UNKNOWN
from runscope.operators.nearest_names import nearest_names
from runscope.sources.ledgers import RAW_COLUMNS


def duplicate_run_keys(raw: DataFrame) -> DataFrame:
    """Ledger keys occurring in more than one row: occurrences, distinct full rows, instruments."""
    return (
        raw.where(F.col("filename").isNotNull())
        .groupBy("filename")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*RAW_COLUMNS)).alias("distinct_rows"),
            F.count_distinct("instrument").alias("instruments"),
        )
        .where(F.col("rows") > 1)
    )


def method_key(col: str = "method"):
    return F.lower(strip_ws(F.col(col)))


def unknown_methods(tidy: DataFrame) -> DataFrame:
    """Method names the taxonomy does not classify, for extending it."""
    return (
        tidy.where((F.col("process_type") == UNKNOWN) & F.col("method").isNotNull())
        .groupBy(method_key().alias("method_key"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_distinct("instrument").alias("instruments"),
            F.max("start_time").alias("last_start"),
        )
    )


def top_methods_per_instrument(tidy: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most-run simplified methods per instrument; ties to the smaller name."""
    counts = (
        tidy.where(F.col("instrument").isNotNull())
        .groupBy("instrument", "method_simplified")
        .agg(F.count(F.lit(1)).alias("runs"))
    )
    rank = F.row_number().over(
        Window.partitionBy("instrument").orderBy(F.col("runs").desc(), F.col("method_simplified").asc())
    )
    return counts.select("instrument", rank.cast("int").alias("rank"), "method_simplified", "runs").where(
        F.col("rank") <= top
    )


def approx_distinct_methods(raw: DataFrame) -> DataFrame:
    """Distinct methods (trimmed, lower-cased) per instrument.

    Distinct (instrument, method) pairs are de-duplicated map-side before
    the shuffle, so the count is exact at the cost of a sketch.
    """
    return (
        raw.where(F.col("instrument").isNotNull() & F.col("method").isNotNull())
        .groupBy("instrument")
        .agg(F.count_distinct(method_key()).alias("distinct_methods"))
    )


def approx_run_duration_quantiles(tidy: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90, p99 of run duration per process type (rank error <= n / accuracy)."""
    q = F.percentile_approx("run_duration_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        tidy.where(F.col("run_duration_minutes").isNotNull())
        .groupBy("process_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "process_type",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def method_run_stats(tidy: DataFrame) -> DataFrame:
    """Per process type and simplified method: outcome counts and median minutes of completed runs."""
    status = F.col("status")
    complete_minutes = F.when((status == "complete"), F.col("run_duration_minutes"))
    return tidy.groupBy("process_type", "method_simplified").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "complete").alias("complete"),
        F.count_if(status == "aborted").alias("aborted"),
        F.count_if(status == "incomplete").alias("incomplete"),
        F.median(complete_minutes).alias("median_minutes"),
    )


def abort_rate_by_instrument(tidy: DataFrame) -> DataFrame:
    """Weekly share of finished runs that were aborted, per instrument (weeks start Monday)."""
    weekly = (
        tidy.where(F.col("start_time").isNotNull())
        .groupBy("instrument", monday_of("start_time").alias("week"))
        .agg(
            F.count_if(F.col("status") == "complete").alias("complete"),
            F.count_if(F.col("status") == "aborted").alias("aborted"),
        )
    )
    finished = F.col("complete") + F.col("aborted")
    return weekly.select(
        "instrument",
        "week",
        "complete",
        "aborted",
        F.when(finished > 0, F.col("aborted") / finished).alias("abort_rate"),
    )


def sim_vs_live_runs(tidy: DataFrame) -> DataFrame:
    """Runs per instrument and simulation mode (NULL kept as its own value)."""
    return tidy.groupBy("instrument", "sim_mode").agg(F.count(F.lit(1)).alias("runs"))


def instrument_daily_runs(tidy: DataFrame) -> DataFrame:
    """Per instrument and day of start: runs started, completed and aborted.

    Throughput to read next to utilisation: a busy instrument with many
    aborts shows here while its hours look well used.
    """
    status = F.col("status")
    return (
        tidy.where(F.col("start_time").isNotNull())
        .groupBy("instrument", "run_date")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(status == "complete").alias("complete"),
            F.count_if(status == "aborted").alias("aborted"),
        )
    )


def method_duration_drift(tidy: DataFrame) -> DataFrame:
    """Per simplified method and week: median minutes of completed runs and the change
    from the calendar week before (NULL when that week had no completed run).

    Weekly medians are one row per method and week; the previous week is
    joined on ``week - 7 days``, so a gap in a method's weeks is not
    mistaken for the week before.
    """
    done = tidy.where(
        (F.col("status") == "complete") & F.col("start_time").isNotNull() & F.col("run_duration_minutes").isNotNull()
    )
    weekly = done.groupBy("method_simplified", monday_of("start_time").alias("week")).agg(
        F.count(F.lit(1)).alias("complete_runs"), F.median("run_duration_minutes").alias("median_minutes")
    )
    before = weekly.select(
        "method_simplified",
        F.date_add("week", 7).alias("week"),
        F.col("median_minutes").alias("previous_median_minutes"),
    )
    return weekly.join(before, ["method_simplified", "week"], "left").select(
        "method_simplified",
        "week",
        "complete_runs",
        "median_minutes",
        "previous_median_minutes",
        (F.col("median_minutes") - F.col("previous_median_minutes")).alias("change_minutes"),
    )


def suggest_method_classes(unknown: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """For each unclassified method (rows of :func:`unknown_methods`) the class of the most similarly spelled variant.

    Case and outer white space of variants play no part.  However far the
    nearest variant is, it is given; an empty method gets no suggestion.
    """
    variants = taxonomy.select(method_key("variant").alias("name"), "priority", "variant", "process_type", "method_simplified")
    asked = unknown.where("method_key <> ''").select(F.col("method_key").alias("text"), "runs")
    nearest = nearest_names(asked.select("text"), variants)
    return asked.join(nearest, "text").select(
        F.col("text").alias("method_key"), "runs", "variant", "process_type", "method_simplified", F.col("distance").cast("bigint").alias("distance")
    )
