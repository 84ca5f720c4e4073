"""What script monitoring misses or repeats: silent restarts, unwatched stretches, shared outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions import seconds_between
from runscope.operators.sequences import neighbours
from runscope.sources.tables import materialize


def _linked_polls(polls: DataFrame) -> DataFrame:
    """Each host's distinct polls with the time of the poll before."""
    return neighbours(polls.select("host", "poll_ts").distinct(), ["host"], ["poll_ts"], ["poll_ts"])


def _scripts_at(detected: DataFrame, poll_ts: str, *more: str) -> DataFrame:
    """The scripts seen at each poll, its time named ``poll_ts``, to be joined by a shuffle.

    They grow with the process snapshots, and their size is guessed from compressed
    files, so a join left to itself may send them whole to every executor.
    """
    return detected.select("host", "script", F.col("poll_ts").alias(poll_ts), *more).hint("merge")


def script_restarts(polls: DataFrame, detected: DataFrame) -> DataFrame:
    """Every process that each script has run as, with its first and last sighting.

    ``unnoticed`` marks a process that took over between two polls: the script
    was there at the host's poll before, so no outage was seen.
    """
    processes = detected.groupBy("host", "script", "pid", "create_time").agg(
        F.min("poll_ts").alias("first_seen_at"), F.max("poll_ts").alias("last_seen_at"), F.count(F.lit(1)).alias("polls")
    )
    before = _linked_polls(polls).select("host", F.col("poll_ts").alias("first_seen_at"), "prev_poll_ts")
    # A process can't be seen before its first sighting, so whatever ran then was another one.
    other = _scripts_at(detected.withColumn("seen_before", F.lit(True)), "prev_poll_ts", "seen_before")
    return (
        processes.join(before, ["host", "first_seen_at"], "left")
        .join(other, ["host", "script", "prev_poll_ts"], "left")
        .select(
            "host", "script", "pid", "create_time", "first_seen_at", "last_seen_at", "polls",
            F.coalesce("seen_before", F.lit(False)).alias("unnoticed"),
        )
    )


def monitoring_gaps(polls: DataFrame, detected: DataFrame, max_gap_seconds: float = 60) -> DataFrame:
    """Stretches of more than ``max_gap_seconds`` without a poll of a host, and how many scripts were lost in them."""
    gaps = materialize(
        _linked_polls(polls)
        .select(
            "host",
            F.col("prev_poll_ts").alias("gap_start"),
            F.col("poll_ts").alias("gap_end"),
            seconds_between(F.col("prev_poll_ts"), F.col("poll_ts")).alias("gap_seconds"),
        )
        .where(F.col("gap_seconds") > max_gap_seconds)
    )
    before = gaps.join(_scripts_at(detected, "gap_start"), ["host", "gap_start"])
    lost = (
        before.join(_scripts_at(detected, "gap_end"), ["host", "script", "gap_end"], "left_anti")
        .groupBy("host", "gap_start")
        .agg(F.count(F.lit(1)).alias("scripts_lost"))
    )
    return gaps.join(lost, ["host", "gap_start"], "left").select(
        "host", "gap_start", "gap_end", "gap_seconds", F.coalesce("scripts_lost", F.lit(0)).cast("bigint").alias("scripts_lost")
    )


def outage_incidents(outages: DataFrame, gap_seconds: float = 20) -> DataFrame:
    """Outages of any hosts and scripts grouped into incidents, each begun at most ``gap_seconds`` after the one before.

    Only distinct times are put in order, day by day; a day takes over the
    incident that was open at the end of the day before.
    """
    linked = neighbours(outages.select("offline_at").distinct(), [], ["offline_at"], ["offline_at"])
    opens = F.col("prev_offline_at").isNull() | (seconds_between(F.col("prev_offline_at"), F.col("offline_at")) > gap_seconds)
    times = materialize(
        linked.select("offline_at", F.to_date("offline_at").alias("day"), F.when(opens, F.col("offline_at")).alias("opened"))
    )
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row a day, so this window is small.
    carried = times.groupBy("day").agg(F.max("opened").alias("last")).select("day", F.max("last").over(earlier_days).alias("carried"))
    so_far = F.max("opened").over(Window.partitionBy("day").orderBy("offline_at"))
    incidents = times.withColumn("own", so_far).join(carried, "day").select("offline_at", F.coalesce("own", "carried").alias("started_at"))
    return (
        outages.join(incidents, "offline_at")
        .groupBy("started_at")
        .agg(
            F.max("offline_at").alias("last_offline_at"),
            F.when(F.count("recovered_at") == F.count(F.lit(1)), F.max("recovered_at")).alias("recovered_at"),
            F.count(F.lit(1)).alias("outages"),
            F.count_distinct("host").alias("hosts"),
            F.count_distinct("script").alias("scripts"),
        )
    )
