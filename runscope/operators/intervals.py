"""Interval analytics per instrument: covered time, overlapping pairs, idle gaps.

All three are sweep-line computations over start/end events, written so that
no step gathers an instrument's whole history into one task and no step pairs
runs with each other:

1. Each interval becomes a +1 event at its start and a -1 event at its end.
   Events are pre-aggregated per (instrument, second), so a window partition
   never holds more than one row per distinct second.
2. Windows are partitioned by (instrument, day).  A day holds at most 86,401
   distinct seconds, which bounds every window partition regardless of data
   volume or how busy one instrument is.
3. The running count of open intervals across days comes from a second, tiny
   window over per-day totals (one row per instrument and day), added back as
   an offset: a two-level prefix sum.

Times are whole seconds (the ledger's resolution).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions import epoch_seconds, from_epoch_seconds
from runscope.sources.tables import materialize

DAY = 86400


def _events(starts_ends: DataFrame, day: Column | None = None) -> DataFrame:
    """(instrument, s, e[, day]) -> one row per (instrument, day, t) with n_start and n_end."""
    rows = starts_ends.select(
        "instrument",
        F.explode(
            F.array(
                F.struct(F.col("s").alias("t"), F.lit(1).alias("st"), F.lit(0).alias("en")),
                F.struct(F.col("e").alias("t"), F.lit(0).alias("st"), F.lit(1).alias("en")),
            )
        ).alias("ev"),
        *([day.alias("day")] if day is not None else []),
    ).select("instrument", "ev.t", "ev.st", "ev.en", *(["day"] if day is not None else []))
    if day is None:
        rows = rows.withColumn("day", F.floor(F.col("t") / DAY))
    return rows.groupBy("instrument", "day", "t").agg(
        F.sum("st").cast("bigint").alias("n_start"), F.sum("en").cast("bigint").alias("n_end")
    )


def _sweep(events: DataFrame) -> DataFrame:
    """Add ``k_before`` (intervals open just before t) and ``next_t`` (the next event time)."""
    net = F.col("n_start") - F.col("n_end")
    per_day = events.groupBy("instrument", "day").agg(F.sum(net).alias("day_net"), F.min("t").alias("day_first"))
    by_day = Window.partitionBy("instrument").orderBy("day")
    offsets = per_day.select(
        "instrument",
        "day",
        F.coalesce(F.sum("day_net").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lead("day_first").over(by_day).alias("next_day_first"),
    )
    in_day = Window.partitionBy("instrument", "day").orderBy("t")
    return events.join(offsets, ["instrument", "day"]).select(
        "instrument",
        "day",
        "t",
        "n_start",
        "n_end",
        (F.col("offset") + F.coalesce(F.sum(net).over(in_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias(
            "k_before"
        ),
        F.coalesce(F.lead("t").over(in_day), F.col("next_day_first")).alias("next_t"),
    )


def _seconds(intervals: DataFrame, *keep: str) -> DataFrame:
    return intervals.select("instrument", epoch_seconds("start_time").alias("s"), epoch_seconds("end_time").alias("e"), *keep)


def _day_pieces(intervals: DataFrame, *keep: str) -> DataFrame:
    """Split intervals at midnights: (instrument, day, s, e) with s < e inside one day, and the columns ``keep``."""
    secs = _seconds(intervals, *keep)
    return (
        secs.select(
            "instrument",
            "s",
            "e",
            *keep,
            F.explode(F.sequence(F.floor(F.col("s") / DAY), F.floor((F.col("e") - 1) / DAY))).alias("day"),
        )
        .select(
            "instrument",
            "day",
            F.greatest("s", F.col("day") * DAY).alias("s"),
            F.least("e", (F.col("day") + 1) * DAY).alias("e"),
            *keep,
        )
    )


def _day_sweep(intervals: DataFrame) -> DataFrame:
    return _sweep_pieces(_day_pieces(intervals))


def _sweep_pieces(pieces: DataFrame) -> DataFrame:
    swept = _sweep(_events(pieces, day=F.col("day")))
    k_after = F.col("k_before") + F.col("n_start") - F.col("n_end")
    return swept.select(
        "instrument",
        "day",
        k_after.alias("k"),
        F.when(k_after > 0, F.col("next_t") - F.col("t")).otherwise(F.lit(0)).alias("span"),
    )


def _date_of(day: str = "day") -> Column:
    return F.to_date(from_epoch_seconds(F.col(day) * DAY))


def busy_time_union(intervals: DataFrame) -> DataFrame:
    """Per instrument and date, seconds covered by at least one run (overlaps counted once)."""
    swept = _day_sweep(intervals)
    return (
        swept.groupBy("instrument", "day")
        .agg(F.sum("span").cast("bigint").alias("busy_seconds"))
        .where(F.col("busy_seconds") > 0)
        .select("instrument", _date_of().alias("date"), "busy_seconds")
    )


def fleet_concurrency(intervals: DataFrame) -> DataFrame:
    """Per date, how many instruments ran at all, the most that ran at once, since when and for how long in total.

    Each instrument's runs are first merged into stretches of being busy, cut at
    midnight.  Their starts and ends are summed per second over the whole fleet,
    so a date's sweep holds at most one row for each of its seconds.
    """
    swept = _sweep(_events(_day_pieces(intervals), day=F.col("day")))
    k_after = F.col("k_before") + F.col("n_start") - F.col("n_end")
    turns = swept.select("instrument", "day", "t", ((k_after > 0).cast("int") - (F.col("k_before") > 0).cast("int")).alias("turn")).where("turn <> 0")
    turns = materialize(turns)
    in_day = Window.partitionBy("day").orderBy("t")
    levels = (
        turns.groupBy("day", "t").agg(F.sum("turn").alias("turn"))
        .select(
            "day",
            "t",
            F.sum("turn").over(in_day.rowsBetween(Window.unboundedPreceding, 0)).alias("busy"),
            (F.lead("t").over(in_day) - F.col("t")).alias("span"),
        )
        .where("busy > 0")
    )
    per_level = levels.groupBy("day", "busy").agg(F.min("t").alias("since"), F.sum("span").alias("seconds"))
    peaks = per_level.groupBy("day").agg(F.max(F.struct("busy", "since", "seconds")).alias("peak"))
    instruments = turns.groupBy("day", "instrument").agg(F.lit(1).alias("one")).groupBy("day").count()
    return peaks.join(instruments, "day").select(
        _date_of().alias("date"),
        F.col("count").alias("busy_instruments"),
        F.col("peak.busy").alias("peak_instruments"),
        from_epoch_seconds("peak.since").alias("peak_at"),
        F.col("peak.seconds").cast("bigint").alias("peak_seconds"),
    )


def utilisation_revisions(runs: DataFrame, grace_days: int = 1) -> DataFrame:
    """Dates whose busy time grew after they were reported, because runs became known late.

    ``runs`` has ``instrument, start_time, end_time, known_at``.  A date is
    reported ``grace_days`` days after it ended; ``reported_seconds`` counts the
    runs known by then, ``final_seconds`` all of them, overlaps once.
    """
    secs = runs.select("instrument", "start_time", "end_time", epoch_seconds("known_at").alias("known"))
    pieces = materialize(_day_pieces(secs, "known").withColumn("in_time", F.col("known") < (F.col("day") + grace_days + 1) * DAY))

    def busy(some: DataFrame, name: str) -> DataFrame:
        return _sweep_pieces(some).groupBy("instrument", "day").agg(F.sum("span").cast("bigint").alias(name))

    late = pieces.where("not in_time").select("instrument", "day").distinct()
    concerned = materialize(pieces.join(late, ["instrument", "day"]))
    both = busy(concerned, "final_seconds").join(busy(concerned.where("in_time"), "reported_seconds"), ["instrument", "day"], "left")
    return both.select(
        "instrument", _date_of().alias("date"), F.coalesce("reported_seconds", F.lit(0)).cast("bigint").alias("reported_seconds"), "final_seconds"
    ).where("final_seconds <> reported_seconds")


def run_overlaps(intervals: DataFrame) -> DataFrame:
    """Per instrument: number of overlapping run pairs and their summed overlap seconds.

    Pairs are counted without forming them: a run starting at t overlaps every
    run still open at t, plus every other run starting at t.  The overlap
    seconds of all pairs equal the integral of C(k, 2) over time, where k is
    the number of runs open at that moment.
    """
    swept = _sweep(_events(_seconds(intervals)))
    pairs = swept.groupBy("instrument").agg(
        F.sum(
            F.col("n_start") * (F.col("k_before") - F.col("n_end"))
            + F.col("n_start") * (F.col("n_start") - 1) / 2
        )
        .cast("bigint")
        .alias("overlap_pairs")
    )
    day_swept = _day_sweep(intervals)
    seconds = day_swept.groupBy("instrument").agg(
        F.sum((F.col("k") * (F.col("k") - 1) / 2) * F.col("span")).cast("bigint").alias("overlap_seconds")
    )
    return (
        pairs.join(seconds, "instrument", "left")
        .where(F.col("overlap_pairs") > 0)
        .select("instrument", "overlap_pairs", F.coalesce("overlap_seconds", F.lit(0)).cast("bigint").alias("overlap_seconds"))
    )


def instrument_idle_gaps(intervals: DataFrame) -> DataFrame:
    """Per instrument, the longest stretch with no run in progress between its first and last run.

    Overlapping or touching runs merge into one block; a gap is the space
    between consecutive blocks.  Ties go to the earliest gap.
    """
    swept = _sweep(_events(_seconds(intervals)))
    k_after = F.col("k_before") + F.col("n_start") - F.col("n_end")
    gaps = swept.where((k_after == 0) & F.col("next_t").isNotNull()).select(
        "instrument",
        F.col("t").alias("g_start"),
        F.col("next_t").alias("g_end"),
        (F.col("next_t") - F.col("t")).alias("g_len"),
    )
    best = gaps.groupBy("instrument").agg(
        F.max_by(F.struct("g_start", "g_end", "g_len"), F.struct(F.col("g_len"), -F.col("g_start"))).alias("g")
    )
    return best.select(
        "instrument",
        from_epoch_seconds("g.g_start").alias("gap_start"),
        from_epoch_seconds("g.g_end").alias("gap_end"),
        F.col("g.g_len").cast("bigint").alias("gap_seconds"),
    )
