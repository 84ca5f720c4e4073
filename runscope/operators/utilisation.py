"""Hourly utilisation of instruments from tidy runs.

The chain is: valid intervals -> trailing window of N calendar days that
follows the data (not the clock) -> one row per run and clock hour touched ->
dense instrument x hour grid -> minutes used per hour capped at 60.

Scale notes
-----------
* The window bound comes from one global max, computed once and used as a
  constant, not a join.
* Runs are clipped to the window *before* they are split into hours, so a
  run contributes at most ``days * 24`` hour rows.
* Hour rows are summed with a partial (map-side) aggregate, so a busy
  instrument costs one row per hour per task before the shuffle.
* The dense grid is generated per instrument with ``sequence``; the only
  shuffle left is the join of the grid with the hourly sums on
  (instrument, hour_start).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions import epoch_seconds, from_epoch_seconds

HOUR = 3600
DAY = 86400

UTILISATION_COLUMNS = [
    "instrument",
    "date",
    "hour",
    "hour_start",
    "run_minutes",
    "available_minutes",
    "utilisation",
]


def valid_intervals(typed_runs: DataFrame) -> DataFrame:
    """Runs usable as time intervals: instrument, start and end present, end after start.

    Status and simulation mode are not filtered, so aborted and simulated runs
    count.  Repeated rows stay.
    """
    return typed_runs.where(
        F.col("instrument").isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") > F.col("start_time"))
    ).select("instrument", "start_time", "end_time")


def window_bounds(intervals: DataFrame, days: int = 40) -> tuple[Column, Column]:
    """(window_start, window_end) as timestamp literals.

    D is the date of the greatest end time; the window is
    [D - (days - 1) 00:00, D + 1 day 00:00).  D comes from one global max,
    computed once here (a partial aggregate per task, one row to the
    driver), so the plans that use the window carry constants instead of
    re-running the aggregate wherever the bounds appear.  No rows give NULL
    bounds, which select nothing.
    """
    last = intervals.agg(F.max("end_time").alias("m")).first()["m"]
    if last is None:
        none = F.lit(None).cast("timestamp_ntz")
        return none, none
    day = last.date()
    start = dt.datetime.combine(day - dt.timedelta(days=days - 1), dt.time())
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    return (
        F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"),
        F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"),
    )


def trailing_window(intervals: DataFrame, days: int = 40, bounds: tuple[Column, Column] | None = None) -> DataFrame:
    """Clip intervals to the ``days`` calendar days ending on the day of the latest end."""
    w_start, w_end = bounds or window_bounds(intervals, days)
    return (
        intervals.where((F.col("end_time") > w_start) & (F.col("start_time") < w_end))
        .select(
            "instrument",
            F.greatest("start_time", w_start).alias("start_time"),
            F.least("end_time", w_end).alias("end_time"),
        )
    )


def split_by_hour(clipped: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per interval and clock hour it touches, with the seconds of overlap.

    Intervals are half-open, so a run ending at 12:00 adds nothing to the
    12:00 hour.  Per input row the overlap seconds add up to its length.
    ``extra`` columns are carried along unchanged.
    """
    extra = extra or []
    s = epoch_seconds("start_time")
    e = epoch_seconds("end_time")
    first_hour = F.floor(s / HOUR) * HOUR
    last_hour = F.floor((e - 1) / HOUR) * HOUR
    exploded = clipped.where(F.col("end_time") > F.col("start_time")).select(
        "instrument",
        *extra,
        s.alias("_s"),
        e.alias("_e"),
        F.explode(F.sequence(first_hour.cast("bigint"), last_hour.cast("bigint"), F.lit(HOUR).cast("bigint"))).alias("_h"),
    )
    return exploded.select(
        "instrument",
        from_epoch_seconds("_h").alias("hour_start"),
        *extra,
        (F.least(F.col("_e"), F.col("_h") + HOUR) - F.greatest(F.col("_s"), F.col("_h"))).cast("bigint").alias("overlap_seconds"),
    )


def densify_hours(intervals: DataFrame, days: int = 40, include_idle: bool = False) -> DataFrame:
    """Every reported instrument x every hour of the window, with used seconds or 0.

    Reported instruments are those with a run inside the window, or with
    ``include_idle`` every instrument that has a valid interval at all.
    """
    bounds = window_bounds(intervals, days)
    clipped = trailing_window(intervals, days, bounds)
    used = split_by_hour(clipped).groupBy("instrument", "hour_start").agg(F.sum("overlap_seconds").alias("used_seconds"))
    reported = (intervals if include_idle else clipped).select("instrument").distinct()
    first = epoch_seconds(bounds[0])
    grid = reported.select(
        "instrument",
        F.explode(F.sequence(first, first + (days * 24 - 1) * HOUR, F.lit(HOUR).cast("bigint"))).alias("_h"),
    ).select("instrument", from_epoch_seconds("_h").alias("hour_start"))
    return grid.join(used, ["instrument", "hour_start"], "left").select(
        "instrument",
        "hour_start",
        F.coalesce(F.col("used_seconds"), F.lit(0)).cast("bigint").alias("used_seconds"),
    )


def hourly_utilisation(intervals: DataFrame, days: int = 40, include_idle: bool = False) -> DataFrame:
    """Run minutes per instrument-hour, capped at 60, and the utilisation ratio.

    Overlapping runs are summed, then capped, so two identical 20-minute runs
    give 40 minutes.  Idle hours are 0 (the cap is applied after filling).
    """
    dense = densify_hours(intervals, days, include_idle)
    run_minutes = F.least(F.lit(60.0), F.col("used_seconds") / F.lit(60.0))
    return dense.select(
        "instrument",
        F.to_date("hour_start").alias("date"),
        F.hour("hour_start").cast("bigint").alias("hour"),
        "hour_start",
        run_minutes.alias("run_minutes"),
        F.lit(60).cast("bigint").alias("available_minutes"),
        (run_minutes / F.lit(60.0)).alias("utilisation"),
    )


def exclude_weekends(utilisation: DataFrame) -> DataFrame:
    """Keep Monday-Friday rows; weekends still counted towards the window length."""
    return utilisation.where(F.weekday("date") < 5)


def daily_utilisation(utilisation: DataFrame) -> DataFrame:
    """Per instrument and day: summed capped run minutes and the share of 1440."""
    return utilisation.groupBy("instrument", "date").agg(F.sum("run_minutes").alias("run_minutes")).select(
        "instrument", "date", "run_minutes", (F.col("run_minutes") / F.lit(1440.0)).alias("utilisation")
    )


def peak_hour_profile(utilisation: DataFrame) -> DataFrame:
    """Fleet-wide mean utilisation by weekday (1 = Monday) and hour of day."""
    return (
        utilisation.groupBy((F.weekday("date") + 1).cast("int").alias("weekday"), "hour")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("utilisation").alias("mean_utilisation"))
        .select("weekday", "hour", "rows", "mean_utilisation")
    )


def utilisation_by_process_type(typed_runs: DataFrame, days: int = 40) -> DataFrame:
    """Uncapped instrument minutes per process type and day inside the window.

    Uses the same valid intervals and window as the hourly report; each hour
    row carries its run's process type (NULL counts as 'Unknown').
    """
    runs = typed_runs.where(
        F.col("instrument").isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") > F.col("start_time"))
    ).select("instrument", "start_time", "end_time", F.coalesce("process_type", F.lit("Unknown")).alias("process_type"))
    w_start, w_end = window_bounds(runs, days)
    clipped = runs.where((F.col("end_time") > w_start) & (F.col("start_time") < w_end)).select(
        "instrument",
        "process_type",
        F.greatest("start_time", w_start).alias("start_time"),
        F.least("end_time", w_end).alias("end_time"),
    )
    hours = split_by_hour(clipped, extra=["process_type"])
    return (
        hours.groupBy("process_type", F.to_date("hour_start").alias("date"))
        .agg(
            (F.sum("overlap_seconds") / F.lit(60.0)).alias("run_minutes"),
            F.count_distinct("instrument").alias("instruments"),
        )
        .select("process_type", "date", "run_minutes", "instruments")
    )
