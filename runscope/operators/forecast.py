"""Forecasting each instrument's busy time per day from its own history.

A few simple forecasts are fitted for every instrument: its mean or its median over
all days, or over the same weekday.  Which one is used is decided for the whole fleet
by the week before the one to be forecast, so the choice never sees the days it is
judged by.  The work grows with instruments times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.sources.tables import materialize

WEEK = 7
DAY_SECONDS = 86400
FORECASTS = ["mean", "median", "weekday_mean", "weekday_median"]


def _fits(history: DataFrame, before: int) -> DataFrame:
    """Every forecast of ``FORECASTS`` per instrument and weekday, from the days before day number ``before``."""
    known = history.where(F.col("day") < before)
    seconds = F.col("seconds")
    whole = known.groupBy("instrument").agg(F.avg(seconds).alias("mean"), F.percentile(seconds, F.lit(0.5)).alias("median"))
    weekday = known.groupBy("instrument", (F.col("day") % WEEK).alias("weekday")).agg(
        F.avg(seconds).alias("weekday_mean"), F.percentile(seconds, F.lit(0.5)).alias("weekday_median")
    )
    return whole.join(weekday, "instrument")


def _forecast(history: DataFrame, days: DataFrame, first: int) -> DataFrame:
    """``instrument, day, predicted`` for ``days`` from the history before day number ``first``."""
    week_before = history.where(F.col("day").between(first - WEEK, first - 1)).withColumn("weekday", F.col("day") % WEEK)
    tried = week_before.join(_fits(history, first - WEEK), ["instrument", "weekday"])
    errors = tried.agg(*[F.avg(F.abs(F.col(f) - F.col("seconds"))).alias(f) for f in FORECASTS]).first().asDict()
    best = min(FORECASTS, key=lambda f: (errors[f] is None, errors[f]))
    wanted = days.withColumn("weekday", F.col("day") % WEEK)
    fits = _fits(history, first)
    overall = fits.groupBy("instrument").agg(F.first("mean").alias("overall"))
    return (
        wanted.join(fits, ["instrument", "weekday"], "left")
        .join(overall, "instrument")
        .select("instrument", "day", F.coalesce(best, "overall").alias("predicted"))
    )


def utilisation_forecast(busy: DataFrame) -> DataFrame:
    """Busy seconds per instrument for the last week on record and the week after it, forecast and actual.

    ``busy`` has ``instrument, date, busy_seconds``; a date without a row counts
    as idle.  The last week is forecast from the days before it only, the coming
    one from all days.  Instruments first used in the last week are left out.
    """
    epoch = F.lit("1970-01-01").cast("date")
    rows = materialize(busy.select("instrument", F.datediff("date", epoch).alias("day"), F.col("busy_seconds").alias("seconds")))
    first, last = rows.agg(F.min("day"), F.max("day")).first()
    if last is None:
        first = last = 0
    week = last - WEEK + 1
    known = rows.where(F.col("day") < week).select("instrument").distinct()
    span = known.select("instrument", F.explode(F.sequence(F.lit(first), F.lit(last + WEEK))).alias("day"))
    grid = materialize(
        span.join(rows, ["instrument", "day"], "left").select(
            "instrument", "day", F.when(F.col("day") <= last, F.coalesce("seconds", F.lit(0))).cast("bigint").alias("seconds")
        )
    )
    history = grid.where(F.col("day") <= last)
    days = grid.select("instrument", "day")
    predicted = _forecast(history, days.where(F.col("day").between(week, last)), week).union(
        _forecast(history, days.where(F.col("day") > last), last + 1)
    )
    bounded = F.least(F.greatest("predicted", F.lit(0.0)), F.lit(float(DAY_SECONDS)))
    return grid.join(predicted, ["instrument", "day"]).select(
        "instrument", F.date_add(epoch, F.col("day")).alias("date"), F.col("seconds").alias("actual_seconds"), bounded.alias("predicted_seconds")
    )
