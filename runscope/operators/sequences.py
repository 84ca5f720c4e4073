"""Ordered neighbours (previous / next row per key) without one huge window partition.

A plain ``lag`` over ``partitionBy(key)`` sorts every row of a key in one
task, which breaks down when one host or instrument holds a large share of
the rows.  Here rows are windowed per (key, day), and the neighbour of a
day's first (or last) row comes from a small table holding one row per key
and day, windowed over days.  Every window partition is then bounded by one
key's rows in one day plus the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbours(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    prev: bool = True,
    nxt: bool = False,
    day_of: str | None = None,
) -> DataFrame:
    """Add ``prev_<v>`` and/or ``next_<v>`` for each value column, per key in ``order``.

    ``order`` must give a total order within a key (add a tie-breaker).  The
    first column of ``order`` (a timestamp, or ``day_of``) defines the day.
    """
    day_src = F.col(day_of or order[0])
    staged = df.withColumn("_day", F.to_date(day_src))
    cols = list(dict.fromkeys(order + values))
    in_day = Window.partitionBy(*keys, "_day").orderBy(*order)
    ordering = F.struct(*[F.col(c) for c in order])
    per_day = staged.groupBy(*keys, "_day").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_last"),
        F.min_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_first"),
    )
    by_day = Window.partitionBy(*keys).orderBy("_day")
    day_links = per_day.select(
        *keys,
        "_day",
        F.lag("_last").over(by_day).alias("_prev_day_last"),
        F.lead("_first").over(by_day).alias("_next_day_first"),
    )
    out = staged
    added = []
    for v in values:
        if prev:
            out = out.withColumn(f"_lp_{v}", F.lag(v).over(in_day))
            added.append(("prev", v))
        if nxt:
            out = out.withColumn(f"_ln_{v}", F.lead(v).over(in_day))
            added.append(("next", v))
    out = out.withColumn("_is_first", F.row_number().over(in_day) == 1)
    if nxt:
        out = out.withColumn("_is_last", F.row_number().over(in_day.orderBy(*[F.col(c).desc() for c in order])) == 1)
    out = out.join(day_links, [*keys, "_day"], "left")
    for kind, v in added:
        if kind == "prev":
            out = out.withColumn(
                f"prev_{v}", F.when(F.col("_is_first"), F.col(f"_prev_day_last.{v}")).otherwise(F.col(f"_lp_{v}"))
            )
        else:
            out = out.withColumn(
                f"next_{v}", F.when(F.col("_is_last"), F.col(f"_next_day_first.{v}")).otherwise(F.col(f"_ln_{v}"))
            )
    drop = ["_day", "_is_first", "_prev_day_last", "_next_day_first"] + [f"_lp_{v}" for v in values] + [
        f"_ln_{v}" for v in values
    ]
    if nxt:
        drop.append("_is_last")
    return out.drop(*[c for c in drop if c in out.columns])


def next_event(asked: DataFrame, events: DataFrame, keys: list[str], ts: str, value: str) -> DataFrame:
    """Add ``event``, a struct of ``ts`` and ``value``: the first of ``events`` at or after each row of ``asked``.

    Both sides carry ``keys`` and ``ts``; events at the same time go by the smallest
    ``value``.  As in :func:`neighbours` only a key's rows of one day are ordered
    together, and later days answer with their first event.
    """
    both = asked.withColumn("_asked", F.lit(True)).unionByName(
        events.select(*keys, ts, F.struct(ts, value).alias("_event")), allowMissingColumns=True
    ).withColumn("_day", F.to_date(ts))
    # Newest first, so that the frame grows and each row is looked at once; it includes rows of the same time.
    from_here = Window.partitionBy(*keys, "_day").orderBy(F.col(ts).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later_days = Window.partitionBy(*keys).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*keys, "_day").agg(F.min("_event").alias("_first")).select(*keys, "_day", F.min("_first").over(later_days).alias("_later"))
    found = both.withColumn("_same_day", F.min("_event").over(from_here)).where("_asked").join(days, [*keys, "_day"])
    return found.select(*asked.columns, F.coalesce("_same_day", "_later").alias("event"))


def latest_n(df: DataFrame, keys: list[str], ts: str, n: int, tiebreak: list[str] | None = None) -> DataFrame:
    """The ``n`` newest rows per key, with ``pos`` 1 = newest.

    Days are counted first (one row per key and day); only the newest days
    that can hold the ``n`` newest rows are kept before ranking, so the final
    window holds at most ``n`` rows plus one day's rows per key.
    """
    order = [F.col(ts).desc()] + [F.col(c).desc() for c in (tiebreak or [])]
    staged = df.withColumn("_day", F.to_date(ts))
    per_day = staged.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
    newer = F.sum("_n").over(Window.partitionBy(*keys).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1))
    needed = per_day.select(*keys, "_day", F.coalesce(newer, F.lit(0)).alias("_before")).where(F.col("_before") < n)
    kept = staged.join(needed.select(*keys, "_day"), [*keys, "_day"], "left_semi")
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return kept.withColumn("pos", pos).where(F.col("pos") <= n).drop("_day")
