"""Dealing a table into ordered key ranges of similar size, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def key_range(df: DataFrame, key: str, ranges: int | None = None) -> Column:
    """A column numbering the ordered ranges of ``key``, each holding about as many rows.

    The cut points are approximate quantiles of the key, so only ``ranges``
    numbers reach the driver.  A null key belongs to range 0.  The number is
    found by binary search, so its cost grows with the logarithm of the ranges.
    """
    n = ranges or shuffle_partitions(df)
    shares = [i / n for i in range(1, n)]
    cuts = df.agg(F.percentile_approx(key, shares, F.lit(max(10_000, 10 * n))).alias("c")).first()["c"] if shares else None
    cuts = sorted(set(cuts or []))
    if not cuts:
        return F.lit(0)
    points = F.lit(cuts)
    steps = F.lit([1 << i for i in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get(points, at + step - 1) <= F.col(key), at + step).otherwise(at),
    )
