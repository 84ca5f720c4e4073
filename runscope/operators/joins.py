"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(dim: DataFrame, max_rows: int) -> DataFrame:
    """Mark a dimension for broadcast only after checking it holds at most ``max_rows`` rows.

    The check runs a bounded count (it stops reading after ``max_rows + 1``
    rows).  A larger dimension is returned unmarked, so the planner falls
    back to a shuffle join.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
