"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (``a, b``), where ``component`` is the smallest id it reaches.

    Each round gives a node the smallest label among its neighbours and then
    that label's own label, so labels travel twice as far each round.  Rounds
    are written to the checkpoint folder; only the number of changed labels
    comes to the driver.  Nodes with many neighbours are met by a partial
    minimum and by joins, never by gathering their neighbours.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")))
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        hooked = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        onward = labels.select(F.col("id").alias("to"), F.col("component").alias("beyond"))
        moved = materialize(hooked.join(onward, "to").select("id", "old", F.least("to", "beyond").alias("component")))
        labels = moved.select("id", "component")
        if not moved.where("component <> old").limit(1).count():
            return labels
