"""The most similarly spelled name of a list, exact and without comparing every pair.

The list is dealt into cells around a few of its own names (pivots): each name belongs
to the pivot it is nearest to.  A name asked for is first compared with the names of
its own cell, which bounds its distance to the nearest one.  Edit distance obeys the
triangle inequality, so of the other cells only names whose distance to their pivot is
close enough to the asked name's distance to it can do as well or better.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.operators.joins import broadcast_if_small
from runscope.sources.tables import materialize

#: Pivots at most; a list of n names gets the square root of n.
MAX_PIVOTS = 48

#: Largest list that is sent to every executor; a longer one is joined by a shuffle.
INDEX_BROADCAST_ROWS = 200_000


def _to_pivots(text: Column, pivots: list[str]) -> Column:
    """Distances to all pivots as an array of (distance, cell), in the order of the pivots."""
    return F.array(*[F.struct(F.levenshtein(text, F.lit(p)).alias("d"), F.lit(i).alias("cell")) for i, p in enumerate(pivots)])


def nearest_names(asked: DataFrame, names: DataFrame) -> DataFrame:
    """For each distinct text of ``asked`` (``text``) the nearest row of ``names`` (``name, priority, ...``).

    Distance counts the single-character insertions, deletions and replacements
    between text and name; ties go to the lowest priority.  Returns ``text,
    distance`` and the columns of ``names``; no rows where ``names`` is empty.
    """
    texts = names.select("name").distinct()
    pivots = [r["name"] for r in texts.orderBy(F.xxhash64("name")).limit(max(1, min(MAX_PIVOTS, isqrt(texts.count())))).collect()]
    payload = F.struct(*names.columns).alias("row")
    if not pivots:
        return asked.select("text", F.lit(0).alias("distance")).where("false").crossJoin(names)
    own = F.array_min("to_pivots")
    index = materialize(
        names.select(payload, _to_pivots(F.col("name"), pivots).alias("to_pivots")).select(
            "row", own["cell"].alias("cell"), own["d"].alias("name_to_pivot")
        )
    )
    index = broadcast_if_small(index, INDEX_BROADCAST_ROWS)
    placed = materialize(asked.select("text", _to_pivots(F.col("text"), pivots).alias("to_pivots")).withColumn("cell", own["cell"]))
    best = F.min(F.struct("distance", F.col("row.priority").alias("priority"), "row")).alias("best")

    own_cell = placed.join(index, "cell").select("text", "row", F.levenshtein("text", "row.name").alias("distance"))
    first = materialize(own_cell.groupBy("text").agg(best))

    others = (
        placed.withColumnRenamed("cell", "own_cell")
        .join(first, "text")
        .select("text", "own_cell", F.col("best.distance").alias("bound"), F.inline("to_pivots"))
        .where("cell <> own_cell")
    )
    within_reach = (F.abs(F.col("d") - F.col("name_to_pivot")) <= F.col("bound")) & (
        F.abs(F.char_length("text") - F.char_length("row.name")) <= F.col("bound")
    )
    rivals = (
        others.join(index, "cell")
        .where(within_reach)
        .select("text", "row", F.levenshtein("text", "row.name").alias("distance"))
        .groupBy("text")
        .agg(best)
    )
    return first.union(rivals).groupBy("text").agg(F.min("best").alias("best")).select("text", "best.distance", "best.row.*")
