"""Bottom-k sketches of word shingles, as column expressions.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's
shingles.  Two sketches give the resemblance and containment of their texts and
merge into the sketch of both; one alone estimates its number of shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.llm.ranges import key_range

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for a row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def sketch(text: Column, words: int = SHINGLE_WORDS, k: int = SKETCH_SIZE) -> Column:
    """Bottom-k sketch of a text's shingles of ``words`` words.

    A shorter text is one shingle of all its words; a null text or one without
    words has an empty sketch.
    """
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")
    hashes = F.transform(parts, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0)))
        each = F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(words)]))
        return F.when(F.size(h) > 0, F.slice(F.sort_array(F.array_distinct(each)), 1, k)).otherwise(
            F.array().cast("array<bigint>")
        )

    return _bind(hashes, shingles)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two texts' shingle sets; two empty sets are alike."""
    return _bind(
        merge(a, b, k),
        lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
        ),
    )


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    span = (F.element_at(a, k).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / span)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 for an empty ``a``."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal hashes joined by spaces."""
    return F.array_join(F.transform(a, lambda h: F.hex(h)), " ")


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``part, guard, id, text, next_text``: every text beside that of the next higher id, the last beside the first.

    Ids are dealt into ordered ranges.  The first document of each range is
    copied to the range before it as a guard row, so a look ahead never leaves
    its range.  Guard rows stay in the result (for further looks ahead over
    ``next_window()``); drop them with ``~guard``.  A null text counts as empty.
    """
    ids = docs.select(F.col(id_col).alias("id"))
    part = key_range(ids, "id")
    firsts = ids.groupBy(part.alias("part")).agg(F.min("id").alias("id"))
    in_order = Window.orderBy("part")
    back = firsts.select(
        "id", F.coalesce(F.lag("part").over(in_order), F.max("part").over(Window.partitionBy())).alias("guard_part")
    )
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("own", part)
    copies = F.array(
        F.struct(F.col("own").alias("part"), F.lit(False).alias("guard")),
        F.struct(F.col("guard_part").alias("part"), F.lit(True).alias("guard")),
    )
    return (
        rows.join(F.broadcast(back), "id", "left")  # one row for each range
        .select("id", "text", F.inline(F.filter(copies, lambda c: c["part"].isNotNull())))
        .withColumn("next_text", F.lead("text").over(next_window()))
    )


def next_window():
    return Window.partitionBy("part").orderBy("guard", "id")
