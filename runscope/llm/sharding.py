"""Contiguous shards of equal size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.llm.ranges import key_range
from runscope.sources.tables import materialize


def contiguous_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut a corpus, in id order, into ``shards`` runs of nearly equal bytes.

    A document weighs its UTF-8 bytes plus one (a null text weighs one).  The
    ids are dealt into ordered ranges; each range is summed on its own, and the
    few range totals give every range the bytes and rows before it.  A document
    whose middle byte lies in the i-th of ``shards`` equal parts of the whole
    goes to shard i, so a shard misses its target by one document at most.

    Returns ``id_col, size, text_crc32, shard, slot``; ``slot`` counts a shard's
    documents from 0 without gaps.  Repeated ids keep one row each; an empty
    table gives an empty result.  Other columns are not read.
    """
    ids = docs.select(F.col(id_col).alias("id"))
    sizes = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        ).withColumn("part", key_range(ids, "id"))
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        sizes.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
        )
    )
    so_far = Window.partitionBy("part").orderBy("id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sizes.withColumn("upto", F.sum("size").over(so_far))
        .withColumn("nth", F.row_number().over(Window.partitionBy("part").orderBy("id", "text_crc32", "size")))
        .join(F.broadcast(totals), "part")  # one row for each range
        .withColumn("middle", F.col("bytes_before") + F.col("upto") - F.col("size") / 2)
        .select(
            "id",
            "size",
            "text_crc32",
            F.least(F.floor(F.col("middle") * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("nth") - 1).alias("row"),
        )
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )
