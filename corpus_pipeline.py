"""Cleaning a document corpus for language-model training, stage by stage.

``run(spark, tables_dir)`` takes the ``documents`` table of a folder of Parquet
tables through all ``STAGES``.  Each stage is a function of ``(spark, docs,
tables_dir)``; its result is written to the checkpoint folder and read again as
the documents of the next, so a lost executor or a failed stage costs one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.llm import language_id, near_texts, packing, repeated_passages, toxicity
from runscope.llm.queries import tokenizer_file
from runscope.operators.joins import broadcast_if_small
from runscope.sources.tables import materialize, read_table, work_dir

#: Words from which on a repeated passage is removed, and the bytes that so many short ones take at least.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier, trained on the labelled ones, scores 0.5 or more."""
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the corpus's languages."""
    model = language_id.train_language_id(docs)
    return docs.where(model.identify(F.col("text"))["accepted"])


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Keep one row of each document that stands in the table several times; only those rows are shuffled.

    An id that stands for different texts is an error, as one of them would be lost.
    """
    ids = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = materialize(ids)
    if not repeated.limit(1).count():
        return docs
    repeated = broadcast_if_small(repeated, 2_000_000)
    rows = docs.join(repeated, "doc_id", "left_semi").select(docs.columns)
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    clash = rows.groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low < high").first()
    if clash:
        raise ValueError(f"doc_id {clash.doc_id} stands for different texts")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(rows.dropDuplicates(["doc_id"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that of lowest id, of each group that shares four fifths of its runs of five words."""
    copies = near_texts.near_documents(docs).where("not kept").select("doc_id")
    return one_row_per_id(docs).join(broadcast_if_small(copies, 2_000_000), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut repeated passages of over fifty words out of the texts, all but the first occurrence of each; every document stays."""
    cut = repeated_passages.remove_repeated_passages(
        docs.select("doc_id", "text"), PASSAGE_BYTES, spare_first=True, least_words=PASSAGE_WORDS
    )
    changed = cut.where("n_removed > 0").select(F.col("doc_id").alias("cut_id"), "kept_text")
    text = F.when(F.col("cut_id").isNotNull(), F.col("kept_text")).otherwise(F.col("text"))
    return docs.join(changed, F.col("doc_id") == F.col("cut_id"), "left").select(
        *[
            text.alias(c) if c == "text" else F.when(F.col("cut_id").isNotNull(), F.char_length("kept_text").cast("long")).otherwise(F.col(c)).alias(c) if c == "n_chars" else F.col(c)
            for c in docs.columns
        ]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
