"""Corpus reports over a folder of tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.llm import byte_bpe, fingerprints, language_id, near_embeddings, near_texts, packing, page_text, periodic_runs, repeated_passages, sharding, token_alignment, toxicity
from runscope.llm.text_bytes import limit_batches
from runscope.sources.tables import materialize, read_table, work_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids, as count and digest, with the digest of what they decode to."""
    limit_batches(spark)
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return packing.pack_documents(
        read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False
    ).drop("ids")


def _fold(folds: int) -> Column:
    """A fold number from the checksum of a document's id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned without the fifth of documents that is held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels").where(_fold(5) != 0))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned without the quarter of documents that is held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train_language_id(docs.where(_fold(4) != 2))
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"), model.identify(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight contiguous shards of nearly equal bytes."""
    return sharding.contiguous_shards(read_table(spark, tables_dir, "documents"), 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy and of the next document.

    The edited copy has its last quarter of characters replaced by the start of
    the next document, which shows how the likeness follows a known change.
    """
    rows = fingerprints.with_next_text(read_table(spark, tables_dir, "documents"))
    n_chars = F.char_length("text")
    cut = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - cut), F.substring("next_text", F.lit(1), cut))
    sketched = (
        rows.withColumn("edited", edited)
        .select(
            "part",
            "guard",
            "id",
            n_chars.cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprints.sketch(F.col("text")).alias("own"),
            F.when(~F.col("guard"), fingerprints.sketch(F.col("edited"))).alias("changed"),
        )
        .withColumn("next", F.lead("own").over(fingerprints.next_window()))
        .where("not guard")
    )
    return sketched.select(
        F.col("id").alias("doc_id"),
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.resemblance(F.col("own"), F.col("next")).alias("near_next"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their distinct word pairs."""
    return near_texts.near_documents(read_table(spark, tables_dir, "documents"), words=2)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more, with each vector's number of links."""
    return near_embeddings.near_vectors(read_table(spark, tables_dir, "embeddings"), 0.95)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur elsewhere are removed."""
    return repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"
    )


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how common its id pairs are in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    a = token_alignment.ByteTokenizer(tokenizer_file("byte_bpe_50k.json"))
    b = token_alignment.PieceTokenizer(tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = f"{work_dir(spark, 'token-links')}/aligned"
    token_alignment.aligned_tokens(docs, a, b).withColumn("groups_sha256", digest).drop("groups").write.parquet(stored)
    aligned = spark.read.parquet(stored)
    counts = materialize(token_alignment.pair_counts(aligned))
    return token_alignment.with_support(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs of words: their number, the one with most repeats, and digests of all of them
    and of the text that keeps one period of each."""
    found = periodic_runs.collapse_periodic_runs(docs)
    best = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"] / r["period"], r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
