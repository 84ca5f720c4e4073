"""Long words made to collide under polynomial hashes are still told apart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from runscope.llm import byte_bpe, near_texts, packing


@pytest.fixture()
def colliding(spark):
    """Two invented words of 2,048 letters: a sequence that doubles by its own opposite, and its opposite."""
    first, second = "a", "b"
    for _ in range(11):
        first, second = first + second, second + first
    texts = [f"{w} some words after it" for w in (first, second)]
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)


def test_their_tokens_are_their_own(colliding):
    from tokenizers import Tokenizer

    texts, docs = colliding
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    back = docs.select(byte_bpe.decode(byte_bpe.encode(F.col("text"), ranks), ranks).alias("back"))
    assert [bytes(r.back).decode() for r in back.collect()] == texts
    words = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(words)
    pieces = packing.pack_documents(docs, words).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        assert [t for p in pieces if p.doc_id == i for t in p.ids][:-1] == library.encode(text, add_special_tokens=False).ids


def test_their_texts_are_not_linked(colliding):
    _, docs = colliding
    short = docs.select("doc_id", F.substring_index("text", " ", 2).alias("text"))
    assert [r.component_id for r in near_texts.near_documents(short, words=2).orderBy("doc_id").collect()] == [0, 1]
