"""Stages of the corpus pipeline on small invented texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def invented_text(seed: int, n_words: int = 150) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulmnrst", k=6)) for _ in range(n_words))


def through_stages(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    return sorted(tuple(r) for r in docs.collect())


def test_a_document_that_stands_in_the_table_twice_is_kept_once(spark):
    rows = [(i, invented_text(i), len(invented_text(i))) for i in range(3)]
    assert through_stages(spark, [*rows, rows[1], rows[1]]) == rows


def test_text_shared_by_documents_that_differ_is_kept_once(spark):
    shared = invented_text(7)
    rows = [(1, shared), (2, f"{invented_text(8)} {shared}"), (3, f"{shared} {invented_text(9)}")]
    out = through_stages(spark, [(i, t, len(t)) for i, t in rows])
    assert out[0] == (1, shared, len(shared))
    assert [i for i, _, _ in out] == [1, 2, 3]
    assert all(shared not in text and len(text) == n for _, text, n in out[1:])


def test_one_id_for_different_texts_is_an_error(spark):
    with pytest.raises(ValueError, match="doc_id 1 "):
        corpus_pipeline.one_row_per_id(spark.createDataFrame([(1, "one"), (1, "other")], "doc_id long, text string"))


def test_only_shared_passages_of_over_fifty_words_are_cut(spark):
    short, other, long = invented_text(20, 50), invented_text(21, 50), invented_text(22, 51)
    rest = [invented_text(i, 60) for i in range(23, 33)]
    texts = [
        f"{rest[0]} {short} {rest[1]} {other}",
        f"{rest[2]} {short} {rest[3]} {long}",
        f"{rest[4]} {long} {rest[5]}",
        f"{rest[6]} {long}{rest[7]}",  # its last word is another one here
        f"{short} | {other} {rest[8]}",  # two short passages side by side are no long one
    ]
    out = through_stages(spark, [(i, t, len(t)) for i, t in enumerate(texts)])
    assert [t for _, t, _ in out] == [texts[0], texts[1], f"{rest[4]} {rest[5]}", texts[3], texts[4]]


def test_later_occurrences_go_whole_whatever_stands_beside_them(spark):
    passage = invented_text(40, 60)
    before, behind = invented_text(41, 30), invented_text(42, 30)
    sides = [("", ""), ("x", "y"), ("ax", "yb"), ("bx", "yc"), ("cx", "yd")]  # many share the letters next to the passage
    rest = [(f"{invented_text(50 + i, 40)} {left}".strip(), f"{right} {invented_text(60 + i, 40)}".strip()) for i, (left, right) in enumerate(sides)]
    rows = [(i, f"{left} {passage} {right}") for i, (left, right) in enumerate(rest)]
    rows.append((9, f"{before}\n{passage}\n{behind}"))
    out = through_stages(spark, [(i, t, len(t)) for i, t in rows])
    assert [t for _, t, _ in out] == [rows[0][1], *(f"{left} {right}" for left, right in rest[1:]), f"{before}\n{behind}"]
