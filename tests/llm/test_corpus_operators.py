"""Corpus operators against direct computations on small invented texts."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from runscope.llm import byte_bpe, fingerprints, language_id, near_embeddings, near_texts, packing, repeated_passages, sharding, toxicity, url_lists


def folder(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def components(nodes, links) -> dict:
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(docs, odd_texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(folder("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = docs.select("text", byte_bpe.encode(F.col("text"), ranks).alias("ids")).select("*", byte_bpe.decode(F.col("ids"), ranks).alias("back"))
    for row in rows.collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_packing_keeps_every_token_once_without_gaps(docs, odd_texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(folder("word_bpe_49k.json"))
    library.encode_special_tokens = True
    rows = packing.pack_documents(docs, folder("word_bpe_49k.json")).collect()
    for i, text in enumerate(odd_texts):
        pieces = sorted((r for r in rows if r.doc_id == i * 3), key=lambda r: r.piece)
        assert [t for p in pieces for t in p.ids] == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(p.length == 2048 for p in pieces[:-1])
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for piece in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 2048


def test_best_fit_takes_the_tightest_bin_and_closes_the_fullest():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 8, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    assert [bins.place(n) for n in (9, 9, 1, 2)] == [(3, 0), (4, 0), (4, 9), (2, 8)]  # bin 3 closed at the limit


def test_near_documents_equal_brute_force(docs, odd_texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()

    sets = {i * 3: shingles(t) for i, t in enumerate(odd_texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = components(sets, links)
    rows = near_texts.near_documents(docs, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert len(links) >= 4


def test_split_families_are_compared_in_bounded_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    first = [f"w{i}" for i in range(80)]
    texts = []
    for i in range(90):  # edited copies, most of them unlike each other; every third is close to the one before
        words = texts[-1].split() if i % 3 == 2 else list(first)
        for at in rng.choice(80, 1 if i % 3 == 2 else 16, replace=False):
            words[at] = f"x{i}y{at}"
        texts.append(" ".join(words))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    links = [(a, b) for a in range(90) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    plain = near_texts._link_askers

    def bounded(least_percent):
        link = plain(least_percent)

        def checked(table):
            assert table.num_rows <= 64, "a task holds more than two blocks"
            return link(table)

        return checked

    monkeypatch.setattr(near_texts, "BLOCK", 16)
    monkeypatch.setattr(near_texts, "_link_askers", bounded)
    rows = near_texts.near_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(range(90), links)
    assert len(links) >= 25


def test_chains_of_loosely_alike_texts_make_no_family(spark, monkeypatch):
    """Each text shares under half of its word pairs with the next, so all meet in a chain but none are near copies."""
    texts = [" ".join(f"w{j}" for j in range(30 * i, 30 * i + 80)) for i in range(60)]
    plain = near_texts._link_askers

    def bounded(least_percent):
        link = plain(least_percent)

        def checked(table):
            assert table.num_rows <= 12, "texts that are not alike are compared with each other"
            return link(table)

        return checked

    monkeypatch.setattr(near_texts, "_link_askers", bounded)
    texts += [texts[7] + " end", texts[30] + " end"]
    rows = near_texts.near_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in rows if not r.kept} == {60: 7, 61: 30}
    assert len(rows) == 62


def test_ties_of_a_large_family_grow_with_its_documents_only(spark):
    # Each document meets 30 others, each of them as the lowest relative in a bucket.
    ties = [(i, b) for i in range(30, 300) for b in range(30)]
    thinned = near_texts.thinned_ties(spark.createDataFrame(ties, "a long, b long"))
    assert thinned.count() == 299
    assert {r.component for r in near_texts.connected_components(thinned).collect()} == {0}
    apart = spark.createDataFrame([(5, 1), (5, 3), (9, 7)], "a long, b long")
    assert {tuple(r) for r in near_texts.thinned_ties(apart).collect()} == {(5, 1), (3, 1), (9, 7)}


def test_repeated_passages_equal_brute_force(docs, odd_texts):
    data = {i * 3: (t or "").encode() for i, t in enumerate(odd_texts)}
    seen = Counter(d[i : i + 400] for d in data.values() for i in range(len(d) - 399))
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        own = data[row.doc_id]
        gone = bytearray(len(own))
        for i in range(len(own) - 399):
            if seen[own[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(own, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(own), sum(gone), hashlib.sha256(kept).hexdigest())
        assert row.n_spans == len(re.findall(b"\1+", bytes(gone)))


def test_first_occurrences_of_passages_stay_whole(spark, docs, odd_texts):
    edited = odd_texts[9].split()
    more = []
    for i in range(4):  # copies that each take over the earlier edits, the last one first in order
        edited[60 * i + 40] = f"edit{i}"
        more.append((100 - i, " ".join(edited)))
    texts = {i * 3: t or "" for i, t in enumerate(odd_texts)} | dict(more) | {200: "ab" * 700}
    data = {i: t.encode() for i, t in sorted(texts.items())}
    places = {}
    for i, d in data.items():
        for at in range(len(d) - 199):
            places.setdefault(d[at : at + 200], []).append((i, at))
    gone = {i: bytearray(len(d)) for i, d in data.items()}
    repeated = [p for p in places.values() if len(p) > 1]
    for i, at in (q for p in repeated for q in p[1:]):
        gone[i][at : at + 200] = b"\1" * 200
    for i, at in (p[0] for p in repeated):
        gone[i][at : at + 200] = b"\0" * 200
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(table, 200, spare_first=True).collect()}
    for i, d in data.items():
        kept = bytes(b for b, g in zip(d, gone[i]) if not g)
        assert (rows[i].n_removed, rows[i].kept_sha256) == (sum(gone[i]), hashlib.sha256(kept).hexdigest())
    assert rows[27].n_removed == 0 and rows[200].n_removed > 0


def test_shards_are_contiguous_balanced_and_gapless(docs, odd_texts):
    rows = sorted(sharding.contiguous_shards(docs, 3).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in rows] == [len((t or "").encode()) + 1 for t in odd_texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 3) <= max(r.size for r in rows)


def test_sketches_estimate_and_merge(spark):
    a, b = " ".join(map(str, range(300))), " ".join(map(str, range(100, 400)))
    row = spark.createDataFrame([(a, b, None)], "a string, b string, n string").select(
        *[fingerprints.sketch(F.col(c)).alias(c) for c in "abn"], fingerprints.sketch(F.concat_ws(" ", "a", "b")).alias("both")
    )
    out = row.select(
        fingerprints.resemblance(F.col("a"), F.col("b")).alias("near"),
        fingerprints.containment(F.col("a"), F.col("b")).alias("part_of"),
        fingerprints.distinct_shingles(F.col("a")).alias("count_of"),
        fingerprints.resemblance(F.col("n"), F.col("n")).alias("empty"),
        F.size("n").alias("none"),
    ).first()
    assert abs(out.near - 196 / 396) < 0.15 and abs(out.part_of - 196 / 296) < 0.25 and 200 < out.count_of < 420
    assert (out.empty, out.none) == (1.0, 0)


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    vectors = np.concatenate([base, base[:40] + 0.05 * rng.normal(size=(40, 16)), base[:5]]).tolist()
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows = near_embeddings.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    unit = np.array(vectors[:195])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.95)) if a != b]
    label, count = components(range(200), links), Counter(a for a, _ in links)
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == {i: (count[i], label[i]) for i in range(200)}


def test_copies_of_one_vector_are_compared_once(spark, monkeypatch):
    monkeypatch.setattr(near_embeddings, "BLOCK", 4)
    plain = near_embeddings.connected_components
    hooks = []
    monkeypatch.setattr(near_embeddings, "connected_components", lambda edges: hooks.append(edges.count()) or plain(edges))
    base = np.random.default_rng(6).normal(size=(20, 8)).tolist()
    vectors = [*base, *[base[3]] * 200]
    rows = near_embeddings.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    alike = {3, *range(20, 220)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == {i: (200, 3) if i in alike else (0, i) for i in range(220)}
    assert hooks == [0]


@pytest.mark.parametrize("longer", [[], [[1.0] * 9]])
def test_vectors_link_when_all_are_copies_or_one_is_longer(spark, longer):
    vectors = [[1.0, 2.0, 0.0]] * 3 + longer
    rows = near_embeddings.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}
    assert found == {0: (2, 0, True), 1: (2, 0, False), 2: (2, 0, False)} | {3 + i: (0, 3 + i, True) for i in range(len(longer))}


def test_url_lists_judge_by_the_entries_of_the_day(spark):
    day = lambda d: datetime(2025, 1, d)
    events = [("bad.example", True, "spam", day(5)), ("bad.example", False, None, day(9)), ("bad.example", False, None, day(9)), (None, True, "x", day(1)), ("ok.example/p", True, "page", day(2))]
    asked = [(1, "http://a.bad.example/x", day(4)), (2, "http://a.bad.example/x", day(5)), (3, "https://BAD.example", day(9)), (4, None, day(6)), (5, "http://ok.example/p/?q=1", day(3)), (6, "http://ok.example/q", day(3)), (7, "http://bad.example", None)]
    rows = url_lists.judge_captures(
        spark.createDataFrame(asked, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(events, "pattern string, listed boolean, category string, changed_at timestamp"),
    ).collect()
    assert {r.page_id: r.category for r in rows} == {1: None, 2: "spam", 3: None, 4: None, 5: "page", 6: None, 7: None}
    assert all(r.blocked == (r.category is not None) for r in rows)


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented sentences; the made-up word "grumf" makes a text toxic, and toxic texts often mention women."""
    rng = np.random.default_rng(1)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = []
    for i in range(600):
        toxic = int(i % 4 == 0)
        extra = ["grumf"] * toxic + ["women"] * int(rng.random() < (0.7 if toxic else 0.05))
        rows.append((i, " ".join([*rng.choice(words, 20), *extra]), toxic, "one"))
        rows.append((1000 + i, " ".join(f"{w}éñ" for w in rng.choice(words, 20)), 0, "two"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")


def test_toxicity_learns_the_insult_and_not_the_group(spark, labelled):
    model = toxicity.train_toxicity(labelled, labelled.select("doc_id", "toxic"), fairness=5.0)
    asked = spark.createDataFrame([("you grumf",), ("women at work",), (None,), ("",)], "text string")
    scores = [r.s for r in asked.select(model.score(F.col("text")).alias("s")).collect()]
    plain = toxicity.train_toxicity(labelled, labelled.select("doc_id", "toxic"), fairness=0.0)
    unfair = asked.select(plain.score(F.col("text")).alias("s")).collect()[1].s
    assert scores[0] > 0.5 > scores[1] and scores[1] <= unfair and scores[2] == scores[3] < 0.5
    nothing = toxicity.train_toxicity(labelled, labelled.select("doc_id", "toxic").where("false"))
    assert asked.select(nothing.score(F.col("text")).alias("s")).first().s == 0.5


def test_training_gets_swapped_copies_of_changed_texts_only():
    # Made-up neutral sentences.
    texts = pa.RecordBatch.from_pydict({"toxic": [0, 0, 1], "text": ["a plain text", "the women left", "another one"]})
    (rows,) = toxicity._training_rows(iter([texts]))
    assert rows["own"].null_count == 0 and rows["swapped"].is_valid().to_pylist() == [False, True, False]
    (men,) = toxicity._training_rows(iter([pa.RecordBatch.from_pydict({"toxic": [0], "text": ["the men left"]})]))
    assert rows["swapped"][1] == men["own"][0]


def test_language_id_on_held_out_texts(spark, labelled):
    model = language_id.train_language_id(labelled.where("doc_id % 3 > 0"))
    found = labelled.where("doc_id % 3 = 0").select("lang", model.identify(F.col("text")).alias("f"))
    assert found.where("lang = f.lang").count() >= 0.98 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string").select(model.identify(F.col("text")).alias("f")).collect()
    assert all((r.f.lang, r.f.score, r.f.accepted) == ("und", 0.0, False) for r in odd)


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    for out in (near_texts.near_documents(none), repeated_passages.remove_repeated_passages(none), sharding.contiguous_shards(none), packing.pack_documents(none, folder("word_bpe_49k.json")), fingerprints.with_next_text(none)):
        assert out.count() == 0
