"""Periodic runs and aligned tokens against direct computations on small invented texts."""

from __future__ import annotations

import json
import os
import random
import tracemalloc
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from runscope.llm import token_alignment
from runscope.llm.periodic_runs import collapse_periodic_runs, periodic_runs


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Every run by trying every period: a stretch that a smaller period also covers belongs to that one."""
    found: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // 3 + 1):
        i = period
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            start, length = begin - period, i - begin + period
            inside = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
            if i > begin and length >= max(24, 3 * period) and not inside:
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_by_trying_every_period():
    rng = random.Random(3)
    texts = []
    for _ in range(150):
        words: list[int] = []
        while len(words) < 200:
            unit = rng.choices(range(rng.choice([2, 3, 30])), k=rng.choice([1, 2, 5, 8, 9, 16, 17, 40]))
            words += (unit * 12)[: rng.randint(1, 6 * len(unit) + 20)]
        texts.append(words)
    texts += [[], [1] * 23, [1] * 24, [1] * 1000, list(range(100))]
    bounds = np.cumsum([0, *map(len, texts)])
    start, end, period = periodic_runs(np.array([w for t in texts for w in t]), bounds)
    found = defaultdict(list)
    for s, e, p in zip(start.tolist(), end.tolist(), period.tolist()):
        text = int(np.searchsorted(bounds, s, "right")) - 1
        found[text].append((s - int(bounds[text]), e - s, p))
    assert [found[i] for i in range(len(texts))] == [runs_of(t) for t in texts]
    assert len(start) > 100


def test_collapsed_texts_keep_one_period(spark, docs, odd_texts):
    rows = {r.doc_id: r for r in collapse_periodic_runs(docs).collect()}
    for i, text in enumerate(odd_texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert rows[i * 3].n_words == len(words) and rows[i * 3].collapsed == " ".join(words)
    line = "go round and round "
    repeated = spark.createDataFrame([(1, "Once " + line * 9 + "stop", 0), (1, "x " * 50, 0), (None, None, 0)], "doc_id long, text string, runs int")
    found = collapse_periodic_runs(repeated).collect()
    assert [r.collapsed for r in found] == ["Once go round and round stop", "x", ""]
    assert [[tuple(x) for x in r.runs] for r in found] == [[(1, 36, 4)], [(0, 50, 1)], []]
    assert collapse_periodic_runs(repeated.limit(0)).count() == 0


def test_collapsed_texts_of_repeated_and_odd_rows(spark):
    """Rows that share an id, or have none, each keep their own text; words stay whole whatever white space parts them."""
    texts = [" é\t漢字 \n" * 20, "\x0b🙂\u00a0x\r\n y ", None, "", " \f ", "é 漢字 " * 20 + "end", "é"]
    rows = [(7, t) for t in texts] + [(None, t) for t in texts]
    found = collapse_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    expected = [("é 漢字", 40), ("🙂\u00a0x y", 2), ("", 0), ("", 0), ("", 0), ("é 漢字 end", 41), ("é", 1)]
    assert [(r.doc_id, r.collapsed, r.n_words) for r in found] == [(i, *e) for i in (7, None) for e in expected]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return (
        token_alignment.ByteTokenizer(os.path.join(folder, "byte_bpe_50k.json")),
        token_alignment.PieceTokenizer(os.path.join(folder, "piece_bpe_32k.model")),
    )


def library_spans(text: str) -> list[list[tuple[int, int, int]]]:
    """Id, first and end byte of each token by the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    sizes_a = [len(a.id_to_token(i)) for i in ids_a]
    sizes_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
    return [list(zip(ids, np.cumsum([0, *sizes]).tolist(), np.cumsum(sizes).tolist())) for ids, sizes in ((ids_a, sizes_a), (ids_b, sizes_b))]


def test_aligned_tokens_equal_the_libraries_spans(docs, odd_texts, tokenizers):
    extra = ["tab\tand\r\nreturn; {\r\n  }", "<|endoftext|> </s> <s>x", "a▁b has the sign for a space", "  two  spaces  "]
    spark = docs.sparkSession
    texts = [*odd_texts, *extra]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pair int")
    aligned = token_alignment.aligned_tokens(rows, *tokenizers)
    got = {r.doc_id: r for r in token_alignment.with_support(aligned, token_alignment.pair_counts(aligned)).collect()}
    links, expected = {}, {}
    for i, text in enumerate(texts):
        a, b = library_spans(text) if text and "▁" not in text else ([], [])
        links[i] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] if len(a) < 3000 else None
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [
            "|".join(",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)
        ] if len(a) < 3000 else None
        expected[i] = (len(a), len(b), len(cuts), groups)
    for i, (n_a, n_b, n_groups, groups) in expected.items():
        assert (got[i].n_a, got[i].n_b, got[i].n_groups) == (n_a, n_b, n_groups)
        if groups is not None:
            assert got[i].groups == ";".join(groups) and got[i].n_links == len(links[i])
    whole = spark.createDataFrame([(i, t) for i, t in enumerate(texts) if links[i] is not None], "doc_id long, text string")
    aligned = token_alignment.aligned_tokens(whole, *tokenizers)
    counts = Counter(pair for found in links.values() if found for pair in set(found))
    best: Counter = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for row in token_alignment.with_support(aligned, token_alignment.pair_counts(aligned)).collect():
        own = links[row.doc_id]
        assert (row.n_best, row.count_sum) == (sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own))


def test_last_space_and_new_letters_align_as_in_the_libraries(spark, tokenizers):
    """A space that ends a text is a token of both; letters newer than a library's Unicode tables are no letters to it."""
    texts = ["ends in a space ", "é ", " ", "It\U00011de0's", "the word\U00011de0'll go"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in token_alignment.aligned_tokens(rows, *tokenizers).collect():
        a, b = library_spans(texts[row.doc_id])
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ["|".join(",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (len(a), len(b), len(cuts), ";".join(groups))


def test_alignment_remembers_words_in_little_memory(tokenizers):
    words = token_alignment.AlignedWords(*tokenizers)
    list(words.align(pa.array(["warm up"])))
    texts = pa.array([" ".join(f"word{n}x{n * 7919 % 1000003}" for n in range(k, k + 1000)) for k in range(0, 30_000, 1000)])
    tracemalloc.start()
    for _ in words.align(texts):
        pass
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 400 * 30_000


def test_shared_ends_jump_over_equal_stretches():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (sorted(rng.sample(range(300), rng.randint(0, 280))) for _ in range(2))
        at_a, at_b = token_alignment.shared_ends(a, b)
        assert [a[i] for i in at_a] == [b[j] for j in at_b] == sorted(set(a) & set(b))


def test_vocabularies_have_the_ids_that_alignment_writes(tokenizers):
    vocab = json.loads(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())["model"]["vocab"]
    assert len(tokenizers[0].lengths) == max(vocab.values()) + 1
