"""Aligning the tokens that two tokenizers make of the same text.

Tokenizers cut a text at different bytes.  Where a token of each ends at the same
byte, both can be cut, which gives groups of tokens that cover the same bytes.
Within a group, tokens whose bytes overlap are linked.  How many documents hold an
id pair linked tells which ids of two vocabularies stand for each other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.llm.byte_bpe import WordEncoder
from runscope.llm.distinct_words import PairMerges, WordNumbers, byte_letters, copy_runs
from runscope.llm.text_bytes import limit_batches, text_slices
from runscope.operators.joins import broadcast_if_small

#: Distinct words whose alignment a task remembers before it starts afresh; 100,000 take about 40 MB.
REMEMBERED_WORDS = 250_000

#: Documents whose tokens leave a task at a time; they take several times the memory of their texts.
ALIGNED_ROWS = 250

#: Equal ends that are compared one by one before longer stretches are probed.
SHORT_RUN = 16

#: Id pairs that may be sent to every executor; a pair takes about 40 bytes there.  More are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[0x20] = True


def equal_run(a: list[int], b: list[int], i: int, j: int) -> int:
    """How many ends from ``a[i]`` and ``b[j]`` on are equal one to one.

    Probes stretches of doubling length, and halves them once one differs.
    """
    done, step, growing = 0, 1, True
    while step:
        x, y = a[i + done : i + done + step], b[j + done : j + done + step]
        if x == y and len(x) == step:
            done += step
            step = step * 2 if growing else step // 2
        else:
            step, growing = step // 2, False
    return done


def shared_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that two increasing lists share stand in each.

    While tokens correspond one to one, both lists run along a diagonal: the
    shift between their indices stays.  Such stretches are jumped over as a
    whole once they prove long.  After them the list that is behind steps on until both meet again,
    which sets a new shift.
    """
    begins, shifts, lengths = [], [], []
    i = j = 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            begin, near = i, min(i + SHORT_RUN, len(a), len(b) - j + i)
            while i < near and a[i] == b[j]:
                i, j = i + 1, j + 1
            if i == begin + SHORT_RUN:
                more = equal_run(a, b, i, j)
                i, j = i + more, j + more
            begins.append(begin)
            shifts.append(j - i)
            lengths.append(i - begin)
        elif a[i] < b[j]:
            i += 1
        else:
            j += 1
    begins, shifts, lengths = (np.array(x, np.int64) for x in (begins, shifts, lengths))
    at = np.arange(lengths.sum()) + np.repeat(begins - np.cumsum(lengths) + lengths, lengths)
    return at, at + np.repeat(shifts, lengths)


def _flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids one after another, and the length of each."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes


class ByteTokenizer:
    """A byte-level BPE tokenizer file of the ``tokenizers`` library; special tokens count as plain text.

    ASCII words take the file's merges in one go for all words.  Others are left to
    the library, as only its own Unicode tables tell which characters it takes for letters.
    """

    def __init__(self, path: str):
        self.json = Path(path).read_text()
        model = json.loads(self.json)["model"]
        vocab = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        letters = byte_letters()
        self.encoder = WordEncoder(
            PairMerges({(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}),
            np.array([vocab[c] for c in letters], np.int64),
        )
        byte_of = set(letters)
        self.lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, number in vocab.items():
            self.lengths[number] = len(token) if byte_of.issuperset(token) else 0

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids one after another, how many each word has, and which words their bytes make up."""
        if not hasattr(self, "library"):
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.json)
            self.library.encode_special_tokens = True
        ascii_only = np.fromiter(map(str.isascii, words), bool, len(words))
        ids, plain_sizes = self.encoder.encode_words([w for w in words if w.isascii()])
        found = [e.ids for e in self.library.encode_batch_fast([w for w in words if not w.isascii()], add_special_tokens=False)]
        other_ids, other_sizes = _flat(found)
        sizes = np.zeros(len(words), np.int64)
        sizes[ascii_only], sizes[~ascii_only] = plain_sizes, other_sizes
        starts = np.zeros(len(words), np.int64)
        starts[ascii_only] = np.cumsum(plain_sizes) - plain_sizes
        starts[~ascii_only] = len(ids) + np.cumsum(other_sizes) - other_sizes
        return copy_runs(np.concatenate([ids, other_ids]), starts, sizes), sizes, np.ones(len(words), bool)

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "library"}


class PieceTokenizer:
    """A ``sentencepiece`` model that puts a space before a text and writes spaces as U+2581."""

    def __init__(self, path: str):
        self.model = Path(path).read_bytes()

    def load(self) -> None:
        """Open the model, which cannot be sent between processes once open."""
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        pieces = self.library.id_to_piece(list(range(self.library.get_piece_size())))
        pieces = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array(list(map(len, pieces)), np.int64)
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.space = self.library.piece_to_id("▁")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``ByteTokenizer``; every word begins with the space that the model adds.

        It adds none to an empty text, so the lone space at the end of a text is its piece by itself.
        """
        found = self.library.encode([w[1:] for w in words], num_threads=1)
        if " " in words:
            found[words.index(" ")] = [self.space]
        ids, sizes = _flat(found)
        return ids, sizes, self._whole(ids, sizes, [w.encode() for w in words])

    def _whole(self, ids: np.ndarray, sizes: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Which words are the bytes of their pieces."""
        wanted = np.fromiter(map(len, words), np.int64, len(words))
        upto = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        whole = np.diff(upto[np.concatenate([[0], np.cumsum(sizes)])]) == wanted
        kept = ids[np.repeat(whole, sizes)]
        made = copy_runs(self.bytes, self.starts[kept], self.lengths[kept])
        given = np.frombuffer(b"".join(words), np.uint8)[np.repeat(whole, wanted)]
        other = np.repeat(np.flatnonzero(whole), wanted[whole])[made != given]
        whole[other] = False
        return whole

    def __getstate__(self) -> dict:
        return {"model": self.model}


class AlignedWords:
    """Alignment of whole texts by way of their distinct words.

    Neither tokenizer joins bytes across a space that follows another character,
    so both cut there and a word's groups are the same wherever it stands.
    """

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        b.load()
        self.a, self.b = a, b
        n_ids = max(len(a.lengths), len(b.lengths))
        signed = [f"{i}{sign}".encode() for sign in ",|;" for i in range(n_ids)]
        self.signed_ids = np.frombuffer(b"".join(signed), np.uint8)
        self.signed_sizes = np.array(list(map(len, signed))).reshape(3, n_ids)
        self.signed_starts = (np.cumsum(self.signed_sizes) - self.signed_sizes.ravel()).reshape(3, n_ids)
        self.numbers = WordNumbers(_SPACE, REMEMBERED_WORDS)

    def _learn(self, words: list[str], again: bool) -> None:
        if again:
            self.whole = np.zeros(0, bool)
            self.counts = np.zeros((0, 3), np.int64)
            self.starts = self.sizes = self.pairs = np.zeros(0, np.int64)
            self.groups = np.zeros(0, np.uint8)
            self.group_starts = self.group_sizes = np.zeros(0, np.int64)
        if not words:
            return
        ids_a, sizes_a, whole_a = self.a.encode_words(words)
        ids_b, sizes_b, whole_b = self.b.encode_words(words)
        whole = whole_a & whole_b
        ids_a, ids_b = ids_a[np.repeat(whole, sizes_a)], ids_b[np.repeat(whole, sizes_b)]
        sizes_a, sizes_b = sizes_a * whole, sizes_b * whole
        ends_a, ends_b = np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b])
        cut_a, cut_b = shared_ends(ends_a.tolist(), ends_b.tolist())
        upto = np.concatenate([[0], np.searchsorted(cut_a, np.cumsum(sizes_a))])  # every word ends a group
        # Ids in the order of the groups' text, each with the sign that follows it.
        group_a, group_b = np.searchsorted(cut_a, np.arange(len(ids_a))), np.searchsorted(cut_b, np.arange(len(ids_b)))
        signs_a, signs_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        signs_a[cut_a], signs_b[cut_b] = 1, 2
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        parts = np.concatenate([signs_a, signs_b])[order], np.concatenate([ids_a, ids_b])[order]
        text = copy_runs(self.signed_ids, self.signed_starts[parts], self.signed_sizes[parts])
        upto_part = np.concatenate([[0], np.cumsum(self.signed_sizes[parts])])
        begins = upto_part[np.concatenate([[0], np.cumsum(sizes_a + sizes_b)])]
        self.group_starts = np.concatenate([self.group_starts, begins[:-1] + len(self.groups)])
        self.group_sizes = np.concatenate([self.group_sizes, np.diff(begins)])
        self.groups = np.concatenate([self.groups, text])
        # Between two neighbouring ends of either side lie the bytes that one pair of tokens shares.
        ends = np.sort(np.concatenate([ends_a, np.delete(ends_b, cut_b)]))
        pairs = ids_a[np.searchsorted(ends_a, ends)].astype(np.int64) << 32 | ids_b[np.searchsorted(ends_b, ends)]
        links = sizes_a + sizes_b - np.diff(upto)
        self.starts = np.concatenate([self.starts, np.cumsum(links) - links + len(self.pairs)])
        self.sizes = np.concatenate([self.sizes, links])
        self.pairs = np.concatenate([self.pairs, pairs])
        self.counts = np.concatenate([self.counts, np.column_stack([sizes_a, sizes_b, np.diff(upto)])])
        self.whole = np.concatenate([self.whole, whole])

    def align(self, texts: pa.Array) -> Iterator[tuple[tuple[int, int, int], np.ndarray, str]]:
        """For each text its numbers of tokens and groups, its links as id pairs, and its groups."""
        texts = texts.fill_null("")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        for _, _, data, offsets in text_slices(texts):
            at, cuts, new, again = self.numbers.of(data, offsets)
            self._learn(new, again)
            upto = np.zeros((len(at) + 1, 3), np.int64)
            np.cumsum(self.counts[at], axis=0, out=upto[1:])
            broken = np.concatenate([[0], np.cumsum(~self.whole[at])])[cuts]
            for a, b, numbers, bad in zip(cuts.tolist(), cuts[1:].tolist(), (upto[cuts[1:]] - upto[cuts[:-1]]).tolist(), np.diff(broken).tolist()):
                if bad or a == b:
                    yield (0, 0, 0), self.pairs[:0], ""
                    continue
                words = at[a:b]
                groups = copy_runs(self.groups, self.group_starts[words], self.group_sizes[words])[:-1]
                yield tuple(numbers), copy_runs(self.pairs, self.starts[words], self.sizes[words]), groups.tobytes().decode()


def aligned_tokens(docs: DataFrame, a: ByteTokenizer, b: PieceTokenizer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of both tokenizers in every document.

    Both encode a space and the text; special tokens' strings are plain text.
    Returns for each row ``id_col, n_a, n_b`` (tokens), ``n_groups`` (smallest
    groups that cover the same bytes), ``n_links`` (pairs of tokens whose bytes
    overlap), ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of ``a`` and ``b`` in order),
    ``pairs`` (the distinct linked id pairs, each the ``a`` id times 2**32 plus the ``b`` id) and ``times``
    (how often each is linked).  A null or empty text and one whose characters
    ``b`` changes have no tokens.
    """
    limit_batches(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = AlignedWords(a, b)
        for batch in (b.slice(start, ALIGNED_ROWS) for b in batches for start in range(0, len(b), ALIGNED_ROWS)):
            numbers, groups, pairs, times = [], [], [], []
            for sizes, linked, text in words.align(batch.column(1)):
                distinct, n = np.unique(linked, return_counts=True)
                numbers.append((*sizes, len(linked)))
                groups.append(text)
                pairs.append(distinct)
                times.append(n.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *map(pa.array, np.array(numbers, np.int64).reshape(-1, 4).T),
                    pa.array(groups, pa.string()),
                    pa.array(pairs, pa.list_(pa.int64())),
                    pa.array(times, pa.list_(pa.int32())),
                ],
                ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
            )

    schema = "id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, schema).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n_docs, best``: how many aligned documents hold an id pair linked, and whether no other pair of its ``a`` id is in more."""
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    same_id = Window.partitionBy(F.shiftright("pair", 32))  # at most one row for each id of the other vocabulary
    return counted.select("pair", "n_docs", (F.col("n_docs") == F.max("n_docs").over(same_id)).alias("best"))


def with_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` of aligned documents by what the corpus says about their links.

    ``n_best`` counts the links whose id pair is in most documents of all pairs
    with that ``a`` id, ties included; ``count_sum`` adds up, over the links, how
    many documents hold their pair.  ``counts`` is the result of ``pair_counts``.
    All other columns travel with every link, so drop long ones first.
    """
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    numbered = aligned.withColumn("row", F.monotonically_increasing_id())
    links = numbered.select("row", *kept, F.inline_outer(F.arrays_zip("pairs", "times")))
    return (
        links.join(broadcast_if_small(counts, BROADCAST_PAIRS), links["pairs"] == counts["pair"], "left")
        .groupBy("row", *kept)
        .agg(
            F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).alias("n_best"),
            F.coalesce(F.sum(F.col("times") * F.col("n_docs")), F.lit(0)).alias("count_sum"),
        )
        .drop("row")
    )
