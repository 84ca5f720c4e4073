"""Byte-level BPE encoding and decoding from a file of ranked byte sequences."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from runscope.llm.distinct_words import DistinctWords, PairMerges, copy_runs

#: Split pattern published with the vocabulary: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens whose bytes are copied in one step; copying takes some 24 bytes of memory for each byte.
DECODED_AT_ONCE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank map of a ``.tiktoken`` file: base64 byte sequence and rank on each line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def byte_merges(ranks: dict[bytes, int]) -> PairMerges:
    """Every way to make a token from two others, ranked by the token it makes."""
    return PairMerges(
        {
            (ranks[token[:i]], ranks[token[i:]]): (rank, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
    )


class WordEncoder:
    """Ids of distinct words: each match of a split pattern is encoded by itself, by folding ranked merges over its bytes.

    ``single`` gives the id of each single byte.
    """

    def __init__(self, merges: PairMerges, single: np.ndarray, pattern: str = PATTERN):
        self.merges, self.single, self.pattern = merges, single, pattern

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids one after another, and how many each has."""
        matches = list(map(regex.compile(self.pattern).findall, words))
        pieces = [p.encode() for p in chain.from_iterable(matches)]
        found, sizes = self.merges.fold(
            self.single[np.frombuffer(b"".join(pieces), np.uint8)], np.fromiter(map(len, pieces), np.int64, len(pieces))
        )
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return found, np.diff(upto[np.concatenate([[0], np.cumsum(np.fromiter(map(len, matches), np.int64, len(matches)))])])


def encode(text: Column, ranks: dict[bytes, int], pattern: str = PATTERN) -> Column:
    """Token ids of each whole text; a null or empty text has none.

    Every match of ``pattern`` is encoded by itself, by folding the ranked
    merges over its bytes.  A task does so once for each distinct word and
    remembers a bounded number of them.  No special tokens are added or
    recognised.  The pattern must treat a word with the white space before it
    alike wherever it stands.
    """
    encoder = WordEncoder(byte_merges(ranks), np.array([ranks[bytes([b])] for b in range(256)], np.int64), pattern)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = DistinctWords(encoder.encode_words)
        for texts in batches:
            flat, sizes = words.encode(texts)
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat))

    return ids(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of token ids: their binary pieces, one after another.

    Null ids and a null list have no bytes; an id outside the vocabulary is an error.
    """
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must number the tokens from 0 without gaps")
    pieces = b"".join(tokens)
    lengths = np.array(list(map(len, tokens)), np.int32)

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        source = np.frombuffer(pieces, np.uint8)
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        for rows in batches:
            sizes = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = rows.flatten()
            known = flat.is_valid().to_numpy(zero_copy_only=False)
            flat = flat.fill_null(0).to_numpy(zero_copy_only=False)
            if len(flat) and not 0 <= flat.min() <= flat.max() < len(lengths):
                raise ValueError("a token id is outside the vocabulary")
            width = lengths[flat] * known
            ends = np.zeros(len(flat) + 1, np.int64)
            np.cumsum(width, out=ends[1:])
            if ends[-1] >= 1 << 31:
                raise ValueError("a batch decodes to 2 GB or more; lower spark.sql.execution.arrow.maxRecordsPerBatch")
            body = np.empty(ends[-1], np.uint8)
            for a in range(0, len(flat), DECODED_AT_ONCE):
                b = min(a + DECODED_AT_ONCE, len(flat))
                body[ends[a] : ends[b]] = copy_runs(source, starts[flat[a:b]], width[a:b])
            upto = ends[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]
            yield pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(upto.astype(np.int32)), pa.py_buffer(body)])

    return joined(ids)
