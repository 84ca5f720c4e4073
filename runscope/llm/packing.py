"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.distinct_words import DistinctWords, PairMerges, byte_letters, copy_runs
from runscope.llm.text_bytes import limit_batches, text_slices

SEQUENCE_TOKENS = 2048
END_ID = 0
OPEN_BINS = 1024

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
    ]
)


class OpenBins:
    """Best fit over a bounded number of open bins.

    Bit ``f`` of ``free`` is set while a bin with ``f`` free tokens is open, so
    the tightest bin that takes a piece is the lowest set bit from the piece's
    length on.  When all bins are taken, the fullest one closes.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free = 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, room: int) -> int:
        bin_id = self.bins[room].pop()
        if not self.bins[room]:
            self.free ^= 1 << room
        self.open -= 1
        return bin_id

    def place(self, length: int) -> tuple[int, int]:
        """The bin and offset of a piece of ``length`` tokens."""
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            bin_id = self._take(room)
        else:
            if self.open >= self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            room, bin_id = self.capacity, self.made
            self.made += 1
        if left := room - length:
            self.bins[left].append(bin_id)
            self.free |= 1 << left
            self.open += 1
        return bin_id, self.capacity - room


#: Letters followed by signs, which the tokenizer splits into these two; anything else goes through its own splitter.
_PLAIN = re.compile(r"[ \t-\r]*([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


class WordTokenizer:
    """Ids of distinct words under a word-end BPE tokenizer (a ``tokenizers`` JSON file that drops white space).

    Plain words take the file's merges in one go for all words; words with other
    characters are left to the library.  Both give the library's ids.
    """

    def __init__(self, tokenizer_json: str):
        self.json = tokenizer_json
        model = json.loads(tokenizer_json)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = PairMerges({(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)})
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not hasattr(self, "library"):
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.json)
            self.library.encode_special_tokens = True
        plain = list(map(_PLAIN, words))
        pieces = [p.encode() for m in plain if m for p in (m[1].lower(), m[2]) if p]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        start = self.inner[data]
        ends = np.cumsum(sizes) - 1
        start[ends] = self.last[data[ends]]
        ids, sizes = self.merges.fold(start, sizes)
        upto = np.concatenate([[0], np.cumsum(sizes)])
        each = np.array([0 if not m else 2 if m[2] else 1 for m in plain], np.int64)
        counts = np.diff(upto[np.concatenate([[0], np.cumsum(each)])])
        odd = [i for i, m in enumerate(plain) if not m]
        if odd:
            found = [e.ids for e in self.library.encode_batch([words[i] for i in odd], add_special_tokens=False)]
            starts = np.cumsum(counts) - counts
            starts[odd] = len(ids) + np.cumsum([0, *map(len, found)])[:-1]
            counts[odd] = list(map(len, found))
            ids = copy_runs(np.concatenate([ids, *(np.array(f, np.int32) for f in found)]), starts, counts)
        return ids, counts

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "library"}


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    open_bins: int = OPEN_BINS,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise whole documents and pack them into as few sequences of ``capacity`` tokens as best fit finds.

    A document is its token ids followed by ``end_id`` (a null or empty text is
    ``end_id`` alone).  Only a document longer than ``capacity`` is cut: into
    full pieces and one rest.  Returns one row for each piece: ``doc_id, piece,
    start`` (tokens of the document before it), ``length, sequence_id, offset``
    (place in the sequence), ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit numbers) and ``ids`` (null unless ``with_ids``).

    Each task packs the documents it reads, so packing needs no shuffle and its
    memory is the open bins.  A task leaves its last bins partly filled; give it
    at least some thousand documents.  ``tokenizer_json`` must be a tokenizer
    that drops white space and never joins across it.
    """
    limit_batches(docs.sparkSession)
    tokenizer = WordTokenizer(Path(tokenizer_json).read_text())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = DistinctWords(tokenizer.encode_words)
        bins = OpenBins(capacity, open_bins)
        base = TaskContext.get().partitionId() << 40
        names = [f.name for f in PIECES]
        for batch in batches:
            for first, end, _, _ in text_slices(batch.column(1)):
                ids, sizes = words.encode(batch.column(1).slice(first, end - first))
                rows: list[tuple] = []
                for doc_id, stop, size in zip(batch.column(0)[first:end].to_pylist(), np.cumsum(sizes).tolist(), sizes.tolist()):
                    tokens = np.append(ids[stop - size : stop], end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(tokens), capacity)):
                        part = tokens[start : start + capacity]
                        bin_id, offset = bins.place(len(part))
                        crc = zlib.crc32(part.tobytes())
                        rows.append((doc_id, piece, start, len(part), base + bin_id, offset, crc, part.astype(np.int32) if with_ids else None))
                yield _batch(rows, names)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(pack, PIECES)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def sequences(pieces: DataFrame) -> DataFrame:
    """Assemble packed pieces: one row for each sequence with its documents and token ids in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))  # at most one sequence of tokens
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("p"))
        .select("sequence_id", F.col("p.doc_id").alias("doc_ids"), F.col("p.piece").alias("pieces"), F.flatten("p.ids").alias("ids"))
    )
