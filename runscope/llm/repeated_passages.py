"""Removing passages that occur more than once in a corpus, exact to the byte."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.llm.suffix_merge import repeated_suffixes
from runscope.llm.text_bytes import PrefixHashes, PrimeHashes, limit_batches, mix, text_slices
from runscope.sources.tables import materialize

PASSAGE_BYTES = 400
ANCHOR_BYTES = 32

#: Runs of windows are cut into blocks of so many windows, then into single windows.
BLOCKS = (16, 1)

#: Rows of positions that may be sent to every executor, in bytes; more are joined by a shuffle.
BROADCAST_BYTES = 16 << 20

#: A word from its start on, the rest of one, and the white space between two.
_WORD = re.compile(rb"(?<!\S)\S+")
_WORD_GOES_ON = re.compile(rb"\S")
_WHITE_SPACE = re.compile(rb"\s*")

_PLACES = ["starts", "ends", "spared_starts", "spared_ends"]

_SEGMENTS = "id long, first int, last int, anchor int, core long, whole long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    n = len(values) - width + 1
    rows = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _anchored_runs(passage: int):
    """Rows for runs of windows that have the same anchor.

    The anchor of a window of ``passage`` bytes is the start of that stretch of
    ``ANCHOR_BYTES`` in it whose hash is least.  It depends on the window's
    bytes alone, so equal windows have anchors at equal places.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, data, offsets in text_slices(batch.column(1)):
                if len(data) < passage:
                    continue
                hashes = PrefixHashes(data)
                at = np.arange(len(data) - ANCHOR_BYTES + 1)
                grams = hashes.of(at, at + ANCHOR_BYTES)
                bits = np.uint64(max(26, len(data).bit_length()))
                least = _sliding_minimum(grams >> bits << bits | at.astype(np.uint64), passage - ANCHOR_BYTES + 1)
                anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                text = np.searchsorted(offsets, at[: len(anchor)], "right") - 1
                window = np.flatnonzero(at[: len(anchor)] + passage <= offsets[text + 1])
                if not len(window):
                    continue
                anchor, text = anchor[window], text[window]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(window) != 1)]))
                first, last = window[new], window[np.append(new[1:], len(window)) - 1]
                anchor, text = anchor[new], text[new]
                whole = mix(PrimeHashes(data).of(first, last + passage) + (anchor - first).astype(np.uint64))
                heads = data[anchor[:, None] + np.arange(ANCHOR_BYTES)]
                base = offsets[text]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text + start)),
                        *(pa.array((x - base).astype(np.int32)) for x in (first, last, anchor)),
                        pa.array(whole.view(np.int64)),
                        pa.FixedSizeBinaryArray.from_buffers(pa.binary(ANCHOR_BYTES), len(heads), [None, pa.py_buffer(heads.tobytes())]).cast(pa.binary()),
                    ],
                    ["id", "first", "last", "anchor", "whole", "suffix"],
                )

    return find


def _cut_runs(passage: int, block: int):
    """Rows for blocks of ``block`` windows at equal distances from the anchor.

    ``core`` stands for the bytes that all windows of a full block share, and
    ``whole`` for all bytes of the windows that are there.  Only ``whole`` has to
    tell all blocks apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1)):
                runs = batch.column(2).slice(start, end - start)
                text = np.repeat(np.arange(end - start), runs.value_lengths().to_numpy(zero_copy_only=False))
                first, last, anchor = (runs.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
                low, high = (anchor - last) // block, (anchor - first) // block
                size = high - low + 1
                which = np.repeat(np.arange(len(size)), size)
                number = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + low[which]
                text, anchor = text[which], anchor[which]
                latest = anchor - number * block
                earliest = latest - block + 1
                begin, stop = np.maximum(earliest, first[which]), np.minimum(latest, last[which])
                hashes, base = PrefixHashes(data), offsets[text]
                core = mix(hashes.of(base + latest, base + earliest + passage) + number.astype(np.uint64))
                whole = mix(PrimeHashes(data).of(base + begin, base + stop + passage) + (anchor - begin).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text + start)),
                        *(pa.array(x.astype(np.int32)) for x in (begin, stop, anchor)),
                        pa.array(core.view(np.int64)),
                        pa.array(whole.view(np.int64)),
                    ],
                    ["id", "first", "last", "anchor", "core", "whole"],
                )

    return cut


def _of_shared_cores(runs: DataFrame) -> DataFrame:
    """Runs whose core stands in more than one row; most have a core of their own and are not looked at again."""
    shared = runs.groupBy("core").count().where("count > 1").select("core")
    return materialize(runs.join(shared, "core", "left_semi"))


def _sort_out(runs: DataFrame, tell_later: bool) -> tuple[DataFrame, DataFrame]:
    """Runs whose every window occurs elsewhere, and those still open.

    A run that has an equal is settled: all its windows repeat.  Runs whose core
    stands nowhere else have no window that repeats.  Runs that share a core but
    differ around it are open; one of each kind of equals goes on with them.
    """
    kinds = materialize(runs.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last", "anchor")).alias("one")))
    cores = kinds.groupBy("core").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low < high").select("core")
    return _repeated(runs, kinds.where("n > 1"), tell_later), kinds.join(cores, "core", "left_semi").select("one.*")


def _repeated(runs: DataFrame, kinds: DataFrame, tell_later: bool) -> DataFrame:
    if not tell_later:
        return runs.join(kinds.select("core", "whole"), ["core", "whole"]).select("id", "first", "last")
    earliest = kinds.select("core", "whole", F.col("one.id").alias("one_id"), F.col("one.first").alias("one_first"))
    later = (F.col("id") != F.col("one_id")) | (F.col("first") != F.col("one_first"))
    return runs.join(earliest, ["core", "whole"]).select("id", "first", "last", later.alias("later"))


def _covered_only(starts: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that ``wanted`` intervals cover and no others do."""
    points = np.unique(np.concatenate([starts, ends]))

    def covered(which: np.ndarray) -> np.ndarray:
        change = np.zeros(len(points), np.int64)
        np.add.at(change, np.searchsorted(points, starts[which]), 1)
        np.add.at(change, np.searchsorted(points, ends[which]), -1)
        return np.cumsum(change) > 0

    edges = np.flatnonzero(np.diff(np.append(False, covered(wanted) & ~covered(~wanted)).astype(np.int8)))
    return points[edges[::2]], points[edges[1::2]]


def _joined(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of neighbouring starts as few as possible."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.flatnonzero(np.append(True, first[1:] > last[:-1] + 1))[: len(first)]
    return first[new], last[np.append(new[1:], len(last)) - 1] if len(new) else last


def _passages(passage: int):
    """The bytes of each repeated passage of a document, and those to be spared as first occurrences."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[], [], [], []]
            for spans in batch.column(1):
                first, last, later = (spans.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                begin, end = _joined(first[later], last[later])
                # A first occurrence lies in no stretch of later ones.
                spared, spared_end = _covered_only(first, last + 1, ~later)
                for places, x in zip(found, (begin, end + passage, spared, spared_end - 1 + passage)):
                    places.append(x)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.list_(pa.int32())) for x in found)], ["id", *_PLACES])

    return join


def _with_positions(texts: DataFrame, positions: DataFrame, size: Column, how: str) -> DataFrame:
    """Join rows of positions, one for each document, to its text; only rows of checked size are broadcast."""
    positions = materialize(positions)
    n_bytes = positions.agg(F.sum(size * 4 + 40)).first()[0] or 0
    return texts.join(F.broadcast(positions) if n_bytes <= BROADCAST_BYTES else positions, "id", how)


def repeated_spans(
    docs: DataFrame, passage: int = PASSAGE_BYTES, id_col: str = "doc_id", text_col: str = "text", tell_later: bool = False
) -> DataFrame:
    """Starts of repeated passages: ``id, first, last`` for stretches of starts whose ``passage`` bytes also start elsewhere.

    Suffixes are sorted at anchors only, one for each run of neighbouring
    windows.  Runs at an anchor that repeats are then told apart: first whole,
    then in blocks of 16 windows, then window by window, going on each time
    only with those still open.

    ``tell_later`` adds a column ``later``.  Of equal passages, each but the
    first (lowest id, then position) lies in a stretch where it is true; the
    first lies in none such.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    anchored = materialize(texts.mapInArrow(_anchored_runs(passage), "id long, first int, last int, anchor int, whole long, suffix binary"))
    core = F.xxhash64("suffix").alias("core")
    repeated = repeated_suffixes(anchored, ANCHOR_BYTES).select(core)
    runs = materialize(anchored.select("id", "first", "last", "anchor", core, "whole").join(repeated, "core", "left_semi"))
    spans, open_runs = _sort_out(runs, tell_later)
    for block in BLOCKS:
        by_text = open_runs.groupBy("id").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))
        with_text = _with_positions(texts, by_text, 3 * F.size("runs"), "inner").select("id", "text", "runs")
        runs = materialize(with_text.mapInArrow(_cut_runs(passage, block), _SEGMENTS))
        if block > 1:
            settled, open_runs = _sort_out(_of_shared_cores(runs), tell_later)
        else:  # a single window is its own core, so none stays open
            one = [F.min(F.struct("id", "first")).alias("one")] if tell_later else []
            settled = _repeated(runs, runs.groupBy("core", "whole").agg(F.count("*").alias("count"), *one).where("count > 1"), tell_later)
        spans = spans.union(settled)
    return spans


def _of_whole_words(data: bytes, starts: np.ndarray, ends: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches with at least so many whole words, each from its first to the word behind its last."""
    found = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        words = [m.span() for m in _WORD.finditer(data, start, end)]
        if words and _WORD_GOES_ON.match(data, words[-1][1]):
            words.pop()
        if len(words) >= least_words:
            found.append((words[0][0], _WHITE_SPACE.match(data, words[-1][1]).end()))
    return tuple(np.array(found, np.int64).reshape(-1, 2).T)


def _remove(least_words: int):
    """Cut the repeated passages of at least so many words out of each text, but for the bytes to be spared."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, *places in zip(batch.column(1), *(batch.column(k) for k in range(2, 6))):
                data = text.as_py().encode()
                starts, ends, spared, spared_ends = (p.values.to_numpy() if p.is_valid else np.zeros(0, np.int32) for p in places)
                if least_words:
                    starts, ends = _of_whole_words(data, starts, ends, least_words)
                    spared, spared_ends = _of_whole_words(data, spared, spared_ends, least_words)
                if len(starts):
                    wanted = np.arange(len(starts) + len(spared)) < len(starts)
                    starts, ends = _covered_only(np.concatenate([starts, spared]), np.concatenate([ends, spared_ends]), wanted)
                rest = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)]))
                rows.append((len(data), len(data) - len(rest), len(starts), rest.decode("utf-8", "ignore"), hashlib.sha256(rest).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = zip(*rows) if rows else [()] * 5
            names = ["id", "n_bytes", "n_removed", "n_spans", "kept_text", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    return remove


def remove_repeated_passages(
    docs: DataFrame,
    passage: int = PASSAGE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    spare_first: bool = False,
    least_words: int = 0,
) -> DataFrame:
    """Remove every byte covered by a string of ``passage`` bytes that also starts anywhere else in the corpus.

    Texts count as UTF-8 bytes, a null text as empty.  Strings are judged on the
    input, overlapping ones too, within a document as across documents, and no
    string spans two documents.  All occurrences go, none is kept.

    With ``spare_first`` the first occurrence of each such string (lowest id,
    then position) stays whole, also where later occurrences of others overlap
    it.  Ids must then be unique.

    With ``least_words`` only passages that hold so many whole words count, to be
    removed as well as to be spared; a passage is a stretch covered by such
    strings that start at neighbouring bytes.  Its whole words go, with the white
    space behind them.  So a later occurrence goes also where the letter next to
    it happens to be the same in other texts.

    Returns ``id_col, n_bytes, n_removed, n_spans`` (runs removed), ``kept_text``
    (what remains, without characters that lost a byte) and ``kept_sha256`` (of
    all remaining bytes).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = repeated_spans(docs, passage, id_col, text_col, spare_first)
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_text string, kept_sha256 string"
    later = F.col("later") if spare_first else F.lit(True).alias("later")
    by_text = spans.groupBy("id").agg(F.collect_list(F.struct("first", "last", later)).alias("spans"))
    places = by_text.mapInArrow(_passages(passage), "id long, " + ", ".join(f"{c} array<int>" for c in _PLACES))
    with_places = _with_positions(texts, places, 2 * F.size("starts") + 2 * F.size("spared_starts"), "left")
    return with_places.select("id", "text", *_PLACES).mapInArrow(_remove(least_words), schema).withColumnRenamed("id", id_col)
