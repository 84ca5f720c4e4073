"""Encoding whole text columns by way of their distinct words.

Most words of a corpus repeat, so a task numbers the distinct words of its texts,
encodes each once by ranked pair merges and copies the ids to where the words
stand.  Words are told apart by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from runscope.llm.text_bytes import distinct_stretches, text_slices

#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: After these lead bytes a two-byte character is a letter; others might be white space.
_LETTER_LEADS = np.zeros(256, bool)
_LETTER_LEADS[0xC3:0xC6] = True


class PairMerges:
    """Ranked merges of neighbouring token ids, looked up in one sorted array."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        """``merges`` gives the rank and the joined id for a pair of ids."""
        keys = np.array([a << 32 | b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        ranked = np.array(list(merges.values()), np.int64).reshape(-1, 2)[order]
        self.ranks, self.joined = ranked[:, 0], ranked[:, 1]

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (a huge one for pairs that never merge) and where it stands."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NEVER), at

    def fold(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word until no pair of it has a rank: lowest rank first, leftmost of equals.

        ``ids`` holds the words' starting ids one word after another, ``sizes``
        (none of them 0) how many each has.  Returns the same for the merged words.
        """
        ids = ids.astype(np.int64)
        word = np.repeat(np.arange(len(sizes)), sizes)
        done_ids, done_words = [], []
        ranks = places = None
        while len(ids):
            if ranks is None:
                ranks = np.full(len(ids), _NEVER)
                places = np.zeros(len(ids), np.int64)
                inner = np.flatnonzero(word[:-1] == word[1:])
                ranks[inner], places[inner] = self._find(ids[inner], ids[inner + 1])
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(first, len(ids)))
            best = np.minimum.reduceat(ranks, first)
            ready = best == _NEVER
            if ready.any():
                out = np.repeat(ready, lengths)
                done_ids.append(ids[out])
                done_words.append(word[out])
                stay = ~out
                ids, word, ranks, places = ids[stay], word[stay], ranks[stay], places[stay]
                best, lengths = best[~ready], lengths[~ready]
                if not len(ids):
                    break
            hits = np.flatnonzero(ranks == np.repeat(best, lengths))
            hits = hits[np.concatenate([[True], word[hits[1:]] != word[hits[:-1]]])]
            ids[hits] = self.joined[places[hits]]
            keep = np.ones(len(ids), bool)
            keep[hits + 1] = False
            at = hits - np.arange(len(hits))  # each hit after the removal of the tokens before it
            ids, word, ranks, places = ids[keep], word[keep], ranks[keep], places[keep]
            for left in (at, at[at > 0] - 1):
                ranks[left] = _NEVER
                inner = left[left + 1 < len(ids)]
                inner = inner[word[inner] == word[inner + 1]]
                ranks[inner], places[inner] = self._find(ids[inner], ids[inner + 1])
        if not done_ids:
            return np.zeros(0, np.int32), np.zeros(len(sizes), np.int64)
        words = np.concatenate(done_words)
        order = np.argsort(words, kind="stable")
        return np.concatenate(done_ids)[order].astype(np.int32), np.bincount(words, minlength=len(sizes))


_NEVER = np.int64(1) << 40


def copy_runs(source: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``source[start : start + size]`` for every run, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return source[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself, or one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordNumbers:
    """Numbers distinct words from 0 on, in a memory that starts afresh when it is full.

    A word here is a run of other characters with the white space before it.  It
    begins at a byte of ``breaks`` (ASCII white space by default).
    """

    def __init__(self, breaks: np.ndarray = _WHITE, limit: int = REMEMBERED_WORDS):
        self.breaks, self.limit = breaks, limit
        self.known: dict[bytes, int] = {}

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str], bool]:
        """The number of each word, where each text's words begin among them (one more than there are texts),
        the words new to the memory in the order of their numbers, and whether numbers began again at 0."""
        again = len(self.known) > self.limit or not self.known
        if again:
            self.known = {}
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64), [], again
        white = self.breaks[data]
        begins = np.zeros(len(data), bool)
        begins[1:] = white[1:] & ~_WHITE[data[:-1]] & (data[:-1] < 0x80)
        begins[2:] |= white[2:] & (data[1:-1] >= 0x80) & _LETTER_LEADS[data[:-2]]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        which, stretches = distinct_stretches(data, np.append(starts, len(data)))
        words = stretches.to_pylist()
        first_new = len(self.known)
        numbers = np.array([self.known.setdefault(w, len(self.known)) for w in words], np.int64)
        new = [w.decode() for w, n in zip(words, numbers.tolist()) if n >= first_new]
        return numbers[which], np.searchsorted(starts, offsets), new, again


class DistinctWords:
    """Encodes texts through a memory of distinct words.

    ``encode_words`` takes a list of distinct words and returns their ids one
    after another and how many each has.  It must not depend on what surrounds
    a word.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_words = encode_words
        self.numbers = WordNumbers()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and how many each text has."""
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_slices(texts):
            part = self._encode_slice(data, offsets)
            ids.append(part[0])
            sizes.append(part[1])
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, cuts, new, again = self.numbers.of(data, offsets)
        if again:
            self.starts = self.sizes = np.zeros(0, np.int64)
            self.ids = np.zeros(0, np.int32)
        if new:
            ids, sizes = self.encode_words(new)
            self.starts = np.concatenate([self.starts, np.cumsum(sizes) - sizes + len(self.ids)])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
        sizes = self.sizes[at]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return copy_runs(self.ids, self.starts[at], sizes), np.diff(upto[cuts])
