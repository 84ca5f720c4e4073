"""Whole text columns as byte arrays, for numpy work inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20

#: Texts that travel to Python at a time.
BATCH_ROWS = 1000


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of at most ``BATCH_ROWS``; a smaller setting of the session stays.

    Executors hold several batches of each running task, inside and outside Python.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``first, end, data, offsets`` for runs of texts of about ``slice_bytes`` bytes.

    ``data`` holds the UTF-8 bytes of texts ``first`` to ``end - 1`` and
    ``offsets`` (one more than there are texts) where each begins.  A text is
    never cut, so a longer one has a slice of its own.  A null text has no bytes.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, raw, body = texts.buffers()
    offsets = np.frombuffer(raw, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def distinct_stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Cut ``data`` at ``bounds`` (its start and end among them): which distinct stretch each is, and these stretches."""
    wide = len(data) >= 1 << 31
    cuts = pa.py_buffer(bounds.astype(np.int64 if wide else np.int32))
    kind = pa.large_binary() if wide else pa.binary()
    coded = pa.Array.from_buffers(kind, len(bounds) - 1, [None, cuts, pa.py_buffer(data)]).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class PrefixHashes:
    """Polynomial hashes (modulo 2**64) of any stretches of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverses = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[starts:ends]``; equal stretches have equal hashes wherever they lie."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


#: Moduli and bases of ``PrimeHashes``.
_PRIMES = ((2147483647, 1000003771), (2147483629, 1500000713))
_prime_powers = [[np.ones(1, np.int64), np.ones(1, np.int64)] for _ in _PRIMES]


def _prime_tables(k: int, n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo the ``k``-th prime, ``n`` of each at least."""
    prime, base = _PRIMES[k]
    for i, factor in enumerate((base, pow(base, -1, prime))):
        table = _prime_powers[k][i]
        while len(table) < n:
            table = np.concatenate([table, table * pow(factor, len(table), prime) % prime])
        _prime_powers[k][i] = table
    return _prime_powers[k]


class PrimeHashes:
    """Polynomial hashes of any stretches of a byte array modulo two primes.

    Slower than ``PrefixHashes``, but no regular text makes stretches of equal
    hash that differ.
    """

    def __init__(self, data: np.ndarray):
        self.parts = []
        for k, (prime, _) in enumerate(_PRIMES):
            powers, inverses = _prime_tables(k, len(data) + 1)
            sums = np.zeros(len(data) + 1, np.int64)
            np.cumsum((data.astype(np.int64) + 1) * powers[: len(data)] % prime, out=sums[1:])
            self.parts.append((prime, inverses, sums))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[starts:ends]``; equal stretches have equal hashes wherever they lie."""
        high, low = ((sums[ends] - sums[starts]) % prime * inverses[starts] % prime for prime, inverses, sums in self.parts)
        return mix(high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64))


_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


#: ASCII letters, and all bytes of other characters.
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def word_bounds(data: np.ndarray, offsets: np.ndarray, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words; no word spans two texts.

    A word is a run of bytes other than ASCII white space or, with
    ``letters_only``, of ASCII letters and non-ASCII bytes.
    """
    inside = _LETTERS[data] if letters_only else ~_BLANK[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


_LETTERS_OR_BLANK = np.where(_LETTERS, _LOWER, 0x20).astype(np.uint8)


def letters_and_blanks(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII letters and non-ASCII bytes as they are, blanks for everything else."""
    return _LETTERS_OR_BLANK[data]


def distinct_words(data: np.ndarray, offsets: np.ndarray, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of ``word_bounds`` told apart by their bytes: the number of each, where each text's words begin
    among them (one more than there are texts), and the distinct words in the order of their numbers."""
    starts, ends = word_bounds(data, offsets, letters_only)
    inside = data[_LETTERS[data] if letters_only else ~_BLANK[data]]
    which, words = distinct_stretches(inside, np.concatenate([[0], np.cumsum(ends - starts)]))
    return which, np.searchsorted(starts, offsets), words
