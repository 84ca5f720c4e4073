"""Distributed merge sort of text suffixes that never compares a known common prefix again.

Every task sorts the suffixes it holds and front-codes them: a suffix is stored as
the length of the prefix it shares with the one before and the rest.  The runs are
dealt out by key range, and one loser tree for each range merges them.  A player
carries the length of the prefix it shares with the last suffix put out, so a
match between players of different lengths is decided without reading text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.llm.ranges import shuffle_partitions

#: Suffixes that set the borders of the key ranges, for each range.
SAMPLED_PER_RANGE = 20

#: Rows for each key range at most, on average; a range is merged in the memory of one task.
RANGE_ROWS = 2_000_000

#: Suffixes that a task sorts into one run at most.
RUN_LENGTH = 500_000


def front_code(suffixes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Shared prefix lengths and joined rests of sorted suffixes (one of equal length in each row)."""
    n, width = suffixes.shape
    same = np.zeros(n, np.int64)
    if n > 1:
        differs = suffixes[1:] != suffixes[:-1]
        same[1:] = np.where(differs.any(1), differs.argmax(1), width)
    return same.astype(np.uint8), suffixes[np.arange(width) >= same[:, None]].tobytes()


def _read_run(shared: bytes, rests: bytes, twice: bytes, width: int) -> Iterator[tuple[bytes, int, int]]:
    suffix, at = b"", 0
    for same, again in zip(shared, twice):
        end = at + width - same
        suffix = suffix[:same] + rests[at:end]
        at = end
        yield suffix, same, again


def merge_runs(runs: list[Iterator[tuple[bytes, int, int]]], width: int) -> Iterator[tuple[bytes, int, int]]:
    """Merge sorted runs of ``suffix, shared, twice``; ``shared`` comes to be the prefix shared with the suffix put out before."""
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    done = (b"", -1, 0)  # loses against every suffix
    players = [next(r, done) for r in runs] + [done] * (leaves - len(runs))
    runs = runs + [iter(())] * (leaves - len(runs))
    losers: list[tuple[bytes, int, int, int]] = [(*done, 0)] * leaves

    def play(a, b):
        """Winner and loser; both lengths refer to the last suffix put out, the loser's then to the winner."""
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        x, y, i = a[0], b[0], a[1]
        if i < 0:
            return a, b
        while i < width and x[i] == y[i]:
            i += 1
        if i == width or x[i] < y[i]:
            return a, (y, i, b[2], b[3])
        return b, (x, i, a[2], a[3])

    level = [(s, 0 if s else -1, t, i) for i, (s, _, t) in enumerate(players)]
    while len(level) > 1:
        half = len(level) // 2
        won = []
        for i in range(half):
            winner, losers[half + i] = play(level[2 * i], level[2 * i + 1])
            won.append(winner)
        level = won
    winner = level[0]
    while winner[1] >= 0:
        yield winner[:3]
        run = winner[3]
        challenger = (*next(runs[run], done), run)
        node = (leaves + run) // 2
        while node:
            challenger, losers[node] = play(challenger, losers[node])
            node //= 2
        winner = challenger


def repeated_suffixes(suffixes: DataFrame, width: int) -> DataFrame:
    """The values of ``suffix`` (binaries of ``width`` bytes) that stand in more than one row, once each.

    Equal suffixes of one task travel once, marked as met twice, so a suffix
    that fills much of the input is no larger for its range than any other.
    """
    n = suffixes.count()
    ranges = max(shuffle_partitions(suffixes), n // RANGE_ROWS)
    # Picked by a hash, all rows of a suffix are in the sample or none; where suffixes repeat
    # much it is smaller, and so are the ranges between its members.
    one_in = max(1, n // (4 * SAMPLED_PER_RANGE * ranges))
    picked = suffixes.select("suffix").where(F.pmod(F.xxhash64("suffix"), F.lit(one_in)) == 0)
    sample = picked.distinct().orderBy(F.xxhash64("suffix")).limit(SAMPLED_PER_RANGE * ranges).toArrow()
    borders = sorted(sample["suffix"].to_pylist())[SAMPLED_PER_RANGE::SAMPLED_PER_RANGE]

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run(parts: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(parts), return_counts=True)
            cuts = [0, *np.searchsorted(values, np.array(borders, f"V{width}").view(f"S{width}")).tolist(), len(values)]
            rows = []
            for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    shared, rests = front_code(values[a:b].view(np.uint8).reshape(-1, width))
                    rows.append((number, shared.tobytes(), rests, (counts[a:b] > 1).astype(np.uint8).tobytes()))
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["range", "shared", "rests", "twice"])

        held, n = [], 0
        for batch in batches:
            if len(batch):
                held.append(np.frombuffer(b"".join(batch.column(0).to_pylist()), f"S{width}"))
                n += len(batch)
            if n >= RUN_LENGTH:
                yield run(held)
                held, n = [], 0
        if held:
            yield run(held)

    def merge(table: pa.Table) -> pa.Table:
        runs = [_read_run(*row, width) for row in zip(*(table[c].to_pylist() for c in ("shared", "rests", "twice")))]
        found, last = [], None
        for suffix, shared, twice in merge_runs(runs, width):
            if (shared == width or twice) and suffix != last:
                found.append(suffix)
                last = suffix
        return pa.table({"suffix": pa.array(found, pa.binary())})

    runs = suffixes.select("suffix").mapInArrow(sort_runs, "range int, shared binary, rests binary, twice binary")
    return runs.groupBy("range").applyInArrow(merge, "suffix binary")
