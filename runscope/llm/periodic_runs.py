"""Finding stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words that repeats with some period, at least
three times over, and that cannot be extended.  It shows as a diagonal: each of its
words equals the one a fixed lag before.  Following every earlier occurrence of
every word would take quadratic time for common words.  So the words ahead are
looked at in stretches of 8, 16, 32 words and so on, and of each only the nearest
earlier occurrence is followed.  In a run whose period is no longer than the
stretch, that occurrence lies exactly one period back, so no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.llm.text_bytes import distinct_words, limit_batches, text_slices

LEAST_WORDS = 24
LEAST_PERIODS = 3


def _renumber(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct key, and which keys stand more than once."""
    numbers = pa.array(keys).dictionary_encode().indices.to_numpy()
    return numbers, np.bincount(numbers)[numbers] > 1 if len(numbers) else np.zeros(0, bool)


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in texts of numbered words.

    ``words`` holds the texts' words one text after another and ``bounds`` where
    each text begins (one more than there are texts).  A run's period is its
    smallest, its length at least ``LEAST_WORDS`` and ``LEAST_PERIODS`` periods,
    and no neighbouring word extends it.  Runs are sorted by start, then period.
    """
    n = len(words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Number of the stretch of ``width`` words that begins at each place; -1 where it stands once in its text.
    stretch, again = _renumber(text * (int(words.max(initial=0)) + 1) + words)
    at = np.flatnonzero(again)
    stretch = np.where(again, stretch, -1)
    found = []
    width = 1
    while len(at):
        if width >= 8:
            order = at[np.argsort(stretch[at], kind="stable")]
            lag = np.zeros(n + 1, np.int64)
            lag[order[1:]] = np.where(stretch[order[1:]] == stretch[order[:-1]], order[1:] - order[:-1], 0)
            lag[lag > width] = 0
            if width > 8:
                lag[lag <= width // 2] = 0
            # A diagonal goes on while the lag stays; where it ends, its matches and the words before them are the run.
            edges = np.flatnonzero(np.diff(lag, prepend=0))
            begins, ends = edges[:-1], edges[1:]
            period = lag[begins]
            start, end = begins - period, ends - 1 + width
            run = (period > 0) & (end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
            found.append((start[run], end[run], period[run]))
        ahead = at + width
        inside = ahead < n
        at, ahead = at[inside], ahead[inside]
        both = (stretch[ahead] >= 0) & (text[at] == text[ahead])
        at, ahead = at[both], ahead[both]
        numbers, again = _renumber(stretch[at].astype(np.int64) << 32 | stretch[ahead])
        stretch = np.full(n, -1)
        at = at[again]
        stretch[at] = numbers[again]
        width *= 2
    start, end, period = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in range(3))
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


def collapse_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text and keep one period of each.

    Words are runs of characters other than ASCII white space, numbered from 0
    in each text; a null text has none.  Returns for each row ``id_col, n_words,
    runs`` (an array of ``start, length, period`` sorted by start, then period)
    and ``collapsed``: the words joined by one space, without those that any run
    holds after its first period.
    """
    limit_batches(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end_text, data, offsets in text_slices(batch.column(1)):
                numbers, cuts, spelt = distinct_words(data, offsets)
                start, end, period = periodic_runs(numbers, cuts)
                change = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                kept = np.cumsum(change)[:-1] == 0
                kept_upto = np.concatenate([[0], np.cumsum(kept)])[cuts]
                words = pa.LargeListArray.from_arrays(pa.array(kept_upto), spelt.take(pa.array(numbers[kept])))
                text = np.searchsorted(cuts, start, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - cuts[text], end - start, period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first:end_text],
                        pa.array(np.diff(cuts)),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(cuts))), pa.int32()), runs),
                        pc.binary_join(words, pa.scalar(b" ", spelt.type)).cast(pa.string()),
                    ],
                    ["id", "n_words", "runs", "collapsed"],
                )

    schema = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_col)
