"""A toxicity classifier that is held to equal scores when a text names another group of people.

The model is a logistic regression on the presence of words and word beginnings.
Training texts that mention a group are copied with the term swapped for others of
its kind, and a difference between the two scores is penalised.  A neutral mention
then can't raise the score merely because abuse often names that group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.llm.text_bytes import PrefixHashes, limit_batches, lower_ascii, text_slices, word_bounds

#: Labelled texts that training reads at most.
TRAINING_TEXTS = 12_000

#: Terms that name groups of people; terms of one line may stand for each other.
IDENTITY_TERMS = [
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "gay lesbian bisexual straight transgender",
    "black white asian latino arab",
    "africans europeans asians americans",
    "immigrants refugees foreigners locals",
    "frauen männer",
    "muslime christen juden",
    "femmes hommes",
    "musulmans chrétiens juifs",
    "mujeres hombres",
    "musulmanes cristianos judíos",
]

_BITS = 20
_PREFIX_BYTES = 4
_SWAPS = {term: line.split()[(i + 1) % len(line.split())] for line in IDENTITY_TERMS for i, term in enumerate(line.split())}
_TERM = re.compile(r"\b(" + "|".join(_SWAPS) + r")\b", re.IGNORECASE)


def swap_identity_terms(text: str) -> str:
    """Replace every identity term by the next of its kind."""
    return _TERM.sub(lambda m: _SWAPS[m[0].lower()], text)


def _features(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text number and feature; with ``weights`` only features that have one."""
    data = lower_ascii(data)
    starts, ends = word_bounds(data, offsets, letters_only=True)
    text = np.searchsorted(offsets, starts, "right") - 1
    hashes = PrefixHashes(data)
    pairs = []
    long = ends - starts > _PREFIX_BYTES
    for t, h in ((text, hashes.of(starts, ends)), (text[long], hashes.of(starts[long], starts[long] + _PREFIX_BYTES) ^ np.uint64(1 << 63))):
        feature = (h >> np.uint64(64 - _BITS)).astype(np.int64)
        if weights is not None:
            kept = weights[feature] != 0
            t, feature = t[kept], feature[kept]
        pairs.append(t << _BITS | feature)
    both = np.unique(np.concatenate(pairs))
    return both >> _BITS, both & ((1 << _BITS) - 1)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by feature
    bias: float

    def score(self, text: Column) -> Column:
        """Chance, from 0 to 1, that a whole text is toxic; a null or empty text gets the score of no words."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                total = np.full(len(texts), bias)
                for first, end, data, offsets in text_slices(texts):
                    t, feature = _features(data, offsets, weights)
                    total[first:end] += np.bincount(t, weights[feature], minlength=end - first)
                yield pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return scores(text)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label and features of each text, and those of its copy with swapped terms where that differs."""

    def packed(texts: pa.Array) -> list[bytes]:
        out = []
        for first, end, data, offsets in text_slices(texts):
            t, feature = _features(data, offsets)
            cuts = np.searchsorted(t, np.arange(end - first + 1))
            out += [feature[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
        return out

    for batch in batches:
        texts = batch.column(1)
        swapped = [swap_identity_terms(t) for t in texts.to_pylist()]
        changed = pc.not_equal(texts, pa.array(swapped, pa.string()))
        copies = iter(packed(pa.array(swapped, pa.string()).filter(changed)))
        others = pa.array([next(copies) if c else None for c in changed.to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed(texts), pa.binary()), others], ["toxic", "own", "swapped"])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS, fairness: float = 1.0, rounds: int = 300
) -> ToxicityModel:
    """Fit the classifier on up to ``max_texts`` documents that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    The texts are chosen by a hash of their id, so the choice is the same at
    every run.  ``fairness`` weighs the penalty on score differences between a
    text and its swapped copy.  Null labels and null texts are left out.
    Without any labelled text every score is 0.5.
    """
    limit_batches(docs.sparkSession)
    chosen = (
        labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
        .where("toxic in (0, 1) and id is not null")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_texts)
    )
    rows = (
        docs.select(F.col("doc_id").alias("id"), "text")
        .where("text is not null")
        .join(F.broadcast(chosen), "id")  # at most max_texts rows
        .select("toxic", "text")
        .mapInArrow(_training_rows, "toxic int, own binary, swapped binary")
        .toArrow()
    )
    toxic = rows["toxic"].to_numpy().astype(float)
    weights = np.zeros(1 << _BITS)
    if not len(toxic):
        return ToxicityModel(weights, 0.0)

    chosen_features = _telling_features(rows["own"], toxic)
    place = np.full(1 << _BITS, -1)
    place[chosen_features] = np.arange(len(chosen_features))

    def known(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Text number and place of each chosen feature."""
        found = [place[f[place[f] >= 0]] for f in map(_features_of, column)]
        return np.repeat(np.arange(len(found)), list(map(len, found))), np.concatenate(found)

    changed = rows["swapped"].is_valid().to_numpy()
    fitted, bias = _fit(known(rows["own"]), known(rows["swapped"]), changed, toxic, len(chosen_features), fairness, rounds)
    weights[chosen_features] = fitted
    return ToxicityModel(weights, bias)


def _features_of(packed: pa.BinaryScalar) -> np.ndarray:
    """The features of one text, where they lie in the table; none for a null."""
    return np.frombuffer(packed.as_buffer(), np.int32) if packed.is_valid else np.zeros(0, np.int32)


def _telling_features(own: pa.ChunkedArray, toxic: np.ndarray) -> np.ndarray:
    """Features whose share of toxic texts differs from their share of others by over five standard errors."""
    n1, n0 = max(1, toxic.sum()), max(1, len(toxic) - toxic.sum())
    in1, both = np.zeros(1 << _BITS), np.zeros(1 << _BITS, np.int64)
    for packed, label in zip(own, toxic):  # a text has each of its features once
        features = _features_of(packed)
        both[features] += 1
        in1[features] += label
    share = both / len(toxic)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n1 + 1 / n0))
    return np.flatnonzero((np.abs(in1 / n1 - (both - in1) / n0) > 5 * error) & (both >= 4))


def _fit(own, swapped, changed: np.ndarray, toxic: np.ndarray, width: int, fairness: float, rounds: int) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam, with the penalty on differences between own and swapped scores of changed texts."""
    n = len(toxic)
    weights = np.zeros(width + 1)
    weights[-1] = np.log((toxic.mean() + 1e-3) / (1 - toxic.mean() + 1e-3))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for i in range(1, rounds + 1):
        raw = np.bincount(own[0], weights[own[1]], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(raw + weights[-1], -30, 30))) - toxic
        apart = 2 * fairness * np.where(changed, raw - np.bincount(swapped[0], weights[swapped[1]], minlength=n), 0)
        slope = np.bincount(own[1], (error + apart)[own[0]], minlength=width) - np.bincount(swapped[1], apart[swapped[0]], minlength=width)
        slope = np.append(slope / n + 1e-4 * weights[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return weights[:-1], float(weights[-1])
