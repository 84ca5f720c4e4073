"""Language identification from averaged embeddings of hashed letter sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.llm.text_bytes import letters_and_blanks, limit_batches, text_slices

UNDETERMINED = "und"

#: Texts that training reads at most.
TRAINING_TEXTS = 4_000

_BITS = 15
_WIDTH = 16
_GRAMS = (3, 4)


def _buckets(data: np.ndarray) -> list[np.ndarray]:
    """For each gram length, the bucket of the gram that begins at each byte."""
    letters = letters_and_blanks(data).astype(np.uint32)
    out = []
    for n in _GRAMS:
        gram = np.zeros(max(0, len(letters) - n + 1), np.uint32)
        for i in range(n):
            gram = gram << np.uint32(8) | letters[i : len(letters) - n + 1 + i]
        out.append(((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - _BITS))
    return out


def _spans(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's grams of ``n`` bytes begin and end; a gram never spans two texts."""
    return offsets[:-1], np.maximum(offsets[1:] - n + 1, offsets[:-1])


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # bucket x language: each bucket's embedding times the softmax weights
    bias: np.ndarray
    sharpness: float  # fitted on held-out texts, so that scores match hit rates
    least_score: float  # below it a language is rejected

    def chances(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        count = np.zeros(len(offsets) - 1)
        for n, bucket in zip(_GRAMS, _buckets(data)):
            starts, ends = _spans(offsets, n)
            some = np.flatnonzero(ends > starts)
            count[some] += (ends - starts)[some]
            if len(some):
                cuts = np.column_stack([starts[some], ends[some]]).ravel()
                for k in range(len(self.languages)):
                    total[some, k] += np.add.reduceat(np.append(self.scores[bucket, k], 0), cuts)[::2]
        return _softmax((total / np.maximum(count, 1)[:, None] + self.bias) * self.sharpness)

    def identify(self, text: Column) -> Column:
        """``struct<lang, score, accepted>`` of each whole text.

        ``lang`` is the likeliest learned language and ``score`` its chance.  A
        null text or one without any letter is ``und`` with score 0.
        ``accepted`` is false for those and for scores below ``least_score``.
        """
        model = self

        @F.arrow_udf("struct<lang:string,score:double>")
        def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            names = np.array(model.languages, object)
            for texts in batches:
                lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
                for first, end, data, offsets in text_slices(texts):
                    chances = model.chances(data, offsets)
                    lang[first:end] = names[chances.argmax(1)]
                    score[first:end] = chances.max(1)
                yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

        found = best(text)
        has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(self.languages))
        return F.struct(
            F.when(has_letter, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
            F.when(has_letter, found["score"]).otherwise(0.0).alias("score"),
            (has_letter & (found["score"] >= self.least_score)).alias("accepted"),
        )


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True, initial=-1e9))
    return e / np.maximum(e.sum(1, keepdims=True), 1e-300)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language, and the text's distinct buckets with their shares of its grams."""
    for batch in batches:
        buckets, shares = [], []
        for _, _, data, offsets in text_slices(batch.column(1)):
            grams = [(b, *_spans(offsets, n)) for n, b in zip(_GRAMS, _buckets(data))]
            for i in range(len(offsets) - 1):
                own = np.bincount(np.concatenate([b[s[i] : e[i]] for b, s, e in grams]).astype(np.int64))
                found = np.flatnonzero(own)
                buckets.append(found.astype(np.uint16).tobytes())
                shares.append((own[found] / max(1, own.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary()), batch.column(2)], ["lang", "buckets", "shares", "h"]
        )


def train_language_id(docs: DataFrame, max_texts: int = TRAINING_TEXTS, epochs: int = 3, seed: int = 7) -> LanguageModel:
    """Learn the languages named in ``docs`` (``doc_id, text, lang``) from up to ``max_texts`` of its texts.

    Texts are chosen by a hash of their id; only hashes are sorted, and each chosen
    text is read where it lies.  A text's vector is the average of
    its grams' embeddings; embeddings and softmax weights are trained together
    by stochastic gradient descent.  A tenth of the texts is kept back to fit
    the sharpness of the scores and the score that a thousandth of the right
    answers misses, which becomes ``least_score`` (0.5 at most).  Rows without
    text or language are left out; without any the model knows no language.
    """
    limit_batches(docs.sparkSession)
    known = docs.where("text is not null and lang is not null").select(F.xxhash64("doc_id").alias("h"), "lang", "text")
    chosen = known.select("h").distinct().orderBy("h").limit(max_texts)
    table = (
        known.join(F.broadcast(chosen), "h", "left_semi")  # at most max_texts rows
        .select("lang", "text", "h")
        .mapInArrow(_training_rows, "lang string, buckets binary, shares binary, h bigint")
        .toArrow()
    )
    by_hash = np.argsort(table["h"].to_numpy(), kind="stable")
    names, target = np.unique(table["lang"].to_numpy(zero_copy_only=False).astype(str)[by_hash], return_inverse=True)
    # Views of the table, not copies: the process that trains goes on to plan other jobs.
    rows = [(np.frombuffer(b.as_buffer(), np.uint16), np.frombuffer(s.as_buffer(), np.float32)) for b, s in zip(table["buckets"], table["shares"])]
    rows = [rows[i] for i in by_hash]
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << _BITS, _WIDTH)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (_WIDTH, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    order = rng.permutation(len(rows))
    kept_back, used = order[: len(rows) // 10], order[len(rows) // 10 :]
    for epoch in range(epochs):
        rng.shuffle(used)
        rate = 20.0 / (1 + epoch)
        for at in range(0, len(used), 32):
            chosen = used[at : at + 32]
            bucket = np.concatenate([rows[i][0] for i in chosen])
            share = np.concatenate([rows[i][1] for i in chosen])[:, None]
            sizes = np.array([len(rows[i][0]) for i in chosen])
            text = np.repeat(np.arange(len(chosen)), sizes)
            vectors = np.zeros((len(chosen), _WIDTH), np.float32)
            if len(bucket):
                vectors[sizes > 0] = np.add.reduceat(embeddings[bucket] * share, (np.cumsum(sizes) - sizes)[sizes > 0])
            error = _softmax(vectors @ softmax + bias)
            error[np.arange(len(chosen)), target[chosen]] -= 1
            error = (error / len(chosen)).astype(np.float32)
            back = error @ softmax.T
            softmax -= rate / 10 * (vectors.T @ error)
            bias -= 0.1 * error.sum(0)
            np.add.at(embeddings, bucket, -rate * 10 * back[text] * share)
    model = LanguageModel(names.tolist(), embeddings @ softmax, bias, 1.0, 0.0)
    if len(kept_back):
        raw = np.array([(model.scores[rows[i][0]] * rows[i][1][:, None]).sum(0) for i in kept_back]) + bias
        right = target[kept_back]
        picks = np.arange(len(right))
        loss = {s: -np.log(_softmax(raw * s)[picks, right] + 1e-9).mean() for s in (0.25, 0.5, 1, 1.5, 2, 3, 4, 6, 8)}
        model.sharpness = min(loss, key=loss.get)
        chances = _softmax(raw * model.sharpness)
        hit = chances.argmax(1) == right
        if hit.any():
            model.least_score = float(min(0.5, np.quantile(chances.max(1)[hit], 0.001)))
    return model
