"""Near-duplicate documents by MinHash with one permutation, confirmed on full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from runscope.llm.components import connected_components
from runscope.llm.text_bytes import distinct_words, limit_batches, lower_ascii, mix, text_slices
from runscope.operators.joins import broadcast_if_small
from runscope.sources.tables import materialize

SHINGLE_WORDS = 5
LEAST_PERCENT = 80

#: Least hash values kept of each document, and how many of them make a band.  At a
#: similarity of 0.8 two documents share one of 32 such bands all but surely.
MINIMA = 128
BAND_ROWS = 4

#: Equal minima that two documents need to be taken for relatives.  At a similarity
#: of 0.8 they have fewer with a chance of about 3 in 10^8.
RELATED_MINIMA = 76

#: Odd factors that order hashes anew for each minimum.
_FACTORS = np.random.default_rng(128).integers(0, 1 << 31, (MINIMA, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)

#: Shingles whose minima are taken at a time.
MINIMA_SHINGLES = 4096

#: Documents of a family in a block; a task compares one block of those outside its main group with one block of all.
BLOCK = 1024

#: Shingles that a comparison holds as a matrix at a time.
MATRIX_SHINGLES = 4096


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    ASCII capitals count as small letters and words are separated by ASCII white
    space.  A text with fewer words is one shingle of all of them; one without
    words has an empty set.
    """
    for _, _, data, offsets in text_slices(texts):
        number, cuts, distinct = distinct_words(lower_ascii(data), offsets)
        word = np.array([xxh3_64_intdigest(w) for w in distinct.to_pylist()], np.uint64)[number]
        run, upto = word, [word]
        for j in range(1, words):
            run = mix(run[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[j:]) if len(run) > 1 else run[:0]
            upto.append(run)
        for a, b in zip(cuts, cuts[1:]):
            n = min(words, b - a)
            yield np.unique(upto[n - 1][a : b - n + 1]) if n else word[:0]


def least_hashes(hashes: np.ndarray) -> np.ndarray:
    """MinHash: the least value of a set of hashes in each of ``MINIMA`` orders.

    Every order ranks the whole set, so sets of a few shingles are told apart as well as large ones.
    """
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, np.iinfo(np.uint32).max)
    for start in range(0, len(short), MINIMA_SHINGLES):
        np.minimum(least, (short[start : start + MINIMA_SHINGLES] * _FACTORS).min(axis=1), out=least)
    return least


def _signatures(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, minima = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                minima.append(least_hashes(shingles))
            minima = np.array(minima, np.uint32).reshape(-1, MINIMA)
            rows = minima.reshape(-1, MINIMA // BAND_ROWS, BAND_ROWS).astype(np.uint64)
            band = np.arange(MINIMA // BAND_ROWS, dtype=np.uint64) + np.uint64(1)
            for i in range(BAND_ROWS):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
            bands = pa.FixedSizeListArray.from_arrays(pa.array(band.view(np.int64).ravel()), MINIMA // BAND_ROWS).cast(pa.list_(pa.int64()))
            sketches = pa.array([m.tobytes() for m in minima.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), bands, sketches],
                ["id", "size", "digest", "bands", "sketch"],
            )

    return sign


def relatives(sketches: np.ndarray) -> np.ndarray:
    """For each row the first row that it is tied to by rows of ``RELATED_MINIMA`` or more equal values.

    A row found is compared with those not found yet only, so a family of near
    copies takes about one comparison for each of them.
    """
    first = np.arange(len(sketches))
    left = first
    while len(left):
        root, queue = left[0], [left[0]]
        left = left[1:]
        while queue and len(left):
            near = np.count_nonzero(sketches[left] == sketches[queue.pop()], axis=1) >= RELATED_MINIMA
            first[left[near]] = root
            queue += left[near].tolist()
            left = left[~near]
    return first


def _tie_relatives(table: pa.Table) -> pa.Table:
    """One tie from each document to the lowest id of its relatives in a bucket, for any number of buckets."""
    table = table.sort_by([("bucket", "ascending"), ("id", "ascending")])
    ids, buckets = table["id"].to_numpy(), table["bucket"].to_numpy()
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, MINIMA)
    cuts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1], [True]]))
    first = np.concatenate([a + relatives(sketches[a:b]) for a, b in zip(cuts, cuts[1:])])
    tied = first != np.arange(len(ids))
    return pa.table({"a": ids[tied], "b": ids[first[tied]]})


def thinned_ties(ties: DataFrame) -> DataFrame:
    """Fewer ties ``a, b`` that tie the same documents together.

    A document of a large family has another lowest relative in each of its
    buckets.  It keeps the tie to the lowest of all, and the others are tied to
    that one too, where those of many documents coincide.
    """
    lows = F.collect_set("b").alias("lows")  # one for each band at most
    low = F.array_min("lows")
    star = F.transform("lows", lambda b: F.struct(F.when(b == low, F.col("a")).otherwise(b).alias("a"), low.alias("b")))
    return ties.groupBy("a").agg(lows).select(F.inline(star)).distinct()


def _confirm(words: int, least_percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for own, other in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words)):
                shared = len(np.intersect1d(own, other, assume_unique=True))
                linked.append(100 * shared >= least_percent * (len(own) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _shingle_rows(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "shingles"])

    return rows


def shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` shares with each of ``b``."""
    values, column = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    row = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in (*a, *b)])
    out = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(values), MATRIX_SHINGLES):
        here = (column >= start) & (column < start + MATRIX_SHINGLES)
        has = np.zeros((len(a) + len(b), MATRIX_SHINGLES), np.float32)
        has[row[here], column[here] - start] = 1
        out += has[: len(a)] @ has[len(a) :].T
    return out


def _link_askers(least_percent: int):
    """One link from each asking document to each group that it belongs with."""

    def link(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, groups = table["id"].to_numpy(), table["group"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        asking, asked = np.flatnonzero(asks), np.flatnonzero(~asks)
        if not len(asking) or not len(asked):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        shared = shared_counts([sets[i] for i in asking], [sets[i] for i in asked])
        size = np.array([len(s) for s in sets])
        a, b = np.nonzero(100 * shared >= least_percent * (size[asking][:, None] + size[asked] - shared))
        a, b = asking[a], asked[b]
        a, b = a[groups[a] != groups[b]], b[groups[a] != groups[b]]
        _, first = np.unique(np.column_stack([a, groups[b]]), axis=0, return_index=True)
        return pa.table({"a": ids[a[first]], "b": ids[b[first]]})

    return link


def near_documents(
    docs: DataFrame, words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``least_percent`` or more.

    Documents with equal sets collapse into the one of lowest id before any
    comparison.  The others meet in buckets of equal MinHash bands.  At first
    each is compared only with the lowest id it meets, so links form stars and
    their number stays below that of documents.  That joins most families of
    near copies whole.  Where a bucket holds several groups, short sketches tell
    which of its documents are relatives; those that only share common words are
    not, so chains of them make no family.  In a family that falls into several
    groups, every document outside the largest group is then compared with all
    others of the family, by pairs of blocks, so no link between two documents
    that met is lost and a task holds two blocks at most.
    All links are decided on the full sets.

    Returns ``id_col, n_shingles, component_id`` (smallest id reachable by
    links, itself included) and ``kept`` (whether that is the document itself).
    A null text or one without words has no shingles and links with nothing.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = materialize(texts.mapInArrow(_signatures(words), "id long, size long, digest binary, bands array<long>, sketch binary"))
    sets = materialize(signed.where("size > 0").groupBy("digest").agg(F.min_by(F.struct("id", "bands", "sketch"), "id").alias("first")).select("digest", "first.*"))
    members = sets.select("id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = materialize(members.join(buckets, "bucket"))
    compared_texts = materialize(texts.join(broadcast_if_small(met.select("id").distinct(), 2_000_000), "id", "left_semi"))

    stars = met.groupBy(F.col("id").alias("a")).agg(F.min("hub").alias("b")).where("a <> b")
    links = materialize(
        stars.join(compared_texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(compared_texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_confirm(words, least_percent), "a long, b long")
    )
    grouped = materialize(met.select("bucket", "id").join(connected_components(links), "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("group")))
    mixed = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("bucket")
    ties = (
        grouped.join(mixed, "bucket").join(sets.select("id", "sketch"), "id").select("bucket", "id", "sketch")
        .groupBy(F.shiftright("bucket", 52))  # many small buckets at a time
        .applyInArrow(_tie_relatives, "a long, b long")
    )
    families = connected_components(thinned_ties(ties)).withColumnRenamed("component", "family")
    placed = materialize(families.join(grouped.select("id", "group").distinct(), "id").select("id", "family", "group"))
    split = (
        placed.groupBy("family", "group").count().groupBy("family")
        .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.sum("count").alias("n"), F.max("count").alias("n_main"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select(
            "family",
            "main",
            F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"),
            F.ceil((F.col("n") - F.col("n_main")) / BLOCK).cast("int").alias("asking_blocks"),
        )
    )
    unsettled = materialize(placed.join(split, "family"))
    shingles = compared_texts.join(unsettled.select("id"), "id").select("id", "text").mapInArrow(_shingle_rows(words), "id long, shingles binary")
    def dealt(blocks: str, other_blocks: str, asks: bool) -> Column:
        """A document's own block beside each block of the other side."""
        own = F.pmod(F.xxhash64("id"), blocks).cast("int")
        pair = (lambda other: (other, own)) if asks else (lambda other: (own, other))
        return F.transform(
            F.sequence(F.lit(0), F.col(other_blocks) - 1),
            lambda other: F.struct(pair(other)[0].alias("block"), pair(other)[1].alias("asking_block"), F.lit(asks).alias("asks")),
        )

    asked, asking = dealt("blocks", "asking_blocks", False), dealt("asking_blocks", "blocks", True)
    more = (
        unsettled.select("id", "family", "group", F.inline(F.when(F.col("group") == F.col("main"), asked).otherwise(F.concat(asked, asking))))
        .join(shingles, "id")
        .groupBy("family", "block", "asking_block")
        .applyInArrow(_link_askers(least_percent), "a long, b long")
    )
    groups = connected_components(links.union(more))
    of_set = sets.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return signed.select("id", "size", "digest").join(of_set, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, component).otherwise(F.col("id")).alias("component_id"),
        F.when(F.col("size") > 0, component == F.col("id")).otherwise(True).alias("kept"),
    )
