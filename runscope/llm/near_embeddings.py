"""Near-duplicate vectors through an index of pivot permutations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.llm.components import connected_components
from runscope.operators.joins import broadcast_if_small
from runscope.sources.tables import materialize

NEAREST = 5
BLOCK = 512


def _matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision and the rows they stand in.

    Left out are vectors that are null or zero, hold a null or non-finite
    component, or have another length than ``width``.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    fit = np.flatnonzero((lengths == width) & (width > 0))
    flat = vectors.take(pa.array(fit)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = flat.reshape(len(fit), width) if len(fit) else np.zeros((0, width))
    with np.errstate(all="ignore"):
        scale = np.abs(rows).max(1, initial=0)[:, None]
        unit = rows / scale
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    good = np.isfinite(unit).all(1)
    return unit[good], fit[good]


def _digests(unit: np.ndarray) -> pa.Array:
    """A hash of each unit vector; zeros of either sign are equal."""
    return pa.array([hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in unit + 0.0], pa.binary())


def choose_pivots(vectors: DataFrame, column: str = "embedding") -> np.ndarray:
    """Reference points: a hash-ordered sample of the vectors, the square root of their number but 64 to 4096.

    All have the commonest length of the usable vectors, the greater of two equally common ones.
    """
    finite = F.forall(column, lambda x: F.abs(x) < float("inf"))
    usable = vectors.select(column).where(finite & F.exists(column, lambda x: x != 0))
    lengths = usable.groupBy(F.size(column).alias("width")).count()
    common = lengths.agg(F.max_by("width", F.struct("count", "width")).alias("width"), F.sum("count").alias("n")).first()
    if not common.width:
        return np.zeros((0, 1))
    wanted = int(min(4096, max(64, common.n**0.5)))
    sample = usable.where(F.size(column) == common.width).distinct().orderBy(F.xxhash64(column)).limit(wanted)
    return _matrix(sample.toArrow()[column].combine_chunks(), common.width)[0]


def near_vectors(
    vectors: DataFrame, least_cosine: float = 0.95, id_col: str = "vec_id", column: str = "embedding", nearest: int = NEAREST
) -> DataFrame:
    """Link vectors with a cosine of at least ``least_cosine`` and group them.

    Vectors of equal direction collapse into the one of lowest id before any
    comparison, and count as often as they occur.

    A vector is described by its ``nearest`` closest pivots.  Each pair of these
    names an inverted list, so two vectors meet if they share two pivots or
    more; the cosine then decides.  Long lists are compared in blocks of about
    512 vectors, each pair of blocks in a task's group of its own, and a pair
    that meets in several lists counts in the first.  Near copies share nearly
    all pivots, so few links are missed (none of those measured).

    Returns ``id_col, n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable) and ``kept`` (whether that is the vector itself).  A
    vector that is null, zero, or holds a null or non-finite component links
    with nothing, and so does one of another length than the pivots.
    """
    pivots = choose_pivots(vectors, column)
    nearest = min(nearest, len(pivots))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, rows = _matrix(batch.column(1), pivots.shape[1])
            closest = np.sort(np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :nearest], axis=1)
            pairs = [closest[:, a] * len(pivots) + closest[:, b] for a, b in combinations(range(nearest), 2)]
            lists = np.column_stack(pairs) if pairs else np.zeros((len(unit), 1), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), _digests(unit), pa.array(list(unit.astype("<f8")), pa.list_(pa.float64())), pa.array(list(lists), pa.list_(pa.int64()))],
                ["id", "digest", "unit", "lists"],
            )

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, rows = _matrix(batch.column(1), pivots.shape[1])
            place = np.full(batch.num_rows, -1)
            place[rows] = np.arange(len(rows))
            yield pa.RecordBatch.from_arrays([batch.column(0), _digests(unit).take(pa.array(place, mask=place < 0))], ["id", "digest"])

    ids = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(column).alias("v"))
    rows = ids.mapInArrow(describe, "id long, digest binary, unit array<double>, lists array<long>")
    first = F.min_by(F.struct("id", "unit", "lists"), "id").alias("first")
    described = materialize(rows.groupBy("digest").agg(first, F.count("*").alias("copies")).select("digest", "first.*", "copies"))
    sizes = described.select(F.explode("lists").alias("list")).groupBy("list").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    met = (
        described.select("id", "unit", "lists", "copies", F.explode("lists").alias("list"))
        .join(broadcast_if_small(sizes, 1_000_000), "list")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "unit", "lists", "copies", "list", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node = table["id"].to_numpy()
        unit = table["unit"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        lists = table["lists"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        own_block = table["own"].to_numpy()
        linked = unit @ unit.T >= least_cosine
        np.fill_diagonal(linked, False)
        if own_block.min() != own_block.max():
            linked &= own_block[:, None] != own_block
        a, b = np.nonzero(linked)
        here = table["list"][0].as_py()
        first = np.ones(len(a), bool)
        for i in range(lists.shape[1]):
            earlier = lists[a, i]
            first &= ~((earlier < here) & (lists[b] == earlier[:, None]).any(1))
        count = np.bincount(a[first], table["copies"].to_numpy()[b[first]], len(node)).astype(np.int64)
        label = node.copy()
        while len(a):
            lower = label.copy()
            np.minimum.at(lower, a, label[b])
            if (lower == label).all():
                break
            label = lower
        some = np.bincount(a, minlength=len(node)) > 0
        return pa.table({"id": node[some], "links": count[some], "hook": label[some]})

    links = materialize(met.groupBy("list", "low", "high").applyInArrow(link, "id long, links long, hook long"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("hook").alias("b")))
    component = F.coalesce("component", "id")
    of_vector = (
        described.select("id", "digest", "copies")
        .join(counts, "id", "left")
        .join(groups, "id", "left")
        .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), component.alias("component"))
    )
    return ids.mapInArrow(name, "id long, digest binary").join(broadcast_if_small(of_vector, 1_000_000), "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
