"""Drop-folder hand-off: eligible files, clash-free destination names, batch reports.

Destination names follow ``stem_(k).ext`` with the smallest free k.  Names
can only clash inside a *family*: the extension plus the stem with every
trailing ``_(k)`` removed (``a.csv``, ``a_(1).csv`` and ``a_(1)_(2).csv``
share the family ``a`` / ``.csv``; a generated name of one family never
equals a generated name of another).  Families are therefore solved
independently and in parallel; inside a family the batches are folded in
order, because only names given to files that were actually copied stay
taken for later batches.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions import seconds_between

ELIGIBLE_EXTENSIONS = (".csv", ".pdf")
DEFAULT_FOLDER = "F0DROPA"
DROP_COLUMNS = ["batch_id", "path", "filename", "modified_at", "length"]


def scan_drop_folder(dropped: DataFrame, keep_outcome: bool = False) -> DataFrame:
    """Eligible drop-folder files (CSV or PDF in any case), one row per (batch, path).

    Repeated rows of a (batch, path) count once.  Should repeats disagree,
    the greatest row wins (outcomes first, a recorded outcome over a missing
    one), so a retried task always keeps the same row.
    """
    low = F.lower(F.col("filename"))
    eligible = F.lit(False)
    for ext in ELIGIBLE_EXTENSIONS:
        eligible = eligible | low.endswith(ext)
    key = ["batch_id", "path"]
    rest = (["copied", "archived"] if keep_outcome else []) + [c for c in DROP_COLUMNS if c not in key]
    picked = dropped.where(eligible).groupBy(*key).agg(F.max(F.struct(*rest)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(
        *DROP_COLUMNS, *(["copied", "archived"] if keep_outcome else [])
    )


def split_name(name: Column) -> tuple[Column, Column]:
    """(stem, ext): ext runs from the last '.', or is '' when there is none."""
    has_dot = name.contains(".")
    ext = F.when(has_dot, F.regexp_extract(name, r"(\.[^.]*)$", 1)).otherwise(F.lit(""))
    stem = F.when(has_dot, F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)
    return stem, ext


def name_family(name: Column) -> Column:
    stem, ext = split_name(name)
    return F.concat(F.regexp_replace(stem, r"(_\(\d+\))+$", ""), F.lit("\u0000"), ext)


def _split(name: str) -> tuple[str, str]:
    i = name.rfind(".")
    return (name, "") if i < 0 else (name[:i], name[i:])


# A canonical trailing suffix: "_(k)" with k >= 1 written without leading zeros.
_SUFFIX = re.compile(r"^(.*)_\(([1-9][0-9]*)\)$")


def _key(name: str) -> tuple[tuple[str, str], int]:
    """Name as ((stem, ext), k): ``stem_(k).ext`` for k >= 1, or ``stem.ext`` with k = 0.

    Every name has exactly one such form, and ``stem_(k).ext`` generated for a
    file whose own stem is ``stem`` has it too, so a set of names is a set of
    k values per (stem, ext).
    """
    stem, ext = _split(name)
    m = _SUFFIX.match(stem)
    if m:
        return (m.group(1), ext), int(m.group(2))
    return (stem, ext), 0


class SuffixRuns:
    """A set of names held as sorted, disjoint runs ``[lo, hi]`` of k per (stem, ext).

    Names given out in order (``r_(1).csv``, ``r_(2).csv``, ...) collapse into
    one run, so the state of a family grows with its gaps, not its names, and
    the smallest free k at or above a start is one binary search.
    """

    def __init__(self) -> None:
        self.lo: dict[tuple[str, str], list[int]] = {}
        self.hi: dict[tuple[str, str], list[int]] = {}

    def _run(self, stem: tuple[str, str], k: int) -> int:
        los = self.lo.get(stem)
        if not los:
            return -1
        i = bisect.bisect_right(los, k) - 1
        return i if i >= 0 and self.hi[stem][i] >= k else -1

    def contains(self, stem: tuple[str, str], k: int) -> bool:
        return self._run(stem, k) >= 0

    def first_free(self, stem: tuple[str, str], k: int) -> int:
        i = self._run(stem, k)
        return k if i < 0 else self.hi[stem][i] + 1

    def add(self, stem: tuple[str, str], k: int) -> None:
        los = self.lo.setdefault(stem, [])
        his = self.hi.setdefault(stem, [])
        i = bisect.bisect_right(los, k) - 1
        if i >= 0 and his[i] >= k:
            return
        left = i >= 0 and his[i] == k - 1
        right = i + 1 < len(los) and los[i + 1] == k + 1
        if left and right:
            his[i] = his[i + 1]
            del los[i + 1], his[i + 1]
        elif left:
            his[i] = k
        elif right:
            los[i + 1] = k
        else:
            los.insert(i + 1, k)
            his.insert(i + 1, k)


# Row kinds of the ordered name stream of one family.
CATALOGUE, CLAIM, FILE = 0, 1, 2
_NAMES_SCHEMA = "batch_id bigint, path string, filename string, dest_name string"


class FamilyNames:
    """Destination names of one name family, fed its rows in order.

    Rows arrive sorted as catalogue names first, then by (batch_id, kind, path):
    catalogue names, then per batch one CLAIM row per distinct file name,
    then the batch's FILE rows in path order.  A claim reserves its literal
    name for the batch when that name is not taken; the first file (in path
    order) of a claimed name gets it, every other file takes
    ``stem_(k).ext`` with the smallest free k.  Names of copied files stay
    taken for later batches.  All name sets are :class:`SuffixRuns`.
    """

    def __init__(self) -> None:
        self.taken = SuffixRuns()
        self.batch = None
        self.in_batch = SuffixRuns()
        self.seen = SuffixRuns()
        self.next_k: dict[tuple[str, str], int] = {}

    def _start(self, batch_id) -> None:
        if batch_id != self.batch:
            self.batch = batch_id
            self.in_batch = SuffixRuns()
            self.seen = SuffixRuns()
            self.next_k = {}

    def catalogue(self, name: str) -> None:
        self.taken.add(*_key(name))

    def claim(self, batch_id, name: str) -> None:
        self._start(batch_id)
        key = _key(name)
        if not self.taken.contains(*key):
            self.in_batch.add(*key)

    def file(self, batch_id, name: str, copied: bool) -> str:
        self._start(batch_id)
        key = _key(name)
        if not self.seen.contains(*key):
            self.seen.add(*key)
            # Nothing given out earlier in this batch equals a claimed name,
            # so "not taken" still means the claim succeeded.
            if not self.taken.contains(*key):
                if copied:
                    self.taken.add(*key)
                return name
        stem, ext = _split(name)
        own = (stem, ext)
        k = self.next_k.get(own, 1)
        while True:
            k = self.taken.first_free(own, k)
            free = self.in_batch.first_free(own, k)
            if free == k:
                break
            k = free
        self.in_batch.add(own, k)
        self.next_k[own] = k + 1
        if copied:
            self.taken.add(own, k)
        return f"{stem}_({k}){ext}"


def _names_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Destination names from rows sorted by family, catalogue names first, then (batch_id, kind, path)."""
    family = None
    names = None
    for pdf in batches:
        out = []
        cols = [pdf[c].tolist() for c in ("_family", "batch_id", "kind", "path", "filename", "copied")]
        for fam, batch_id, kind, path, name, copied in zip(*cols):
            if fam != family:
                family = fam
                names = FamilyNames()
            if kind == CATALOGUE:
                names.catalogue(name)
            elif kind == CLAIM:
                names.claim(batch_id, name)
            else:
                ok = copied is not None and copied == copied and bool(copied)
                out.append((int(batch_id), path, name, names.file(batch_id, name, ok)))
        if out:
            yield pd.DataFrame(out, columns=["batch_id", "path", "filename", "dest_name"])


def assign_unique_names(eligible: DataFrame, catalogue: DataFrame, folder_id: str = DEFAULT_FOLDER) -> DataFrame:
    """Destination name per eligible file, free of catalogue names and earlier copied names.

    ``eligible`` carries batch_id, path, filename and copied.  Batches must be
    folded in order within a name family, because only names given to files
    that were actually copied stay taken.  Families are hash-partitioned and
    each partition is sorted, so Arrow batches stream through
    :class:`FamilyNames` and a family's files are never held together.
    """
    files = eligible.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        "path",
        "filename",
        F.col("copied").cast("boolean").alias("copied"),
    )
    none_str = F.lit(None).cast("string")
    file_rows = files.select("batch_id", F.lit(FILE).alias("kind"), "path", "filename", "copied")
    claim_rows = files.select("batch_id", "filename").distinct().select(
        "batch_id", F.lit(CLAIM).alias("kind"), none_str.alias("path"), "filename", F.lit(None).cast("boolean").alias("copied")
    )
    taken = (
        catalogue.where(F.col("folder_id") == folder_id)
        .select(F.col("name").alias("filename"))
        .distinct()
        .select(
            F.lit(0).cast("bigint").alias("batch_id"),
            F.lit(CATALOGUE).alias("kind"),
            none_str.alias("path"),
            "filename",
            F.lit(None).cast("boolean").alias("copied"),
        )
    )
    rows = file_rows.unionByName(claim_rows).unionByName(taken).withColumn("_family", name_family(F.col("filename")))
    # Catalogue names first, then batches in order; claims before files, files by path.
    ordered = rows.repartition("_family").sortWithinPartitions(
        "_family", F.col("kind") != CATALOGUE, "batch_id", "kind", "path"
    )
    return ordered.mapInPandas(_names_sorted, _NAMES_SCHEMA)


def transfer_summary(eligible: DataFrame) -> DataFrame:
    """Per batch with any file both copied and archived: count and sorted, newline-joined names."""
    moved = eligible.where(F.col("copied") & F.col("archived")).select("batch_id", "path", "filename").distinct()
    return moved.groupBy("batch_id").agg(
        F.count_distinct("path").alias("file_count"),
        F.array_join(F.array_sort(F.collect_list("filename")), "\n").alias("file_names"),
    )


def failed_transfers(eligible: DataFrame) -> DataFrame:
    """Eligible files whose copy failed ('copy') or whose archive step failed after copying ('archive')."""
    copied = F.coalesce(F.col("copied"), F.lit(False))
    archived = F.coalesce(F.col("archived"), F.lit(False))
    return eligible.where(~copied | ~archived).select(
        "batch_id", "path", "filename", F.when(~copied, "copy").otherwise("archive").alias("stage")
    )


def transfer_outcomes(eligible: DataFrame) -> DataFrame:
    """Per batch: eligible files, and how many were copied, moved (copied and archived),
    failed to copy, or were copied but not archived.

    A plain grouped count, combined map-side, so a batch holding a large
    share of the files still spreads over every task.  A missing outcome
    counts as not done, as in :func:`failed_transfers`.
    """
    copied = F.coalesce(F.col("copied"), F.lit(False))
    archived = F.coalesce(F.col("archived"), F.lit(False))
    return eligible.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(copied).alias("copied"),
        F.count_if(copied & archived).alias("moved"),
        F.count_if(~copied).alias("copy_failed"),
        F.count_if(copied & ~archived).alias("archive_failed"),
    )


def handoff_latency(eligible: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per batch, seconds from its newest file's modification to the first attempt at any of its files.

    Negative when a file changed after the batch was begun; NULL for a batch never attempted.
    """
    newest = eligible.groupBy("batch_id").agg(F.max("modified_at").alias("newest_modified_at"))
    begun = attempts.groupBy("batch_id").agg(F.min("attempted_at").alias("processed_at"))
    return newest.join(begun, "batch_id", "left").withColumn(
        "latency_seconds", seconds_between(F.col("newest_modified_at"), F.col("processed_at"))
    )
