"""Bringing stored ledger rows up to date: runs that ended after they were loaded, classes that have moved since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions import blank_to_null, strip_ws
from runscope.operators.cleaning import classify, status_norm
from runscope.sources.ledgers import RAW_COLUMNS, TIDY_COLUMNS

#: Stored statuses that a finished run in the logs replaces.
UNFINISHED = ("incomplete", "no start found", "read error")
_FROM_LOG = ["start_time", "end_time", "status", "sim_mode", "method"]
_CLASS = ["process_type", "method_simplified"]


def repair_runs(ledger: DataFrame, log_runs: DataFrame) -> DataFrame:
    """The raw ledger with its unfinished runs as their logs now have them; ``repaired`` marks those rows.

    ``log_runs`` are text rows like the ledger's, with ``modified_at``, ``path``
    and ``run_no``.  Of several finished runs of one instrument and filename the
    one in the newest file counts.  Only unfinished rows are shuffled; all others
    keep their text.
    """
    newest = (
        log_runs.where(F.col("status").isin("Complete", "Aborted"))
        .groupBy("instrument", "filename")
        .agg(F.max_by(F.struct(*_FROM_LOG), F.struct("modified_at", "path", "run_no")).alias("run"))
    )
    unfinished = F.coalesce(status_norm().isin(list(UNFINISHED)), F.lit(False))
    found = F.col("run").isNotNull()
    looked_up = (
        ledger.where(unfinished)
        .join(newest, ["instrument", "filename"], "left")
        .select("instrument", "filename", *[F.when(found, F.col(f"run.{c}")).otherwise(F.col(c)).alias(c) for c in _FROM_LOG], found.alias("repaired"))
    )
    return ledger.where(~unfinished).select(*RAW_COLUMNS, F.lit(False).alias("repaired")).unionByName(looked_up)


def _run_key() -> list:
    return [strip_ws(F.col(c)).alias(f"{c}_key") for c in ("instrument", "filename")]


def stale_tidy_rows(tidy: DataFrame, repaired: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tidy rows that no repair touches, and the raw rows whose tidy rows have to be made anew.

    Runs that were never cleaned are in neither: they are still pending.
    """
    keys = ["instrument_key", "filename_key"]
    tidy, raw = tidy.select("*", *_run_key()), repaired.select("*", *_run_key())
    touched = raw.where("repaired").select(*keys).distinct()
    known = touched.join(tidy.select(*keys), keys, "left_semi")
    return tidy.join(touched, keys, "left_anti").select(*TIDY_COLUMNS), raw.join(known, keys, "left_semi").select(*RAW_COLUMNS)


def judge_classes(tidy: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Tidy ledger text with today's class of each row's method beside the stored one.

    ``old_...`` are the stored names as text, ``read_...`` the same with blank cells as
    NULL, and ``moves`` tells whether the class changes.  Rows without any cell never move.
    """
    blank = strip_ws(F.concat_ws("", *TIDY_COLUMNS)) == ""
    kept = tidy.select(
        *[c for c in TIDY_COLUMNS if c not in _CLASS],
        *[F.col(c).alias(f"old_{c}") for c in _CLASS],
        *[blank_to_null(F.col(c)).alias(f"read_{c}") for c in ["method", *_CLASS]],
        blank.alias("blank"),
    )
    same = [F.col(f"read_{c}").eqNullSafe(F.col(c)) for c in _CLASS]
    return classify(kept, taxonomy, "read_method").withColumn("moves", ~F.col("blank") & ~(same[0] & same[1]))


def reclassified_rows(judged: DataFrame) -> DataFrame:
    """The tidy ledger with the new classes of the rows that move, all else unchanged."""
    new = [F.when(F.col("moves"), F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) for c in _CLASS]
    return judged.select(*[c for c in TIDY_COLUMNS if c not in _CLASS], *new)


def class_moves(judged: DataFrame) -> DataFrame:
    """How many runs and methods move from each class to each other one."""
    stored = [F.col(f"read_{c}").alias(f"old_{c}") for c in _CLASS]
    return (
        judged.where("moves")
        .select(*stored, *_CLASS, F.lower("read_method").alias("method"))
        .groupBy(*[f"old_{c}" for c in _CLASS], *_CLASS)
        .agg(F.count(F.lit(1)).alias("runs"), F.count_distinct("method").alias("methods"))
    )
