"""Typed loading and validation of the text run ledgers.

Ledgers arrive as text (they began life as CSV files).  ``read_typed_csv``
applies the declared column types, turning blank or unreadable cells into
NULL; ``validate_table`` lists every cell that breaks its declared type so an
export can refuse bad data before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions import blank_to_null, parse_iso_date, parse_iso_datetime, strip_ws
from runscope.operators.joins import broadcast_if_small
from runscope.sources.tables import materialize

# Per-file offsets are broadcast only up to this many files; a ledger split
# into more files joins its offsets with a shuffle instead.
OFFSETS_BROADCAST_ROWS = 1_000_000

# Raw run ledger columns, in file order.
RAW_COLUMNS = ["instrument", "filename", "start_time", "end_time", "status", "sim_mode", "method"]

# Tidy run ledger columns and their declared types, in file order.
TIDY_TYPES = [
    ("instrument", "text"),
    ("filename", "text"),
    ("start_time", "datetime"),
    ("end_time", "datetime"),
    ("status", "text"),
    ("sim_mode", "text"),
    ("method", "text"),
    ("run_duration_minutes", "float"),
    ("run_date", "date"),
    ("process_type", "text"),
    ("method_simplified", "text"),
]
TIDY_COLUMNS = [name for name, _ in TIDY_TYPES]

# Headers of the tidy ledger kept as CSV, in file order.
TIDY_DISPLAY = {
    "instrument": "Instrument",
    "filename": "Filename",
    "start_time": "Start Time",
    "end_time": "End Time",
    "status": "Status",
    "sim_mode": "Sim Mode",
    "method": "Method",
    "run_duration_minutes": "Run Duration (min)",
    "run_date": "Run Date",
    "process_type": "Process Type",
    "method_simplified": "Method Simp.",
}

# A decimal number: optional sign, digits, optional fraction, optional exponent.
_FLOAT = r"^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?$"
# The same, or a not-a-number / infinity word, as accepted by validation.
_FLOAT_OR_SPECIAL = r"(?i)^([+-]?\d+(\.\d*)?([eE][+-]?\d+)?|[+-]?(nan|inf|infinity))$"


def _typed(cell: Column, kind: str) -> Column:
    if kind == "datetime":
        return parse_iso_datetime(cell)
    if kind == "date":
        return parse_iso_date(cell)
    if kind == "float":
        return F.when(cell.rlike(_FLOAT), cell.cast("double"))
    return cell


def _all_blank(columns: list[str]) -> Column:
    """True when every cell is NULL or white space (concat_ws skips NULLs)."""
    return strip_ws(F.concat_ws("", *[F.col(c) for c in columns])) == ""


def typed_columns(ledger: DataFrame, names: list[str]) -> DataFrame:
    """Only the named tidy ledger columns, typed as in :func:`read_typed_csv`.

    All-blank rows are not removed, so only the named columns are read from
    storage.  For callers that keep rows with a non-NULL cell (valid
    intervals, for one) the result equals the same columns of
    :func:`read_typed_csv`, because such rows are never all blank.
    """
    kinds = dict(TIDY_TYPES)
    return ledger.select(*[_typed(blank_to_null(F.col(n)), kinds[n]).alias(n) for n in names])


def read_typed_csv(ledger: DataFrame) -> DataFrame:
    """Tidy ledger text -> typed tidy runs.

    Cells are stripped; empty cells become NULL; a cell that does not fit its
    declared type becomes NULL.  Rows whose cells are all blank are skipped and
    repeated rows stay repeated.
    """
    cols = []
    for name, kind in TIDY_TYPES:
        cell = blank_to_null(F.col(name))
        cols.append(_typed(cell, kind).alias(name))
    return ledger.where(~_all_blank(TIDY_COLUMNS)).select(*cols)


def _file_order_numbers(ledger: DataFrame) -> DataFrame:
    """Add ``row_number`` in file order, the header counting as row 1.

    Rows are numbered by (file name, position in file) from Parquet's row-index
    metadata.  Only one row per file travels to a small window that turns
    per-file row counts into offsets, so the numbering is exact without
    gathering the table.  The offsets are stored once in the checkpoint
    folder, then broadcast if the file count allows it.
    """
    located = ledger.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = materialize(
        per_file.select(
            "_file",
            (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        ).fillna(0, subset=["_off"])
    )
    return (
        located.join(broadcast_if_small(offsets, OFFSETS_BROADCAST_ROWS), "_file")
        .withColumn("row_number", (F.col("_off") + F.col("_pos") + 2).cast("bigint"))
        .drop("_file", "_pos", "_off")
    )


def validate_table(ledger: DataFrame, expected=TIDY_TYPES) -> DataFrame:
    """List every cell that breaks its declared type.

    One row per violating cell: row number (header = 1), column, the cell as
    stored and the expected type.  Empty cells never violate.  A header that
    differs from the declared columns gives one extra row for row 1 and
    column '*'.  ``ledger`` must be a Parquet-backed DataFrame so rows keep
    their file order.
    """
    names = [n for n, _ in expected]
    spark = ledger.sparkSession
    header_problem = None
    if list(ledger.columns) != names:
        header_problem = spark.createDataFrame(
            [(1, "*", ",".join(ledger.columns), "header")],
            "row_number bigint, column string, value string, expected_type string",
        )
        present = [n for n in names if n in ledger.columns]
    else:
        present = names
    numbered = _file_order_numbers(ledger.select(*present))
    checks = []
    kinds = dict(expected)
    for name in present:
        kind = kinds[name]
        cell = blank_to_null(F.col(name))
        if kind == "text":
            continue
        if kind == "float":
            bad = cell.isNotNull() & ~cell.rlike(_FLOAT_OR_SPECIAL)
        else:
            bad = cell.isNotNull() & _typed(cell, kind).isNull()
        checks.append(
            F.when(bad, F.struct(F.lit(name).alias("column"), F.col(name).alias("value"), F.lit(kind).alias("expected_type")))
        )
    if checks:
        violations = (
            numbered.select("row_number", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
            .select("row_number", "v.column", "v.value", "v.expected_type")
        )
    else:
        violations = spark.createDataFrame([], "row_number bigint, column string, value string, expected_type string")
    if header_problem is not None:
        violations = header_problem.unionByName(violations)
    return violations
