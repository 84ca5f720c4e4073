"""Reading the tidy ledger from the CSV files it is kept in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.functions import strip_ws
from runscope.sources.ledgers import TIDY_COLUMNS, TIDY_DISPLAY, read_typed_csv

_BAD = "_bad_record"
_FORMAT = {
    "multiLine": True,
    # Else line breaks inside fields would be changed to match those between records.
    "lineSep": "\n",
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _BAD,
    "recursiveFileLookup": True,
}


def _records(spark: SparkSession, folder: str, header: bool) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in [*TIDY_COLUMNS, _BAD])
    return spark.read.schema(schema).options(header=header, **_FORMAT).csv(folder)


def _header_cell(cell: Column) -> Column:
    """The cell without a byte-order mark before it or a carriage return behind it."""
    return F.regexp_replace(cell, "^\ufeff|\r$", "")


def check_csv_files(spark: SparkSession, folder: str) -> None:
    """Raise ``ValueError`` for the first file (by name) that has another header or a record of another width.

    A file is never split, so its records keep their order inside a task and its
    header is the one of least position.  One row for each file is compared;
    only the first fault reaches the driver.
    """
    expected = [TIDY_DISPLAY[c] for c in TIDY_COLUMNS]
    rows = _records(spark, folder, header=False).select(
        "*", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("position")
    )
    cells = F.array(*[_header_cell(F.col(c)) for c in TIDY_COLUMNS])
    found = F.when(F.col(_BAD).isNotNull(), F.array(_header_cell(F.col(_BAD)))).otherwise(cells)
    wrong_width = F.when(strip_ws(F.col(_BAD)) != "", F.struct("position", F.col(_BAD).alias("record")))
    per_file = rows.groupBy("file").agg(F.min_by(found, "position").alias("header"), F.min(wrong_width).alias("wrong"))
    faults = per_file.where(~F.col("header").eqNullSafe(F.array(*[F.lit(h) for h in expected])) | F.col("wrong").isNotNull())
    fault = faults.orderBy("file").limit(1).collect()
    if fault and list(fault[0].header) != expected:
        raise ValueError(f"{fault[0].file}: header is {fault[0].header}, expected {expected}")
    if fault:
        raise ValueError(f"{fault[0].file}: record without {len(expected)} fields: {fault[0].wrong.record!r}")


def read_csv_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The typed tidy runs of all CSV files below ``folder``, as :func:`read_typed_csv` gives them.

    Every file must carry the ledger's headers in order and records of that
    width; otherwise nothing is read (see :func:`check_csv_files`).  Fields may
    hold commas, doubled quotes and line breaks; a byte-order mark is optional.
    A file without any record adds nothing.
    """
    check_csv_files(spark, folder)
    return read_typed_csv(_records(spark, folder, header=True).select(*TIDY_COLUMNS))
