"""Instrument log corpora: file selection, text decoding and line numbering.

A corpus is a DataFrame ``path, modified_at, length, content`` -- the shape
of a Parquet table of files, or of Spark's ``binaryFile`` source renamed by
:func:`read_log_corpus`.  Each file is one record, so per-file work is bounded
by the file size and needs no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.operators.dialects import Dialect, dialect as as_dialect

ARCHIVE_FOLDER = "Archive"
# Line breaks: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"


def read_log_corpus(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Read every file below ``root`` as ``path, modified_at, length, content``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "length",
        "content",
    )


def readable_files(corpus: DataFrame, skip_unreadable: bool = False) -> DataFrame:
    """Leave out the files whose content could not be read (NULL), or fail on the first of them."""
    if skip_unreadable:
        return corpus.where("content is not null")
    unread = F.raise_error(F.concat(F.lit("unreadable log file "), F.col("path"))).cast("binary")
    return corpus.withColumn("content", F.coalesce("content", unread))


def _relative_parts(path: Column, root: str) -> Column:
    return F.split(F.substring(path, len(root) + 1, 1 << 30), "/")


def select_log_files(corpus: DataFrame, dialect, root: str) -> DataFrame:
    """Files of one dialect below ``root``, with instrument and file name; content kept.

    A file counts when it sits at least one folder below the root, its
    top-level folder is not the archive, its name ends with the dialect's
    extension and does not start with a skipped prefix (both ignoring case).
    The instrument is the immediate parent folder.
    """
    d: Dialect = as_dialect(dialect)
    root = root if root.endswith("/") else root + "/"
    parts = _relative_parts(F.col("path"), root)
    name = F.element_at(parts, -1)
    low = F.lower(name)
    skip = reduce(lambda a, b: a | b, [low.startswith(p.lower()) for p in d.skip_prefixes], F.lit(False))
    return (
        corpus.where(F.col("path").startswith(root))
        .withColumn("_parts", parts)
        .where(
            (F.size("_parts") >= 2)
            & (F.get("_parts", 0) != ARCHIVE_FOLDER)
            & F.lower(F.element_at("_parts", -1)).endswith(d.extension)
            & ~skip
        )
        .select(
            "path",
            F.element_at("_parts", -2).alias("instrument"),
            F.element_at("_parts", -1).alias("filename"),
            "modified_at",
            "length",
            "content",
        )
    )


def scan_log_files(corpus: DataFrame, dialect, root: str) -> DataFrame:
    """Listing of one dialect's log files: path, instrument, filename, modified_at, length."""
    return select_log_files(corpus, dialect, root).drop("content")


def text_lines(content: Column) -> Column:
    """File bytes -> array of lines.

    Bytes are decoded as UTF-8 with invalid sequences dropped.  A replacement
    character that the file itself holds is kept: it is set aside as a code
    point that no text uses until the invalid ones are gone.  The text is
    split at CRLF, CR or LF, and an empty piece after a final line break is
    dropped (so an empty file has no lines).
    """
    set_aside = F.replace(content.cast("string"), F.lit("\ufffd"), F.lit("\ufdd0"))
    valid = F.replace(F.make_valid_utf8(set_aside), F.lit("\ufffd"), F.lit(""))
    text = F.replace(valid, F.lit("\ufdd0"), F.lit("\ufffd"))
    pieces = F.split(text, LINE_BREAK, -1)
    return F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def scan_log_lines(corpus: DataFrame, dialect, root: str) -> DataFrame:
    """One row per file and line: path, instrument, filename, line_no (from 1), line."""
    files = select_log_files(corpus, dialect, root)
    return files.select(
        "path", "instrument", "filename", F.posexplode(text_lines(F.col("content"))).alias("pos", "line")
    ).select("path", "instrument", "filename", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def files_modified_since(corpus: DataFrame, as_of, last_success_date=None, first_run_days: int = 30) -> DataFrame:
    """Files changed on or after the last successful run's date (00:00).

    On a first run (``last_success_date`` is None) the cutoff is
    ``as_of - first_run_days`` days.
    """
    if last_success_date is None:
        cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(first_run_days))
    else:
        cutoff = F.to_date(F.lit(str(last_success_date))).cast("timestamp_ntz")
    return corpus.where(F.col("modified_at") >= cutoff).select("path", "modified_at", "length")
