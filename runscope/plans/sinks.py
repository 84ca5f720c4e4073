"""Sinks: keyed append-only ledgers, versioned snapshots and reports.

Nothing here deletes data.  A ledger only ever receives appends; a snapshot
is "replaced" by writing a new numbered version beside the old ones, and
readers take the newest version, so a failed write leaves the previous
snapshot readable.  Rows about to be appended are first written to a
staging folder and read back, which cuts their lineage: the rows appended,
the rows counted and the rows returned are the same rows even if a task is
retried or an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION_COLUMN = "snapshot_version"


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything (a dataset, or the leftovers of a failed write) is at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a new folder and return it read back.

    When ``path`` is already there -- left by an earlier attempt of the same
    step, such as a stream batch replayed after a restart or a job run again
    on its workspace -- that folder is left alone and the rows go to a fresh
    folder beside it, so a retried step never fails on its own leftovers.
    """
    spark = df.sparkSession
    target = path if not path_exists(spark, path) else f"{path}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def finished_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of every part of the dataset at ``path`` whose write finished, by part name."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = sorted(status.getPath().getParent().toString() for status in found)
    return {folder.rsplit("/", 1)[-1].split("~")[0]: folder for folder in folders}


def write_part(df: DataFrame, path: str, part: str) -> DataFrame:
    """Add ``df`` to the dataset at ``path`` as ``part`` and return it read back.

    A part is written once: where a finished one of that name is there, such as
    when a stream's batch runs again after a failure, that one is returned and
    ``df`` is not computed.  What a failed write left is neither read nor changed.
    """
    spark = df.sparkSession
    folder = finished_parts(spark, path).get(part)
    if folder is None:
        folder = f"{path}/{part}"
        if path_exists(spark, folder):
            folder = f"{folder}~{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All finished parts of the dataset at ``path``; no rows of ``schema`` where there are none."""
    folders = finished_parts(spark, path).values()
    return spark.read.parquet(*folders) if folders else spark.createDataFrame([], schema)


def append_new_keys(batch: DataFrame, ledger: DataFrame, path: str, part: str, key: str = "filename") -> DataFrame:
    """Write the batch rows whose key is non-NULL and not in ``ledger`` as a part of ``path``; return them.

    Existing rows are never touched, and appending the same batch again adds
    nothing.  Rows repeated inside the batch are all appended.
    """
    keys = ledger.where(F.col(key).isNotNull()).select(key).distinct()
    fresh = batch.where(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*batch.columns)
    return write_part(fresh, path, part)


def _version_folders(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """(version, committed) for every ``snapshot_version=N`` folder at ``path``.

    Versions come from the folder listing, not from the rows, so finding the
    newest one reads no data and an empty version still counts.  A version is
    committed once its write left the ``_SUCCESS`` marker.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    prefix = f"{VERSION_COLUMN}="
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix) and name[len(prefix) :].isdigit()):
            continue
        committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        found.append((int(name[len(prefix) :]), committed))
    return found


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Newest committed snapshot version number at ``path`` (None when there is none)."""
    committed = [v for v, ok in _version_folders(spark, path) if ok]
    return max(committed) if committed else None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a snapshot (the version column removed)."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no snapshot at {path}")
    return spark.read.parquet(f"{path}/{VERSION_COLUMN}={version}")


def export_snapshot(df: DataFrame, path: str, mode: str = "replace", order_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as a named dataset and return it read back.

    ``mode='create'`` refuses when the dataset already exists (nothing is
    written); ``mode='replace'`` publishes a new version that readers see
    instead of the old one.  An empty ``df`` publishes an empty version with
    the same columns.
    """
    if mode not in ("create", "replace"):
        raise ValueError("mode must be 'create' or 'replace'")
    spark = df.sparkSession
    folders = _version_folders(spark, path)
    if mode == "create" and any(ok for _, ok in folders):
        raise FileExistsError(f"dataset already exists at {path}")
    # Past every folder, committed or left by a failed write, so the write never meets one.
    version = max((v for v, _ in folders), default=0) + 1
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("errorifexists").parquet(f"{path}/{VERSION_COLUMN}={version}")
    return read_snapshot(spark, path)


def write_display_csv(df: DataFrame, path: str, headers: dict[str, str]) -> None:
    """Write ``df`` as CSV with display headers to a new folder (one file per task)."""
    df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns]).write.mode("errorifexists").option(
        "header", "true"
    ).csv(path)


def write_report(lines: DataFrame, path: str, title: str, order_by: str) -> DataFrame:
    """Publish a text report: the title, an empty line, then one line per row.

    An empty ``lines`` publishes an empty version, which clears the report.
    Returns the published report rows (``line_no``, ``text``).
    """
    spark = lines.sparkSession
    body = lines.select(
        # A report has one line per roster instrument, so a single ordered window is small.
        (F.row_number().over(Window.orderBy(order_by)) + 2).alias("line_no"),
        F.col("line").alias("text"),
    )
    header = spark.createDataFrame([(1, title), (2, "")], "line_no int, text string")
    report = header.unionByName(body.select(F.col("line_no").cast("int"), "text"))
    has_rows = lines.limit(1).count() > 0
    return export_snapshot(report if has_rows else report.limit(0), path, "replace")
