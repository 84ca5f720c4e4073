"""Reading the fleet's tables and preparing the session.

Tables are Parquet datasets named after the table (``<folder>/<name>.parquet``).
Reads are lazy, so Catalyst prunes unused columns and pushes filters into the
Parquet scan of each query.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one named table from a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def prepare_session(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on.

    Timestamps are zone-less wall clock, so the session computes in UTC, where
    no reading falls into a daylight-saving gap.  Adaptive execution is kept on
    so shuffles coalesce and skewed joins split at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    Only a local-mode session without that setting gets a new folder of its
    own, which then becomes its checkpoint folder; a cluster session without
    it is an error, because a machine-local folder would not survive a lost
    executor.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledger jobs")
        base = tempfile.mkdtemp(prefix="runscope-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's durable intermediate output, below the checkpoint folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        local = base[len("file:") :]
        os.makedirs(local, exist_ok=True)
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and continue from the stored rows.

    For intermediate results that a plan reads several times (previous/next
    links, latest-n cuts, per-day summaries): without it every use would
    recompute the result from the base table scans.  The checkpoint is
    written to the shared checkpoint folder, so losing an executor does not
    lose it, and the plan after it starts from those files.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
