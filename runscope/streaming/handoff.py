"""Streaming hand-off: each arriving drop-folder batch gets clash-free names and a summary.

Names given to copied files stay taken for later micro-batches, which read them
from the names written so far.  Within a micro-batch the family fold handles
several batch ids in ascending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runscope.operators import handoff as ho
from runscope.plans import jobs
from runscope.sources.tables import read_table
from runscope.streaming.common import file_stream, run_batches


def stream_file_handoff(
    spark: SparkSession,
    tables_dir: str,
    folder_id: str = ho.DEFAULT_FOLDER,
    max_files: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Assign destination names batch by batch as drop-folder listings arrive; returns all names.

    With ``workspace`` a later call goes on with the listings that arrived since.
    """
    ws = jobs.open_workspace(spark, tables_dir, "handoff-stream", workspace)
    schema = read_table(spark, tables_dir, "dropped_files").schema
    stream = file_stream(spark, f"{tables_dir.rstrip('/')}/dropped_files.parquet", schema, max_files)
    run_batches(stream, ws.path("handoff_stream_checkpoint"), lambda rows, part: jobs.hand_off(ws, rows, folder_id, part))
    return jobs.assigned_names(ws)
