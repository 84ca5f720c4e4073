"""Helpers shared by the streams: file sources over table folders and run-to-completion."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runscope.plans.sinks import finished_parts


def file_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving at ``source`` as a stream.

    ``source`` is a folder of files, or a single file, which is then watched
    through its folder with a name filter (a file source must be a folder).
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = source[len("file:") :] if source.startswith("file:") else source
    if os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run_available(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` stream to finish and surface its failure, if any.

    A backlog of any size may take as long as it needs; with ``timeout_s`` a
    stream still running then is stopped.
    """
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def previous_part(spark: SparkSession, path: str, part: str | None = None) -> str | None:
    """Folder of the newest part of the dataset at ``path`` that a micro-batch before ``part`` left, if any."""
    parts = finished_parts(spark, path)
    newest = max((p for p in parts if p != part), key=lambda p: int(p.rsplit("-", 1)[1]), default=None)
    return parts.get(newest)


def run_batches(
    stream: DataFrame, checkpoint: str, batch: Callable[[DataFrame, str], None], timeout_s: int | None = None
) -> None:
    """Give everything that has arrived to ``batch(rows, part)``, micro-batch by micro-batch.

    ``part`` names the micro-batch and is the same when it runs again after a
    failure.  A later call with the same ``checkpoint`` folder goes on where this
    one ended.
    """
    query = (
        stream.writeStream.foreachBatch(lambda rows, number: batch(rows, f"batch-{number}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query, timeout_s)
