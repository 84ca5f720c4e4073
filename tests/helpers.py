"""Builders for small made-up inputs used across the tests."""

from __future__ import annotations

import datetime as dt

ROOT = "file:/srv/labshare/logs/"


def corpus(spark, files: dict[str, bytes | str]):
    """A log corpus DataFrame from {relative path: content}."""
    rows = []
    for rel, content in files.items():
        data = content.encode("utf-8") if isinstance(content, str) else content
        rows.append((ROOT + rel, dt.datetime(2025, 5, 1, 12, 0, 0), len(data), bytearray(data)))
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content binary")


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
