"""Column expressions shared by the operators: text cleanup and timestamp parsing.

All helpers build JVM-side Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from runscope.functions.text import basename, blank_to_null, lower_contains, strip_ws
from runscope.functions.timestamps import (
    epoch,
    epoch_seconds,
    from_epoch_seconds,
    monday_of,
    parse_dmy_hm,
    parse_iso_date,
    parse_iso_datetime,
    parse_session_ts,
    seconds_between,
)

__all__ = [
    "epoch",
    "basename",
    "blank_to_null",
    "epoch_seconds",
    "from_epoch_seconds",
    "lower_contains",
    "monday_of",
    "parse_dmy_hm",
    "parse_iso_date",
    "parse_iso_datetime",
    "parse_session_ts",
    "seconds_between",
    "strip_ws",
]
