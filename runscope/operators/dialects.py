"""Log dialects: the rules that read one instrument log format.

A dialect names the file extension, the file-name prefixes to skip, the
line markers that start, end or abort a run, how to read a line's timestamp,
and how to capture the method and instrument serial.  ``tag_line`` turns a
line Column into those flags and captures; it works on a DataFrame column and
on a lambda variable inside ``transform`` alike, so the per-file array jobs
and the per-line tables share one definition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from runscope.functions import parse_iso_datetime, parse_session_ts


@dataclass(frozen=True)
class Dialect:
    name: str
    extension: str
    skip_prefixes: tuple[str, ...]
    start_markers: tuple[str, ...]
    end_markers: tuple[str, ...]
    abort_markers: tuple[str, ...]
    # Lines holding this (lower-case) text carry the method; None = any line.
    method_line_marker: str | None
    # Regex whose group 1 is the method; matched ignoring case.
    method_pattern: str
    # Quick lower-case pre-check before the method regex runs.
    method_hint: str
    serial_line_marker: str | None
    timestamp_kind: str
    # A closed trace takes its end time this many lines before the closing line.
    end_lookback: int = 0

    def ts(self, line: Column) -> Column:
        if self.timestamp_kind == "first19":
            return parse_iso_datetime(F.substring(line, 1, 19))
        return parse_session_ts(F.substring_index(line, "\t", 1))


# Single-run trace files.
TRACE = Dialect(
    name="trace",
    extension=".trc",
    # File-name prefixes of utility traces that hold no method runs.
    skip_prefixes=("HxUsbComm", "ComTrace_Simulator", "Hamilton Backup Utility", "BioMedInstrument"),
    start_markers=("system : start method - complete;",),
    end_markers=(
        "system : end method - start;",
        "system : custom dialog - start; <method finished>",
        "system : custom dialog - start; <protocol complete>",
        "user : trace - complete; clean up completed",
    ),
    abort_markers=(
        "system : abort method - start;",
        "system : method has been aborted by the user - complete;",
        "system : method has been aborted by the method - complete;",
        "system : execute method - error; an error occurred while running vector.",
    ),
    method_line_marker="system : analyze method - start; method file",
    method_pattern=r"(?i)method file .*\\([^\\]+)\.hsl",
    method_hint=".hsl",
    serial_line_marker="serial number of instrument:",
    timestamp_kind="first19",
    end_lookback=2,
)

# Multi-run session log files.
SESSION = Dialect(
    name="session",
    extension=".log",
    # File-name prefixes of scheduler logs that are not run logs.
    skip_prefixes=("vworks_log", "vworks_time_constraints_log"),
    start_markers=("main protocol starting",),
    end_markers=("main protocol complete",),
    abort_markers=("main protocol aborted",),
    method_line_marker=None,
    method_pattern=r"(?i)([^\\]+\.pro)",
    method_hint=".pro",
    serial_line_marker=None,
    timestamp_kind="first_tab_field",
)

DIALECTS = {"trace": TRACE, "session": SESSION}


def dialect(name_or_dialect) -> Dialect:
    if isinstance(name_or_dialect, Dialect):
        return name_or_dialect
    return DIALECTS[name_or_dialect]


def any_marker(lower_line: Column, markers: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [lower_line.contains(m) for m in markers])


def is_start(line: Column, d: Dialect) -> Column:
    return any_marker(F.lower(line), d.start_markers)


def is_end(line: Column, d: Dialect) -> Column:
    return any_marker(F.lower(line), d.end_markers)


def is_abort(line: Column, d: Dialect) -> Column:
    return any_marker(F.lower(line), d.abort_markers)


def method_of(line: Column, d: Dialect) -> Column:
    """Captured method text (original case), or NULL."""
    low = F.lower(line)
    guard = low.contains(d.method_hint)
    if d.method_line_marker is not None:
        guard = guard & low.contains(d.method_line_marker)
    return F.when(guard, F.nullif(F.regexp_extract(line, d.method_pattern, 1), F.lit("")))


def serial_of(line: Column, d: Dialect) -> Column:
    """Token after the serial marker ('' when none follows), or NULL on other lines."""
    if d.serial_line_marker is None:
        return F.lit(None).cast("string")
    return F.when(
        F.lower(line).contains(d.serial_line_marker),
        F.regexp_extract(line, r"(?i)serial number of instrument:\s*(\S*)", 1),
    )


def tag_line(line: Column, d: Dialect) -> dict[str, Column]:
    return {
        "is_start": is_start(line, d),
        "is_end": is_end(line, d),
        "is_abort": is_abort(line, d),
        "ts": d.ts(line),
        "method": method_of(line, d),
        "serial": serial_of(line, d),
    }
