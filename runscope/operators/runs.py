"""Log lines -> runs, for both dialects.

Per-line tables (``tag_events``) explode each file into rows.  The run jobs
instead work inside each file's record with array higher-order functions:
lines are split, flags are computed per line, and the start, closing and
look-back lines are located by position.  The whole path from file to run is
therefore narrow -- no shuffle, no sort -- and a file's cost is linear in its
length.

Trace rules (one run per file): s is the first start line, e the first end
or abort line after s.  'Complete' / 'Aborted' by e's flag, end time from the
line ``end_lookback`` lines before e; 'Incomplete' without e, end time from
the last line; 'No Start Found' without s or when s has no readable time.
Method and serial are read from line 1 to the line where reading stops.

Session rules (many runs per file): each start line opens a run and discards
any run still open; the first end or abort line at or after the start closes
it with that line's time; a run still open at the file's last line is
'Incomplete' with the last line's time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.operators.dialects import (
    SESSION,
    TRACE,
    Dialect,
    dialect as as_dialect,
    any_marker,
    is_end,
    method_of,
    serial_of,
    tag_line,
)
from runscope.sources.logs import text_lines

RUN_COLUMNS = ["instrument", "filename", "start_time", "end_time", "status", "sim_mode", "method"]


def tag_events(lines: DataFrame, dialect) -> DataFrame:
    """Per line: start/end/abort flags, timestamp, method and serial captures."""
    d = as_dialect(dialect)
    tags = tag_line(F.col("line"), d)
    return lines.select("path", "line_no", *[c.alias(n) for n, c in tags.items()])


def _first_non_null(values: Column) -> Column:
    return F.get(F.filter(values, lambda x: x.isNotNull()), 0)


def _lower(lines: str) -> Column:
    """Every line in lower case, once for all the markers that are looked for in it."""
    return F.transform(lines, F.lower).alias("low")


def _head(marker: str | None) -> Column:
    """The lines up to ``stop`` that hold ``marker`` in lower case; all of them for None."""
    head = F.slice("lines", 1, F.col("stop"))
    return head if marker is None else F.filter(head, lambda l, i: F.get(F.col("low"), i).contains(marker))


def _settle(df: DataFrame, *cols: Column) -> DataFrame:
    """Select ``cols`` through a one-row generator.

    The array work above is costly; a generator keeps the optimizer from
    inlining it into later filters and projections, where it would be
    evaluated once per reference instead of once per file.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def summarise_traces(files: DataFrame, dialect=TRACE, keep: tuple[str, ...] = (), with_lines: bool = False) -> DataFrame:
    """One run per trace file (files carry path, instrument, filename, content).

    ``keep`` names further file columns to carry through unchanged.
    ``with_lines`` adds ``run_lines``: the lines from the start line to the one that
    ends the run, or to the last line of the file.
    """
    d: Dialect = as_dialect(dialect)
    staged = files.select(
        "path", "instrument", "filename", *keep, text_lines(F.col("content")).alias("lines")
    ).select("*", F.size("lines").alias("n"), _lower("lines"))
    staged = staged.select(
        "*", F.array_position(F.transform("low", lambda l: any_marker(l, d.start_markers)), True).cast("int").alias("s")
    )
    staged = staged.select(
        "*",
        F.when(F.col("s") > 0, d.ts(F.get("lines", F.col("s") - 1))).alias("s_ts"),
        F.array_position(
            F.transform("low", lambda l, i: (i + 1 > F.col("s")) & any_marker(l, d.end_markers + d.abort_markers)), True
        ).cast("int").alias("e"),
    )
    no_start = (F.col("s") == 0) | F.col("s_ts").isNull()
    closed = ~no_start & (F.col("e") > 0)
    stop = F.when(F.col("s") == 0, F.col("n")).when(F.col("s_ts").isNull(), F.col("s")).when(
        F.col("e") > 0, F.col("e")
    ).otherwise(F.col("n"))
    lookback = F.col("e") - d.end_lookback
    staged = staged.select("*", stop.alias("stop"))
    serial = F.get(F.filter(F.transform(_head(d.serial_line_marker), lambda l: serial_of(l, d)), lambda x: x != "0000"), 0)
    status = (
        F.when(no_start, "No Start Found")
        .when(closed & is_end(F.get("lines", F.col("e") - 1), d), "Complete")
        .when(closed, "Aborted")
        .otherwise("Incomplete")
    )
    end_time = (
        F.when(no_start, F.lit(None).cast("timestamp_ntz"))
        .when(closed, F.when(lookback >= 1, d.ts(F.get("lines", lookback - 1))))
        .otherwise(d.ts(F.get("lines", F.col("n") - 1)))
    )
    return _settle(
        staged,
        F.col("path"),
        F.col("instrument"),
        F.col("filename"),
        F.when(~no_start, F.col("s_ts")).alias("start_time"),
        end_time.alias("end_time"),
        status.alias("status"),
        F.when(serial.isNull(), "Sim").when(serial == "", "undefined").otherwise("Live").alias("sim_mode"),
        _first_non_null(F.transform(_head(d.method_line_marker), lambda l: method_of(l, d))).alias("method"),
        *[F.col(c) for c in keep],
        *([F.when(~no_start, F.slice("lines", F.col("s"), F.col("stop") - F.col("s") + 1)).alias("run_lines")] if with_lines else []),
    )


def sessionise_runs(files: DataFrame, dialect=SESSION) -> DataFrame:
    """Runs of each session log, one row per run, with a derived run id in ``filename``."""
    d: Dialect = as_dialect(dialect)
    staged = files.select(
        "path", "instrument", text_lines(F.col("content")).alias("lines")
    ).select("*", F.size("lines").alias("n"), _lower("lines"))
    staged = staged.select(
        "*",
        F.transform("low", lambda l: any_marker(l, d.end_markers + d.abort_markers)).alias("term"),
        F.when(
            F.col("n") > 0,
            F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: any_marker(F.get(F.col("low"), i - 1), d.start_markers)),
        )
        .otherwise(F.array().cast("array<int>"))
        .alias("starts"),
    )

    def run_of(s: Column, k: Column) -> Column:
        nxt = F.coalesce(F.get(F.col("starts"), k + 1), F.col("n") + 1)
        close_off = F.array_position(F.slice(F.col("term"), s, nxt - s), True).cast("int")
        # Only a run's own lines go on, so a file with many runs is copied once, not once a run.
        own = F.slice(F.col("lines"), s, F.when(close_off > 0, close_off).otherwise(nxt - s))
        return F.struct((close_off > 0).alias("closed"), (nxt == F.col("n") + 1).alias("last"), own.alias("lines"))

    runs = staged.select(
        "path", "instrument", F.posexplode(F.transform("starts", run_of)).alias("k", "r")
    ).where(F.col("r.closed") | F.col("r.last"))
    final = F.element_at("r.lines", -1)
    runs = _settle(
        runs,
        F.col("path"),
        (F.col("k") + 1).cast("int").alias("run_no"),
        F.col("instrument"),
        d.ts(F.get("r.lines", F.lit(0))).alias("start_time"),
        d.ts(final).alias("end_time"),
        F.when(~F.col("r.closed"), "Incomplete").when(is_end(final, d), "Complete").otherwise("Aborted").alias("status"),
        _first_non_null(F.transform("r.lines", lambda l: method_of(l, d))).alias("method"),
    )
    return runs.select(
        "path",
        "run_no",
        "instrument",
        F.concat(
            F.col("instrument"), F.lit("_"), F.date_format("start_time", "yyyyMMdd_HHmmss"), F.lit("_"), F.col("method")
        ).alias("filename"),
        "start_time",
        "end_time",
        "status",
        F.lit(None).cast("string").alias("sim_mode"),
        "method",
    )
