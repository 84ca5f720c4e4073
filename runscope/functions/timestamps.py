"""Zone-less timestamp parsing and arithmetic.

Run times are wall-clock readings without a zone.  Text is parsed with
Spark's strict pattern parser (``try_to_timestamp``, NULL on text that does
not fit or names an impossible calendar time), guarded by a shape check
where the pattern alone would be too lenient, and cast to TIMESTAMP_NTZ.
Jobs compute in a UTC session, where no reading falls into a daylight-saving
gap, so the cast keeps the reading unchanged.  Arithmetic converts to and
from whole seconds with ``timestamp_diff`` / ``timestamp_add`` on NTZ values,
which never consults a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runscope.functions.text import strip_ws

# Origin for converting TIMESTAMP_NTZ to and from whole seconds.
EPOCH_TEXT = "1970-01-01 00:00:00"


def epoch() -> Column:
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz")

# Spark patterns; single letters accept one or two digits, and month names
# and AM/PM are matched without regard to case.
ISO_DATETIME = "yyyy-M-d H:m:s"
DMY_HM = "d/M/yyyy H:m"
ISO_DATE = "yyyy-M-d"
# Session-log time formats, tried in this order.
SESSION_FORMATS = ["d-MMM-yy h:m:s a", "d-M-yy h:m:s a", "d/M/yyyy H:m:s", "M/d/yyyy h:m:s a"]


def _parse(col: Column, fmt: str) -> Column:
    """Strict parse to TIMESTAMP_NTZ, NULL when the text does not fit.

    Jobs run their session in UTC (see ``prepare_session``), where the
    zoned intermediate has no daylight-saving gap, so the wall-clock reading
    survives the cast unchanged.
    """
    return F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _one_space(col: Column) -> Column:
    """Runs of white space between date and time read as one space."""
    return F.regexp_replace(col, r"\s+", " ")


def parse_iso_datetime(col: Column | str) -> Column:
    """Read ``yyyy-M-d H:m:s`` (four-digit year, 1-2 digit fields); anything else is NULL."""
    c = _one_space(_col(col))
    return F.when(c.rlike(r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"), _parse(c, ISO_DATETIME))


def parse_dmy_hm(col: Column | str) -> Column:
    """Read ``d/M/yyyy H:m`` (day first, no seconds); anything else is NULL."""
    c = _one_space(_col(col))
    return F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"), _parse(c, DMY_HM))


def parse_iso_date(col: Column | str) -> Column:
    """Read ``yyyy-M-d`` as a DATE; impossible dates and other shapes are NULL."""
    c = _col(col)
    return F.when(c.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.to_date(_parse(c, ISO_DATE)))


def parse_session_ts(col: Column | str) -> Column:
    """Read a session-log time with the first fitting format of ``SESSION_FORMATS``.

    The input is stripped of surrounding white space first.  Two-digit years
    from 69 on belong to the last century, the others to this one.
    """
    c = _one_space(strip_ws(_col(col)))
    ts = F.coalesce(*[_parse(c, fmt) for fmt in SESSION_FORMATS])
    last_century = c.rlike(r"^\d{1,2}-[^-]+-(69|[7-9]\d) ")
    return F.when(last_century, F.timestamp_add("YEAR", F.lit(-100), ts)).otherwise(ts)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ (BIGINT)."""
    return F.timestamp_diff("SECOND", epoch(), F.col(ts) if isinstance(ts, str) else ts)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """TIMESTAMP_NTZ that lies the given whole seconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", F.col(seconds) if isinstance(seconds, str) else seconds, epoch())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed seconds from start to end, fractional, as DOUBLE."""
    return (F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)).cast("double")


def monday_of(col: Column | str) -> Column:
    """Monday date of the week holding a date or timestamp."""
    d = F.to_date(F.col(col) if isinstance(col, str) else col)
    return F.date_sub(d, F.weekday(d))
