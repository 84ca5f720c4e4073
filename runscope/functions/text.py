"""String expressions: whitespace stripping, blank handling, path pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any Unicode kind (tabs included, which
# Spark's trim() leaves in place).
_SURROUNDING_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space, like Python's ``str.strip()``."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _SURROUNDING_WS, "")


def blank_to_null(col: Column | str) -> Column:
    """Strip a text cell and turn the empty result into NULL."""
    return F.nullif(strip_ws(col), F.lit(""))


def lower_contains(col: Column, needle: str) -> Column:
    """Case-insensitive substring test against an already lower-case needle."""
    return F.lower(col).contains(needle)


def basename(col: Column) -> Column:
    """Last segment of a path split at '/' or '\\'."""
    return F.regexp_extract(col, r"([^/\\]*)$", 1)
