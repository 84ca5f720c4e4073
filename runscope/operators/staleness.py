"""Silent instruments: last run start per instrument against a roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions import blank_to_null, parse_iso_datetime, seconds_between, strip_ws
from runscope.sources.logs import ARCHIVE_FOLDER

DEFAULT_STALE_DAYS = 45
REPORT_TITLE = "The following instrument(s) have not reported activity in over {days} days:"


def last_seen(tidy_text: DataFrame) -> DataFrame:
    """Latest readable run start per stripped, non-empty instrument name (case-sensitive)."""
    start = parse_iso_datetime(strip_ws(F.col("start_time")))
    return (
        tidy_text.select(blank_to_null("instrument").alias("instrument"), start.alias("start"))
        .where(F.col("instrument").isNotNull() & F.col("start").isNotNull())
        .groupBy("instrument")
        .agg(F.max("start").alias("last_seen"))
    )


def roster(instruments: DataFrame, corpus: DataFrame, root: str) -> DataFrame:
    """Fleet roster: instrument names plus top-level log folders that hold a deeper level.

    The archive folder is not an instrument.  Folders come from file paths,
    so a folder without files is only known through the instrument table.
    """
    root = root if root.endswith("/") else root + "/"
    parts = F.split(F.substring(F.col("path"), len(root) + 1, 1 << 30), "/")
    folders = (
        corpus.where(F.col("path").startswith(root))
        .select(parts.alias("p"))
        .where((F.size("p") >= 2) & (F.get("p", 0) != ARCHIVE_FOLDER))
        .select(F.get("p", 0).alias("instrument"))
    )
    return instruments.select(F.col("name").alias("instrument")).union(folders).distinct()


def stale_instruments(roster_df: DataFrame, seen: DataFrame, as_of: str, stale_days: int = DEFAULT_STALE_DAYS) -> DataFrame:
    """Roster members never seen, or last seen strictly before ``as_of - stale_days``."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    cutoff = as_of_ts - F.make_dt_interval(F.lit(stale_days))
    joined = roster_df.join(seen, "instrument", "left")
    days_since = F.floor(seconds_between(F.col("last_seen"), as_of_ts) / F.lit(86400.0)).cast("bigint")
    line = F.when(
        F.col("last_seen").isNull(),
        F.concat(F.lit("Serial: "), F.col("instrument"), F.lit(" - no activity on record")),
    ).otherwise(
        F.concat(F.lit("Serial: "), F.col("instrument"), F.lit(" - last seen "), F.date_format("last_seen", "yyyy-MM-dd"))
    )
    return joined.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).select(
        "instrument", "last_seen", days_since.alias("days_since"), line.alias("line")
    )
