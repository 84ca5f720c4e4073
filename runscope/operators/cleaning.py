"""Raw run ledger -> tidy runs: status filter, time parsing, method taxonomy.

Raw rows are text.  Cleaning normalises the status, parses start and end in
either accepted format, derives duration and run date, and classifies the
method through the taxonomy.  Rows that cannot be used are set aside with a
reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions import parse_dmy_hm, parse_iso_datetime, strip_ws
from runscope.operators.joins import broadcast_if_small
from runscope.sources.ledgers import RAW_COLUMNS, TIDY_COLUMNS

DEFAULT_DROP = ("read error",)
UNKNOWN = "Unknown"
# Upper bound on taxonomy variants for a broadcast lookup; larger taxonomies
# are joined with a shuffle instead.
TAXONOMY_BROADCAST_ROWS = 100_000


def status_norm(col: Column | str = "status") -> Column:
    """Status with surrounding white space removed, lower-cased; NULL stays NULL."""
    return F.lower(strip_ws(F.col(col) if isinstance(col, str) else col))


def drop_statuses(raw: DataFrame, statuses_to_drop=DEFAULT_DROP) -> DataFrame:
    """Remove rows whose normalised status is listed, blank or NULL; columns unchanged."""
    norm = status_norm()
    return raw.where(norm.isNotNull() & (norm != "") & ~norm.isin(list(statuses_to_drop)))


def parse_run_time(col: Column | str) -> Column:
    """Trimmed text read as ``yyyy-M-d H:m:s``, else ``d/M/yyyy H:m``; anything else NULL."""
    c = strip_ws(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(parse_iso_datetime(c), parse_dmy_hm(c))


def run_duration_minutes(start: Column, end: Column) -> Column:
    """Minutes from start to end rounded to 2 places, half away from zero; may be negative."""
    seconds = F.timestamp_diff("SECOND", start, end)
    return F.round(seconds / F.lit(60.0), 2)


def derive_run_metrics(raw: DataFrame) -> DataFrame:
    """Parse start and end; add ``run_duration_minutes`` and ``run_date``."""
    staged = raw.select(
        *[c for c in raw.columns if c not in ("start_time", "end_time")],
        parse_run_time("start_time").alias("start_time"),
        parse_run_time("end_time").alias("end_time"),
    )
    return staged.select(
        *RAW_COLUMNS,
        run_duration_minutes(F.col("start_time"), F.col("end_time")).alias("run_duration_minutes"),
        F.to_date("start_time").alias("run_date"),
    )


def taxonomy_lookup(taxonomy: DataFrame) -> DataFrame:
    """One row per lower-cased variant: the classification with the lowest priority."""
    return taxonomy.groupBy(F.lower("variant").alias("method_key")).agg(
        F.min_by(F.struct("process_type", "method_simplified"), "priority").alias("cls")
    ).select("method_key", "cls.process_type", "cls.method_simplified")


def classify(runs: DataFrame, taxonomy: DataFrame, method_col: str = "method") -> DataFrame:
    """Add ``process_type`` and ``method_simplified``; no match or NULL method gives 'Unknown'.

    Methods match variants when equal after lower-casing, whole and
    untrimmed.  The reduced taxonomy is a lookup dimension joined by
    broadcast after a size check.
    """
    lookup = broadcast_if_small(taxonomy_lookup(taxonomy), TAXONOMY_BROADCAST_ROWS)
    keyed = runs.withColumn("_method_key", F.lower(F.col(method_col)))
    joined = keyed.join(lookup, keyed["_method_key"] == lookup["method_key"], "left")
    return joined.select(
        *[keyed[c] for c in runs.columns],
        F.coalesce(lookup["process_type"], F.lit(UNKNOWN)).alias("process_type"),
        F.coalesce(lookup["method_simplified"], F.lit(UNKNOWN)).alias("method_simplified"),
    )


def classify_methods(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Classification of each distinct method value (NULL included once)."""
    return classify(raw.select("method").distinct(), taxonomy)


def tidy_runs(raw: DataFrame, taxonomy: DataFrame, statuses_to_drop=DEFAULT_DROP) -> DataFrame:
    """Raw runs -> the 11-column tidy table; one output row per kept input row."""
    kept = drop_statuses(raw, statuses_to_drop).withColumn("status", status_norm())
    return classify(derive_run_metrics(kept), taxonomy).select(*TIDY_COLUMNS)


def tidy_rejects(raw: DataFrame) -> DataFrame:
    """Rows set aside by cleaning because their status is NULL or blank, with a reason."""
    norm = status_norm()
    return raw.where(norm.isNull() | (norm == "")).select(*RAW_COLUMNS, F.lit("blank status").alias("reason"))


def dropped_rows(raw: DataFrame, statuses_to_drop=DEFAULT_DROP) -> DataFrame:
    """Rows removed because their status is listed for dropping."""
    return raw.where(status_norm().isin(list(statuses_to_drop)))


def pending_runs(raw: DataFrame, tidy: DataFrame) -> DataFrame:
    """Raw rows (with repeats) whose non-NULL filename is not yet a tidy filename."""
    cleaned_keys = tidy.where(F.col("filename").isNotNull()).select("filename").distinct()
    return raw.where(F.col("filename").isNotNull()).join(cleaned_keys, "filename", "left_anti").select(*raw.columns)


def new_runs(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Parsed runs whose non-NULL filename is not yet a ledger key (repeats in the batch stay)."""
    keys = ledger.where(F.col("filename").isNotNull()).select("filename").distinct()
    return runs.where(F.col("filename").isNotNull()).join(keys, "filename", "left_anti").select(*runs.columns)
