"""Whole jobs over a folder of tables, plus the sinks they write to.

Every public job function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame.  Reference SQL that states a job's result for testing sits beside
the job as ``<name>.sql`` and is read with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


# Jobs whose result is, by design, another query's result (a published
# snapshot, a stream's final state); they share that query's SQL.
SAME_RESULT = {
    "export_snapshot": "hourly_utilisation",
    "refresh_utilisation_report": "exclude_weekends",
    "stale_instrument_report": "stale_instruments",
    "liveness_dashboard": "status_history",
    "stream_liveness": "status_history",
    "stream_outage_alerts": "outage_alerts",
}


def reference_sql(name: str) -> str:
    """SQL (DuckDB dialect) over the tables, registered as views, that states a job's result."""
    own = SAME_RESULT.get(name, name)
    return resources.files("runscope.plans").joinpath("sql", f"{own}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("runscope.plans").joinpath("sql")
    names = {p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")}
    return sorted(names | {k for k, v in SAME_RESULT.items() if v in names})
