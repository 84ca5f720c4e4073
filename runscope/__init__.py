"""runscope: Spark jobs for a fleet of laboratory liquid-handling instruments.

The package turns raw instrument log files into run ledgers, cleans and
classifies runs, reports hourly utilisation and silent instruments, tracks
instrument status cards and monitor-script liveness, and hands dropped files
over under clash-free names.  Every job is a DataFrame -> DataFrame function
on Spark's public API; whole jobs that read tables from a folder live in
``runscope.plans`` and streaming variants in ``runscope.streaming``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
