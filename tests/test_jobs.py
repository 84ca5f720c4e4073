"""Whole jobs: reruns that add nothing, cell validation, typed export, streams against batch, plan shape."""

from __future__ import annotations

import os
import re
import time
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from runscope import streaming
from runscope.operators import runs as rn
from runscope.plans import cleaning, handoff, jobs, liveness, logs, sinks, utilisation
from runscope.sources import ledgers as lgr


def test_loading_the_same_traces_twice_appends_them_once(spark, odd, tmp_path):
    ws = jobs.open_workspace(spark, odd, "test-load", str(tmp_path / "ws"))
    before = ws.ledger("run_ledger").count()
    first = jobs.load_trace_runs(spark, odd, ws.root, archive=str(tmp_path / "archive")).count()
    after_first = ws.ledger("run_ledger").count()
    second = jobs.load_trace_runs(spark, odd, ws.root).count()
    assert after_first == before + first
    assert second == 0
    assert ws.ledger("run_ledger").count() == after_first
    assert first == jobs.new_runs(spark, odd).count()
    archived = sinks.read_parts(spark, str(tmp_path / "archive"), "path string")
    assert {r.path for r in archived.select("path").collect()} == {
        r.path for r in logs.scan_log_files(spark, odd).select("path").collect()
    }


def test_appending_a_batch_again_adds_nothing(spark, odd):
    ws = jobs.open_workspace(spark, odd, "test-append")
    runs = logs.sessionise_runs(spark, odd).select(*rn.RUN_COLUMNS)
    before = ws.ledger("run_ledger").count()
    first = jobs.load_runs(ws, runs, "a").count()
    assert first > 0
    # The same part again, as a replayed batch would write it, and the same rows as another part.
    assert jobs.load_runs(ws, runs, "a").count() == first
    assert jobs.load_runs(ws, runs, "b").count() == 0
    assert ws.ledger("run_ledger").count() == before + first


def test_a_ledger_without_a_table_is_created_on_first_use(spark, small, tmp_path):
    os.symlink(os.path.join(small, "log_files.parquet"), tmp_path / "log_files.parquet")
    first = jobs.load_trace_runs(spark, str(tmp_path), str(tmp_path / "ws"))
    assert first.count() > 0
    assert jobs.append_ledger(spark, str(tmp_path), str(tmp_path / "ws")).count() == first.count()


def test_create_mode_refuses_an_existing_dataset_and_replace_leaves_one_version_visible(spark, small, tmp_path):
    ws = str(tmp_path / "ws")
    first = jobs.export_snapshot(spark, small, "create", ws).count()
    with pytest.raises(FileExistsError):
        jobs.export_snapshot(spark, small, "create", ws)
    assert jobs.export_snapshot(spark, small, "replace", ws).count() == first


def test_reports_replace_the_last_ones(spark, small, tmp_path):
    ws = jobs.open_workspace(spark, small, "reports", str(tmp_path / "ws"))
    reports = [jobs.refresh_utilisation_report(spark, small, workspace=ws.root).count() for _ in range(2)]
    assert reports[0] == reports[1] == sinks.read_snapshot(spark, ws.path("utilisation")).count()
    for days in (45, 36500):
        # Instruments never seen stay on the report however long a silence is allowed.
        stale = jobs.stale_instrument_report(spark, small, stale_days=days, workspace=ws.root)
        lines = [r.text for r in sinks.read_snapshot(spark, ws.path("stale_report")).orderBy("line_no").collect()]
        assert str(days) in lines[0] and lines[1] == "" and len(lines) == 2 + stale.count() > 2
    sinks.write_report(stale.limit(0), ws.path("stale_report"), "none", "instrument")
    assert sinks.read_snapshot(spark, ws.path("stale_report")).count() == 0


def test_hand_off_again_keeps_the_names(spark, odd, tmp_path):
    ws = str(tmp_path / "ws")
    first = _rows(jobs.drop_folder_handoff(spark, odd, workspace=ws))
    assert first == _rows(handoff.assign_unique_names(spark, odd))
    assert _rows(jobs.drop_folder_handoff(spark, odd, workspace=ws)) == first


def test_snapshot_versions_come_from_folders_so_empty_versions_still_count(spark, tmp_path):
    path = str(tmp_path / "snap")
    empty = spark.createDataFrame([], "k string, v bigint")
    assert sinks.export_snapshot(empty, path, "replace").count() == 0
    assert sinks.latest_version(spark, path) == 1
    # A folder left by a failed write (no commit marker) is neither read nor overwritten.
    os.makedirs(os.path.join(path, "snapshot_version=2"))
    assert sinks.latest_version(spark, path) == 1
    rows = spark.createDataFrame([("a", 1)], "k string, v bigint")
    assert sinks.export_snapshot(rows, path, "replace").collect() == [("a", 1)]
    assert sinks.latest_version(spark, path) == 3
    assert sinks.export_snapshot(empty, path, "replace").count() == 0
    assert sinks.read_snapshot(spark, path).columns == ["k", "v"]


def test_cleaning_twice_cleans_each_raw_row_once(spark, odd):
    ws = jobs.open_workspace(spark, odd, "test-clean")
    pending = cleaning.pending_runs(spark, odd).count()
    first = jobs.clean_run_ledger(spark, odd, ws.root).count()
    second = jobs.clean_run_ledger(spark, odd, ws.root).count()
    assert 0 < first <= pending
    assert second == 0
    counts = sinks.read_parts(spark, ws.path("clean_counts"), "").orderBy(F.desc("rows_appended")).first()
    assert counts["rows_appended"] == first
    assert sum(counts) == pending


def _text_ledger(spark, tmp_path, rows):
    """A tidy ledger as text cells, written to Parquet so rows keep their file order."""
    cols = ", ".join(f"{name} string" for name in lgr.TIDY_COLUMNS)
    path = str(tmp_path / "tidy_text")
    spark.createDataFrame(rows, cols).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


GOOD = ["R1", "f1", "2025-04-01 10:00:00", "2025-04-01 10:30:00", "complete", "Live", "m", "30.0", "2025-04-01", "P", "M"]


def test_validation_lists_every_bad_cell_with_its_row(spark, tmp_path):
    bad_times = list(GOOD)
    bad_times[2], bad_times[3] = "2025-13-01 10:00:00", "soon"
    bad_number = list(GOOD)
    bad_number[7], bad_number[8] = "1d", "2025-01"
    blanks = list(GOOD)
    blanks[2], blanks[7], blanks[8] = "", "  ", None
    ledger = _text_ledger(spark, tmp_path, [GOOD, bad_times, bad_number, blanks, GOOD])
    got = sorted(
        (r["row_number"], r["column"], r["value"], r["expected_type"]) for r in lgr.validate_table(ledger).collect()
    )
    # Row 1 is the header; data rows start at 2.
    assert got == [
        (3, "end_time", "soon", "datetime"),
        (3, "start_time", "2025-13-01 10:00:00", "datetime"),
        (4, "run_date", "2025-01", "date"),
        (4, "run_duration_minutes", "1d", "float"),
    ]
    typed = lgr.read_typed_csv(ledger).collect()
    assert [r["start_time"] is None for r in typed] == [False, True, False, True, False]
    assert typed[3]["run_duration_minutes"] is None and typed[3]["run_date"] is None


def test_typed_export_keeps_exactly_the_valid_rows(spark, small):
    exported = jobs.export_tidy_runs(spark, small)
    ledger = spark.read.parquet(os.path.join(small, "tidy_ledger.parquet"))
    bad_rows = lgr.validate_table(ledger).select("row_number").distinct().count()
    assert exported.count() == ledger.count() - bad_rows
    typed = lgr.read_typed_csv(ledger)
    assert dict(exported.dtypes) == {k: v for k, v in typed.dtypes}


def test_approximate_quantiles_are_within_their_rank_error(spark, medium):
    got = {r["process_type"]: r for r in cleaning.approx_run_duration_quantiles(spark, medium).collect()}
    tidy = cleaning.tidy_over_raw(spark, medium).where(F.col("run_duration_minutes").isNotNull())
    values = {}
    for r in tidy.select("process_type", "run_duration_minutes").collect():
        values.setdefault(r["process_type"], []).append(r["run_duration_minutes"])
    assert set(got) == set(values)
    for ptype, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[ptype]["n"] == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[ptype][name]
            # The value is one of the group's and its rank is within n / 1000 of p * n.
            lo = sum(1 for x in xs if x < value)
            hi = sum(1 for x in xs if x <= value)
            slack = n / 1000 + 1
            assert value in xs
            assert lo - slack <= p * n <= hi + slack


def _split_copy(spark, src_dir, dst_dir, table, parts, also=()):
    """Copy a tables folder's ``table`` as several files (plus other tables whole) for a stream to read."""
    spark.read.parquet(os.path.join(src_dir, f"{table}.parquet")).repartition(parts).write.parquet(
        os.path.join(dst_dir, f"{table}.parquet")
    )
    for name in also:
        spark.read.parquet(os.path.join(src_dir, f"{name}.parquet")).write.parquet(os.path.join(dst_dir, f"{name}.parquet"))


def _rows(df):
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())

def _plan_nodes(df):
    """Every node of the physical plan (before adaptive re-planning)."""
    stack = [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        yield node
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))


def test_the_plan_check_sees_an_unpartitioned_window(spark, small):
    # A running number over the whole table: one window without partitions.
    runs = spark.read.parquet(os.path.join(small, "tidy_ledger.parquet"))
    numbered = runs.select("filename", F.row_number().over(Window.orderBy("filename")).alias("n"))
    nodes = _plan_nodes(numbered)
    assert any(n.nodeName() == "Window" and n.partitionSpec().isEmpty() for n in nodes)


def test_scans_read_only_the_columns_they_use(spark, small):
    plan = utilisation.hourly_utilisation(spark, small)._jdf.queryExecution().executedPlan().toString()
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<instrument:string,start_time:string,end_time:string>"}


def _split_by_time(spark, src_dir, dst_dir, tables, column, parts):
    """Copy ``tables`` cut into ``parts`` time ranges of ``column``, one file per range, written oldest first."""
    frames = {t: spark.read.parquet(os.path.join(src_dir, f"{t}.parquet")) for t in tables}
    lo, hi = frames[tables[0]].agg(F.min(column), F.max(column)).first()
    step = (hi - lo) / parts
    for i in range(parts):
        start, end = lo + step * i, (lo + step * (i + 1) if i < parts - 1 else None)
        for t, df in frames.items():
            cut = df.where(F.col(column) >= start) if i else df
            if end is not None:
                cut = cut.where(F.col(column) < end)
            cut.coalesce(1).write.mode("append").parquet(os.path.join(dst_dir, f"{t}.parquet"))
            time.sleep(0.05)


def test_liveness_stream_over_several_batches_equals_the_batch_job(spark, small, tmp_path):
    tables = str(tmp_path)
    _split_by_time(spark, small, tables, ["polls", "processes"], "poll_ts", 3)
    streamed = streaming.liveness.stream_liveness(spark, tables, max_files=1)
    assert _rows(streamed) == _rows(liveness.status_history(spark, tables))
    alerts = streaming.liveness.stream_outage_alerts(spark, tables, max_files=1)
    assert _rows(alerts) == _rows(liveness.outage_alerts(spark, tables))
