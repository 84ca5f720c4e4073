"""Utilisation chain and interval analytics against direct computations on made-up runs."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from runscope.operators import intervals as iv
from runscope.operators import utilisation as ut

T = dt.datetime


def _intervals(spark, rows):
    return spark.createDataFrame(rows, "instrument string, start_time timestamp_ntz, end_time timestamp_ntz")


def test_sum_then_cap_and_half_open_hours(spark):
    rows = [
        ("A", T(2025, 5, 5, 10, 0), T(2025, 5, 5, 10, 20)),
        ("A", T(2025, 5, 5, 10, 0), T(2025, 5, 5, 10, 20)),
        ("A", T(2025, 5, 5, 11, 30), T(2025, 5, 5, 12, 0)),
        ("B", T(2025, 5, 5, 9, 0), T(2025, 5, 5, 12, 0)),
        ("B", T(2025, 5, 5, 9, 0), T(2025, 5, 5, 12, 0)),
    ]
    util = ut.hourly_utilisation(_intervals(spark, rows), days=2)
    got = {(r["instrument"], r["hour_start"]): r for r in util.collect()}
    assert len(got) == 2 * 2 * 24
    assert got[("A", T(2025, 5, 5, 10))]["run_minutes"] == 40.0
    assert got[("A", T(2025, 5, 5, 11))]["run_minutes"] == 30.0
    assert got[("A", T(2025, 5, 5, 12))]["run_minutes"] == 0.0
    assert got[("B", T(2025, 5, 5, 9))]["utilisation"] == 1.0
    assert got[("A", T(2025, 5, 4, 0))]["run_minutes"] == 0.0
    assert all(0.0 <= r["utilisation"] <= 1.0 for r in got.values())


def test_window_follows_the_data_and_midnight_selects_the_new_day(spark):
    rows = [
        ("A", T(2025, 5, 5, 23, 0), T(2025, 5, 6, 0, 0)),
        ("B", T(2025, 4, 1, 8, 0), T(2025, 4, 1, 9, 0)),
    ]
    clipped = ut.trailing_window(_intervals(spark, rows), days=1).collect()
    assert clipped == []
    util = ut.hourly_utilisation(_intervals(spark, rows), days=2)
    assert {r["instrument"] for r in util.collect()} == {"A"}
    assert util.agg(F.min("hour_start")).first()[0] == T(2025, 5, 5, 0, 0)
    idle = ut.hourly_utilisation(_intervals(spark, rows), days=2, include_idle=True)
    assert {r["instrument"] for r in idle.collect()} == {"A", "B"}


def test_split_by_hour_conserves_seconds(spark, medium):
    from runscope.plans import utilisation as pu

    clipped = pu.trailing_window(spark, medium)
    total = clipped.select(F.sum(F.timestamp_diff("SECOND", "start_time", "end_time"))).first()[0]
    split = pu.split_by_hour(spark, medium).select(F.sum("overlap_seconds")).first()[0]
    assert total == split


def _random_runs(seed, n=40):
    rnd = random.Random(seed)
    base = T(2025, 5, 1)
    rows = []
    for _ in range(n):
        inst = rnd.choice(["A", "B", "C"])
        s = base + dt.timedelta(seconds=rnd.randrange(0, 4 * 86400))
        e = s + dt.timedelta(seconds=rnd.choice([1, 60, 3600, 20000, 90000, rnd.randrange(1, 200000)]))
        rows.append((inst, s, e))
    rows += rows[:3]  # exact repeats pair with each other
    return rows


def _covered_by_day(rows):
    out = {}
    for inst in {r[0] for r in rows}:
        secs = set()
        for _, s, e in (r for r in rows if r[0] == inst):
            t0 = int(s.timestamp())
            secs.update(range(t0, int(e.timestamp())))
        for t in secs:
            d = dt.datetime.fromtimestamp(t, dt.timezone.utc).date()
            out[(inst, d)] = out.get((inst, d), 0) + 1
    return out


def test_busy_time_union_matches_a_second_by_second_count(spark):
    rows = [(i, s.replace(tzinfo=dt.timezone.utc), e.replace(tzinfo=dt.timezone.utc)) for i, s, e in _random_runs(3, 12)]
    want = _covered_by_day(rows)
    got = {(r["instrument"], r["date"]): r["busy_seconds"] for r in iv.busy_time_union(_intervals(spark, _random_runs(3, 12))).collect()}
    assert got == want


def test_run_overlaps_match_all_pairs(spark):
    rows = _random_runs(11)
    want = {}
    for a, b in itertools.combinations(rows, 2):
        if a[0] != b[0]:
            continue
        ov = (min(a[2], b[2]) - max(a[1], b[1])).total_seconds()
        if ov > 0:
            p, s = want.get(a[0], (0, 0))
            want[a[0]] = (p + 1, s + int(ov))
    got = {r["instrument"]: (r["overlap_pairs"], r["overlap_seconds"]) for r in iv.run_overlaps(_intervals(spark, rows)).collect()}
    assert got == want


def test_idle_gaps_match_merged_blocks(spark):
    rows = _random_runs(5)
    want = {}
    for inst in {r[0] for r in rows}:
        spans = sorted((s, e) for i, s, e in rows if i == inst)
        blocks = []
        for s, e in spans:
            if blocks and s <= blocks[-1][1]:
                blocks[-1][1] = max(blocks[-1][1], e)
            else:
                blocks.append([s, e])
        gaps = [(blocks[k][1], blocks[k + 1][0]) for k in range(len(blocks) - 1)]
        if gaps:
            best = max(gaps, key=lambda g: ((g[1] - g[0]).total_seconds(), -g[0].timestamp()))
            want[inst] = (best[0], best[1], int((best[1] - best[0]).total_seconds()))
    got = {r["instrument"]: (r["gap_start"], r["gap_end"], r["gap_seconds"]) for r in iv.instrument_idle_gaps(_intervals(spark, rows)).collect()}
    assert got == want
