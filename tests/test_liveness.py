"""Liveness colours, status bars and the throttled bar on made-up polls."""

from __future__ import annotations

import datetime as dt
import random

from runscope.operators import liveness as lv

T0 = dt.datetime(2025, 3, 1, 23, 50, 0)


def _heartbeat(spark, polls, seen):
    """polls: [(host, seconds)]; seen: [(host, seconds, script)] -> heartbeat rows."""
    poll_df = spark.createDataFrame(
        [(h, T0 + dt.timedelta(seconds=s)) for h, s in polls], "host string, poll_ts timestamp_ntz"
    )
    detected = spark.createDataFrame(
        [(h, T0 + dt.timedelta(seconds=s), sc, 100 + i, T0) for i, (h, s, sc) in enumerate(seen)],
        "host string, poll_ts timestamp_ntz, script string, pid bigint, create_time timestamp_ntz",
    )
    return lv.heartbeat_status(poll_df, detected)


def _bars(df):
    return {(r["host"], r["script"]): r["blocks"].split(",") for r in df.collect()}


def test_throttled_examples(spark):
    polls = [("h1", s) for s in (0, 20, 40)] + [("h2", s) for s in (0, 20, 90)]
    seen = [("h1", 0, "a"), ("h1", 40, "a"), ("h2", 0, "a"), ("h2", 90, "a")]
    bars = _bars(lv.throttled_history(_heartbeat(spark, polls, seen)))
    assert bars[("h1", "a")] == ["grey"] * 13 + ["green", "orange"]
    assert bars[("h2", "a")] == ["grey"] * 12 + ["green", "red", "green"]


def _random_polls(seed):
    rng = random.Random(seed)
    polls, seen = [], []
    t = 0
    # Irregular polls over several days, so day boundaries fall inside runs of presence.
    for _ in range(700):
        t += rng.choice([5, 20, 20, 45, 61, 300, 3600])
        polls.append(("h1", t))
        if rng.random() < 0.5:
            seen.append(("h1", t, "flappy"))
        if t > 500:
            seen.append(("h1", t, "steady"))
        if rng.random() < 0.97:
            seen.append(("h1", t, "mostly"))
    # A poll twice in the table, and a host whose script is seen once.
    polls += [polls[10], ("h2", 0), ("h2", 30)]
    seen.append(("h2", 0, "once"))
    return polls, seen


def _by_script(heartbeat):
    rows = sorted(heartbeat.select("host", "script", "poll_ts", "present", "colour").collect())
    out = {}
    for r in rows:
        out.setdefault((r["host"], r["script"]), []).append(r)
    return out


def test_throttled_history_matches_a_fold_over_every_poll(spark):
    beats = _heartbeat(spark, *_random_polls(7))
    want = {
        k: lv.fold_status_blocks([(r["poll_ts"] - T0).total_seconds() for r in rs], [r["present"] for r in rs])
        for k, rs in _by_script(beats).items()
    }
    assert _bars(lv.throttled_history(beats)) == want
    assert any(b.count("red") + b.count("orange") > 3 for b in want.values())


def test_throttled_history_skips_polls_that_cannot_change_the_bar(spark):
    rng = random.Random(13)
    polls, seen = [], []
    t = 0
    for i in range(900):
        t += rng.choice([15, 20, 20, 25])
        polls.append(("h1", t))
        # Up for hours, then down for a few polls, then back briefly.
        if i < 600 or 610 <= i < 615:
            seen.append(("h1", t, "recovered"))
        # Up from the start to the end.
        seen.append(("h1", t, "steady"))
        # Seen at the start, then down for good.
        if i < 3:
            seen.append(("h1", t, "gone"))
        # Flapping with short stretches only.
        if (i // 7) % 2 == 0:
            seen.append(("h1", t, "flappy"))
    t = 0
    for i in range(300):
        t += 20 if i != 150 else 20000  # one long gap between two polls of host h2
        polls.append(("h2", t))
        seen.append(("h2", t, "steady"))
    beats = _heartbeat(spark, polls, seen)
    want = {
        k: lv.fold_status_blocks([(r["poll_ts"] - T0).total_seconds() for r in rs], [r["present"] for r in rs])
        for k, rs in _by_script(beats).items()
    }
    assert _bars(lv.throttled_history(beats)) == want
    assert want[("h1", "steady")] == ["green"] * 15
    assert want[("h1", "gone")][-1] == "red"


def test_status_history_and_colours_match_a_direct_reading(spark):
    beats = _heartbeat(spark, *_random_polls(11))
    per_script = _by_script(beats)
    for rs in per_script.values():
        for prev, cur in zip(rs, rs[1:]):
            assert cur["colour"] == ("red" if not cur["present"] else "orange" if not prev["present"] else "green")
        assert rs[0]["colour"] == ("green" if rs[0]["present"] else "red")
    got = {(r["host"], r["script"]): r["history"] for r in lv.status_history(beats).collect()}
    want = {}
    for k, rs in per_script.items():
        newest = [r["colour"] for r in reversed(rs)][: lv.HISTORY_LENGTH]
        want[k] = ",".join(newest + ["grey"] * (lv.HISTORY_LENGTH - len(newest)))
    assert got == want


def test_one_alert_per_outage(spark):
    beats = _heartbeat(spark, *_random_polls(3))
    alerts = lv.outage_alerts(beats).collect()
    want = 0
    for rs in _by_script(beats).values():
        want += sum(1 for a, b in zip(rs, rs[1:]) if a["present"] and not b["present"])
    assert len(alerts) == want
