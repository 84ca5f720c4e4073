"""Monitor-script liveness from process snapshots.

Snapshots list the processes seen on a host at each poll; the poll table
lists every poll, including polls that saw nothing, so absence is visible.
Jobs here find the Python scripts at each poll, colour every known script at
every poll (green running, red absent, orange on recovery), raise one alert
per outage and build the status bars shown on the dashboard.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions import basename, seconds_between
from runscope.operators.joins import broadcast_if_small
from runscope.operators.sequences import latest_n, neighbours
from runscope.sources.tables import materialize

# Command-line words that mark a Python process as tooling rather than a monitored script.
IGNORE_KEYWORDS = ("launcher", "debugpy", "pythonw.exe")
HISTORY_LENGTH = 15
PAD_COLOUR = "grey"
CYCLE_SECONDS = 60
# Largest known-script table joined by broadcast to the poll grid.
KNOWN_SCRIPTS_BROADCAST_ROWS = 1_000_000


def _stem(path: Column) -> Column:
    return F.regexp_replace(basename(path), r"\.[^.]*$", "")


def script_candidates(processes: DataFrame, ignore=IGNORE_KEYWORDS) -> DataFrame:
    """Processes that run a monitored Python script: host, poll_ts, pid, create_time, script.

    A row-by-row filter and projection (usable on a stream); several rows
    can name the same script at one poll.
    """
    cmd = F.col("cmdline")
    joined = F.lower(F.array_join(cmd, " "))
    ignored = F.lit(False)
    for word in ignore:
        ignored = ignored | joined.contains(word)
    args = F.filter(F.slice(cmd, 2, F.greatest(F.size(cmd) - 1, F.lit(1))), lambda a: F.lower(a).endswith(".py"))
    candidates = processes.where(
        cmd.isNotNull()
        & (F.size(cmd) > 0)
        & F.lower(basename(F.get(cmd, 0))).contains("python")
        & ~ignored
    ).select("host", "poll_ts", "pid", "create_time", _stem(F.get(args, 0)).alias("script"))
    return candidates.where(F.col("script").isNotNull())


def highest_pids(candidates: DataFrame) -> DataFrame:
    """One process for each host, poll and script: of several, that with the highest pid."""
    return (
        candidates.groupBy("host", "poll_ts", "script")
        .agg(F.max(F.struct("pid", "create_time")).alias("p"))
        .select("host", "poll_ts", "script", "p.pid", "p.create_time")
    )


def detect_scripts(processes: DataFrame, ignore=IGNORE_KEYWORDS) -> DataFrame:
    """Python scripts per host and poll, with pid, start and runtime; highest pid wins."""
    return highest_pids(script_candidates(processes, ignore)).withColumn(
        "runtime_seconds", seconds_between(F.col("create_time"), F.col("poll_ts"))
    )


def heartbeat_status(polls: DataFrame, detected: DataFrame, sightings: DataFrame | None = None) -> DataFrame:
    """Every known script at every poll of its host from its first sighting on.

    Scripts are known from ``sightings``, where those reach beyond the polls looked at, else from ``detected``.
    Columns: host, poll_ts, script, present, colour, first_start, pid (NULL
    when absent) and the previous poll's presence, time and pid.
    """
    distinct_polls = polls.select("host", "poll_ts").distinct()
    known = (detected if sightings is None else sightings).groupBy("host", "script").agg(
        F.min("poll_ts").alias("first_seen"),
        F.min_by("create_time", "poll_ts").alias("first_start"),
    )
    known = broadcast_if_small(known.withColumnRenamed("host", "known_host"), KNOWN_SCRIPTS_BROADCAST_ROWS)
    on_host_since = (F.col("host") == F.col("known_host")) & (F.col("poll_ts") >= F.col("first_seen"))
    grid = distinct_polls.join(known, on_host_since).select("host", "poll_ts", "script", "first_start")
    seen = detected.select("host", "poll_ts", "script", "pid", F.lit(True).alias("seen"))
    marked = grid.join(seen, ["host", "poll_ts", "script"], "left").select(
        "host", "poll_ts", "script", "first_start", "pid", F.coalesce("seen", F.lit(False)).alias("present")
    )
    linked = neighbours(marked, ["host", "script"], ["poll_ts"], ["present", "poll_ts", "pid"])
    colour = (
        F.when(~F.col("present"), "red")
        .when(F.col("prev_present").isNotNull() & ~F.col("prev_present"), "orange")
        .otherwise("green")
    )
    return linked.select(
        "host",
        "poll_ts",
        "script",
        "present",
        colour.alias("colour"),
        "first_start",
        "pid",
        "prev_present",
        "prev_poll_ts",
        "prev_pid",
    )


HEARTBEAT_COLUMNS = ["host", "poll_ts", "script", "present", "colour", "first_start"]


def outage_alerts(heartbeat: DataFrame) -> DataFrame:
    """One alert per outage: absent at a poll after being present at the previous one."""
    return heartbeat.where(~F.col("present") & F.col("prev_present")).select(
        "host",
        "script",
        F.col("poll_ts").alias("offline_at"),
        F.col("prev_poll_ts").alias("last_seen_at"),
        F.col("prev_pid").alias("last_pid"),
    )


def outage_durations(heartbeat: DataFrame) -> DataFrame:
    """Each outage from its first missed poll to the poll at which the script is seen again."""
    edges = heartbeat.where(F.col("prev_present").isNotNull() & (F.col("present") != F.col("prev_present"))).select(
        "host", "script", "poll_ts", "present"
    )
    linked = neighbours(edges, ["host", "script"], ["poll_ts"], ["poll_ts"], prev=False, nxt=True)
    return linked.where(~F.col("present")).select(
        "host",
        "script",
        F.col("poll_ts").alias("offline_at"),
        F.col("next_poll_ts").alias("recovered_at"),
        seconds_between(F.col("poll_ts"), F.col("next_poll_ts")).alias("outage_seconds"),
    )


def newest_heartbeat(polls: DataFrame, detected: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Heartbeat of each host's newest ``length`` polls, and of the one before, which decides the oldest one's colour."""
    distinct_polls = polls.select("host", "poll_ts").distinct()
    newest = materialize(latest_n(distinct_polls, ["host"], "poll_ts", length + 1).drop("pos"))
    return heartbeat_status(newest, detected.join(newest, ["host", "poll_ts"], "left_semi"), sightings=detected)


def padded_history(colours: Column, length: int = HISTORY_LENGTH) -> Column:
    """Colours, newest first, joined by ',' and padded with grey."""
    return F.array_join(F.concat(colours, F.array_repeat(F.lit(PAD_COLOUR), F.lit(length) - F.size(colours))), ",")


def status_history(heartbeat: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Colours of each script's latest ``length`` polls, newest first, padded with grey."""
    latest = latest_n(heartbeat.select("host", "script", "poll_ts", "colour", "first_start"), ["host", "script"], "poll_ts", length)
    grouped = latest.groupBy("host", "script").agg(
        F.array_sort(F.collect_list(F.struct("pos", "colour"))).alias("h"),
        F.first("first_start").alias("first_start"),
    )
    colours = F.transform("h", lambda x: x["colour"])
    return grouped.select("host", "script", padded_history(colours, length).alias("history"), "first_start")


def script_uptime(heartbeat: DataFrame) -> DataFrame:
    """Share of polls per host, script and day at which the script was running."""
    return (
        heartbeat.groupBy("host", "script", F.to_date("poll_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("polls"), F.count_if("present").alias("present_polls"))
        .select("host", "script", "day", "polls", "present_polls", (F.col("present_polls") / F.col("polls")).alias("uptime"))
    )


class StatusBar:
    """The throttled status bar of one script, advanced one poll at a time.

    At each poll, in order: (a) present and the bar empty or ``cycle``
    seconds passed since the timer: append green; (b) absent and the last
    block not red: append red; (c) present and the last block red: make it
    orange.  Every change resets the timer to the poll time.  Only the last
    ``length`` blocks are kept: the rules look at the last block alone, and
    the bar is never empty again once a block was added.
    """

    def __init__(self, length: int = HISTORY_LENGTH, cycle: float = CYCLE_SECONDS):
        self.blocks: deque[str] = deque(maxlen=length)
        self.length = length
        self.cycle = cycle
        self.timer = None

    def step(self, t: float, p: bool) -> None:
        blocks = self.blocks
        if p and (not blocks or (self.timer is not None and t - self.timer >= self.cycle)):
            blocks.append("green")
            self.timer = t
        if not p and (not blocks or blocks[-1] != "red"):
            blocks.append("red")
            self.timer = t
        if p and blocks and blocks[-1] == "red":
            blocks[-1] = "orange"
            self.timer = t

    def bar(self) -> list[str]:
        """The last ``length`` blocks, oldest first, padded on the left with grey."""
        return [PAD_COLOUR] * (self.length - len(self.blocks)) + list(self.blocks)


def fold_status_blocks(times, present, length: int = HISTORY_LENGTH, cycle: float = CYCLE_SECONDS) -> list[str]:
    """Status bar of one script from its polls in time order (times in seconds)."""
    bar = StatusBar(length, cycle)
    for t, p in zip(times, present):
        bar.step(t, bool(p))
    return bar.bar()


def _fold_sorted(batches: Iterator[pd.DataFrame], length: int, cycle: float) -> Iterator[pd.DataFrame]:
    """Status bars from rows sorted by (host, script, t); one key at a time, bounded state.

    A key whose ``full`` flag is set starts from a bar of ``length`` greens:
    its rows begin just after a run of presence long enough to fill the bar.
    """
    key = None
    bar = None
    for pdf in batches:
        done: list[tuple[str, str, str]] = []
        cols = [pdf[c].tolist() for c in ("host", "script", "t", "present", "full")]
        for h, s, t, p, full in zip(*cols):
            if (h, s) != key:
                if key is not None:
                    done.append((key[0], key[1], ",".join(bar.bar())))
                key = (h, s)
                bar = StatusBar(length, cycle)
                if full:
                    bar.blocks.extend(["green"] * length)
            bar.step(t, bool(p))
        if done:
            yield pd.DataFrame(done, columns=["host", "script", "blocks"])
    if key is not None:
        yield pd.DataFrame([(key[0], key[1], ",".join(bar.bar()))], columns=["host", "script", "blocks"])


def throttled_history(heartbeat: DataFrame, length: int = HISTORY_LENGTH, cycle: float = CYCLE_SECONDS) -> DataFrame:
    """Per script, the throttled status bar (:class:`StatusBar`) joined by ','.

    The bar is a fold whose timer depends on its own earlier output, so each
    script's polls are folded in time order, but Spark first removes every
    poll that cannot change the result:

    * Each outage and each recovery adds at most one block, so only polls
      from the script's last ``2 * length + 2`` presence changes can reach
      the last ``length`` blocks.
    * Within an outage only its first poll acts (it adds the red block); the
      later absent polls change nothing and are dropped.
    * A *stretch* of presence runs from a change to the next change.  The
      timer is reset at its first poll, and with polls at most G seconds
      apart a green follows the timer within ``cycle + G`` seconds, so a
      stretch lasting at least ``(length + 1) * (cycle + G)`` seconds, over
      more than ``length`` polls, ends with a bar of ``length`` greens
      whatever came before.  The fold starts after the newest such stretch
      at that stretch's last poll from a full green bar, so when that
      stretch is the last one a single row reaches Python.

    A script that has run, or been down, for months thus sends Python at
    most a few stretches of polls.  The rows left are hash-partitioned by
    script and sorted within each partition, and Arrow batches stream
    through the fold with one script's bar as the only state.
    """
    hb = heartbeat.select(
        "host",
        "script",
        "poll_ts",
        "present",
        "prev_present",
        F.col("poll_ts").cast("timestamp").cast("double").alias("t"),
        F.col("prev_poll_ts").cast("timestamp").cast("double").alias("prev_t"),
    )
    changes = hb.where(F.col("prev_present").isNull() | (F.col("present") != F.col("prev_present")))
    keep = 2 * length + 2
    # One row per script, read by both passes over the polls below.
    recent = materialize(
        latest_n(changes.select("host", "script", "poll_ts", "t", "present"), ["host", "script"], "poll_ts", keep)
        .groupBy("host", "script")
        .agg(
            # At most ``keep`` changes per script, oldest first.
            F.array_sort(F.collect_list(F.struct("t", "present"))).alias("chg"),
            F.count(F.lit(1)).alias("n_changes"),
        )
    )
    # Stretch of each poll: the index of the newest kept change at or before
    # it (-1 for polls older than every kept change).
    staged = hb.join(recent, ["host", "script"]).select(
        "host",
        "script",
        "t",
        "prev_t",
        "present",
        "prev_present",
        "n_changes",
        (F.size(F.filter("chg", lambda c: c["t"] <= F.col("t"))) - 1).alias("stretch"),
        "chg",
    )
    start_t = F.get(F.col("chg"), F.col("stretch"))["t"]
    stretches = (
        staged.where(F.col("stretch") >= 0)
        .groupBy("host", "script", "stretch")
        .agg(
            F.first(start_t).alias("t0"),
            F.first(F.get(F.col("chg"), F.col("stretch"))["present"]).alias("present"),
            F.max("t").alias("t_last"),
            F.count(F.lit(1)).alias("polls"),
            F.max(F.when(F.col("t") > start_t, F.col("t") - F.col("prev_t"))).alias("max_gap"),
            F.first("n_changes").alias("n_changes"),
        )
    )
    fills = (
        F.col("present")
        & (F.col("polls") > length)
        & (F.col("t_last") - F.col("t0") >= F.lit(float(length + 1)) * (F.lit(float(cycle)) + F.col("max_gap")))
    )
    newest_full = (
        stretches.where(fills)
        .groupBy("host", "script")
        .agg(F.max_by(F.struct("stretch", "t_last"), "stretch").alias("full"))
        .select("host", "script", F.col("full.stretch").alias("full_stretch"), F.col("full.t_last").alias("full_t"))
    )
    # After a full stretch the fold starts at its last poll: a present poll
    # on a bar that is already green adds nothing, so a script whose last
    # stretch fills the bar sends one row.
    after_full = (F.col("stretch") > F.col("full_stretch")) | (F.col("t") == F.col("full_t"))
    rows = (
        staged.join(newest_full, ["host", "script"], "left")
        .where(F.col("full_stretch").isNull() | after_full)
        .where(F.col("stretch") >= 0)
        .where(F.col("present") | F.col("prev_present").isNull() | F.col("prev_present"))
        .select("host", "script", "t", "present", F.col("full_stretch").isNotNull().alias("full"))
    )
    ordered = rows.repartition("host", "script").sortWithinPartitions("host", "script", "t")
    return ordered.mapInPandas(
        lambda batches: _fold_sorted(batches, length, cycle), "host string, script string, blocks string"
    )
