"""Streaming liveness: each micro-batch of polls and process snapshots goes on from the one before.

What is kept between micro-batches is one row for each host and script: its first
start, its latest colours, and whether it ran, with which pid, at the host's last
poll.  A micro-batch puts that last poll in front of its own and then works as the
batch job does, so rows are spread by host, script and day however long a host's
backlog is.  Polls no newer than a host's last one are ignored.  A poll's process
rows must arrive in the same micro-batch as the poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.operators import liveness as lv
from runscope.operators.sequences import latest_n
from runscope.plans import jobs, sinks
from runscope.sources.tables import materialize, read_table
from runscope.streaming.common import file_stream, previous_part, run_batches

KNOWN_SCRIPTS = (
    "host string, script string, first_start timestamp_ntz, poll_ts timestamp_ntz, present boolean, pid bigint, colours array<string>"
)
ALERT_COLUMNS = "host string, script string, offline_at timestamp_ntz, last_seen_at timestamp_ntz, last_pid bigint"


def _events(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    """Polls, without a script, and the processes seen at them."""
    polls, processes = [
        file_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", read_table(spark, tables_dir, name).schema, max_files)
        for name in ("polls", "processes")
    ]
    return polls.select("host", "poll_ts").unionByName(lv.script_candidates(processes), allowMissingColumns=True)


def advance(events: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outage alerts of new ``events``, and ``known`` (columns of ``KNOWN_SCRIPTS``) after them."""
    last = known.groupBy("host").agg(F.max("poll_ts").alias("last_poll"))
    is_new = F.col("last_poll").isNull() | (F.col("poll_ts") > F.col("last_poll"))
    new = materialize(events.join(last, "host", "left").where(is_new).drop("last_poll"))
    polls = new.select("host", "poll_ts").distinct()
    detected = lv.highest_pids(new.where("script is not null"))
    before = known.join(polls.select("host").distinct(), "host", "left_semi")
    sighted = before.select("host", "poll_ts", "script", "pid", F.col("first_start").alias("create_time"), "present")
    beats = lv.heartbeat_status(
        polls.unionByName(before.select("host", "poll_ts")),
        detected.unionByName(sighted.where("present").drop("present")),
        sightings=detected.unionByName(sighted.drop("present")),
    )
    beats = materialize(beats.join(last, "host", "left").where(is_new))
    newest = latest_n(beats, ["host", "script"], "poll_ts", lv.HISTORY_LENGTH).groupBy("host", "script").agg(
        F.first("first_start").alias("first_start"),
        F.max("poll_ts").alias("poll_ts"),
        F.max_by("present", "poll_ts").alias("present"),
        F.max_by(F.struct("pid"), "poll_ts")["pid"].alias("pid"),
        F.array_sort(F.collect_list(F.struct("pos", "colour"))).alias("latest"),
    )
    colours = F.concat(F.transform("latest", lambda x: x["colour"]), F.coalesce("colours", F.array().cast("array<string>")))
    moved = newest.join(known.select("host", "script", "colours"), ["host", "script"], "left").select(
        "host", "script", "first_start", "poll_ts", "present", "pid", F.slice(colours, 1, lv.HISTORY_LENGTH).alias("colours")
    )
    return lv.outage_alerts(beats), known.join(moved, ["host", "script"], "left_anti").unionByName(moved)


def _batch(ws: jobs.Workspace, events: DataFrame, part: str) -> None:
    """Write a micro-batch's alerts and what is known after it; a replay changes nothing."""
    folder = previous_part(ws.spark, ws.path("known_scripts"), part)
    known = ws.spark.read.parquet(folder) if folder else ws.spark.createDataFrame([], KNOWN_SCRIPTS)
    alerts, after = advance(events, known)
    sinks.write_part(alerts, ws.path("liveness_alerts"), part)
    sinks.write_part(after, ws.path("known_scripts"), part)


def _run(spark: SparkSession, tables_dir: str, max_files: int | None, workspace: str | None) -> jobs.Workspace:
    ws = jobs.open_workspace(spark, tables_dir, "liveness-stream", workspace)
    events = _events(spark, tables_dir, max_files)
    run_batches(events, ws.path("liveness_stream_checkpoint"), lambda rows, part: _batch(ws, rows, part))
    return ws


def stream_liveness(
    spark: SparkSession, tables_dir: str, max_files: int | None = None, workspace: str | None = None
) -> DataFrame:
    """Each script's latest colour history and first start, kept current as polls arrive.

    With ``workspace`` a later call goes on from each host's last poll.
    """
    ws = _run(spark, tables_dir, max_files, workspace)
    folder = previous_part(spark, ws.path("known_scripts"))
    known = spark.read.parquet(folder) if folder else spark.createDataFrame([], KNOWN_SCRIPTS)
    return known.select("host", "script", lv.padded_history(F.col("colours")).alias("history"), "first_start")


def stream_outage_alerts(
    spark: SparkSession, tables_dir: str, max_files: int | None = None, workspace: str | None = None
) -> DataFrame:
    """One alert per script outage, appended as polls arrive.

    With ``workspace`` a later call goes on from each host's last poll.
    """
    ws = _run(spark, tables_dir, max_files, workspace)
    return sinks.read_parts(spark, ws.path("liveness_alerts"), ALERT_COLUMNS)
