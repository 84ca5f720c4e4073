"""Streaming status board and response tally.

The board keeps one row per instrument and folds each micro-batch into it; the
tally adds each micro-batch's earliest response per card, person and action and
never rewrites earlier ones.  Both are order-free (newest-wins and
earliest-wins), so any batching or arrival order ends in the same result, and a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.operators import hung_runs as hr
from runscope.operators import status as stt
from runscope.plans import jobs, sinks
from runscope.sources.ledgers import read_typed_csv
from runscope.sources.tables import materialize, read_table
from runscope.streaming.common import file_stream, previous_part, run_batches

CARD = "message_id string, channel string, posted_at timestamp_ntz"
RESPONSE = "message_id string, user_id string, action string, responded_at timestamp_ntz"


def _board_batch(ws: jobs.Workspace, files: DataFrame, part: str) -> None:
    updates = sinks.write_part(stt.read_status_updates(files), ws.path("status_updates"), part)
    board = ws.path("status_board")
    merged = sinks.read_snapshot(ws.spark, board).unionByName(updates) if sinks.latest_version(ws.spark, board) else updates
    sinks.export_snapshot(stt.latest_status(merged), board, "replace")
    jobs.log_status_runs(ws, updates, part)


def stream_latest_status(
    spark: SparkSession, tables_dir: str, max_files: int | None = None, workspace: str | None = None
) -> DataFrame:
    """Keep each instrument's newest status as status files arrive; returns the enriched board.

    With ``workspace`` a later call goes on with the files that arrived since.
    """
    ws = jobs.open_workspace(spark, tables_dir, "status-stream", workspace)
    schema = read_table(spark, tables_dir, "status_files").schema
    stream = file_stream(spark, f"{tables_dir.rstrip('/')}/status_files.parquet", schema, max_files)
    run_batches(stream, ws.path("status_stream_checkpoint"), lambda files, part: _board_batch(ws, files, part))
    return stt.enrich_status(sinks.read_snapshot(spark, ws.path("status_board")), read_table(spark, tables_dir, "instruments"))


def _responses_batch(ws: jobs.Workspace, rows: DataFrame, part: str) -> None:
    first = rows.groupBy("message_id", "user_id", "action").agg(F.min("responded_at").alias("responded_at"))
    sinks.write_part(first, ws.path("first_responses"), part)


def stream_response_summary(
    spark: SparkSession, tables_dir: str, max_files: int | None = None, workspace: str | None = None
) -> DataFrame:
    """Keep each card's claim and decline summary current as responses arrive.

    With ``workspace`` a later call goes on with the responses that arrived since.
    """
    ws = jobs.open_workspace(spark, tables_dir, "responses-stream", workspace)
    responses = read_table(spark, tables_dir, "responses")
    stream = file_stream(spark, f"{tables_dir.rstrip('/')}/responses.parquet", responses.schema, max_files)
    run_batches(stream, ws.path("responses_stream_checkpoint"), lambda rows, part: _responses_batch(ws, rows, part))
    return stt.response_summary(sinks.read_parts(spark, ws.path("first_responses"), RESPONSE))


def _cards_batch(ws: jobs.Workspace, rows: DataFrame, part: str, wait_minutes: int) -> None:
    """Remind of the cards whose wait is over, by the latest time met in any message or response.

    Only cards of this micro-batch and those still waiting from the one before
    are looked at, so a card is judged once.
    """
    cards = sinks.write_part(stt.status_cards(rows.where("action is null")), ws.path("cards"), part)
    first = stt.first_responses(rows.where("action is not null").select("message_id", "user_id", "action", "responded_at"))
    sinks.write_part(first, ws.path("card_responses"), part)
    latest = rows.agg(F.max(F.greatest("posted_at", "responded_at")).alias("latest"))
    sinks.write_part(latest, ws.path("card_clock"), part)
    clock = sinks.read_parts(ws.spark, ws.path("card_clock"), "latest timestamp_ntz").agg(F.max("latest")).first()[0]
    before = previous_part(ws.spark, ws.path("waiting_cards"), part)
    if before:
        cards = cards.unionByName(ws.spark.read.parquet(before))
    over = F.col("posted_at") + F.make_dt_interval(mins=F.lit(wait_minutes)) < F.lit(clock).cast("timestamp_ntz")
    responses = sinks.read_parts(ws.spark, ws.path("card_responses"), RESPONSE)
    sinks.write_part(stt.unclaimed_cards(cards.where(over), responses, wait_minutes), ws.path("card_reminders"), part)
    # Last, as these rows mark the others as judged.
    sinks.write_part(cards.where(~over), ws.path("waiting_cards"), part)


def stream_unclaimed_cards(
    spark: SparkSession, tables_dir: str, wait_minutes: int = 30, max_files: int | None = None, workspace: str | None = None
) -> DataFrame:
    """Remind of each posted status card that nobody claims in time, as messages and responses arrive.

    ``card_reminders`` in the workspace gets one row for each card, written once
    its wait is over.  Returned are the cards left unclaimed by everything that
    has arrived: a claim made in time that arrives after its reminder takes the
    card off this list, and cards that still wait are on it.  No response is
    ever too late to count, so neither order nor size of the batches matters.

    With ``workspace`` a later call goes on with what arrived since, and reminds
    of no card twice.
    """
    ws = jobs.open_workspace(spark, tables_dir, "cards-stream", workspace)

    def arriving(name: str, *columns: str) -> DataFrame:
        source = f"{tables_dir.rstrip('/')}/{name}.parquet"
        return file_stream(spark, source, read_table(spark, tables_dir, name).schema, max_files).select(*columns)

    both = arriving("chat_messages", "message_id", "channel", "posted_at", "payload").unionByName(
        arriving("responses", "message_id", "user_id", "action", "responded_at"), allowMissingColumns=True
    )
    run_batches(both, ws.path("cards_stream_checkpoint"), lambda rows, part: _cards_batch(ws, rows, part, wait_minutes))
    responses = stt.first_responses(sinks.read_parts(spark, ws.path("card_responses"), RESPONSE))
    return stt.unclaimed_cards(sinks.read_parts(spark, ws.path("cards"), CARD), responses, wait_minutes)


def _runs_batch(ws: jobs.Workspace, files: DataFrame, part: str, taxonomy: DataFrame, usual: DataFrame, factor: float) -> None:
    """Flag the runs whose time is over, by the latest update met; each is judged once.

    Only updates of this micro-batch and runs still waiting from the one before are looked at.
    """
    updates = hr.with_deadlines(stt.read_status_updates(files), taxonomy, usual, factor)
    rows = sinks.write_part(updates, ws.path("run_updates"), part)
    before = previous_part(ws.spark, ws.path("waiting_runs"), part)
    if before:
        rows = rows.unionByName(ws.spark.read.parquet(before))
    clock = sinks.read_parts(ws.spark, ws.path("run_updates"), hr.UPDATE).agg(F.max("updated_at")).first()[0]
    silent = materialize(hr.silent_runs(rows))
    # An update may still come at the very time of the latest one, so runs due then wait.
    over = F.col("deadline") < F.lit(clock).cast("timestamp_ntz")
    sinks.write_part(silent.where(over), ws.path("stuck_run_alerts"), part)
    # Last, as these rows mark the others as judged.
    sinks.write_part(silent.where(~over), ws.path("waiting_runs"), part)


def stream_stuck_runs(
    spark: SparkSession, tables_dir: str, factor: float = 2, max_files: int | None = None, workspace: str | None = None
) -> DataFrame:
    """Flag each instrument that reports a run and then nothing for ``factor`` times as long as such runs usually take.

    ``stuck_run_alerts`` in the workspace gets one row for each such run, written
    once its time is over.  Returned are the runs found stuck by all updates that
    have arrived, so the size of the batches doesn't matter.

    With ``workspace`` a later call goes on with the files that arrived since, and
    flags no run twice.
    """
    ws = jobs.open_workspace(spark, tables_dir, "stuck-runs", workspace)
    taxonomy = read_table(spark, tables_dir, "method_taxonomy")
    usual = materialize(hr.usual_minutes(read_typed_csv(read_table(spark, tables_dir, "tidy_ledger"))))
    stream = file_stream(spark, f"{tables_dir.rstrip('/')}/status_files.parquet", read_table(spark, tables_dir, "status_files").schema, max_files)
    run_batches(stream, ws.path("stuck_runs_checkpoint"), lambda files, part: _runs_batch(ws, files, part, taxonomy, usual, factor))
    updates = sinks.read_parts(spark, ws.path("run_updates"), hr.UPDATE)
    clock = updates.agg(F.max("updated_at")).first()[0]
    due = F.col("deadline") <= F.lit(clock).cast("timestamp_ntz")
    return hr.silent_runs(updates).where(due).select("path", "instrument", "method", "method_simplified", "updated_at", "usual_minutes")
