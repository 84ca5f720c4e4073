"""Instrument status updates, status cards and responses to them.

Status files are tiny two-record CSV files written by the instruments.  Jobs
here read them, keep each instrument's newest state, label it for display,
find posted cards that a newer update replaces, and summarise who claimed or
declined each card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.functions import monday_of, seconds_between
from runscope.operators.joins import broadcast_if_small
from runscope.operators.sequences import neighbours

STATUS_FIELDS = ["instrument", "state", "method", "method_start_time", "user"]
UNKNOWN = "Unknown"
UNKNOWN_ICON = ":idontknow:"
SIMULATOR_SERIAL = "0000"
# Largest fleet dimension joined by broadcast.
FLEET_BROADCAST_ROWS = 1_000_000

# One CSV field after its leading comma: a double-quoted field (quotes doubled
# inside) or plain text without commas.  The record gets a comma in front, so
# every field match is non-empty and empty fields are never skipped.
_CSV_FIELD = r',("(?:[^"]|"")*"|[^,]*)'

_CARD_SCHEMA = T.StructType(
    [
        T.StructField(
            "blocks",
            T.ArrayType(
                T.StructType(
                    [T.StructField("fields", T.ArrayType(T.StructType([T.StructField("text", T.StringType())])))]
                )
            ),
        )
    ]
)


_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^,\r\n]*+)'
#: The record after the header; a quoted field may hold line breaks.
_SECOND_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\r?\n({_FIELD}(?:,{_FIELD})*+)"


def _unquote(field: Column) -> Column:
    """Strip the surrounding quotes of a quoted CSV field and undouble inner quotes."""
    quoted = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(field.rlike(r'(?s)^".*"$'), F.regexp_replace(quoted, '""', '"')).otherwise(field)


def read_status_updates(files: DataFrame) -> DataFrame:
    """One row per status file: five positional fields of its first data record plus updated_at.

    The header record is skipped unread; an absent field becomes 'Unknown',
    a present empty field stays ''.  Extra fields and records are ignored.
    """
    record = F.regexp_extract("content", _SECOND_RECORD, 1)
    fields = F.when(
        record.isNotNull() & (record != ""), F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CSV_FIELD), 1)
    ).otherwise(F.array().cast("array<string>"))
    staged = files.select("path", "modified_at", fields.alias("f"))
    cols = [
        F.coalesce(_unquote(F.get("f", i)), F.lit(UNKNOWN)).alias(name) for i, name in enumerate(STATUS_FIELDS)
    ]
    return staged.select("path", *cols, F.col("modified_at").alias("updated_at"))


STATUS_COLUMNS = ["path", *STATUS_FIELDS, "updated_at"]


def latest_status(updates: DataFrame) -> DataFrame:
    """Newest update per instrument value; ties go to the greatest path."""
    best = updates.groupBy("instrument").agg(
        F.max_by(F.struct(*STATUS_COLUMNS), F.struct("updated_at", "path")).alias("u")
    )
    return best.select(*[F.col(f"u.{c}").alias(c) for c in STATUS_COLUMNS])


def status_run_log(updates: DataFrame, test_mode: bool = False) -> DataFrame:
    """Updates as a run log: instrument, method, start as written, end = file time."""
    rows = updates if test_mode else updates.where(F.col("instrument") != SIMULATOR_SERIAL)
    return rows.select(
        "path", "instrument", "method", F.col("method_start_time").alias("start_text"), F.col("updated_at").alias("end_time")
    )


def _day_suffix(day: Column) -> Column:
    return (
        F.when((day % 100 >= 11) & (day % 100 <= 13), "th")
        .when(day % 10 == 1, "st")
        .when(day % 10 == 2, "nd")
        .when(day % 10 == 3, "rd")
        .otherwise("th")
    )


def time_label(ts: Column) -> Column:
    """Display label such as '14:32, 3rd Apr'."""
    day = F.dayofmonth(ts)
    return F.concat(
        F.date_format(ts, "HH:mm"), F.lit(", "), day.cast("string"), _day_suffix(day), F.lit(" "), F.date_format(ts, "MMM")
    )


def enrich_status(latest: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add display name and icon by serial (Unknown fallback) and a readable time label."""
    fleet = broadcast_if_small(
        instruments.select(F.col("serial").alias("_serial"), F.col("name").alias("_name"), F.col("icon").alias("_icon")),
        FLEET_BROADCAST_ROWS,
    )
    joined = latest.join(fleet, latest["instrument"] == fleet["_serial"], "left")
    return joined.select(
        *STATUS_COLUMNS,
        F.coalesce("_name", F.lit(UNKNOWN)).alias("name"),
        F.coalesce("_icon", F.lit(UNKNOWN_ICON)).alias("icon"),
        time_label(F.col("updated_at")).alias("time_label"),
    )


def card_instrument(payload: Column) -> Column:
    """Instrument name on a status card: text between the first and last underscore of
    the first field of the first block that has fields; NULL otherwise."""
    card = F.from_json(payload, _CARD_SCHEMA, {"mode": "PERMISSIVE"})
    with_fields = F.filter(card["blocks"], lambda b: F.size(b["fields"]) > 0)
    text = F.get(F.get(with_fields, 0)["fields"], 0)["text"]
    return F.when(text.rlike(r"(?s)_.*_"), F.regexp_extract(text, r"(?s)^[^_]*_(.*)_", 1))


def superseded_messages(chat: DataFrame, enriched: DataFrame) -> DataFrame:
    """Posted cards naming an instrument whose newest update is later than the post."""
    cards = chat.select("message_id", "channel", "posted_at", card_instrument(F.col("payload")).alias("instrument_name"))
    newer = enriched.where(F.col("name") != UNKNOWN).select(F.col("name").alias("_name"), F.col("updated_at").alias("_at"))
    return cards.join(
        newer, (cards["instrument_name"] == newer["_name"]) & (newer["_at"] > cards["posted_at"]), "left_semi"
    )


def response_summary(responses: DataFrame) -> DataFrame:
    """Per card: first claim (who and when) and distinct people who declined before it."""
    acts = responses.where(F.col("action").isin("claim", "decline"))
    claims = acts.where(F.col("action") == "claim").groupBy("message_id").agg(
        F.min(F.struct("responded_at", "user_id")).alias("c")
    )
    messages = acts.select("message_id").distinct()
    declines = (
        acts.where(F.col("action") == "decline")
        .select("message_id", "user_id", "responded_at")
        .join(claims, "message_id", "left")
        .where(F.col("c").isNull() | (F.col("responded_at") <= F.col("c.responded_at")))
        .groupBy("message_id")
        .agg(F.count_distinct("user_id").alias("declined_count"))
    )
    return (
        messages.join(claims, "message_id", "left")
        .join(declines, "message_id", "left")
        .select(
            "message_id",
            F.col("c.user_id").alias("claimed_by"),
            F.col("c.responded_at").alias("claimed_at"),
            F.coalesce("declined_count", F.lit(0)).cast("bigint").alias("declined_count"),
        )
    )


def status_cards(chat: DataFrame) -> DataFrame:
    """Posted messages that are cards: their payload has a block with fields."""
    card = F.from_json("payload", _CARD_SCHEMA, {"mode": "PERMISSIVE"})
    return chat.where(F.coalesce(F.exists(card["blocks"], lambda b: F.size(b["fields"]) > 0), F.lit(False))).select(
        "message_id", "channel", "posted_at"
    )


def first_responses(responses: DataFrame) -> DataFrame:
    """The earliest response of each person, card and action."""
    return responses.groupBy("message_id", "user_id", "action").agg(F.min("responded_at").alias("responded_at"))


def unclaimed_cards(cards: DataFrame, first: DataFrame, wait_minutes: int = 30) -> DataFrame:
    """Cards that nobody claimed up to ``wait_minutes`` after posting, with the people who had declined by then.

    ``cards`` are those of :func:`status_cards` and ``first`` of :func:`first_responses`.
    """
    until = F.col("posted_at") + F.make_dt_interval(mins=F.lit(wait_minutes))
    in_time = (
        cards.select("message_id", until.alias("until"))
        .join(first.where(F.col("action").isin("claim", "decline")), "message_id")
        .where(F.col("responded_at") <= F.col("until"))
        .groupBy("message_id")
        .agg(F.max(F.col("action") == "claim").alias("claimed"), F.count_if(F.col("action") == "decline").alias("declined_count"))
    )
    return (
        cards.join(in_time, "message_id", "left")
        .where(~F.coalesce("claimed", F.lit(False)))
        .select("message_id", "channel", "posted_at", F.coalesce("declined_count", F.lit(0)).cast("bigint").alias("declined_count"))
    )


def claim_response_times(chat: DataFrame, summary: DataFrame) -> DataFrame:
    """Per channel and week of posting: cards, claimed cards and median minutes to claim."""
    joined = chat.select("message_id", "channel", "posted_at").join(
        summary.select("message_id", "claimed_at"), "message_id", "left"
    )
    minutes = seconds_between(F.col("posted_at"), F.col("claimed_at")) / F.lit(60.0)
    return joined.groupBy("channel", monday_of("posted_at").alias("week")).agg(
        F.count(F.lit(1)).alias("cards"),
        F.count("claimed_at").alias("claimed"),
        F.median(minutes).alias("median_minutes"),
    )


def state_changes(updates: DataFrame) -> DataFrame:
    """Per instrument, each update whose state differs from the previous update's, with the time of the next such update."""
    linked = neighbours(updates, ["instrument"], ["updated_at", "path"], ["state"])
    changes = linked.where(F.col("prev_state").isNull() | (F.col("state") != F.col("prev_state")))
    return neighbours(
        changes.select("instrument", "updated_at", "path", "prev_state", "state"),
        ["instrument"],
        ["updated_at", "path"],
        ["updated_at"],
        prev=False,
        nxt=True,
    )


def status_change_log(updates: DataFrame) -> DataFrame:
    """The rows of :func:`state_changes` with the seconds until the next change."""
    return state_changes(updates).select(
        "instrument",
        "updated_at",
        "path",
        F.col("prev_state").alias("previous_state"),
        "state",
        F.timestamp_diff("SECOND", F.col("updated_at"), F.col("next_updated_at")).alias("duration_to_next_seconds"),
    )


def state_time_by_instrument(change_log: DataFrame) -> DataFrame:
    """Per instrument and state: spells entered, spells closed by a later change, and
    total and longest seconds of the closed spells.

    Shows how long instruments sit in states such as Error or Paused.  The
    newest spell of an instrument is still open and adds no time.
    """
    seconds = F.col("duration_to_next_seconds")
    return change_log.groupBy("instrument", "state").agg(
        F.count(F.lit(1)).alias("spells"),
        F.count(seconds).alias("closed_spells"),
        F.coalesce(F.sum(seconds), F.lit(0)).cast("bigint").alias("total_seconds"),
        F.max(seconds).alias("longest_seconds"),
    )


def unknown_status_sources(updates: DataFrame, instruments: DataFrame) -> DataFrame:
    """Updates whose instrument serial is not in the fleet dimension, per instrument value."""
    fleet = broadcast_if_small(instruments.select(F.col("serial").alias("instrument")), FLEET_BROADCAST_ROWS)
    return (
        updates.join(fleet, "instrument", "left_anti")
        .groupBy("instrument")
        .agg(F.count(F.lit(1)).alias("updates"), F.min("updated_at").alias("first_at"), F.max("updated_at").alias("last_at"))
    )
