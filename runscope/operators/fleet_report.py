"""Reports that join what instruments report with the cards posted about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions import monday_of
from runscope.operators.joins import broadcast_if_small
from runscope.operators.sequences import next_event
from runscope.operators.status import FLEET_BROADCAST_ROWS, card_instrument

FLEET_COUNTS = ("runs", "aborted", "busy_seconds", "errors", "cards", "claimed")


def instrument_errors(changes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each change to an error state (rows of ``state_changes``) of a listed instrument, under the instrument's name."""
    fleet = broadcast_if_small(instruments.select(F.col("serial").alias("instrument"), "name"), FLEET_BROADCAST_ROWS)
    return changes.where(F.lower("state") == "error").join(fleet, "instrument").select(
        "path", F.col("name").alias("instrument"), F.col("updated_at").alias("at"), F.col("next_updated_at").alias("resolved_at")
    )


def instrument_cards(chat: DataFrame) -> DataFrame:
    """Posted cards that name an instrument."""
    return chat.select(
        card_instrument(F.col("payload")).alias("instrument"), F.col("posted_at").alias("at"), "message_id"
    ).where("instrument is not null")


def error_response_times(errors: DataFrame, cards: DataFrame, responses: DataFrame) -> DataFrame:
    """Each error with the first card posted about its instrument while it lasted, and when that card was claimed.

    ``errors`` and ``cards`` are those of :func:`instrument_errors` and
    :func:`instrument_cards`, ``responses`` has a row for each answered card.
    """
    in_time = F.col("resolved_at").isNull() | (F.col("event.at") < F.col("resolved_at"))
    followed = next_event(errors, cards, ["instrument"], "at", "message_id").select(
        "path",
        "instrument",
        F.col("at").alias("error_at"),
        "resolved_at",
        F.when(in_time, F.col("event.message_id")).alias("message_id"),
        F.when(in_time, F.col("event.at")).alias("posted_at"),
    )
    return followed.join(responses.select("message_id", "claimed_at"), "message_id", "left").select(
        "path", "instrument", "error_at", "resolved_at", "message_id", "posted_at", "claimed_at"
    )


def weekly_fleet_report(tidy: DataFrame, busy: DataFrame, errors: DataFrame, cards: DataFrame, responses: DataFrame) -> DataFrame:
    """Per instrument and week: runs, aborted runs, busy seconds, errors, cards and claimed cards.

    Each source is counted by instrument and week before the counts meet, so
    nothing is multiplied and no single rows are joined but cards with their claims.
    """
    claims = responses.where("claimed_at is not null").select("message_id", "claimed_at")
    weekly = [
        tidy.where("instrument is not null and start_time is not null")
        .groupBy("instrument", monday_of("start_time").alias("week"))
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.lower("status") == "aborted").alias("aborted")),
        busy.groupBy("instrument", monday_of("date").alias("week")).agg(F.sum("busy_seconds").alias("busy_seconds")),
        errors.groupBy("instrument", monday_of("at").alias("week")).agg(F.count(F.lit(1)).alias("errors")),
        cards.join(claims, "message_id", "left")
        .groupBy("instrument", monday_of("at").alias("week"))
        .agg(F.count(F.lit(1)).alias("cards"), F.count("claimed_at").alias("claimed")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), weekly)
    return together.groupBy("instrument", "week").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in FLEET_COUNTS])
