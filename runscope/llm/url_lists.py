"""Judging page captures by the list entries that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.operators.joins import broadcast_if_small

MAX_BROADCAST_ENTRIES = 200_000


def entry_intervals(events: DataFrame) -> DataFrame:
    """Turn dated list changes ``pattern, listed (boolean), category, changed_at`` into validity intervals.

    A change holds from its time until the next change of the same pattern; of
    changes at one time the last in (listed, category) order holds.  Returns
    ``pattern, category, valid_from, valid_until`` for the stretches in which
    the pattern is listed; an open stretch has no end.  Changes without a
    pattern, time or ``listed`` are left out.
    """
    known = events.where(F.col("pattern").isNotNull() & F.col("changed_at").isNotNull() & F.col("listed").isNotNull())
    one = known.groupBy("pattern", "changed_at").agg(F.max(F.struct("listed", "category")).alias("state"))
    until = F.lead("changed_at").over(Window.partitionBy("pattern").orderBy("changed_at"))
    return one.select("pattern", "state.*", F.col("changed_at").alias("valid_from"), until.alias("valid_until")).where("listed").drop("listed")


def url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def url_patterns(url: Column) -> Column:
    """The list patterns that cover a URL, most specific first: host with path, host, then each parent domain of two labels or more."""
    host = url_host(url)
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*(/[^?#]*)", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    full = F.array(F.concat(host, F.regexp_replace(path, "/+$", "")))
    return F.when(host != "", F.array_distinct(F.concat(full, domains))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join of captures ``page_id, url, fetched_at`` with the list as it stood at ``fetched_at``.

    Returns one row for each capture: ``page_id, url, fetched_at, host, blocked,
    pattern, category, listed_since``.  Of several entries in force the most
    specific decides; their other columns are null where none is.  A capture
    without URL, host or fetch time is not blocked.  Captures that are equal in
    all three columns give one row each.

    Captures meet entries by pattern.  A pattern's intervals are one short
    array, so a capture is never multiplied by the history of its host, and the
    captures of a busy host can be split over tasks.
    """
    history = entry_intervals(events).groupBy("pattern").agg(
        F.collect_list(F.struct("valid_from", "valid_until", "category")).alias("stretches")
    )
    rows = captures.select("page_id", "url", "fetched_at")
    asked = rows.where(F.col("fetched_at").isNotNull()).distinct().select("*", F.posexplode(url_patterns(F.col("url"))).alias("depth", "pattern"))
    active = F.get(
        F.filter(
            "stretches",
            lambda s: (s["valid_from"] <= F.col("fetched_at")) & (s["valid_until"].isNull() | (s["valid_until"] > F.col("fetched_at"))),
        ),
        0,
    )
    hits = (
        asked.join(broadcast_if_small(history, MAX_BROADCAST_ENTRIES), "pattern")
        .withColumn("entry", active)
        .where(F.col("entry").isNotNull())
        .groupBy("page_id", "url", "fetched_at")
        .agg(F.min(F.struct("depth", "pattern", F.col("entry.category"), F.col("entry.valid_from").alias("listed_since"))).alias("hit"))
    )
    found = hits.select(F.col("page_id").alias("hit_page"), F.col("url").alias("hit_url"), F.col("fetched_at").alias("hit_time"), "hit.*")
    same = (F.col("page_id") == F.col("hit_page")) & (F.col("url") == F.col("hit_url")) & (F.col("fetched_at") == F.col("hit_time"))
    return rows.join(found, same, "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.nullif(url_host(F.col("url")), F.lit("")).alias("host"),
        F.col("pattern").isNotNull().alias("blocked"),
        "pattern",
        "category",
        "listed_since",
    )
