"""Reports on what trace logs say: kinds of messages, steps of runs, runs out of the ordinary.

A step is the text between a line's first `` : `` and the next `` - ``, trimmed and
lower-cased.  All per-line work happens on the array of a run's lines, so a log is
never shuffled line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions import strip_ws
from runscope.operators.cleaning import classify
from runscope.operators.dialects import TRACE
from runscope.operators.joins import broadcast_if_small
from runscope.sources.logs import text_lines
from runscope.sources.tables import materialize

#: Characters that a readable time takes at the start of a trace line.
TIME_WIDTH = 19

#: Counts of step changes that are sent to every executor at most; more are joined by a shuffle.
STEP_CHANGES_BROADCAST_ROWS = 500_000


def step_of(line: Column) -> Column:
    """The step a trace line belongs to; NULL for lines without both marks."""
    found = F.regexp_extract(line, r"(?s)^.*? : (.*?) - ", 1)
    return F.when(line.rlike(r"(?s) : .*? - "), F.lower(strip_ws(found)))


def message_kind(line: Column, ts: Column) -> Column:
    """A trace line without its time, with every number written as ``#``."""
    text = F.when(ts.isNotNull(), F.substring(line, TIME_WIDTH + 1, 1 << 30)).otherwise(line)
    return strip_ws(F.regexp_replace(text, "[0-9]+", "#"))


def log_message_kinds(files: DataFrame) -> DataFrame:
    """Every kind of message in the trace files, how widespread it is and when it was first and last logged.

    A file's lines are counted by kind before anything is shuffled, so a kind
    that stands in every line costs one row for each file.
    """
    lines = files.select("path", "instrument", F.explode(text_lines(F.col("content"))).alias("line"))
    timed = lines.select("path", "instrument", "line", TRACE.ts(F.col("line")).alias("ts"))
    kinds = timed.select("path", "instrument", "ts", message_kind(F.col("line"), F.col("ts")).alias("kind")).where("kind <> ''")
    per_file = kinds.groupBy("kind", "instrument", "path").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    totals = [F.sum("lines").alias("lines"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    per_instrument = per_file.groupBy("kind", "instrument").agg(F.count(F.lit(1)).alias("files"), *totals)
    return per_instrument.groupBy("kind").agg(F.sum("files").alias("files"), F.count(F.lit(1)).alias("instruments"), *totals).select(
        "kind", "lines", "files", "instruments", "first_seen", "last_seen"
    )


def abort_points(runs: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per method, the last step before aborted runs were aborted (``runs`` with their ``run_lines``)."""
    between = F.slice("run_lines", 2, F.greatest(F.size("run_lines") - 2, F.lit(0)))
    steps = F.filter(F.transform(between, step_of), lambda s: s.isNotNull())
    aborted = runs.where("status = 'Aborted'").select(
        "instrument", "method", F.coalesce(F.try_element_at(steps, F.lit(-1)), F.lit("none")).alias("last_step")
    )
    per_step = materialize(
        classify(aborted, taxonomy)
        .groupBy("method_simplified", "last_step")
        .agg(F.count(F.lit(1)).alias("aborted_runs"), F.count_distinct("instrument").alias("instruments"))
    )
    totals = per_step.groupBy("method_simplified").agg(F.sum("aborted_runs").alias("total"))
    return per_step.join(totals, "method_simplified").select(
        "method_simplified", "last_step", "aborted_runs", "instruments", (F.col("aborted_runs") / F.col("total")).alias("share")
    )


def abort_clues(runs: DataFrame) -> DataFrame:
    """Kinds of message inside aborted runs, with the share of aborted and of completed runs that have them.

    A run's kinds are made distinct within its record, so a message repeated
    all through a run costs one row.  Works on ``runs`` with their ``run_lines``.
    """
    between = F.slice("run_lines", 2, F.greatest(F.size("run_lines") - 2, F.lit(0)))
    kinds = F.array_distinct(F.transform(between, lambda line: message_kind(line, TRACE.ts(line))))
    ended = materialize(
        runs.where("status in ('Aborted', 'Complete')").select((F.col("status") == "Aborted").alias("aborted"), kinds.alias("kinds"))
    )
    all_aborted, all_complete = ended.select(F.count_if("aborted"), F.count_if(~F.col("aborted"))).first()
    found = (
        ended.select("aborted", F.explode("kinds").alias("kind"))
        .where("kind <> ''")
        .groupBy("kind")
        .agg(F.count_if("aborted").alias("aborted_runs"), F.count_if(~F.col("aborted")).alias("complete_runs"))
        .where("aborted_runs > 0")
    )
    shares = found.withColumn("aborted_share", F.col("aborted_runs") / F.lit(all_aborted)).withColumn(
        "complete_share", F.try_divide("complete_runs", F.lit(all_complete))
    )
    return shares.withColumn("lift", F.try_divide("aborted_share", "complete_share"))


def step_time_by_method(runs: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per method, the seconds that completed runs spent until each kind of step was logged."""
    timed = F.filter(
        F.transform("run_lines", lambda x: F.struct(TRACE.ts(x).alias("ts"), F.coalesce(step_of(x), F.lit("other")).alias("step"))),
        lambda x: x["ts"].isNotNull(),
    )
    complete = runs.where("status = 'Complete'").select("path", "method", timed.alias("timed"))
    since = F.transform(
        F.slice("timed", 2, F.size("timed")),
        lambda x, i: F.struct(x["step"].alias("step"), F.timestamp_diff("SECOND", F.get("timed", i)["ts"], x["ts"]).alias("seconds")),
    )
    steps = classify(complete, taxonomy).select("path", "method_simplified", F.inline(since))
    per_run = steps.groupBy("path", "method_simplified", "step").agg(F.count(F.lit(1)).alias("lines"), F.sum("seconds").alias("seconds"))
    return per_run.groupBy("method_simplified", "step").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("lines").alias("lines"), F.sum("seconds").alias("total_seconds")
    )


def unusual_runs(runs: DataFrame, taxonomy: DataFrame, tolerance: float = 4.0) -> DataFrame:
    """Score every trace run by how surprising its order of steps is for its method.

    The model of a method is how often each step follows each other one, from
    the start of a run to its end.  A run's ``surprise`` is the mean of
    -ln(probability) over its changes of step, judged by the method's *other*
    runs, so a run can't vouch for itself.  ``unusual`` marks runs further above
    their method's median than ``tolerance`` times the usual distance from it;
    ``oddest_change`` names the least expected change of step.

    Works on ``runs`` with their ``run_lines``; runs without a start have none
    and are left out.  Repeated lines of one step count as one.
    """
    steps = F.filter(F.transform("run_lines", step_of), lambda s: s.isNotNull())
    runs = classify(runs.where("run_lines is not null"), taxonomy).select(
        "path", "instrument", "filename", "status", "method_simplified", F.concat(F.array(F.lit("<start>")), steps, F.array(F.lit("<end>"))).alias("steps")
    )
    changes = runs.select(
        "path",
        "method_simplified",
        F.inline(F.transform(F.slice("steps", 2, F.size("steps")), lambda x, i: F.struct(F.get("steps", i).alias("before"), x.alias("after")))),
    ).where("before <> after")
    own = materialize(changes.groupBy("path", "method_simplified", "before", "after").agg(F.count(F.lit(1)).alias("own")))
    pairs = own.groupBy("method_simplified", "before", "after").agg(F.sum("own").alias("all_pairs"))
    firsts = own.groupBy("method_simplified", "before").agg(F.sum("own").alias("all_before"), F.count_distinct("after").alias("choices"))
    known = broadcast_if_small(materialize(pairs.join(firsts, ["method_simplified", "before"])), STEP_CHANGES_BROADCAST_ROWS)
    own_before = own.groupBy("path", "before").agg(F.sum("own").alias("own_before"))
    others = (F.col("all_pairs") - F.col("own") + 0.5) / (F.col("all_before") - F.col("own_before") + 0.5 * (F.col("choices") + 1))
    scored = own.join(known, ["method_simplified", "before", "after"]).join(own_before, ["path", "before"]).withColumn("cost", -F.log(others))
    per_run = materialize(
        scored.groupBy("path", "method_simplified").agg(
            (F.sum(F.col("cost") * F.col("own")) / F.sum("own")).alias("surprise"),
            F.max(F.struct("cost", F.concat_ws(" > ", "before", "after").alias("change"))).alias("oddest"),
        )
    )
    middle = materialize(per_run.groupBy("method_simplified").agg(F.percentile_approx("surprise", 0.5).alias("median")))
    spread = per_run.join(middle, "method_simplified").groupBy("method_simplified", "median").agg(
        F.percentile_approx(F.abs(F.col("surprise") - F.col("median")), 0.5).alias("distance")
    )
    limit = F.col("median") + tolerance * F.greatest(F.col("distance"), 0.05 * F.col("median"), F.lit(0.01))
    judged = per_run.join(spread, "method_simplified").select(
        "path", "surprise", (F.col("surprise") > limit).alias("unusual"), F.col("oddest.change").alias("oddest_change")
    )
    return runs.drop("steps").join(judged, "path")


def reconcile_ledger(log_runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Runs that only the logs or only the ledger know, and those on which they disagree.

    Both sides carry ``instrument, filename, status, start_time, end_time``.
    They are counted together by what has to agree (status, times to the
    minute), so repeats on both sides are never paired with each other.
    """

    def minute(name: str) -> Column:
        return F.date_trunc("minute", name).alias(name)

    def side(rows: DataFrame, logs: int) -> DataFrame:
        return rows.where("filename is not null").select(
            "instrument", "filename", F.lower(strip_ws(F.col("status"))).alias("status"), minute("start_time"), minute("end_time"),
            F.lit(logs).alias("log"), F.lit(1 - logs).alias("stored"),
        )

    counted = side(log_runs, 1).unionByName(side(ledger, 0)).groupBy("instrument", "filename", "status", "start_time", "end_time").agg(
        F.sum("log").alias("log"), F.sum("stored").alias("stored")
    )
    agrees = F.col("status").isNotNull() & (F.col("log") > 0) & (F.col("stored") > 0)
    finding = F.when(F.col("ledger_rows") == 0, "not in ledger").when(F.col("log_runs") == 0, "no log").otherwise("differs")
    return (
        counted.groupBy("instrument", "filename")
        .agg(F.sum("log").alias("log_runs"), F.sum("stored").alias("ledger_rows"), F.max(agrees).alias("agreed"))
        .where("not agreed")
        .select("instrument", "filename", finding.alias("finding"), "log_runs", "ledger_rows")
    )
