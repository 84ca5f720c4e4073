"""The CSV ledger import, the utilisation forecast, name suggestions and card reminders."""

from __future__ import annotations

import csv
import datetime as dt
import random
from collections import Counter

import pytest

from runscope import streaming
from runscope.operators import forecast
from runscope.operators.nearest_names import nearest_names
from runscope.plans import jobs, sinks
from runscope.sources.ledgers import TIDY_COLUMNS, TIDY_DISPLAY, read_typed_csv

HEADER = [TIDY_DISPLAY[c] for c in TIDY_COLUMNS]
ROWS = [
    ["I1", "a.trc", "2025-05-01 10:00:00", "2025-05-01 11:00:00", "complete", "Live", 'say "mix", then\r\nwait', "60.0", "2025-05-01", "Mixing", "MIX"],
    ["I1", "a.trc", "2025-05-01 10:00:00", "2025-05-01 11:00:00", "complete", "Live", 'say "mix", then\r\nwait', "60.0", "2025-05-01", "Mixing", "MIX"],
    ["Gerät ü", "", "not a time", "", " padded ", "", "two\nlines", "1d", "", "", ""],
    [""] * 11,
    ["I2", *[""] * 10],
]


def _write(path, rows, header=HEADER, mark=True):
    """With a byte-order mark lines end in CRLF and quotes stand only where needed, without one neither holds."""
    with open(path, "w", encoding="utf-8-sig" if mark else "utf-8", newline="") as f:
        style = {} if mark else {"lineterminator": "\n", "quoting": csv.QUOTE_ALL}
        csv.writer(f, **style).writerows([header, *rows])


def test_csv_import_equals_the_ledger_however_rows_are_spread(spark, tmp_path):
    for n, split in enumerate([[ROWS], [ROWS[:2], ROWS[2:], []]]):
        folder = tmp_path / f"files-{n}"
        folder.mkdir()
        for i, rows in enumerate(split):
            _write(folder / f"{i}.csv", rows, mark=i % 2 == 0)
        found = jobs.import_csv_ledger(spark, str(folder), str(tmp_path / f"ws-{n}"))
        want = read_typed_csv(spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in TIDY_COLUMNS)))
        assert found.schema == want.schema
        assert Counter(found.collect()) == Counter(want.collect())


@pytest.mark.parametrize(
    "header, rows, told",
    [
        ([h.lower() for h in HEADER], ROWS, "header is"),
        ([HEADER[1], HEADER[0], *HEADER[2:]], ROWS, "header is"),
        (HEADER[:-1], [], "header is"),
        ([*HEADER, "More"], [], "header is"),
        (HEADER, [ROWS[0][:-1]], "record without 11 fields"),
        (HEADER, [ROWS[0], [*ROWS[0], ""]], "record without 11 fields"),
    ],
)
def test_csv_import_stops_before_writing_when_a_file_differs(spark, tmp_path, header, rows, told):
    folder = tmp_path / "files"
    folder.mkdir()
    _write(folder / "good.csv", ROWS)
    _write(folder / "other.csv", rows, header)
    with pytest.raises(ValueError, match=f"other.csv: {told}"):
        jobs.import_csv_ledger(spark, str(folder), str(tmp_path / "ws"))
    assert not (tmp_path / "ws").exists()


def _busy(spark, seconds):
    """Busy time from ``{instrument: function of the day number}`` over eight weeks."""
    first = dt.date(2025, 3, 3)
    rows = [(i, first + dt.timedelta(d), s) for i, f in seconds.items() for d in range(56) if (s := f(d))]
    return spark.createDataFrame(rows, "instrument string, date date, busy_seconds bigint")


def test_forecast_follows_the_week_and_never_sees_the_days_it_is_judged_by(spark):
    weekly = lambda d: 20_000 if d % 7 < 5 else 0
    found = forecast.utilisation_forecast(_busy(spark, {"I1": weekly, "I2": lambda d: 3600, "new": lambda d: 60 * (d > 50)})).collect()
    assert len(found) == 2 * 14 and {r.instrument for r in found} == {"I1", "I2"}
    for r in found:
        day = (r.date - dt.date(2025, 3, 3)).days
        want = weekly(day) if r.instrument == "I1" else 3600
        assert r.predicted_seconds == want
        assert r.actual_seconds == (want if day < 56 else None)
    changed = forecast.utilisation_forecast(_busy(spark, {"I1": lambda d: weekly(d) if d < 49 else 5, "I2": lambda d: 3600})).collect()
    held_back = lambda rows: {(r.instrument, r.date): r.predicted_seconds for r in rows if r.date < dt.date(2025, 4, 28)}
    assert held_back(changed) == held_back(found)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_as_good_as_the_mean(spark, data_root, folder):
    from runscope.plans import utilisation

    tables = f"{data_root}/{folder}"
    judged = [r for r in utilisation.utilisation_forecast(spark, tables).collect() if r.actual_seconds is not None]
    busy = utilisation.busy_time_union(spark, tables).collect()
    first, last = min(r.date for r in busy), max(r.date for r in busy)
    days = (last - first).days - 6
    total = Counter()
    for r in busy:
        if r.date <= last - dt.timedelta(7):
            total[r.instrument] += r.busy_seconds
    error = sum(abs(r.predicted_seconds - r.actual_seconds) for r in judged)
    assert error <= 1.05 * sum(abs(total[r.instrument] / days - r.actual_seconds) for r in judged)


def test_forecast_of_nothing_is_empty(spark):
    assert forecast.utilisation_forecast(_busy(spark, {}).limit(0)).count() == 0


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abü_1") for _ in range(rng.randint(0, 9)))
    names = [(word(), i // 2) for i in range(150)]  # pairs of equal priority are told apart by name
    asked = {word() for _ in range(120)}
    found = nearest_names(spark.createDataFrame([(t,) for t in asked], "text string"), spark.createDataFrame(names, "name string, priority int"))
    want = {(t, *min((_distance(t, n), p) for n, p in names)) for t in asked}
    assert {(r.text, r.distance, r.priority) for r in found.collect()} == want


CHAT = "message_id string, channel string, posted_at timestamp_ntz, payload string"
RESPONSES = "message_id string, user_id string, action string, responded_at timestamp_ntz"


def test_cards_are_flagged_once_whatever_order_they_arrive_in(spark, tmp_path):
    """Made-up cards and clicks that arrive in several files, with restarts in between."""
    at = lambda m: dt.datetime(2025, 5, 1, 10) + dt.timedelta(minutes=m)
    card = '{"blocks": [{"fields": [{"text": "*Instrument:*"}]}]}'
    chat = [("claimed", "c", at(0), card), ("late", "c", at(1), card), ("edge", "c", at(2), card), ("none", "c", at(3), card), ("text", "c", at(4), "hello"), ("new", "c", at(90), card)]
    clicks = [
        ("claimed", "u", "claim", at(-5)), ("late", "u", "claim", at(32)), ("late", "v", "decline", at(31)), ("late", "v", "decline", at(5)),
        ("late", "w", "decline", at(32)), ("edge", "u", "claim", at(32)), ("none", "u", "feedback", at(5)), ("unknown", "u", "claim", at(99)),
    ]
    want = {("late", "c", at(1), 1), ("none", "c", at(3), 0), ("new", "c", at(90), 0)}
    for n, order in enumerate([1, -1]):
        tables, ws = str(tmp_path / f"tables-{n}"), str(tmp_path / f"ws-{n}")
        for half in range(2):
            some = slice(half, None, 2)
            spark.createDataFrame(chat[::order][some], CHAT).coalesce(1).write.mode("append").parquet(f"{tables}/chat_messages.parquet")
            spark.createDataFrame(clicks[::order][some], RESPONSES).coalesce(1).write.mode("append").parquet(f"{tables}/responses.parquet")
            found = streaming.status.stream_unclaimed_cards(spark, tables, max_files=1, workspace=ws)
        assert {tuple(r) for r in found.collect()} == want
        reminded = [r.message_id for r in sinks.read_parts(spark, f"{ws}/card_reminders", "message_id string").collect()]
        assert len(reminded) == len(set(reminded)) and {"late", "none"} <= set(reminded) <= {"late", "none", "claimed", "edge"}
