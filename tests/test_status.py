"""Status files, labels, cards and responses on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from runscope.operators import status as stt

T = dt.datetime
HEADER = "Instrument,State,Method,Method Start Time,User"


def _files(spark, contents):
    rows = [(f"file:/s/{i}.txt", T(2025, 5, 1, 12, i), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, content string")


def test_positional_fields_absent_and_empty(spark):
    contents = [
        HEADER + "\r\n1000000,Running,M1,01/05/2025 10:00:00,op1\r\n",
        HEADER + "\n1000001,Idle\n",
        HEADER + "\n,Error,\"A, B\",,\n2000000,Later,x,y,z\n",
        HEADER + "\r\n",
        "",
        HEADER + "\n0000,Running,M,t,u,extra\n",
    ]
    got = {r["path"]: r for r in stt.read_status_updates(_files(spark, contents)).collect()}
    fields = lambda i: tuple(got[f"file:/s/{i}.txt"][c] for c in stt.STATUS_FIELDS)
    assert fields(0) == ("1000000", "Running", "M1", "01/05/2025 10:00:00", "op1")
    assert fields(1) == ("1000001", "Idle", "Unknown", "Unknown", "Unknown")
    assert fields(2) == ("", "Error", "A, B", "", "")
    assert fields(3) == ("Unknown",) * 5
    assert fields(4) == ("Unknown",) * 5
    assert fields(5) == ("0000", "Running", "M", "t", "u")


def test_latest_status_ties_go_to_greatest_path(spark):
    rows = [("p1", "A", "s1", "m", "t", "u", T(2025, 5, 1)), ("p2", "A", "s2", "m", "t", "u", T(2025, 5, 1)),
            ("p0", "A", "s0", "m", "t", "u", T(2025, 4, 1))]
    updates = spark.createDataFrame(rows, "path string, instrument string, state string, method string, "
                                          "method_start_time string, user string, updated_at timestamp_ntz")
    assert [r["path"] for r in stt.latest_status(updates).collect()] == ["p2"]


def test_time_label_suffixes(spark):
    days = [1, 2, 3, 4, 11, 12, 13, 21, 22, 23, 31]
    df = spark.createDataFrame([(T(2025, 1, d, 14, 32),) for d in days], "t timestamp_ntz")
    labels = [r[0] for r in df.select(stt.time_label(F.col("t"))).collect()]
    assert labels == ["14:32, 1st Jan", "14:32, 2nd Jan", "14:32, 3rd Jan", "14:32, 4th Jan", "14:32, 11th Jan",
                      "14:32, 12th Jan", "14:32, 13th Jan", "14:32, 21st Jan", "14:32, 22nd Jan", "14:32, 23rd Jan",
                      "14:32, 31st Jan"]


def test_card_instrument_from_first_block_with_fields(spark):
    payloads = [
        '{"blocks": [{"type": "header"}, {"fields": []}, {"fields": [{"text": "*Instrument:*\\n_LHT_00_1_"}]}]}',
        '{"blocks": [{"fields": [{"text": "*Instrument:*\\n_LHB-1_"}]}]}',
        '{"text": "plain"}',
        '{"blocks": [{"fields": [{"text": "no underscores"}]}',
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    assert [r[0] for r in df.select(stt.card_instrument(F.col("payload"))).collect()] == ["LHT_00_1", "LHB-1", None, None]


def test_response_summary_first_claim_is_final(spark):
    rows = [
        ("m1", "u2", "decline", T(2025, 5, 1, 10, 0)),
        ("m1", "u2", "decline", T(2025, 5, 1, 10, 1)),
        ("m1", "u3", "claim", T(2025, 5, 1, 10, 5)),
        ("m1", "u1", "claim", T(2025, 5, 1, 10, 5)),
        ("m1", "u4", "decline", T(2025, 5, 1, 10, 9)),
        ("m2", "u1", "feedback", T(2025, 5, 1, 10, 0)),
        ("m3", "u5", "decline", T(2025, 5, 1, 10, 0)),
    ]
    responses = spark.createDataFrame(rows, "message_id string, user_id string, action string, responded_at timestamp_ntz")
    got = {r["message_id"]: (r["claimed_by"], r["claimed_at"], r["declined_count"]) for r in stt.response_summary(responses).collect()}
    assert got == {"m1": ("u1", T(2025, 5, 1, 10, 5), 1), "m3": (None, None, 1)}


def test_quoted_field_may_hold_a_line_break(spark):
    # made-up status files
    rows = [("a", "h1,h2\n1,\"two\nlines, \"\"x\"\"\",m,t,u\nignored", None), ("b", "h1,h2\r\n1,5\" tube,m\r\nmore", None), ("c", "only", None)]
    files = spark.createDataFrame(rows, "path string, content string, modified_at timestamp")
    found = {r.path: list(r)[1:6] for r in stt.read_status_updates(files).collect()}
    assert found["a"] == ["1", 'two\nlines, "x"', "m", "t", "u"]
    assert found["b"] == ["1", '5" tube', "m", "Unknown", "Unknown"]
    assert found["c"] == ["Unknown"] * 5
