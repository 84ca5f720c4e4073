import datetime as dt

from pyspark.sql import functions as F

from runscope.functions import parse_dmy_hm, parse_iso_date, parse_iso_datetime, parse_session_ts


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_iso_datetime_accepts_short_fields_and_rejects_junk(spark):
    assert _one(spark, parse_iso_datetime, "2025-3-5 7:4:9") == dt.datetime(2025, 3, 5, 7, 4, 9)
    for bad in ["2025-02-30 10:00:00", "2025-06", "yesterday", "nan", "", None, "25-03-05 07:04:09", "2025-03-05 24:00:00"]:
        assert _one(spark, parse_iso_datetime, bad) is None, bad


def test_wall_clock_in_a_daylight_saving_gap_is_kept(spark):
    assert _one(spark, parse_iso_datetime, "2025-03-30 01:30:00") == dt.datetime(2025, 3, 30, 1, 30)


def test_day_first_with_minutes(spark):
    assert _one(spark, parse_dmy_hm, "9/4/2025 9:24") == dt.datetime(2025, 4, 9, 9, 24)
    assert _one(spark, parse_dmy_hm, "31/4/2025 9:24") is None


def test_iso_date(spark):
    assert _one(spark, parse_iso_date, "2025-6-3") == dt.date(2025, 6, 3)
    assert _one(spark, parse_iso_date, "2025-06") is None


def test_session_formats_in_order(spark):
    assert _one(spark, parse_session_ts, " 20/4/2025 9:00:00 ") == dt.datetime(2025, 4, 20, 9, 0, 0)
    assert _one(spark, parse_session_ts, "4/20/2025 9:00:00 PM") == dt.datetime(2025, 4, 20, 21, 0, 0)
    assert _one(spark, parse_session_ts, "20-apr-25 12:05:01 AM") == dt.datetime(2025, 4, 20, 0, 5, 1)
    assert _one(spark, parse_session_ts, "20-4-25 1:05:01 pm") == dt.datetime(2025, 4, 20, 13, 5, 1)
    assert _one(spark, parse_session_ts, "Loading protocol") is None


def test_runs_of_white_space_between_date_and_time(spark):
    assert _one(spark, parse_iso_datetime, "2025-03-05  07:04:09") == dt.datetime(2025, 3, 5, 7, 4, 9)
    assert _one(spark, parse_session_ts, "20/4/2025  9:00:00") == dt.datetime(2025, 4, 20, 9, 0, 0)
