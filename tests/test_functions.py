import datetime as dt

from pyspark.sql import functions as F

from bookwise.functions import (default_if_blank, is_weekend, parse_any_date, parse_int, parse_java_date,
                                status_flag, to_number, weekday0)


def test_default_if_blank_keeps_untrimmed_values(spark):
    df = spark.createDataFrame([(None,), ("",), (" a ",), ("\t",), ("x",)], "v string")
    got = [r[0] for r in df.select(default_if_blank("v")).collect()]
    assert got == ["Unknown", "Unknown", " a ", "Unknown", "x"]


def test_fillna_replaces_only_null(spark):
    df = spark.createDataFrame([(None,), ("",), (" a ",)], "v string")
    assert [r[0] for r in df.fillna({"v": "Unknown"}).collect()] == ["Unknown", "", " a "]


def test_parse_int_blank_and_garbage(spark):
    df = spark.createDataFrame([(" 12 ",), ("",), ("12.5",), (None,), ("\t7\n",)], "v string")
    got = [r[0] for r in df.select(parse_int("v", blank=0)).collect()]
    assert got == [12, 0, None, 0, 7]
    assert [r[0] for r in df.select(parse_int("v")).collect()] == [12, None, None, None, 7]


def test_to_number_rejects_bad_text(spark):
    df = spark.createDataFrame([("4.5",), ("4,5",), ("NaN",), ("n/a",), ("",), (" 3 ",)], "v string")
    assert [r[0] for r in df.select(to_number("v")).collect()] == [4.5, None, None, None, None, 3.0]


def test_parse_java_date(spark):
    df = spark.createDataFrame([("Sat Jan 01 14:30:00 WAT 2022",), ("Sun Jan 02 00:00:00 WAT 2022",), ("",),
                                (None,), ("2022-01-01",), ("Mon Feb 30 00:00:00 WAT 2022",)], "v string")
    got = [r[0] for r in df.select(parse_java_date("v")).collect()]
    assert got[:2] == [dt.datetime(2022, 1, 1, 14, 30), dt.datetime(2022, 1, 2)]
    assert got[2:] == [None, None, None, None]
    iso = [r[0] for r in df.select(parse_any_date("v")).collect()]
    assert iso[4] == dt.datetime(2022, 1, 1)


def test_calendar_parts_of_new_year_2022(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 1),)], "d date")
    r = df.select(weekday0("d"), is_weekend("d"), F.weekofyear("d"), F.quarter("d")).first()
    assert tuple(r) == (5, 1, 52, 1)


def test_status_flag(spark):
    df = spark.createDataFrame([("cancelled",), ("CANCELLED",), ("cancelled ",), (None,), ("Confirmed",)], "s string")
    assert [r[0] for r in df.select(status_flag("s")).collect()] == [1, 1, 0, 0, 0]
    assert [r[0] for r in df.select(status_flag("s", "confirmed", case_sensitive=True)).collect()] == [0, 0, 0, 0, 0]
