import pytest
from pyspark.sql import functions as F

from clicklens.functions import (
    CHANNELS, channel, daypart, floor_div, is_blank, parse_decimal, parse_int, tokens, utc_date,
    utc_hour)
from clicklens.functions import calendar
from clicklens.functions.channel import channel_code


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("referrer,expected", [
    ("www.news.example", "internal"),
    ("www.news.example/facebook.html", "internal"),
    (".", "direct"),
    ("www.facebook.com", "facebook"),
    ("facebookapp", "facebook"),
    ("www.Facebook.com", "external"),
    ("search.example", "external"),
    (None, "external"),
    ("..", "external"),
])
def test_channel_rules(spark, referrer, expected):
    assert one(spark, channel(F.col("r0"), "www.news.example"), referrer, "r0 string") == expected


def test_channel_code_agrees_with_channel(spark):
    referrers = ["www.news.example", "www.news.example/facebook.html", ".", "www.facebook.com",
                 "facebookapp", "www.Facebook.com", "search.example", None, ".."]
    df = spark.createDataFrame([(r,) for r in referrers], "r string")
    rows = df.select(channel("r", "www.news.example").alias("name"),
                     channel_code("r", "www.news.example").alias("code")).collect()
    assert all(CHANNELS[r.code] == r.name for r in rows)


def test_channel_needs_site():
    with pytest.raises(ValueError):
        channel(F.col("x"), "")


@pytest.mark.parametrize("value,expected", [(0, 0), (3599, 0), (3600, 1), (-1, -1), (-3600, -1), (-3601, -2)])
def test_floor_div(spark, value, expected):
    assert one(spark, floor_div(F.col("v"), 3600), value, "v long") == expected


@pytest.mark.parametrize("hour,night,morning", [
    (0, "Night", "Morning"), (1, "Morning", "Morning"), (11, "Morning", "Morning"),
    (12, "AfterNoon", "AfterNoon"), (15, "AfterNoon", "AfterNoon"), (16, "Evening", "Evening"),
    (19, "Evening", "Evening"), (20, "Night", "Night"), (23, "Night", "Night"), (None, None, None)])
def test_daypart_rules(spark, hour, night, morning):
    assert one(spark, daypart(F.col("h")), hour, "h int") == night
    assert one(spark, daypart(F.col("h"), "Morning"), hour, "h int") == morning


def test_calendar_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1407888000,), (1407974399,), (-1,)], "ts long")
    before = df.select(utc_date("ts").cast("string"), utc_hour("ts")).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(utc_date("ts").cast("string"), utc_hour("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert [tuple(r) for r in before] == [("2014-08-13", 0), ("2014-08-13", 23), ("1969-12-31", 23)]


def test_tokens_and_blank(spark):
    row = spark.createDataFrame([("  1\tab  c \r",)], "l string").select(
        tokens("l").alias("t"), is_blank("l").alias("b")).first()
    assert row["t"] == ["1", "ab", "c"] and row["b"] is False
    assert one(spark, is_blank(F.col("l")), " \t\r", "l string") is True


@pytest.mark.parametrize("text,bits,expected", [
    ("12", 64, 12), ("+12", 64, 12), ("-7", 64, -7), ("12.5", 64, None), ("abc7", 64, None),
    ("3000000000", 32, None), ("3000000000", 64, 3000000000), ("99999999999999999999", 64, None),
    (" 5", 64, None), ("", 64, None)])
def test_parse_int(spark, text, bits, expected):
    assert one(spark, parse_int(F.col("s"), bits), text, "s string") == expected


@pytest.mark.parametrize("text,expected", [
    ("4", 4.0), ("4.0", 4.0), ("-0.5", -0.5), (".5", 0.5), ("1e3", 1000.0), ("n/a", None),
    ("1d", None), ("NaN", None), ("2024-01-05T10:00:00", None)])
def test_parse_decimal(spark, text, expected):
    assert one(spark, parse_decimal(F.col("s")), text, "s string") == expected


def test_extreme_epochs_do_not_fail(spark):
    least, greatest = -(1 << 63), (1 << 63) - 1
    rows = spark.createDataFrame([(v,) for v in (least, greatest, -1, 0, 86399)], "t long").select(
        "t", calendar.floor_div("t", 3600).alias("hours"), calendar.utc_date("t").cast("string").alias("day"),
        calendar.utc_hour("t").alias("hour")).collect()
    assert [r.hours for r in rows] == [r.t // 3600 for r in rows]
    assert [r.day for r in rows] == [None, None, "1969-12-31", "1970-01-01", "1970-01-01"]
    assert all(0 <= r.hour < 24 for r in rows)
