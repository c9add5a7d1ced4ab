"""Text and number parsing follow Python's str.strip/str.title and the
documented number and date formats; bad values become null."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockaudit.functions import parse, text

# Text samples made up for the test.
SAMPLES = [
    "CHILD'S T-LIGHT", "crème brûlée", "ÉCOLE MATERNELLE", "o'neill", "3D PRINT", "a1b2c3", "x y",
    "HELLO-WORLD", "  padded  ", "\tTAB\t", "　ideo　", "ALREADY Title", "mIxEd CaSe", "", "ß-STRASSE",
    "Ümlaut/ÄÖÜ", "12 PACK", "vintage (blue)", "ÇA VA", "a.b.c",
]


def test_strip_matches_python(spark):
    rows = spark.createDataFrame([(s,) for s in SAMPLES], "s string").select(
        "s", text.strip(F.col("s")).alias("got")).collect()
    for r in rows:
        assert r.got == r.s.strip(), r.s


def test_title_case_matches_python(spark):
    samples = [s for s in SAMPLES if "ß" not in s]  # Python title-cases ß as "Ss"; Java keeps it
    rows = spark.createDataFrame([(s,) for s in samples], "s string").select(
        "s", text.title_case(F.col("s")).alias("got")).collect()
    for r in rows:
        assert r.got == r.s.title(), r.s


def test_missing_text_reads_as_nan(spark):
    r = spark.createDataFrame([(None,)], "s string").select(text.normalized(F.col("s")).alias("v")).first()
    assert r.v == "nan"


@pytest.mark.parametrize("raw, expected", [
    ("12", 12.0), ("-3", -3.0), ("12.0", 12.0), (" 3", 3.0), ("1e2", 100.0), (".5", 0.5), ("+4", 4.0),
    ("abc", None), ("NaN", None), ("nan", None), ("inf", None), ("", None), (None, None), ("1,25", None),
    ("£2.10", None), ("1O", None), ("0x10", None), ("1.5d", None),
])
def test_number(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(parse.number(F.col("s")).alias("v")).first().v
    assert got == expected


@pytest.mark.parametrize("raw, expected", [
    ("12841", 12841), ("12841.0", 12841), ("1e3", 1000), ("12841.5", None), ("x", None), (None, None),
])
def test_whole_number(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(parse.whole_number(F.col("s")).alias("v")).first().v
    assert got == expected


@pytest.mark.parametrize("raw, expected", [
    ("2010-12-01 10:49:00", dt.datetime(2010, 12, 1, 10, 49)),
    ("12/1/2009 9:28", dt.datetime(2009, 12, 1, 9, 28)),
    ("10/6/2011 14:39", dt.datetime(2011, 10, 6, 14, 39)),
    ("2010-02-30 10:00:00", None), ("00/00/0000 00:00", None), ("not-a-date", None), ("#VALUE!", None),
    ("2010-12-01", None), ("2010-12-01T10:49:00", None), ("", None), (None, None),
])
def test_timestamp(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(parse.timestamp(F.col("s")).alias("v")).first().v
    assert got == expected


def test_timestamp_is_wall_time_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        r = spark.createDataFrame([("3/28/2010 1:30",)], "s string").select(
            parse.timestamp(F.col("s")).alias("ts")).select("ts", F.hour("ts").alias("h")).first()
        assert r.ts == dt.datetime(2010, 3, 28, 1, 30) and r.h == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_timestamp_matches_each_form_once(spark):
    samples = ["2010-12-01 07:40:00 Europe/Paris", "12/1/2010 8:26 UTC", "1/2/2010", "2010/1/2 8:26", "13/1/2010 8:26"]
    parsed = spark.createDataFrame([(s,) for s in samples], "s string").select(parse.timestamp(F.col("s")).alias("v"))
    assert [r.v for r in parsed.collect()] == [None] * len(samples)
    plan = parsed._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("rlike") + plan.count("regexp_") == 2
