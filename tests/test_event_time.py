"""Parsing of event-time text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from declinewatch.functions.event_time import parse_event_time
from declinewatch.session import configure

UTC = dt.timezone.utc

CASES = [
    ("2024-03-04T01:02:03.456Z", dt.datetime(2024, 3, 4, 1, 2, 3, 456000)),
    ("2024-03-04 01:02:03", dt.datetime(2024, 3, 4, 1, 2, 3)),
    ("2024-03-04T01:02:03", dt.datetime(2024, 3, 4, 1, 2, 3)),
    ("2024-03-04T01:02:03.123456Z", dt.datetime(2024, 3, 4, 1, 2, 3, 123456)),
    ("2024-03-04T01:02:03.123456789Z", dt.datetime(2024, 3, 4, 1, 2, 3, 123456)),
    ("2024-03-04 01:02:03.9999999", dt.datetime(2024, 3, 4, 1, 2, 3, 999999)),
    ("2024-03-04T06:02:03+05:00", dt.datetime(2024, 3, 4, 1, 2, 3)),
    ("2024-03-03T20:02:03-05:00", dt.datetime(2024, 3, 4, 1, 2, 3)),
    ("n/a", None),
    ("", None),
    ("yesterday", None),
    ("1709514123", None),
    ("2024-13-45 99:00:00", None),
    ("2024-02-30 01:02:03", None),
    ("2024-03-04 24:00:00", None),
    ("04/03/2024 01:02:03", None),
    ("2024-03-04", None),
    ("01:02:03", None),
    (" 2024-03-04 01:02:03", None),
    ("2024-03-04 01:02:03 UTC", None),
    ("2024-03-04T01:02:03Z\n", None),
    ("2024-03-04 01:02:03\n", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", CASES)
def test_parse(spark, text, want):
    configure(spark)
    df = spark.createDataFrame([(text,)], "t string")
    (row,) = df.select(F.date_format(parse_event_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("s")).collect()
    expect = None if want is None else want.strftime("%Y-%m-%d %H:%M:%S.%f")
    assert row["s"] == expect


def test_zone_less_text_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2024-03-04 01:02:03",)], "t string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (row,) = df.select(F.unix_timestamp(parse_event_time(F.col("t"))).alias("s")).collect()
    finally:
        configure(spark)
    assert row["s"] == int(dt.datetime(2024, 3, 4, 1, 2, 3, tzinfo=UTC).timestamp())
