"""Event-time parsing against a plain Python parser on generated texts."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from declinewatch.functions.event_time import parse_event_time
from declinewatch.session import configure

_SHAPE = re.compile(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def reference_micros(text):
    """Microseconds since the epoch of a valid event-time text, else None."""
    if text is None:
        return None
    m = _SHAPE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        when = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if minutes >= 60 or hours * 60 + minutes > 18 * 60:
            return None
        offset = dt.timedelta(hours=hours, minutes=minutes) * (1 if zone[0] == "+" else -1)
    utc = when.replace(tzinfo=dt.timezone.utc) - offset
    return (utc - EPOCH) // dt.timedelta(microseconds=1)


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


generated = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
    st.integers(1900, 2100).map(str),
    two(0, 13),
    two(0, 32),
    st.sampled_from([" ", "T", "t", "_"]),
    two(0, 25),
    two(0, 61),
    two(0, 61),
    st.one_of(st.just(""), st.integers(1, 10).flatmap(lambda n: st.text("0123456789", min_size=n, max_size=n)).map(lambda f: "." + f)),
    st.one_of(st.just(""), st.just("Z"), st.builds(lambda sign, hh, mm: f"{sign}{hh}:{mm}", st.sampled_from("+-"), two(0, 19), two(0, 61)), st.just(" UTC")),
)
texts = st.one_of(generated, st.sampled_from(["", "n/a", "yesterday", "1709514123", "04/03/2024 01:02:03", None]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(texts, min_size=30, max_size=80))
def test_event_time_matches_reference(spark, values):
    configure(spark)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r["i"]: r["us"] for r in df.select("i", F.unix_micros(parse_event_time(F.col("t"))).alias("us")).collect()}
    for i, text in enumerate(values):
        assert got[i] == reference_micros(text), text
