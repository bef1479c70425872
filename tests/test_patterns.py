"""Card testing, rings of accounts, recovered declines and retries at their limits, on records made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from declinewatch.operators import fraud, monitoring, recovery, retries
from declinewatch.schemas import BROKER_RECORD

DECODED = "card_no long, merchant_id int, amount double, status string, decline_code int, time string"
EIGHT = dt.datetime(2024, 5, 5, 8)


def at(seconds: float) -> str:
    return (EIGHT + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S.%f")


def test_a_stretch_ends_before_its_length_has_passed(spark):
    # Five cards, of which the fifth comes exactly ten minutes after the first; then a microsecond earlier.
    rows = [(card, m, 1.0, "declined", 1, at(t - (m == 2 and t == 600) * 1e-6)) for m in (1, 2) for card, t in enumerate([0, 100, 100, 599, 600])]
    # One card again and again is one card.
    rows += [(9, 3, None, "declined", 1, at(t)) for t in range(50)]
    got = fraud.card_testing(spark.createDataFrame(rows, DECODED)).collect()
    assert [tuple(r) for r in got] == [(2, EIGHT, 5, 5, 5.0)]


def test_fullest_stretch_equals_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(12), rng.randrange(3), 1.0, " Declined", 1, at(rng.randrange(4000))) for _ in range(250)]
    want = {}
    for merchant in range(3):
        own = [(dt.datetime.fromisoformat(t), card) for card, m, *_, t in rows if m == merchant]
        held = lambda s: [c for t, c in own if s <= t < s + dt.timedelta(minutes=10)]
        start = min((s for s, _ in own), key=lambda s: (-len(set(held(s))), s))
        want[merchant] = (start, len(set(held(start))), len(held(start)))
    got = fraud.card_testing(spark.createDataFrame(rows, DECODED), least=2).collect()
    assert {r.merchant_id: (r.start_time, r.cards, r.declines) for r in got} == want


def test_rings_reach_over_long_chains(spark):
    chain = [(a, 100 + a) for a in range(40)] + [(a, 101 + a) for a in range(39)]
    rows = [*chain, *chain[:5], (70, 900), (71, 900), (72, None), (None, 900), (73, 901)]
    got = {r.account_no: tuple(r)[1:] for r in fraud.account_rings(spark.createDataFrame(rows, "account_no long, card_no long")).collect()}
    assert got == {a: (0, 40, 40) for a in range(40)} | {70: (70, 2, 1), 71: (70, 2, 1)}


def test_an_approval_recovers_declines_up_to_an_hour_before_it(spark):
    rows = [
        (1, 5, 1.0, "declined", 31, at(0)),  # exactly an hour
        (1, 5, 2.0, "declined", 31, at(3600)),  # the same time is not later
        (1, 5, None, "approved", None, at(3600)),
        (2, 5, 4.0, "DECLINED ", 31, at(0)),
        (2, 5, 4.0, "approved", None, at(3600.000001)),
        (3, 5, None, "declined", 99, at(10)),
        (3, 5, 4.0, "reversed", 31, at(11)),
        (None, 5, 4.0, "declined", 31, at(0)),
    ]
    reasons = spark.createDataFrame([(31, "expired", 1)], "decline_code int, decline_reason string, rule_id int")
    got = recovery.recovered_declines(spark.createDataFrame(rows, DECODED), reasons).collect()
    assert sorted(map(tuple, got), key=str) == [("expired", 3, 1, 6.0, 3600.0), (None, 1, 0, None, None)]


def test_retries_come_within_the_span_of_an_equal_record(spark):
    def record(partition, offset, seconds, value=b"v", key=None):
        return (key and bytearray(key), value and bytearray(value), "t", partition, offset, EIGHT + dt.timedelta(seconds=seconds), 0)

    new = [record(0, 0, 0), record(0, 1, 0, key=b"k"), record(0, 2, 30.000001), record(1, 7, 0, value=b"V"), record(0, 8, 5, None), record(0, 9, 5, None)]
    again = [record(1, 0, 10), record(2, 5, 20), record(2, 6, 20)]  # each ten seconds after the last, one of them twice at once
    got = retries.with_retry_mark(spark.createDataFrame(new + again + again[:1], BROKER_RECORD)).collect()
    mark = {(r.partition, r.offset): r.is_retry for r in got}
    assert len(got) == 9 and mark == {(r[3], r[4]): r in again for r in new + again}


def test_silences_reach_to_the_ends_of_the_recording(spark):
    seconds = {0: [0, 50, 70, 130, 200], 1: [130, 190], 2: [5, 5]}
    rows = [("t", p, n, EIGHT + dt.timedelta(seconds=s)) for p, times in seconds.items() for n, s in enumerate(times)]
    rows += [rows[0], ("alone", 0, 0, EIGHT)]
    got = monitoring.longest_silences(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")).collect()
    place = lambda r: ((r.silence_start - EIGHT).total_seconds(), (r.silence_end - EIGHT).total_seconds(), r.silence_seconds, r.other_records)
    assert {(r.topic, r.partition): place(r) for r in got} == {
        ("t", 0): (130, 200, 70, 1),
        ("t", 1): (0, 130, 130, 4),
        ("t", 2): (5, 200, 195, 5),
        ("alone", 0): (0, 0, 0, 0),
    }
