"""Window totals against a brute-force Python version on generated rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from declinewatch.operators import totals
from declinewatch.session import configure

BASE = dt.datetime(2024, 3, 4, 1, 0, 0)


def brute_force(rows, length):
    sums, seen = defaultdict(float), {}
    for group, amount, micros in rows:
        if micros is None:
            continue
        second = BASE + dt.timedelta(microseconds=micros)
        floor = second.replace(microsecond=0)
        for back in range(length):
            start = floor - dt.timedelta(seconds=back)
            key = (start.strftime("%Y-%m-%d %H:%M:%S"), group)
            seen.setdefault(key, False)
            if amount is not None:
                sums[key] += amount
                seen[key] = True
    return {k: (sums[k] if seen[k] else None) for k in seen}


rows = st.lists(
    st.tuples(
        st.sampled_from(["retail", "VIP", None]),
        st.one_of(st.none(), st.floats(-1000, 1000, allow_nan=False)),
        st.one_of(st.none(), st.integers(0, 8_000_000)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows, st.sampled_from([1, 2, 3]))
def test_windowed_sum_matches_brute_force(spark, data, length):
    configure(spark)

    def text(micros):
        if micros is None:
            return "junk"
        return (BASE + dt.timedelta(microseconds=micros)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")

    df = spark.createDataFrame([(g, a, text(m)) for g, a, m in data], "account_type string, amount double, time string")
    got = {(r["start_time"], r["account_type"]): r["amount"] for r in totals.windowed_sum(df, "account_type", f"{length} seconds").collect()}
    want = brute_force(data, length)
    assert set(got) == set(want)
    for k, v in want.items():
        if v is None:
            assert got[k] is None, k
        else:
            assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-6), (k, got[k], v)
