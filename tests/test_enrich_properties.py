"""Enrichment against a brute-force Python version on generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from declinewatch.operators import lookups
from declinewatch.operators.enrich import enrich
from declinewatch.schemas import CUSTOMER, ENRICHED_FIELDS, RULE, TRANSACTION

TYPES = ["retail", "VIP", "corporate", "vip", " retail", None]
TARGETS = ["kafka", "mysql", "console", "Kafka", "email", None]
ACCOUNTS = [1, 2, 3, 4, None]
CODES = [101, 102, 103, None]


def brute_force(customers, rules, txs):
    valid_c = [c for c in customers if c[6] is not None and c[4] in ("retail", "VIP", "corporate")]
    cust = {}
    for c in sorted(valid_c, key=lambda c: c[0]):
        cust[c[6]] = c
    valid_r = [r for r in rules if r[4] is not None and r[2] in ("retail", "VIP", "corporate") and r[3] in ("kafka", "mysql", "console")]
    reason, route = {}, {}
    for r in sorted(valid_r, key=lambda r: r[0]):
        reason[r[4]] = r[5]
        route[(r[2], r[4])] = r[3]
    out = []
    for card, acct, amount, status, code, merchant, time in txs:
        c = cust.get(acct) if acct is not None else None
        ctype = c[4] if c else None
        out.append(
            (
                c[0] if c else None, c[1] if c else None, ctype, c[6] if c else None, c[5] if c else None,
                c[3] if c else None, c[2] if c else None, amount, merchant, status, code,
                reason.get(code) if code is not None else None, time,
                route.get((ctype, code)) if ctype is not None and code is not None else None,
            )
        )
    return out


customer_rows = st.lists(
    st.tuples(st.sampled_from(TYPES), st.sampled_from(ACCOUNTS), st.integers(1, 9)), max_size=10
).map(lambda rows: [(i, f"name {i}", f"555{i}", f"c{i}@example.com", t, card, a) for i, (t, a, card) in enumerate(rows)])
rule_rows = st.lists(
    st.tuples(st.sampled_from(TYPES), st.sampled_from(TARGETS), st.sampled_from(CODES), st.sampled_from(["r1", "r2", None])),
    max_size=12,
).map(lambda rows: [(i, "d", t, tg, c, rs) for i, (t, tg, c, rs) in enumerate(rows)])
tx_rows = st.lists(
    st.tuples(st.sampled_from(ACCOUNTS + [9]), st.sampled_from(CODES + [999]), st.one_of(st.none(), st.floats(-10, 10))),
    min_size=1,
    max_size=15,
).map(lambda rows: [(7, a, amt, "declined", c, 1, "2024-01-01 00:00:00") for a, c, amt in rows])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(customer_rows, rule_rows, tx_rows)
def test_enrich_matches_brute_force(spark, customers, rules, txs):
    c = spark.createDataFrame(customers, CUSTOMER)
    r = spark.createDataFrame(rules, RULE)
    t = spark.createDataFrame(txs, TRANSACTION)
    got = enrich(t, lookups.customer_lookup(c), lookups.decline_reasons(r), lookups.rule_routes(r)).collect()
    want = brute_force(customers, rules, txs)
    key = lambda row: tuple((v is None, str(v)) for v in row)
    assert sorted((tuple(g[f] for f in ENRICHED_FIELDS) for g in got), key=key) == sorted(want, key=key)
