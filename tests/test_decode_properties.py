"""Decoding against a brute-force Python decoder on generated messages."""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from declinewatch.functions.decode import decode_records
from declinewatch.schemas import BROKER_RECORD
from helpers import broker_rows

INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)
FIELDS = ("card_no", "account_no", "amount", "status", "decline_code", "merchant_id", "time")


def _no_constants(name):
    raise ValueError(name)


def reference_decode(text):
    """(fields, cause) by the decoding rules, written out plainly."""
    empty = dict.fromkeys(FIELDS)
    if text is None:
        return empty, "null_value"
    if text.strip(" \t\r\n\x0b\x0c") == "":
        return empty, "empty"
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return empty, "not_json"
    if not isinstance(obj, dict):
        return empty, "not_object"
    out, bad = {}, False
    for name in FIELDS:
        v = obj.get(name)
        if name in ("card_no", "account_no", "decline_code", "merchant_id"):
            lo, hi = INT64 if name in ("card_no", "account_no") else INT32
            ok = isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi
        elif name == "amount":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            v = float(v) if ok else v
        else:
            ok = isinstance(v, str)
        out[name] = v if ok else None
        bad = bad or (v is not None and not ok)
    return out, ("bad_field" if bad else None)


json_scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.integers(min_value=-1000, max_value=1000),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
)
json_values = st.one_of(json_scalars, st.lists(json_scalars, max_size=2), st.dictionaries(st.sampled_from(["a", "b"]), json_scalars, max_size=2))
field_names = st.sampled_from(FIELDS + ("Amount", "STATUS", "memo", "device"))
objects = st.dictionaries(field_names, json_values, max_size=9)
texts = st.one_of(
    objects.map(json.dumps),
    objects.map(lambda o: json.dumps(o, indent=2)),
    objects.map(lambda o: json.dumps(o)[:-1]),
    objects.map(lambda o: json.dumps(o) + " x"),
    st.lists(objects, max_size=2).map(lambda a: json.dumps(a) + " x"),
    st.lists(objects, max_size=2).map(json.dumps),
    st.sampled_from(["", "   ", "null", "42", "\"x\"", "a=b", "[1,", None]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(texts, min_size=20, max_size=60))
def test_decode_matches_brute_force(spark, values):
    df = spark.createDataFrame(broker_rows(values), BROKER_RECORD)
    got = {r["offset"]: r.asDict() for r in decode_records(df, keep=("offset",)).collect()}
    for i, text in enumerate(values):
        fields, cause = reference_decode(text)
        row = got[i]
        assert row["decode_cause"] == cause, (text, row)
        for name in FIELDS:
            want, have = fields[name], row[name]
            if isinstance(want, float):
                assert have is not None and (math.isclose(have, want, rel_tol=1e-15) or have == want), (text, name)
            else:
                assert have == want, (text, name, have, want)
