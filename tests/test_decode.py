"""Decoding of broker record values."""

from __future__ import annotations

import math

import pytest
from declinewatch.functions.decode import decode_records
from helpers import broker_rows, tx_json


def decode(spark, values):
    from declinewatch.schemas import BROKER_RECORD

    df = spark.createDataFrame(broker_rows(values), BROKER_RECORD)
    out = decode_records(df, keep=("offset",), with_value=True).orderBy("offset").collect()
    return [r.asDict() for r in out]


def test_two_messages(spark):
    rows = decode(
        spark,
        [
            tx_json(1234, 1111, 100.0, "declined", 1, 32, "2023-10-01 21:31:22"),
            tx_json(3422, 2222, 500.0, "declined", 2, 52, "2023-10-01 21:31:23"),
        ],
    )
    assert len(rows) == 2
    assert rows[0]["card_no"] == 1234 and rows[0]["amount"] == 100.0
    assert rows[1]["status"] == "declined" and rows[1]["time"] == "2023-10-01 21:31:23"
    assert all(r["decode_cause"] is None for r in rows)


CASES = [
    # (value, expected fields (subset), expected cause)
    ('{"card_no":1,"amount":2.5,"extra":{"nested":[1,2]}}', {"card_no": 1, "amount": 2.5}, None),
    ('{"Amount":3,"STATUS":"declined","card_no":5}', {"amount": None, "status": None, "card_no": 5}, None),
    ('{"amount":"12.50","decline_code":102}', {"amount": None, "decline_code": 102}, "bad_field"),
    ('{"decline_code":"102","amount":1}', {"decline_code": None, "amount": 1.0}, "bad_field"),
    ('{"card_no":123456789012345678901234,"account_no":7}', {"card_no": None, "account_no": 7}, "bad_field"),
    ('{"decline_code":2147483648}', {"decline_code": None}, "bad_field"),
    ('{"merchant_id":7.0}', {"merchant_id": None}, "bad_field"),
    ('{"status":5,"time":"2024-01-01 00:00:00"}', {"status": None, "time": "2024-01-01 00:00:00"}, "bad_field"),
    ('{"time":{"at":1}}', {"time": None}, "bad_field"),
    ('{"amount":"NaN"}', {"amount": None}, "bad_field"),
    ('{"status":" declined ","time":"x"}', {"status": " declined ", "time": "x"}, None),
    ('{"status":null,"amount":null}', {"status": None, "amount": None}, None),
    ('{\n  "card_no": 9,\n  "memo": "caf\\u00e9"\n}', {"card_no": 9}, None),
    ('{"card_no":1', {"card_no": None}, "not_json"),
    ('{"card_no":1} trailing', {"card_no": None}, "not_json"),
    ('{"card_no":1}  \n', {"card_no": 1}, None),
    ("card_no=1;amount=2", {"card_no": None}, "not_json"),
    ('[{"card_no":1}]', {"card_no": None}, "not_object"),
    ("null", {"card_no": None}, "not_object"),
    ("42", {"card_no": None}, "not_object"),
    ("", {"card_no": None}, "empty"),
    ("  \n ", {"card_no": None}, "empty"),
    (None, {"card_no": None}, "null_value"),
]


@pytest.mark.parametrize("value,fields,cause", CASES)
def test_malformed_and_odd_values(spark, value, fields, cause):
    (row,) = decode(spark, [value])
    for name, want in fields.items():
        got = row[name]
        if isinstance(want, float):
            assert got is not None and math.isclose(got, want)
        else:
            assert got == want, (name, got, want)
    assert row["decode_cause"] == cause
    assert row["value"] == (value if cause is not None else None)


def test_one_row_per_record_and_nothing_dropped(spark):
    values = [tx_json(1, 2, 3.0, "declined", 101, 1, "t"), None, "", "[1]", "{bad"]
    rows = decode(spark, values)
    assert [r["offset"] for r in rows] == list(range(len(values)))


def test_same_schema_on_bad_rows(spark):
    rows = decode(spark, [None])
    assert set(rows[0]) >= {"card_no", "account_no", "amount", "status", "decline_code", "merchant_id", "time"}
    assert all(rows[0][k] is None for k in ("card_no", "account_no", "amount", "status", "time"))


def test_no_python_udf_in_plan(spark):
    from declinewatch.schemas import BROKER_RECORD

    df = spark.createDataFrame(broker_rows(["{}"]), BROKER_RECORD)
    plan = decode_records(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize(
    ("value", "cause", "card"),
    [
        # Deliberately broken values, made up for the test.
        ('{"card_no":1}{"card_no":2}', "not_json", None),
        ('{"card_no":1}}', "not_json", None),
        ("{'card_no':1}", "not_json", None),
        ("12 34", "not_json", None),
        ("[1] 2]", "not_json", None),
        ('1,"end of value"] x', "not_json", None),
        ("[1]", "not_object", None),
        (' \n{"card_no":1} ', None, 1),
        ('{"card_no":1,"amount":"x","memo":1,"memo":2}', "bad_field", 1),
    ],
)
def test_only_complete_json_values_are_decoded(spark, value, cause, card):
    records = spark.createDataFrame([("t", 0, 0, bytearray(value.encode()))], "topic string, partition int, offset long, value binary")
    row = decode_records(records).first()
    assert (row.decode_cause, row.card_no) == (cause, card)


def test_plain_objects_are_parsed_once(spark, monkeypatch):
    from declinewatch.functions import decode as module
    from pyspark.sql import functions as F

    monkeypatch.setattr(module, "is_complete_json", lambda text: F.raise_error(F.concat(F.lit("parsed again: "), text)).cast("boolean"))
    (row,) = decode(spark, [tx_json(1234, 1111, 100.0, "declined", 1, 32, "2023-10-01 21:31:22")])
    assert row["card_no"] == 1234 and row["decode_cause"] is None


def test_only_one_whole_object_counts(spark):
    # Made-up values that end with their first closing brace, or seem to.
    broken = ['null }', '"" }', '[{"card_no":1}', '{"x":[1,2}', '{"status":"x}', '{"card_no":1}{"card_no":2}', '{"card_no":1}}', "}"]
    assert [r["decode_cause"] for r in decode(spark, broken)] == ["not_json"] * len(broken)
    (row,) = decode(spark, ['{"card_no":1,"status":"}"}'])
    assert (row["card_no"], row["status"], row["decode_cause"]) == (1, "}", None)


def test_text_of_bad_records_does_not_repeat_the_checks(spark):
    """The cause of a record is worked out once, and decides whether its text is kept."""
    values = [None, b"", b"nonsense", b"[1]", b'{"amount": "x"}', b'{"amount": 1.5}']
    records = spark.createDataFrame([(n, v) for n, v in enumerate(values)], "offset long, value binary")
    decoded = decode_records(records, ("offset",), with_value=True)
    kept = {r["offset"]: (r["decode_cause"], r["value"]) for r in decoded.collect()}
    assert kept == {
        0: ("null_value", None), 1: ("empty", ""), 2: ("not_json", "nonsense"), 3: ("not_object", "[1]"), 4: ("bad_field", '{"amount": "x"}'), 5: (None, None)
    }
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count(r"^\s*$") == 1  # the check for blank text
