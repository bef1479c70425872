"""Customer and rule lookups: validation and the latest row per key."""

from __future__ import annotations

import pytest

from declinewatch.operators import lookups
from declinewatch.schemas import CUSTOMER, RULE
from helpers import customer_rows, rule_rows


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(customer_rows(), CUSTOMER)


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(rule_rows(), RULE)


def test_customer_lookup_keeps_the_latest_valid_row_per_account(customers):
    rows = lookups.customer_lookup(customers).collect()
    assert {r["account_no"]: r["id"] for r in rows} == {880: 58, 881: 41, 882: 57, 884: 46}
    assert len(rows) == 4


def test_rejected_customers_name_the_cause(customers):
    got = {r["id"]: r["reason"] for r in lookups.rejected_customers(customers).collect()}
    assert got == {59: "bad_account_type", 43: "bad_account_type", 44: "bad_account_type", 45: "null_account"}


def test_every_customer_row_is_valid_or_rejected(customers):
    valid = customers.join(lookups.rejected_customers(customers).select("id"), "id", "left_anti")
    assert lookups.customer_lookup(customers).count() == valid.select("account_no").distinct().count()


def test_routes_keep_the_latest_rule_per_type_and_code(rules):
    got = {(r["account_type"], r["decline_code"]): (r["target"], r["rule_id"]) for r in lookups.rule_routes(rules).collect()}
    assert got == {
        ("retail", 31): ("kafka", 70),
        ("corporate", 31): ("console", 71),
        ("retail", 32): ("mysql", 79),
        ("VIP", 32): ("mysql", 73),
        ("VIP", 33): ("kafka", 74),
        ("corporate", 34): ("kafka", 75),
    }


def test_reasons_keep_the_latest_rule_per_code_whatever_its_type(rules):
    got = {r["decline_code"]: (r["decline_reason"], r["rule_id"]) for r in lookups.decline_reasons(rules).collect()}
    assert got == {31: ("card expired", 71), 32: ("over daily limit", 79), 33: ("card expired", 74), 34: (None, 75)}


def test_rejected_rules_name_the_first_failing_check(rules):
    got = {r["rule_id"]: r["reason"] for r in lookups.rejected_rules(rules).collect()}
    assert got == {76: "bad_account_type", 77: "bad_target", 78: "bad_target", 80: "bad_account_type", 81: "null_code"}
