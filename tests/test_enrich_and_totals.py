"""Enrichment, routing and windowed totals on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from declinewatch.operators import lookups, totals
from declinewatch.operators.enrich import enrich
from declinewatch.schemas import CUSTOMER, ENRICHED, RULE, TRANSACTION
from declinewatch.session import configure
from helpers import customer_rows, rule_rows

# Transactions (card_no, account_no, amount, decline_code, time) and what the
# lookups make of them: (id, account_no, card_no, decline_reason, target).
CASES = {
    "old card of a fleet account": ((55000001, 880, 16.0, 31, "2024-05-05 08:00:00"), (58, 880, 55000002, "card expired", "console")),
    "card of somebody else": ((55000002, 882, 8.0, 32, "2024-05-05T08:00:00.999Z"), (57, 882, 55000005, "over daily limit", "mysql")),
    "no rule for the account type": ((55000003, 881, 4.0, 31, "2024-05-05 08:00:01"), (41, 881, 55000003, "card expired", None)),
    "another code with that reason": ((55000003, 881, 2.0, 33, "2024-05-05 08:00:01"), (41, 881, 55000003, "card expired", "kafka")),
    "rule without a reason": ((55000002, 880, 1.0, 34, "2024-05-05T10:00:02+02:00"), (58, 880, 55000002, None, "kafka")),
    "account with invalid rows only": ((55000006, 883, 32.0, 31, "2024-05-05 08:00:02"), (None, None, None, "card expired", None)),
    "no account": ((55000008, None, 64.0, 32, None), (None, None, None, "over daily limit", None)),
    "customer without a card": ((55000009, 884, None, 31, "2024-05-05 08:00:04"), (46, 884, None, "card expired", "kafka")),
    "code of a rejected rule": ((55000009, 884, 128.0, 35, "5 May, 8 am"), (46, 884, None, None, None)),
}


@pytest.fixture(scope="module")
def enriched(spark):
    configure(spark)
    rows = [(card, account, amount, "declined", code, 9, time) for (card, account, amount, code, time), _ in CASES.values()]
    tx = spark.createDataFrame(rows, TRANSACTION).withColumn("n", F.monotonically_increasing_id())
    customers = lookups.customer_lookup(spark.createDataFrame(customer_rows(), CUSTOMER))
    rules = spark.createDataFrame(rule_rows(), RULE)
    return enrich(tx, customers, lookups.decline_reasons(rules), lookups.rule_routes(rules), keep=("n",))


def test_each_transaction_finds_its_customer_reason_and_target(enriched):
    rows = enriched.orderBy("n").collect()
    got = [(r["id"], r["account_no"], r["card_no"], r["decline_reason"], r["target"]) for r in rows]
    assert dict(zip(CASES, got, strict=True)) == {name: want for name, (_, want) in CASES.items()}


def test_enriched_schema(enriched):
    assert [f.name for f in enriched.drop("n").schema.fields] == [f.name for f in ENRICHED.fields]


@pytest.mark.parametrize("group", ["account_type", "decline_reason"])
@pytest.mark.parametrize("length", [1, 2, 5])
def test_totals_equal_sums_over_each_window(enriched, group, length):
    """Windows are [start, start + length) for every whole second; null groups and null sums stay."""
    times = {"old card of a fleet account": 0, "card of somebody else": 0, "no rule for the account type": 1}
    times |= {"another code with that reason": 1, "rule without a reason": 2, "account with invalid rows only": 2}
    times |= {"customer without a card": 4}
    groups = dict(zip(CASES, (r[group] for r in enriched.orderBy("n").collect())))
    want = {}
    for start in range(1 - length, 5):
        for name, second in times.items():
            if start <= second < start + length:
                want.setdefault((start, groups[name]), []).append(CASES[name][0][2])
    want = {k: sum(x for x in v if x is not None) if any(x is not None for x in v) else None for k, v in want.items()}
    rows = totals.windowed_sum(enriched, group, f"{length} seconds").collect()
    eight = dt.datetime(2024, 5, 5, 8)
    got = {((dt.datetime.fromisoformat(r["start_time"]) - eight).total_seconds(), r[group]): r["amount"] for r in rows}
    assert got == want and len(rows) == len(want)


def test_each_amount_lies_in_two_windows(spark, enriched):
    timed = totals.with_event_time(enriched).where(F.col("event_time").isNotNull())
    want = 2 * (timed.agg(F.sum("amount")).first()[0])
    got = totals.amount_by_account_type(enriched).agg(F.sum("amount")).first()[0]
    assert got == pytest.approx(want)


def test_declines_by_code_counts_every_row(enriched):
    got = {r["decline_code"]: (r["declines"], r["amount"]) for r in totals.declines_by_code(enriched).collect()}
    assert got == {31: (4, 52.0), 32: (2, 72.0), 33: (1, 2.0), 34: (1, 1.0), 35: (1, 128.0)}


def test_salted_customer_join_equals_plain_join(spark):
    from declinewatch.operators.enrich import attach_customer

    # Two thirds of the rows on one account, some on an unknown one and some on none.
    rows = [(n, 880 if n % 3 else 882) for n in range(200)] + [(200, None), (201, 999)]
    tx = spark.createDataFrame(rows, "n long, account_no long")
    customers = lookups.customer_lookup(spark.createDataFrame(customer_rows(), CUSTOMER))
    hot = spark.createDataFrame([(880,), (999,)], "account_no long")
    plain = sorted(attach_customer(tx, customers).collect())
    salted = sorted(attach_customer(tx, customers, hot, salt_buckets=5).collect())
    assert plain == salted and len(salted) == len(rows)


def test_heavy_accounts_share(spark):
    from declinewatch.operators.monitoring import heavy_accounts

    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 30 + [(3,)] * 19 + [(None,)], "account_no long")
    assert sorted(r[0] for r in heavy_accounts(df, 0.3).collect()) == [1, 2]
    assert sorted(r[0] for r in heavy_accounts(df, 0.5).collect()) == [1]


def test_salted_join_never_broadcasts_the_records(spark):
    """Only customers too large to broadcast are salted; few records must not be broadcast to them either."""
    from declinewatch.operators.enrich import attach_customer

    tx = spark.range(3).selectExpr("id account_no", "id offset")
    fields = ("id", "name", "phone", "email", "account_type", "card_no", "account_no")
    customers = spark.range(3).selectExpr(*[f"id {name}" for name in fields])
    joined = attach_customer(tx, customers, spark.range(1).toDF("account_no")).where("customer_id is not null")
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") == 1
