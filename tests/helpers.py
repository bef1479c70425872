"""Small input tables built by the tests themselves."""

from __future__ import annotations

import json
import os
import re
import subprocess
import sys
import tempfile
import textwrap

from declinewatch.schemas import BROKER_RECORD, CUSTOMER, RULE

TOPIC = "card-declines"


def broker_rows(values, start_offset: int = 0, partition: int = 0):
    """Broker records carrying ``values`` (text or None) at consecutive offsets."""
    import datetime as dt

    base = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = []
    for i, v in enumerate(values):
        rows.append(
            (
                None,
                None if v is None else v.encode("utf-8"),
                TOPIC,
                partition,
                start_offset + i,
                base + dt.timedelta(seconds=i),
                0,
            )
        )
    return rows


def tx_json(card_no, account_no, amount, status, decline_code, merchant_id, time) -> str:
    return json.dumps(
        {
            "card_no": card_no,
            "account_no": account_no,
            "amount": amount,
            "status": status,
            "decline_code": decline_code,
            "merchant_id": merchant_id,
            "time": time,
        }
    )


def customer_rows():
    """Customer rows that between them need every clause of the customer lookup."""

    def row(id, account_type, card_no, account_no, name="Made-up Name", email="someone@example.com"):
        return (id, name, None, email, account_type, card_no, account_no)

    return [
        # A fleet whose second card brought a second row: the later row speaks for the account.
        row(40, "corporate", 5500_0001, 880),
        row(58, "corporate", 5500_0002, 880, name="Fleet, second card"),
        # A later row outside the domain leaves the account to the earlier one.
        row(41, "VIP", 5500_0003, 881),
        row(59, "vip", 5500_0004, 881),
        # The type of an account may change with a new row.
        row(42, "VIP", 5500_0005, 882),
        row(57, "retail", 5500_0005, 882),
        # Blank-padded and missing types leave the account unknown.
        row(43, " corporate", 5500_0006, 883),
        row(44, None, 5500_0007, 883),
        # A row without an account can never be looked up; one without a card or name can.
        row(45, "retail", 5500_0008, None),
        row(46, "retail", None, 884, name=None, email=None),
    ]


def rule_rows():
    """Rule rows that between them need every clause of the routing and reason lookups."""

    def row(rule_id, account_type, target, code, reason):
        return (rule_id, "made up for the tests", account_type, target, code, reason)

    return [
        # One code, two destinations by account type, none for VIP.
        row(70, "retail", "kafka", 31, "card expired"),
        row(71, "corporate", "console", 31, "card expired"),
        # A later rule changes both the destination and, for every type, the reason.
        row(72, "retail", "kafka", 32, "over limit"),
        row(73, "VIP", "mysql", 32, "over limit"),
        row(79, "retail", "mysql", 32, "over daily limit"),
        # Another code with the same reason: reason totals merge the two.
        row(74, "VIP", "kafka", 33, "card expired"),
        # A route without a reason.
        row(75, "corporate", "kafka", 34, None),
        # Outside the domains: each fails on its first bad field.
        row(76, "Retail", "Kafka", 35, "wrong type and target"),
        row(77, "VIP", "mysql ", 31, "padded target"),
        row(78, "VIP", None, 31, "no target"),
        row(80, None, "kafka", 31, "no type"),
        row(81, "retail", "kafka", None, "no code"),
    ]


def write_tables(spark, folder: str, records, customers=None, rules=None) -> str:
    """Write the three input tables under ``folder`` as the jobs expect them."""
    spark.createDataFrame(records, BROKER_RECORD).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "decline_messages.parquet")
    )
    spark.createDataFrame(customers if customers is not None else customer_rows(), CUSTOMER).coalesce(
        1
    ).write.mode("overwrite").parquet(os.path.join(folder, "customer_accounts.parquet"))
    spark.createDataFrame(rules if rules is not None else rule_rows(), RULE).coalesce(1).write.mode(
        "overwrite"
    ).parquet(os.path.join(folder, "decline_rules.parquet"))
    return folder


def console_of(code: str) -> tuple[str, list[tuple[str, dict]]]:
    """What a local session of its own prints while it runs ``code``: the driver's output, and (title, row) per printed row."""
    start = """
        import json
        from pyspark.sql import SparkSession
        settings = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", "spark.sql.shuffle.partitions": "4"}
        spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
        """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    with tempfile.TemporaryDirectory() as folder:
        env = os.environ | {"PYTHONPATH": root, "PYTHONDONTWRITEBYTECODE": "1"}
        script = textwrap.dedent(start) + textwrap.dedent(code) + "\nspark.stop()\n"
        ran = subprocess.run([sys.executable, "-c", script], cwd=folder, env=env, capture_output=True, text=True, timeout=600)
    assert ran.returncode == 0, ran.stderr[-3000:]
    found = [re.fullmatch(r"(.*batch \d+) (\{.*\})", line) for line in ran.stderr.splitlines()]
    return ran.stdout.strip(), [(m[1], json.loads(m[2])) for m in found if m]
