"""Customer and rule lookups: validation, quarantine and the latest row per key.

Every lookup is key-unique, so a left join against it neither drops nor
multiplies transactions.  "Latest" is the row with the highest id (customers)
or rule_id (rules).  Invalid rows never win, even when newer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from declinewatch.schemas import ACCOUNT_TYPES, CUSTOMER_FIELDS, TARGETS

# Most rules whose lookups are broadcast to every task.  A rule lookup has at
# most one row per rule, so counting the rule table bounds its size.
MAX_BROADCAST_RULES = 100_000

NULL_ACCOUNT = "null_account"
BAD_ACCOUNT_TYPE = "bad_account_type"
NULL_CODE = "null_code"
BAD_TARGET = "bad_target"


def in_domain(col: Column, domain: Sequence[str]) -> Column:
    """True when ``col`` equals one of ``domain`` exactly; false for null."""
    return F.coalesce(col.isin(*domain), F.lit(False))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the highest ``order`` for each ``keys`` value.

    A grouped ``max_by`` over a struct of the row: partial aggregation happens
    before the shuffle, so a key with many rows sends one row per map task, and
    no group is ever collected whole.
    """
    others = [c for c in df.columns if c not in keys]
    picked = (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
        .select(*keys, "_row.*")
    )
    return picked.select(*df.columns)


def customer_check(customers: DataFrame) -> Column:
    """Rejection reason of a customer row, null for a valid one."""
    return F.when(customers["account_no"].isNull(), F.lit(NULL_ACCOUNT)).when(
        ~in_domain(customers["account_type"], ACCOUNT_TYPES), F.lit(BAD_ACCOUNT_TYPE)
    )


def rule_check(rules: DataFrame) -> Column:
    """First failing check of a rule, null for a valid one."""
    return (
        F.when(rules["decline_code"].isNull(), F.lit(NULL_CODE))
        .when(~in_domain(rules["account_type"], ACCOUNT_TYPES), F.lit(BAD_ACCOUNT_TYPE))
        .when(~in_domain(rules["target"], TARGETS), F.lit(BAD_TARGET))
    )


def customer_lookup(customers: DataFrame) -> DataFrame:
    """Latest valid customer row per account_no, seven columns unchanged."""
    valid = customers.select(*CUSTOMER_FIELDS).where(customer_check(customers).isNull())
    return latest_per_key(valid, ["account_no"], "id")


def rejected_customers(customers: DataFrame) -> DataFrame:
    """Customer rows that fail validation, with the reason."""
    return customers.select("id", "account_no", "account_type", customer_check(customers).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_rules(rules: DataFrame) -> DataFrame:
    return rules.where(rule_check(rules).isNull())


def rule_routes(rules: DataFrame) -> DataFrame:
    """Destination of the latest valid rule per (account_type, decline_code)."""
    valid = valid_rules(rules).select("account_type", "decline_code", "target", "rule_id")
    return latest_per_key(valid, ["account_type", "decline_code"], "rule_id")


def decline_reasons(rules: DataFrame) -> DataFrame:
    """Reason text of the latest valid rule per decline_code, whatever its account type."""
    valid = valid_rules(rules).select("decline_code", "decline_reason", "rule_id")
    return latest_per_key(valid, ["decline_code"], "rule_id")


def rejected_rules(rules: DataFrame) -> DataFrame:
    """Rules that fail validation, with the first failing check."""
    return rules.select(
        "rule_id", "account_type", "target", "decline_code", rule_check(rules).alias("reason")
    ).where(F.col("reason").isNotNull())


def rules_are_bounded(rules: DataFrame, max_rules: int = MAX_BROADCAST_RULES) -> bool:
    """True when the rule table holds at most ``max_rules`` rows (counts at most one more)."""
    return rules.limit(max_rules + 1).count() <= max_rules


def broadcast_when(df: DataFrame, bounded: bool) -> DataFrame:
    """``df`` marked for broadcast when its size is known to be bounded, else unchanged.

    Unmarked lookups are left to the planner, which broadcasts below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
    """
    return F.broadcast(df) if bounded else df
