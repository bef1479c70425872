"""What a change of the decline rules would do to recorded transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from declinewatch.operators.enrich import attach_reason, attach_target
from declinewatch.operators.lookups import decline_reasons, rule_routes


def changed_outcomes(transactions: DataFrame, old_rules: DataFrame, new_rules: DataFrame) -> DataFrame:
    """The (account_type, decline_code) pairs of ``transactions`` whose target or reason the new rules change.

    Transactions are counted per pair first, so that only the pairs meet the rules.
    """
    pairs = transactions.groupBy("account_type", "decline_code").agg(F.count("*").alias("records"))
    for when, rules in (("old", old_rules), ("new", new_rules)):
        pairs = attach_target(pairs, rule_routes(rules), "account_type").withColumnRenamed("target", f"{when}_target")
        pairs = attach_reason(pairs, decline_reasons(rules)).withColumnRenamed("decline_reason", f"{when}_reason")
    same = F.col("old_target").eqNullSafe(F.col("new_target")) & F.col("old_reason").eqNullSafe(F.col("new_reason"))
    return pairs.where(~same).select(
        "account_type", "decline_code", "old_target", "new_target", "old_reason", "new_reason", "records"
    )
