"""A hot account does not land in one join task."""

from __future__ import annotations

from pyspark.sql import functions as F

from declinewatch.operators.enrich import attach_customer

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.shuffle.partitions": "16",
}


def test_hot_account_partition_is_split(spark):
    """One account holds a third of the records; the customer table is too large
    to broadcast.  Adaptive execution splits the hot partition of the join."""
    saved = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        tx = spark.range(3_000_000).select(
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 100_000 + 2).alias("account_no"),
            (F.col("id") * 0.5).alias("amount"),
        )
        customers = spark.range(100_002).select(
            F.col("id").alias("id"), F.lit("n").alias("name"), F.lit("p").alias("phone"), F.lit("e").alias("email"),
            F.lit("retail").alias("account_type"), F.col("id").alias("card_no"), F.col("id").alias("account_no"),
        )
        joined = attach_customer(tx, customers)
        total = joined.agg(
            F.count(F.lit(1)).alias("n"), F.count("customer_id").alias("matched"), F.sum("amount").alias("amount")
        )
        (row,) = total.collect()
        plan = total._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert row["n"] == 3_000_000 and row["matched"] == 3_000_000
    assert "skew=true" in plan
