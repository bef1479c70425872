"""How often and how soon a card works again after a decline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from declinewatch.functions.event_time import parse_event_time
from declinewatch.operators.enrich import attach_reason


def recovered_declines(decoded: DataFrame, reasons: DataFrame, minutes: int = 60) -> DataFrame:
    """Per decline reason: declines, those recovered, the amount lost and the mean wait in seconds.

    A decline is recovered by the first later approval of its card, at most
    ``minutes`` after it.  Records without a card or a valid event time, and other
    statuses, are left out; a null reason is a group of its own.

    Declines look for approvals within one clock slot of that length and the next,
    so the records of a busy card spread over its slots.
    """
    span = minutes * 60_000_000
    status = F.lower(F.trim("status"))
    at = F.unix_micros(parse_event_time(F.col("time")))
    used = decoded.where(status.isin("declined", "approved") & F.col("card_no").isNotNull()).select(
        "card_no", "decline_code", "amount", (status == "approved").alias("works"), at.alias("at")
    )
    own = F.col("at") - F.pmod("at", F.lit(span))
    slots = F.when(F.col("works"), F.array(own, own - span)).otherwise(F.array(own))
    later = Window.partitionBy("card_no", "slot").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    wait = F.min(F.when(F.col("works"), F.col("at"))).over(later) - F.col("at")
    declines = (
        used.where("at is not null")
        .withColumn("slot", F.explode(slots))
        .withColumn("wait", wait)
        .where("not works")
        .select("decline_code", "amount", F.when(F.col("wait") <= span, F.col("wait")).alias("wait"))
    )
    return (
        attach_reason(declines, reasons)
        .groupBy("decline_reason")
        .agg(
            F.count("*").alias("declines"),
            F.count("wait").alias("recovered"),
            F.sum(F.when(F.col("wait").isNull(), F.col("amount"))).alias("lost_amount"),
            (F.avg("wait") / 1_000_000).alias("mean_wait"),
        )
    )
