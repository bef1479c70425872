"""Declines that somebody should act on: bursts on a card, sudden codes, notices to customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from declinewatch.functions.event_time import parse_event_time
from declinewatch.operators import enrich as enrich_ops


def is_declined() -> Column:
    """Whether ``status`` says declined, whatever its letter case and outer spaces."""
    return F.lower(F.trim("status")) == F.lit("declined")


def decline_bursts(decoded: DataFrame, gap_minutes: int = 10, least: int = 5) -> DataFrame:
    """Runs of at least ``least`` declines of one card, none more than ``gap_minutes`` after the one before.

    Records without a card number or a valid event time belong to no burst.
    Declines in the same clock slot of one gap's length are always in one run, so
    they are summed first; only one row per card and slot is then put in order,
    however many declines a card has.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros(parse_event_time(F.col("time")))
    declined = (
        decoded.where(is_declined() & F.col("card_no").isNotNull())
        .select("card_no", "merchant_id", "amount", at.alias("at"))
        .where(F.col("at").isNotNull())
    )
    pieces = declined.groupBy("card_no", (F.col("at") - F.pmod("at", F.lit(gap))).alias("slot"), "merchant_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"), F.sum("amount").alias("amount")
    )
    in_order = Window.partitionBy("card_no").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    runs = (
        pieces.groupBy("card_no", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("begins", begins.cast("int"))
        .select("card_no", "slot", F.sum("begins").over(in_order).alias("run"))
    )
    return (
        pieces.join(runs, ["card_no", "slot"])
        .groupBy("card_no", "run")
        .agg(
            F.timestamp_micros(F.min("first")).alias("first_time"),
            F.timestamp_micros(F.max("last")).alias("last_time"),
            F.sum("n").alias("declines"),
            F.sum("amount").alias("amount"),
            F.count_distinct("merchant_id").alias("merchants"),
        )
        .where(F.col("declines") >= least)
        .drop("run")
    )


def code_spikes(decoded: DataFrame, least: int = 10, factor: int = 3, minutes: int = 60) -> DataFrame:
    """Minutes in which a decline code has ``factor`` times its share of the ``minutes`` before, or more.

    Counts by event time, whatever the status; a null code is a code of its own.
    A code needs ``least`` records in the minute, and the time before needs any.
    """
    minute = F.floor(F.unix_seconds(parse_event_time(F.col("time"))) / 60)
    by_code = (
        decoded.select("decline_code", minute.alias("minute"))
        .where(F.col("minute").isNotNull())
        .groupBy("minute", "decline_code")
        .agg(F.count("*").alias("n"))
    )
    by_minute = by_code.groupBy("minute").agg(F.sum("n").alias("all_n"))
    later = F.sequence(F.col("minute") + 1, F.col("minute") + minutes)
    earlier = by_minute.select(F.explode(later).alias("minute"), "all_n").groupBy("minute").agg(F.sum("all_n").alias("all_before"))
    own = Window.partitionBy("decline_code").orderBy("minute").rangeBetween(-minutes, -1)
    whole = lambda name: F.col(name).cast("decimal(18,0)")  # products of two counts may not fit 64 bits
    return (
        by_code.withColumn("before", F.coalesce(F.sum("n").over(own), F.lit(0)))
        .where(F.col("n") >= least)
        .join(by_minute, "minute")
        .join(earlier, "minute")
        .where(whole("n") * whole("all_before") >= (factor * F.col("before")).cast("decimal(18,0)") * whole("all_n"))
        .select(
            F.date_format(F.timestamp_seconds(F.col("minute") * 60), "yyyy-MM-dd HH:mm:ss").alias("start_time"),
            "decline_code",
            F.col("n").alias("declines"),
            (F.col("n") / F.col("all_n")).alias("share"),
            (F.col("before") / F.col("all_before")).alias("usual_share"),
        )
    )


def decline_notices(
    decoded: DataFrame, customers: DataFrame, reasons: DataFrame, hot_accounts: DataFrame | None = None
) -> DataFrame:
    """One notice per declined record whose customer and reason are known; card and account are the transaction's own."""
    known = enrich_ops.attach_customer(decoded.where(is_declined()), customers, hot_accounts)
    return (
        enrich_ops.attach_reason(known, reasons)
        .where(F.col("customer_id").isNotNull() & F.col("decline_reason").isNotNull())
        .select(
            "topic", "partition", "offset", "customer_id", "account_no", "card_no", "amount", "merchant_id", "time", "decline_reason"
        )
    )
