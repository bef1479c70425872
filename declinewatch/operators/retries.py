"""Records that a producer sent again because no acknowledgement came in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from declinewatch.schemas import RECORD_ID


def with_retry_mark(records: DataFrame, seconds: float = 10) -> DataFrame:
    """Each broker record once, with ``is_retry``: whether an equal one came at most ``seconds`` before it.

    Equal are records of one topic with the same key and value, byte for byte,
    in any partition; the one before may be a retry itself.  Records without a
    value are never retries.  Of equal arrival times the lower partition and
    offset came first.

    Equal records that arrive within one clock slot of that length are all
    retries but the first, so only one row per slot is put in order, however
    often a message was repeated.
    """
    span = int(seconds * 1_000_000)
    at = F.unix_micros("timestamp")
    message = ["topic", "key", "digest"]
    slots = (
        records.where("value is not null")
        .select(*RECORD_ID, "key", F.sha2("value", 256).alias("digest"), at.alias("at"))
        .groupBy(*message, (F.col("at") - F.pmod("at", F.lit(span))).alias("slot"))
        .agg(F.min(F.struct("at", "partition", "offset")).alias("first"), F.max("at").alias("last"))
    )
    since = F.col("first.at") - F.lag("last").over(Window.partitionBy(*message).orderBy("slot"))
    firsts = slots.withColumn("since", since).where(F.col("since").isNull() | (F.col("since") > span))
    sent = firsts.select("topic", "first.partition", "first.offset", F.lit(False).alias("again"))
    marked = records.dropDuplicates(list(RECORD_ID)).join(sent, list(RECORD_ID), "left")
    is_retry = F.col("value").isNotNull() & F.coalesce("again", F.lit(True))
    return marked.select(*[records[c] for c in records.columns], is_retry.alias("is_retry"))
