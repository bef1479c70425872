"""Health figures of the incoming record stream: lateness and account skew.

They size the settings the jobs depend on: how far event time lags broker
arrival decides the watermark and deduplication horizon, and how much of the
traffic the busiest accounts carry decides how much a join or total must
absorb on one key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from declinewatch.functions.event_time import parse_event_time
from declinewatch.session import parallelism

# Records whose event time is more than this many seconds before their
# arrival count as late.
LATE_AFTER_SECONDS = 60

# Fewest buckets a hot-account ranking is split into before the per-hour
# ranking; a larger cluster uses two buckets per task slot.
MIN_RANK_BUCKETS = 64


def _lag_by_minute(decoded: DataFrame) -> DataFrame:
    """Each record's arrival minute and its arrival minus event time in seconds."""
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(parse_event_time(F.col("time")))) / F.lit(1_000_000.0)
    minute = F.date_format(F.date_trunc("minute", F.col("timestamp")), "yyyy-MM-dd HH:mm:ss")
    return decoded.select(minute.alias("arrival_minute"), lag.alias("lag"))


def arrival_lag(decoded: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per arrival minute: records, records with a valid event time, late ones, largest lag.

    ``decoded`` holds one row per record with the broker ``timestamp`` and the
    event-time text ``time``.  The lag is arrival minus event time in seconds
    (negative when the event claims a later time than its arrival).
    """
    return (
        _lag_by_minute(decoded)
        .groupBy("arrival_minute")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("lag").alias("timed_records"),
            F.count(F.when(F.col("lag") > F.lit(late_after_seconds), 1)).alias("late_records"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def arrival_lag_quantiles(decoded: DataFrame) -> DataFrame:
    """Per arrival minute with any valid event time: the number of lags, their median and 99th percentile.

    The quantiles are approximate: off by at most one rank in ten thousand.
    """
    quantile = lambda q: F.percentile_approx("lag", q, 10_000)
    return (
        _lag_by_minute(decoded)
        .where(F.col("lag").isNotNull())
        .groupBy("arrival_minute")
        .agg(F.count("lag").alias("lags"), quantile(0.5).alias("median_lag"), quantile(0.99).alias("p99_lag"))
    )


def hot_accounts(decoded: DataFrame, top: int = 5, buckets: int | None = None) -> DataFrame:
    """The ``top`` accounts by records per arrival hour, with their share of the hour.

    Ranks by records, ties broken by the lower account number.  Records
    without an account number count in the hour's total but are not ranked.
    The ranking runs in two steps so that no task ranks every account of an
    hour: accounts are ranked within hash buckets first, and only each
    bucket's leaders are ranked per hour.  That is exact, because every
    account lies in one bucket and an hour's leaders lead their buckets.  The
    per-hour step ranks at most ``buckets * top`` rows.
    """
    if buckets is None:
        buckets = max(MIN_RANK_BUCKETS, 2 * parallelism(decoded.sparkSession))
    hour = F.date_format(F.date_trunc("hour", F.col("timestamp")), "yyyy-MM-dd HH:mm:ss").alias("arrival_hour")
    per_account = decoded.groupBy(hour, F.col("account_no")).agg(F.count(F.lit(1)).alias("records"))
    per_hour = per_account.groupBy("arrival_hour").agg(F.sum("records").alias("hour_records"))
    order = [F.col("records").desc(), F.col("account_no").asc()]
    ranked = per_account.where(F.col("account_no").isNotNull()).withColumn(
        "bucket", F.pmod(F.xxhash64("account_no"), F.lit(buckets))
    )
    leaders = ranked.withColumn(
        "r", F.row_number().over(Window.partitionBy("arrival_hour", "bucket").orderBy(*order))
    ).where(F.col("r") <= top)
    best = leaders.withColumn("rank", F.row_number().over(Window.partitionBy("arrival_hour").orderBy(*order))).where(
        F.col("rank") <= top
    )
    return best.join(per_hour, "arrival_hour").select(
        "arrival_hour",
        F.col("rank").cast("int").alias("rank"),
        "account_no",
        "records",
        (F.col("records") / F.col("hour_records")).alias("share"),
    )


def heavy_accounts(decoded: DataFrame, share: float) -> DataFrame:
    """Accounts holding at least ``share`` of all records (column ``account_no``).

    At most ``1 / share`` accounts can qualify, which bounds the result; it is
    the list a salted join spreads (see :func:`declinewatch.operators.enrich.attach_customer`).
    The record total is taken with one count.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    threshold = max(1, math.ceil(decoded.count() * share))
    counts = decoded.where(F.col("account_no").isNotNull()).groupBy("account_no").agg(F.count(F.lit(1)).alias("records"))
    return counts.where(F.col("records") >= F.lit(threshold)).select("account_no")


def longest_silences(records: DataFrame) -> DataFrame:
    """Per topic and partition the longest time without a record, and what other partitions got meanwhile.

    ``records`` has topic, partition, offset and timestamp; a record counts once.
    A recording lasts from a topic's first record to its last, so a partition
    that starts late or stops early was silent until or since.  Of equally long
    silences the first counts.  Returns silence_start, silence_end,
    silence_seconds and other_records (strictly between the two).

    Gaps are sought within every clock minute and then between minutes, so that a
    busy partition spreads over its minutes.
    """
    minute = 60_000_000
    slot = lambda at: at - F.pmod(at, F.lit(minute))
    times = (
        records.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("at"))
        .distinct()
        .groupBy("topic", "partition", "at")
        .agg(F.count("*").alias("n"))
    )
    ends = times.groupBy("topic").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    partitions = times.select("topic", "partition").distinct().join(ends, "topic")
    bounds = partitions.select("topic", "partition", F.explode(F.array("first", "last")).alias("at"))
    moments = times.select("topic", "partition", "at").union(bounds).distinct().withColumn("slot", slot(F.col("at")))

    own = Window.partitionBy("topic", "partition")
    gap = lambda end, start: F.struct((end - start).alias("length"), (-start).alias("ago"))
    within = F.lag("at").over(Window.partitionBy("topic", "partition", "slot").orderBy("at"))
    longest = (
        moments.withColumn("gap", gap(F.col("at"), F.coalesce(within, F.col("at"))))
        .groupBy("topic", "partition", "slot")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap"))
        .withColumn("before", F.coalesce(F.lag("last").over(own.orderBy("slot")), F.col("first")))
        .groupBy("topic", "partition")
        .agg(F.max(F.greatest("gap", gap(F.col("first"), F.col("before")))).alias("gap"))
        .select("topic", "partition", (-F.col("gap.ago")).alias("start"), (F.col("gap.length") - F.col("gap.ago")).alias("end"))
    )
    covered = F.sequence(slot(F.col("start")), slot(F.col("end")), F.lit(minute))
    meanwhile = (
        longest.withColumn("slot", F.explode(covered))
        .join(times.groupBy("topic", "at").agg(F.sum("n").alias("n")).withColumn("slot", slot(F.col("at"))), ["topic", "slot"])
        .where((F.col("at") > F.col("start")) & (F.col("at") < F.col("end")))
        .groupBy("topic", "partition")
        .agg(F.sum("n").alias("other_records"))
    )
    return longest.join(meanwhile, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        F.timestamp_micros("start").alias("silence_start"),
        F.timestamp_micros("end").alias("silence_end"),
        ((F.col("end") - F.col("start")) / 1_000_000).alias("silence_seconds"),
        F.coalesce("other_records", F.lit(0)).alias("other_records"),
    )
