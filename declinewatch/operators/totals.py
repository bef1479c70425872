"""Sums over sliding event-time windows and per decline code.

Windows are ``window_length`` long and slide by ``slide`` (default 1 second),
aligned to the epoch and half-open.  With a 2-second window each row lies in two
windows, so window totals must not be added together.  A row whose event time
is not a valid time is in no window.

Sums are plain grouped sums: a null key is its own group, null amounts are
skipped and an all-null group sums to null.  There is no status filter.  Spark
plans them as a partial aggregate before the shuffle and a final one after it,
so a hot key costs one row per map task, not one per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from declinewatch.functions.event_time import parse_event_time, window_text

DEFAULT_WINDOW = "2 seconds"
DEFAULT_SLIDE = "1 second"


def with_event_time(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Adds ``event_time``, the parsed UTC timestamp of ``time_col``."""
    return df.withColumn("event_time", parse_event_time(F.col(time_col)))


def assign_windows(
    df: DataFrame, window_length: str = DEFAULT_WINDOW, slide: str = DEFAULT_SLIDE, time_col: str = "time"
) -> DataFrame:
    """One row per (row, window containing its event time), with ``window`` added.

    Rows with a null event time yield no row.
    """
    # The window expansion keeps a row only in windows holding its time, so a
    # null time falls out there; an explicit filter would instead be pushed
    # below the shuffle and make the scan tasks decode every record again.
    return with_event_time(df, time_col).withColumn("window", F.window("event_time", window_length, slide))


def window_bounds(window_col: str = "window") -> list:
    """``start_time`` and ``end_time`` text columns of a window struct."""
    return [
        window_text(F.col(f"{window_col}.start")).alias("start_time"),
        window_text(F.col(f"{window_col}.end")).alias("end_time"),
    ]


def windowed_sum(
    df: DataFrame,
    group: str,
    window_length: str = DEFAULT_WINDOW,
    slide: str = DEFAULT_SLIDE,
    with_count: bool = False,
    watermark: str | None = None,
) -> DataFrame:
    """Total ``amount`` per window and ``group``; optionally the row count too.

    Returns start_time, end_time, the group column, [declines,] amount.  On a
    stream, ``watermark`` (for example ``"10 seconds"``) lets Spark drop rows
    that arrive later than that behind the newest event time and release
    finished windows; without it every window stays open.
    """
    # Already parsed upstream when a stream carries its watermark on it.  Rows
    # with a null event time fall out in the window expansion.
    timed = df if "event_time" in df.columns else with_event_time(df)
    if watermark is not None:
        timed = timed.withWatermark("event_time", watermark)
    aggs = [F.count(F.lit(1)).alias("declines")] if with_count else []
    aggs.append(F.sum("amount").alias("amount"))
    grouped = timed.groupBy(F.window("event_time", window_length, slide).alias("window"), F.col(group)).agg(*aggs)
    return grouped.select(*window_bounds(), group, *[a for a in (["declines"] if with_count else [])], "amount")


def amount_by_account_type(enriched: DataFrame, window_length: str = DEFAULT_WINDOW, **kw) -> DataFrame:
    """Declined amount per sliding window and customer account type."""
    return windowed_sum(enriched, "account_type", window_length, **kw)


def amount_by_decline_reason(enriched: DataFrame, window_length: str = DEFAULT_WINDOW, **kw) -> DataFrame:
    """Declined amount per sliding window and decline reason text (codes sharing a reason merge)."""
    return windowed_sum(enriched, "decline_reason", window_length, **kw)


def declines_by_code_windowed(enriched: DataFrame, window_length: str = DEFAULT_WINDOW, **kw) -> DataFrame:
    """Row count and amount per sliding window and decline code."""
    return windowed_sum(enriched, "decline_code", window_length, with_count=True, **kw)


def declines_by_code(enriched: DataFrame) -> DataFrame:
    """Row count and amount per decline code over the whole input."""
    return enriched.groupBy("decline_code").agg(
        F.count(F.lit(1)).alias("declines"), F.sum("amount").alias("amount")
    )
