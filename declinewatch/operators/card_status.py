"""What a card's holder and support staff ask first: its last decline, and whether it has worked since.

Records may arrive in any order, so a late approval can end a run of declines
that were counted long ago.  What is kept is therefore one row per card and
moment, from the card's latest approval on, plus its newest decline.  Such rows
can be put together in any order and number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from declinewatch.functions.event_time import parse_event_time
from declinewatch.operators.enrich import attach_reason
from declinewatch.schemas import RECORD_ID
from declinewatch.sinks.targets import BATCH_ID

_CARD_MOMENT = ("card_no", "decline_time")


def card_moments(decoded: DataFrame) -> DataFrame:
    """Declines, whether there was an approval, and the newest decline of each card and event time.

    ``decoded`` holds each record once, with its identity and broker ``timestamp``.
    Records without a card or a valid event time, and other statuses, are left out.
    """
    status = F.lower(F.trim("status"))
    declined = F.when(status == "declined", F.struct("timestamp", *RECORD_ID, "decline_code", "merchant_id", "amount"))
    used = decoded.where(status.isin("declined", "approved") & F.col("card_no").isNotNull()).select(
        "card_no", parse_event_time(F.col("time")).alias("decline_time"), declined.alias("newest")
    )
    return (
        used.where("decline_time is not null")
        .groupBy(*_CARD_MOMENT)
        .agg(
            F.count("newest").alias("declines"),
            (F.count("*") > F.count("newest")).alias("approved"),
            F.max("newest").alias("newest"),
        )
    )


def combine_moments(moments: DataFrame) -> DataFrame:
    """One row per card and moment, without those that no later record can make count again."""
    return _standing(moments).select(*moments.columns)


def card_status(moments: DataFrame, reasons: DataFrame) -> DataFrame:
    """One row per card with a decline: the newest one, and the declines since the card last worked (0: it works again)."""
    since = F.col("last_approval").isNull() | (F.col("decline_time") > F.col("last_approval"))
    cards = (
        _standing(moments)
        .groupBy("card_no")
        .agg(
            F.max(F.when(F.col("declines") > 0, F.struct("decline_time", "newest"))).alias("last"),
            F.sum(F.when(since, F.col("declines")).otherwise(0)).alias("declines_since"),
        )
        .where("last is not null")
        .select("card_no", "last.decline_time", "last.newest.*", "declines_since")
    )
    return attach_reason(cards, reasons).select(
        "card_no", "decline_time", "decline_code", "decline_reason", "merchant_id", "amount", "declines_since"
    )


def _standing(moments: DataFrame) -> DataFrame:
    """The moments that still matter, with the card's ``last_approval``.

    Records of a busy card are added up per moment first, so that the join on the
    card meets few rows of it.
    """
    whole = moments.groupBy(*_CARD_MOMENT).agg(
        F.sum("declines").alias("declines"),
        F.max("approved").alias("approved"),
        F.max("newest").alias("newest"),
        *([F.max(BATCH_ID).alias(BATCH_ID)] if BATCH_ID in moments.columns else []),
    )
    ends = whole.groupBy(F.col("card_no").alias("_card")).agg(
        F.max(F.when(F.col("approved"), F.col("decline_time"))).alias("last_approval"),
        F.max(F.when(F.col("declines") > 0, F.col("decline_time"))).alias("_last_decline"),
    )
    current = (
        F.col("last_approval").isNull()
        | (F.col("decline_time") >= F.col("last_approval"))
        | (F.col("decline_time") == F.col("_last_decline"))
    )
    return whole.join(ends, F.col("card_no") == F.col("_card")).where(current).drop("_card", "_last_decline")
