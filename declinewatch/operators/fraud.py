"""Signs of fraud that no single card shows: cards tried at one merchant, accounts that share cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from declinewatch.functions.event_time import parse_event_time
from declinewatch.operators.alerts import is_declined
from declinewatch.operators.components import connected_components


def card_testing(decoded: DataFrame, minutes: int = 10, least: int = 5) -> DataFrame:
    """Per merchant the ``minutes`` in which most different cards were declined, if at least ``least``.

    A stretch starts with a decline of the merchant and ends before ``minutes``
    have passed; of equally full ones the first counts.  Returns merchant_id,
    start_time, cards, declines and amount.

    A decline is the first of its card in just those stretches that start after
    the card's decline before it, so the cards of all stretches are running sums
    over such starts and ends; no set of cards is ever held.  The sums run within
    one clock slot of a stretch's length, so a busy merchant spreads over its slots.
    """
    length = minutes * 60_000_000
    at = F.unix_micros(parse_event_time(F.col("time")))
    used = (
        decoded.where(is_declined() & F.col("card_no").isNotNull() & F.col("merchant_id").isNotNull())
        .select("merchant_id", "card_no", "amount", at.alias("at"))
        .where(F.col("at").isNotNull())
        .withColumn("own_slot", F.col("at") - F.pmod("at", F.lit(length)))
        # A stretch reaches into the slot after the one it starts in.
        .withColumn("slot", F.explode(F.array(F.col("own_slot"), F.col("own_slot") - length)))
    )
    before = F.lag("at").over(Window.partitionBy("merchant_id", "slot", "card_no").orderBy("at"))
    opens = F.greatest(F.coalesce(before, F.col("at") - length), F.col("at") - length) + 1
    starts = F.col("own_slot") == F.col("slot")
    change = lambda at, cards, start: F.struct(at.alias("at"), F.lit(cards).alias("change"), start.alias("starts"))
    changes = F.array(
        change(F.col("opens"), 1, F.lit(False)), change(F.col("at") + 1, -1, F.lit(False)), change(F.col("at"), 0, starts)
    )
    running = F.sum("change").over(Window.partitionBy("merchant_id", "slot").orderBy("at"))
    fullest = (
        used.withColumn("opens", opens)
        .select("merchant_id", "slot", F.inline(changes))
        .withColumn("cards", running)
        .where("starts")
        .groupBy("merchant_id")
        .agg(F.max(F.struct("cards", (-F.col("at")).alias("ago"), "slot")).alias("best"))
        .where(F.col("best.cards") >= least)
        .select("merchant_id", "best.cards", (-F.col("best.ago")).alias("start"), "best.slot")
    )
    within = (F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + length)
    return (
        used.join(fullest, ["merchant_id", "slot"])
        .where(within)
        .groupBy("merchant_id", F.timestamp_micros("start").alias("start_time"), "cards")
        .agg(F.count("*").alias("declines"), F.sum("amount").alias("amount"))
    )


def account_rings(pairs: DataFrame) -> DataFrame:
    """Accounts tied together by shared cards, directly or over others.

    ``pairs`` has account_no and card_no, in any order and number; nulls tie
    nothing.  Returns, for each account tied to another, the smallest account of
    its ring as group_id and the ring's accounts and cards.
    """
    known = pairs.where("account_no is not null and card_no is not null").select("account_no", "card_no").distinct()
    # All accounts of a card are tied to its first one, so a card of many accounts makes as many ties.
    firsts = known.groupBy("card_no").agg(F.min("account_no").alias("a"), F.max("account_no").alias("last")).where("a < last")
    ties = known.join(firsts, "card_no").select("a", F.col("account_no").alias("b"))
    rings = connected_components(ties).toDF("account_no", "group_id")
    accounts = rings.groupBy("group_id").agg(F.count("*").alias("accounts"))
    # A card belongs to one ring only, so each ring's different cards are counted after a plain distinct.
    cards = known.join(rings, "account_no").select("group_id", "card_no").distinct().groupBy("group_id").agg(F.count("*").alias("cards"))
    return rings.join(accounts, "group_id").join(cards, "group_id").select("account_no", "group_id", "accounts", "cards")
