"""Batch queries over a folder of input tables.

Every function takes a Spark session and the folder holding
``decline_messages.parquet``, ``customer_accounts.parquet`` and
``decline_rules.parquet``, and returns a DataFrame.  Queries that deliver rows
write their outputs first and return what these hold; the others run nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from declinewatch import session
from declinewatch.functions import event_time
from declinewatch.functions.messages import enriched_messages, total_messages
from declinewatch.operators import enrich as enrich_ops
from declinewatch.operators import alerts, fraud, lookups, monitoring, recovery, retries, routing, rule_changes, totals
from declinewatch.plans.inputs import DeclineInputs
from declinewatch.schemas import ENRICHED_FIELDS, RECORD_ID, TRANSACTION_FIELDS
from declinewatch.sinks.targets import FolderTarget
from declinewatch.streaming.core import RouteTargets, read_routed, route_batch

_ID = list(RECORD_ID)

# Card looked up by transactions_for_card when the caller names none: the
# first card of the corporate fleet account.
EXAMPLE_CARD = 5100000000000000


# decoding -------------------------------------------------------------------
def decode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's JSON value as the seven typed transaction fields."""
    return DeclineInputs(spark, folder).decoded().select(*_ID, *TRANSACTION_FIELDS)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose value does not decode cleanly, with the first cause."""
    d = DeclineInputs(spark, folder).decoded(with_value=True)
    return d.where(F.col("decode_cause").isNotNull()).select(*_ID, "value", F.col("decode_cause").alias("cause"))


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's event-time text and its UTC timestamp (null when invalid)."""
    d = DeclineInputs(spark, folder).decoded()
    return d.select(*_ID, "time", event_time.parse_event_time(F.col("time")).alias("event_time"))


def transactions_for_card(spark: SparkSession, folder: str, card: int = EXAMPLE_CARD) -> DataFrame:
    """The decoded transactions whose own card number equals ``card``.

    The filter sits above the deduplication, and Spark pushes it below the
    shuffle, so only the card's records are shuffled.
    """
    d = DeclineInputs(spark, folder).decoded()
    return d.where(F.col("card_no") == F.lit(card).cast("bigint")).select(*_ID, *TRANSACTION_FIELDS)


# lookups --------------------------------------------------------------------
def load_customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid customer row per account number."""
    return DeclineInputs(spark, folder).customer_lookup


def reject_bad_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows that fail validation, with the reason."""
    return lookups.rejected_customers(DeclineInputs(spark, folder).customers)


def load_rule_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Destination of the latest valid rule per (account type, decline code)."""
    return DeclineInputs(spark, folder).routes


def load_decline_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Reason text of the latest valid rule per decline code."""
    return DeclineInputs(spark, folder).reasons


def reject_bad_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that fail validation, with the first failing check."""
    return lookups.rejected_rules(DeclineInputs(spark, folder).rules)


# single lookups -------------------------------------------------------------
def lookup_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's account number and the matching customer's id, type and card."""
    i = DeclineInputs(spark, folder)
    j = enrich_ops.attach_customer(i.decoded(), i.customer_lookup)
    return j.select(*_ID, "account_no", "customer_id", "customer_account_type", "customer_card_no")


def lookup_decline_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's decline code and its reason text."""
    i = DeclineInputs(spark, folder)
    return enrich_ops.attach_reason(i.decoded(), i.reasons).select(*_ID, "decline_code", "decline_reason")


def resolve_target(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's customer account type, decline code and the rules' destination."""
    i = DeclineInputs(spark, folder)
    j = enrich_ops.attach_customer(i.decoded(), i.customer_lookup)
    j = enrich_ops.attach_target(j, i.routes, "customer_account_type")
    return j.select(*_ID, F.col("customer_account_type").alias("account_type"), "decline_code", "target")


def unknown_account_declines(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose account matches no valid customer (a left anti join)."""
    i = DeclineInputs(spark, folder)
    d = i.decoded()
    known = i.customer_lookup.select(F.col("account_no").alias("_known"))
    missing = d.join(known, d["account_no"] == known["_known"], "left_anti")
    return missing.select(*_ID, "account_no", "amount", "decline_code", "time")


def unknown_code_declines(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose decline code has no reason text."""
    i = DeclineInputs(spark, folder)
    j = enrich_ops.attach_reason(i.decoded(), i.reasons)
    return j.where(F.col("decline_reason").isNull()).select(*_ID, "decline_code", "account_no", "amount")


# enrichment and routing -----------------------------------------------------
def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The 14 enriched fields, one row per record."""
    return DeclineInputs(spark, folder).enriched()


def route_by_target(spark: SparkSession, folder: str, targets: RouteTargets | None = None) -> DataFrame:
    """Deliver each enriched row to the output of its destination; returns what the outputs hold.

    By default each output is a folder of this run.  Delivering again to the same
    ``targets`` replaces the rows.
    """
    inputs = DeclineInputs(spark, folder)
    targets = targets or RouteTargets.folders(session.run_folder(inputs.spark, "route_by_target"))
    route_batch(inputs.enriched(), 0, targets)
    return read_routed(inputs.spark, targets)


def routed_volume_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amount per destination."""
    return routing.routed_volume(routing.with_destination(DeclineInputs(spark, folder).enriched()))


def _published(messages: DataFrame, topic: FolderTarget | None, name: str) -> DataFrame:
    """Publish ``messages`` as one batch to ``topic``, by default a folder of this run, and read them back."""
    spark = messages.sparkSession
    topic = topic or FolderTarget(session.run_folder(spark, name))
    topic.deliver(messages, 0)
    return topic.read(spark).select(*messages.columns)


def encode_enriched_messages(spark: SparkSession, folder: str, topic: FolderTarget | None = None) -> DataFrame:
    """Publish the enriched rows routed to kafka as keyed JSON messages; returns the messages."""
    routed = routing.with_destination(DeclineInputs(spark, folder).enriched())
    rows = routed.where(F.col("destination") == F.lit("kafka")).select(*ENRICHED_FIELDS)
    return _published(enriched_messages(rows), topic, "enriched_messages")


# windows and totals ---------------------------------------------------------
def assign_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each record with every 2-second window, sliding by 1 second, holding its event time."""
    d = DeclineInputs(spark, folder).decoded()
    w = totals.assign_windows(d.select(*_ID, "time"))
    return w.select(*_ID, *totals.window_bounds())


def amount_by_account_type(spark: SparkSession, folder: str) -> DataFrame:
    """Declined amount per 2-second sliding window and account type (the flagship figure)."""
    return totals.amount_by_account_type(DeclineInputs(spark, folder).enriched())


def amount_by_decline_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Declined amount per 2-second sliding window and decline reason."""
    return totals.amount_by_decline_reason(DeclineInputs(spark, folder).enriched())


def declines_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and amount per decline code."""
    return totals.declines_by_code(DeclineInputs(spark, folder).enriched())


def declines_by_code_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and amount per decline code and 2-second sliding window."""
    return totals.declines_by_code_windowed(DeclineInputs(spark, folder).enriched())


def encode_total_messages(spark: SparkSession, folder: str, topic: FolderTarget | None = None) -> DataFrame:
    """Publish the window totals per account type as keyed JSON messages, to a topic of their own; returns the messages."""
    return _published(total_messages(amount_by_account_type(spark, folder), "account_type"), topic, "total_messages")


# stream health -----------------------------------------------------------------
def arrival_lag_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival minute: records, records with a valid event time, those arriving
    more than a minute after their event time, and the largest lag in seconds."""
    return monitoring.arrival_lag(DeclineInputs(spark, folder).decoded(with_arrival=True))


def decline_hot_accounts(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The busiest accounts of each arrival hour and their share of the hour's records."""
    return monitoring.hot_accounts(DeclineInputs(spark, folder).decoded(with_arrival=True), top)


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th-percentile lag of event time behind arrival, per arrival minute."""
    return monitoring.arrival_lag_quantiles(DeclineInputs(spark, folder).decoded(with_arrival=True))


def replay_by_arrival_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each partition's longest silence in the recording, and the records other partitions got in it."""
    return monitoring.longest_silences(DeclineInputs(spark, folder).records)


# alerts and rule changes ---------------------------------------------------------
# The last rule of the old set when the caller names none: later rules in the
# table revise or extend the ones up to it.
LAST_OLD_RULE = 57


def card_decline_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Cards declined five times or more with at most ten minutes between declines."""
    return alerts.decline_bursts(DeclineInputs(spark, folder).decoded())


def decline_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes in which a decline code has at least three times its share of the hour before."""
    return alerts.code_spikes(DeclineInputs(spark, folder).decoded())


def rule_change_impact(spark: SparkSession, folder: str, last_rule: int = LAST_OLD_RULE) -> DataFrame:
    """Account types and codes that the rules after ``last_rule`` send elsewhere or give another reason."""
    i = DeclineInputs(spark, folder)
    tx = enrich_ops.attach_customer(i.decoded(), i.customer_lookup)
    tx = tx.select(F.col("customer_account_type").alias("account_type"), "decline_code")
    return rule_changes.changed_outcomes(tx, i.rules.where(F.col("rule_id") <= last_rule), i.rules)


# fraud, lost sales and repeated records ----------------------------------------------
def merchant_card_testing(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants with at least five different cards declined within ten minutes, and the fullest such time."""
    return fraud.card_testing(DeclineInputs(spark, folder).decoded())


def accounts_sharing_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Rings of accounts that share card numbers in the customer table or in records."""
    i = DeclineInputs(spark, folder)
    return fraud.account_rings(i.customers.select("account_no", "card_no").union(i.decoded().select("account_no", "card_no")))


def declines_recovered(spark: SparkSession, folder: str) -> DataFrame:
    """Per decline reason, how many declined cards worked again within an hour, how soon, and what was lost."""
    i = DeclineInputs(spark, folder)
    return recovery.recovered_declines(i.decoded(), i.reasons)


def drop_producer_retries(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the records without those sent again within ten seconds to ``kept``, and the others to ``retries``.

    Both folders, under ``output`` or one of this run, hold whole broker records,
    so ``kept`` can take the place of the input of other jobs.  Returns the
    identity and arrival time of the kept records.
    """
    inputs = DeclineInputs(spark, folder)
    output = output or session.run_folder(inputs.spark, "drop_producer_retries")
    marked = session.staged(retries.with_retry_mark(inputs.records), "retry-marks")
    for name, which in (("kept", "not is_retry"), ("retries", "is_retry")):
        marked.where(which).drop("is_retry").write.mode("overwrite").parquet(f"{output}/{name}")
    return inputs.spark.read.schema(inputs.records.schema).parquet(f"{output}/kept").select(*_ID, "timestamp")
