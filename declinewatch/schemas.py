"""Record layouts and value domains shared by every job.

Schemas are fixed and never inferred.  Identifiers are 64-bit because a
16-digit card number does not fit in an int.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Account types a customer or rule may carry; matched exactly (case and blanks count).
ACCOUNT_TYPES = ("retail", "VIP", "corporate")

# Destinations a rule may route a transaction to; matched exactly.
TARGETS = ("kafka", "mysql", "console")

# Output that receives enriched rows whose target is null.
UNROUTED = "unrouted"

DESTINATIONS = TARGETS + (UNROUTED,)

# Identity of a broker record: a re-delivered record repeats all three.
RECORD_ID = ("topic", "partition", "offset")

BROKER_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

TRANSACTION = T.StructType(
    [
        T.StructField("card_no", T.LongType()),
        T.StructField("account_no", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("decline_code", T.IntegerType()),
        T.StructField("merchant_id", T.IntegerType()),
        T.StructField("time", T.StringType()),
    ]
)
TRANSACTION_FIELDS = tuple(f.name for f in TRANSACTION.fields)

CUSTOMER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("card_no", T.LongType()),
        T.StructField("account_no", T.LongType()),
    ]
)
CUSTOMER_FIELDS = tuple(f.name for f in CUSTOMER.fields)

RULE = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("rule_desc", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("decline_code", T.IntegerType()),
        T.StructField("decline_reason", T.StringType()),
    ]
)
RULE_FIELDS = tuple(f.name for f in RULE.fields)

ENRICHED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("account_no", T.LongType()),
        T.StructField("card_no", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant_id", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("decline_code", T.IntegerType()),
        T.StructField("decline_reason", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)
ENRICHED_FIELDS = tuple(f.name for f in ENRICHED.fields)

TOTAL_BY_ACCOUNT_TYPE = T.StructType(
    [
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

TOTAL_BY_REASON = T.StructType(
    [
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("decline_reason", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)
