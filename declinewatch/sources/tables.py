"""Batch readers for the three inputs.

Each input is either a Parquet path or a catalog table name.  Columns are
selected by name and cast to the fixed schemas, so a missing column fails when
the plan is analysed rather than at run time, and the scans read only the
columns the job uses.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from declinewatch.schemas import BROKER_RECORD, CUSTOMER, RULE

BROKER_RECORDS_TABLE = "decline_messages"
CUSTOMERS_TABLE = "customer_accounts"
RULES_TABLE = "decline_rules"

# Source column names some catalogs use for the customer table.
CUSTOMER_RENAMES = {"customer_name": "name", "customer_type": "account_type"}


def is_path(source: str) -> bool:
    """True for a file path or URI, False for a catalog table name."""
    return "/" in source or source.endswith(".parquet")


def _load(spark: SparkSession, source: str, schema) -> DataFrame:
    if is_path(source):
        # The layout is fixed, so Parquet files are read with it and Spark
        # skips the job that would infer it from the file footers.
        return spark.read.schema(schema).parquet(source)
    return spark.read.table(source)


def conform(df: DataFrame, schema, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Select the schema's columns by name (after ``renames``) and cast them."""
    renames = dict(renames or {})
    present = {renames.get(c, c): c for c in df.columns}
    return df.select(*[F.col(present.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_broker_records(spark: SparkSession, source: str) -> DataFrame:
    """Recorded broker records (key, value, topic, partition, offset, timestamp, timestampType)."""
    return conform(_load(spark, source, BROKER_RECORD), BROKER_RECORD)


def read_customers(spark: SparkSession, source: str) -> DataFrame:
    """The customer table: id, name, phone, email, account_type, card_no, account_no.

    Catalog tables may name the holder ``customer_name`` and the type
    ``customer_type``; Parquet files carry the fixed names.
    """
    return conform(_load(spark, source, CUSTOMER), CUSTOMER, CUSTOMER_RENAMES)


def read_rules(spark: SparkSession, source: str) -> DataFrame:
    """The rule table: rule_id, rule_desc, account_type, target, decline_code, decline_reason."""
    return conform(_load(spark, source, RULE), RULE)


def table_path(folder: str, table: str) -> str:
    """Path of a table stored as ``<folder>/<table>.parquet``."""
    return os.path.join(folder, f"{table}.parquet")
