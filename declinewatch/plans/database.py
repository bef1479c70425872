"""Lookups read from, and totals saved to, a relational database.

The database tables hold the same columns as the catalog tables; the same
validation and latest-row rules then apply, so the lookups equal those built
from the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from declinewatch.operators import lookups
from declinewatch.schemas import CUSTOMER, RULE
from declinewatch.sinks import jdbc
from declinewatch.sources.tables import CUSTOMER_RENAMES, conform


def read_customers(spark: SparkSession, conn: jdbc.Connection, table: str, num_partitions: int = 8) -> DataFrame:
    """The customer table from a database, read in parallel ranges of ``id``."""
    return conform(jdbc.read_table(spark, conn, table, "id", num_partitions), CUSTOMER, CUSTOMER_RENAMES)


def read_rules(spark: SparkSession, conn: jdbc.Connection, table: str) -> DataFrame:
    """The rule table from a database (small: one read)."""
    return conform(jdbc.read_table(spark, conn, table), RULE)


def customer_lookup_from_database(
    spark: SparkSession, conn: jdbc.Connection, table: str, num_partitions: int = 8
) -> DataFrame:
    """Latest valid customer row per account, from a database table."""
    return lookups.customer_lookup(read_customers(spark, conn, table, num_partitions))


def rule_routes_from_database(spark: SparkSession, conn: jdbc.Connection, table: str) -> DataFrame:
    """Destination of the latest valid rule per (account type, code), from a database table."""
    return lookups.rule_routes(read_rules(spark, conn, table))


def save_totals(totals: DataFrame, conn: jdbc.Connection, table: str, mode: str) -> None:
    """Write window totals to a database table: overwrite, append, ignore or error."""
    jdbc.write_table(totals, conn, table, mode)
