"""The shared front of every job: read, decode, deduplicate, build lookups, enrich."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from declinewatch import session
from declinewatch.functions.decode import decode_records
from declinewatch.operators import enrich as enrich_ops
from declinewatch.operators import lookups
from declinewatch.operators.records import distinct_records, spread_records
from declinewatch.schemas import RECORD_ID
from declinewatch.sources import tables


class DeclineInputs:
    """Lazily built DataFrames over one folder of input tables.

    ``folder`` holds ``decline_messages.parquet``, ``customer_accounts.parquet``
    and ``decline_rules.parquet``; ``customers`` and ``rules`` may instead name
    catalog tables or other paths, or be DataFrames of those tables.  Nothing runs until an action on a result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        records: str | None = None,
        customers: str | DataFrame | None = None,
        rules: str | DataFrame | None = None,
    ):
        self.spark = session.configure(spark)

        def source(given, table):
            if given is not None:
                return given
            return tables.table_path(folder, table) if folder else None

        self.records_source = source(records, tables.BROKER_RECORDS_TABLE)
        self.customers_source = source(customers, tables.CUSTOMERS_TABLE)
        self.rules_source = source(rules, tables.RULES_TABLE)

    # raw tables -----------------------------------------------------------
    @property
    def records(self) -> DataFrame:
        if self.records_source is None:
            raise ValueError("no broker records were given")
        return tables.read_broker_records(self.spark, self.records_source)

    @property
    def customers(self) -> DataFrame:
        if isinstance(self.customers_source, DataFrame):
            return self.customers_source
        return tables.read_customers(self.spark, self.customers_source)

    @property
    def rules(self) -> DataFrame:
        if isinstance(self.rules_source, DataFrame):
            return self.rules_source
        return tables.read_rules(self.spark, self.rules_source)

    # decoded records --------------------------------------------------------
    def decoded(self, with_value: bool = False, with_arrival: bool = False) -> DataFrame:
        """One row per record: identity, seven fields and ``decode_cause``.

        The value is decoded before deduplication, so the shuffle carries the
        narrow decoded fields, not the raw text (memos may be many KB).  With
        ``with_value`` the text of bad records is kept as ``value``; with
        ``with_arrival`` the broker ``timestamp``.
        """
        records = spread_records(self.records)
        keep = (*RECORD_ID, "timestamp") if with_arrival else RECORD_ID
        return distinct_records(decode_records(records, keep, with_value=with_value))

    # lookups ----------------------------------------------------------------
    @cached_property
    def customer_lookup(self) -> DataFrame:
        return lookups.customer_lookup(self.customers)

    @cached_property
    def rules_bounded(self) -> bool:
        """Whether the rule lookups are small enough to broadcast (one small count)."""
        return lookups.rules_are_bounded(self.rules)

    @cached_property
    def reasons(self) -> DataFrame:
        return lookups.broadcast_when(lookups.decline_reasons(self.rules), self.rules_bounded)

    @cached_property
    def routes(self) -> DataFrame:
        return lookups.broadcast_when(lookups.rule_routes(self.rules), self.rules_bounded)

    # enrichment -------------------------------------------------------------
    def enriched(self, keep=(), with_value: bool = False) -> DataFrame:
        """The 14 enriched fields for every record, after the ``keep`` columns.

        ``keep`` may name any column of :meth:`decoded` (record identity,
        ``decode_cause``, and ``value`` when ``with_value``).
        """
        decoded = self.decoded(with_value=with_value)
        return enrich_ops.enrich(decoded, self.customer_lookup, self.reasons, self.routes, keep=keep)
