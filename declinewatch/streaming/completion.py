"""Declines whose customer was entered only after they had been processed.

The main job delivers such a decline without its customer to the unrouted
output, and counts its amount under no account type.  :class:`Completions`
looks these records up again.  What it finds is kept beside the outputs, which
the main job may go on writing, and readers see both as one: a completed record
leaves the unrouted output for the destination of its rule, or stays there with
its customer, and its amount counts for the customer's account type.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from declinewatch import session
from declinewatch.operators import totals
from declinewatch.operators.enrich import enrich
from declinewatch.schemas import ENRICHED, RECORD_ID, TOTAL_BY_ACCOUNT_TYPE, UNROUTED
from declinewatch.sinks.targets import FolderTarget
from declinewatch.sinks.versions import Versions
from declinewatch.streaming import core
from declinewatch.streaming.monitor import ENRICHED_TABLE, MonitorConfig

_RECORD = [f for f in ENRICHED_TABLE if f.name in RECORD_ID]
COMPLETED = T.StructType([*_RECORD, *ENRICHED])
_UNROUTED = T.StructType([*COMPLETED, ENRICHED_TABLE[core.SENT_ACCOUNT]])


class Completions:
    """The completed declines of the main job with ``config``, kept under ``path``.

    Each run that completes records adds one batch.  The batch is written first,
    then delivered, then listed; an interrupted run is taken up where it stopped,
    with the same rows.  Until it is listed, readers see the state before.  One
    run at a time.
    """

    def __init__(self, path: str, config: MonitorConfig):
        self.config, self.batches = config, FolderTarget(os.path.join(path, "completed"))
        self._drafts, self._listed = os.path.join(path, "drafts"), Versions(os.path.join(path, "listed"))

    def run(self, spark: SparkSession, lookups: core.Lookups) -> None:
        """Complete and deliver the records whose account ``lookups`` know by now; without any, nothing changes."""
        number = self._listed.newest(spark) or 0
        place = self.batches.batch_path(number)
        if not session.path_exists(spark, place):
            draft = os.path.join(self._drafts, uuid.uuid4().hex)
            self._found(spark, lookups).write.parquet(draft)
            if spark.read.schema(COMPLETED).parquet(draft).isEmpty():
                session.remove(spark, draft)
                return
            session.move(spark, draft, place)
        # Batches of the main job count up from 0, these down from -1.
        core.route_batch(spark.read.schema(COMPLETED).parquet(place), -1 - number, self.config.routes, leave_out=(UNROUTED,))
        self._listed.add(spark, number + 1)

    def completed(self, spark: SparkSession) -> DataFrame:
        """All completed records: their identity and the 14 enriched fields."""
        listed = self._listed.newest(spark) or 0
        if not listed:
            return spark.createDataFrame([], COMPLETED)
        return spark.read.schema(COMPLETED).parquet(*map(self.batches.batch_path, range(listed)))

    def unrouted(self, spark: SparkSession) -> DataFrame:
        """The unrouted output as it is now: completed records are gone, or there with their customer."""
        stays = self.completed(spark).where("target is null")
        return self._not_completed(spark).select(*COMPLETED.names).union(stays)

    def account_type_totals(self, spark: SparkSession) -> DataFrame:
        """The window totals by account type, with completed amounts at the customer's type.

        Totals of unknown customers are those of the records still without one, so
        a window left without any has no such total.
        """
        keys = ["start_time", "account_type"]
        stored = core.current_totals(self.config.account_type_totals.read(spark, TOTAL_BY_ACCOUNT_TYPE), keys)
        known = stored.where("account_type is not null").select(*TOTAL_BY_ACCOUNT_TYPE.names)
        moved = totals.windowed_sum(self.completed(spark), "account_type", self.config.window)
        unknown = totals.windowed_sum(self._not_completed(spark).where("account_no is null"), "account_type", self.config.window)
        return known.union(moved).groupBy("start_time", "end_time", "account_type").agg(F.sum("amount").alias("amount")).union(unknown)

    def _not_completed(self, spark: SparkSession) -> DataFrame:
        delivered = self.config.routes.unrouted.read(spark, _UNROUTED)
        return delivered.select(*_UNROUTED.names).join(self.completed(spark), list(RECORD_ID), "left_anti")

    def _found(self, spark: SparkSession, lookups: core.Lookups) -> DataFrame:
        # A customer always brings its account number, so rows without one have no customer.
        unknown = self._not_completed(spark).where("account_no is null").drop("account_no")
        sent = unknown.withColumnRenamed(core.SENT_ACCOUNT, "account_no").where("account_no is not null")
        tx = sent.select(*RECORD_ID, "account_no", "amount", "status", "decline_code", "merchant_id", "time")
        return enrich(tx, lookups.customers, lookups.reasons, lookups.routes, keep=RECORD_ID).where("account_no is not null")
