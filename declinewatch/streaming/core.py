"""Building blocks of the streaming jobs.

* the decoded and enriched stream, each record once, joined with lookups
  snapshotted once per run;
* update-mode totals delivered batch by batch to a changelog whose newest row
  per key is the current total;
* routing of each micro-batch to its destinations.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from declinewatch.functions.decode import decode_records
from declinewatch.functions.event_time import parse_event_time
from declinewatch.session import broadcast_limit, parallelism, path_exists, path_size
from declinewatch.functions.messages import enriched_messages
from declinewatch.operators import enrich as enrich_ops
from declinewatch.operators import routing
from declinewatch.operators.lookups import broadcast_when, latest_per_key
from declinewatch.operators.records import distinct_records
from declinewatch.plans.inputs import DeclineInputs
from declinewatch.schemas import DESTINATIONS, ENRICHED, ENRICHED_FIELDS, RECORD_ID, UNROUTED
from declinewatch.sinks.targets import BATCH_ID, ConsoleTarget, FolderTarget, Target, Tee

# Micro-batch interval of the long-running jobs.
DEFAULT_TRIGGER = "2 seconds"

# The account number that a record came with; the enriched one is the customer's, null when unknown.
SENT_ACCOUNT = "sent_account_no"


@dataclass(frozen=True)
class Lookups:
    """Customer, reason and route lookups, fixed for the whole run.

    ``hot_accounts`` optionally holds the customers of the accounts whose records
    the customer join spreads over several tasks (a bounded list).
    """

    customers: DataFrame
    reasons: DataFrame
    routes: DataFrame
    hot_accounts: DataFrame | None = None


def snapshot_lookups(
    inputs: DeclineInputs,
    folder: str,
    buckets: int | None = None,
    hot_accounts: Callable[[], DataFrame] | None = None,
) -> Lookups:
    """Build the lookups once and keep them as Parquet in a new folder under ``folder``.

    A stream-static join re-reads its static side every micro-batch; reading
    a written snapshot keeps the lookups fixed for the run and spares each
    batch the validation and latest-row aggregation.  The rule lookups are
    broadcast when the rule table is bounded.

    The customer snapshot is a table bucketed by account number into
    ``buckets`` (by default the default parallelism, which is also the streams'
    partition count).  Its written size decides the join: at most
    ``spark.sql.autoBroadcastJoinThreshold`` and it is broadcast; beyond that
    each micro-batch shuffles only its own records to the buckets, and
    ``hot_accounts``, when given, spreads a hot account's records over all tasks
    of that join (adaptive skew handling does not run inside
    micro-batches).  ``hot_accounts`` is a function returning the list, called
    only then; the customers of these accounts are looked up once, here.
    """
    spark = inputs.spark
    buckets = buckets or parallelism(spark)
    # A snapshot of its own per start, so that a job restarts under the same root.
    # The catalog entry is this folder's; only that of an earlier start is replaced.
    table = f"declinewatch_customers_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    folder = os.path.join(folder, uuid.uuid4().hex[:12])
    customers_path = os.path.join(folder, "customers")
    (
        inputs.customer_lookup.write.bucketBy(buckets, "account_no")
        .sortBy("account_no")
        .option("path", customers_path)
        .saveAsTable(table)
    )
    customers = spark.table(table)
    limit = broadcast_limit(spark)
    small = 0 <= path_size(spark, customers_path) <= limit if limit >= 0 else False
    frames = {"customers": F.broadcast(customers) if small else customers}
    for name, df in (("reasons", inputs.reasons), ("routes", inputs.routes)):
        path = os.path.join(folder, name)
        df.write.mode("overwrite").parquet(path)
        frames[name] = broadcast_when(spark.read.parquet(path), inputs.rules_bounded)
    if hot_accounts is not None and not small:
        path = os.path.join(folder, "hot_accounts")
        enrich_ops.customers_of(customers, hot_accounts()).write.mode("overwrite").parquet(path)
        frames["hot_accounts"] = spark.read.parquet(path)
    return Lookups(**frames)


def decoded_stream(records: DataFrame, deduplicate: bool = True, event_time_watermark: str | None = None) -> DataFrame:
    """Decoded records of a broker stream, one row per record.

    Keeps the record identity, broker ``timestamp``, the seven fields,
    ``decode_cause`` and the ``value`` text of bad records.  The account number is
    there a second time as ``sent_account_no``, for outputs of enriched rows.

    A recording may hold a record twice and is deduplicated.  A live topic holds
    one record per offset and is read once, so its stream needs no
    ``deduplicate`` and keeps no state.

    With ``event_time_watermark`` rows later than that are dropped, and so are
    records without a valid event time, as they belong to no window.
    """
    decoded = decode_records(records, (*RECORD_ID, "timestamp"), with_value=True).withColumn(SENT_ACCOUNT, F.col("account_no"))
    if event_time_watermark is not None:
        timed = decoded.withColumn("event_time", parse_event_time(F.col("time"))).where(F.col("event_time").isNotNull())
        return distinct_records(timed, event_time_watermark)
    return distinct_records(decoded) if deduplicate else decoded


def enriched_stream(
    records: DataFrame,
    lookups: Lookups,
    deduplicate: bool = True,
    keep=(),
    event_time_watermark: str | None = None,
) -> DataFrame:
    """The 14 enriched fields of every record of a broker stream, after ``keep`` columns."""
    decoded = decoded_stream(records, deduplicate, event_time_watermark)
    return enrich_ops.enrich(
        decoded, lookups.customers, lookups.reasons, lookups.routes, keep=keep, hot_accounts=lookups.hot_accounts
    )


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (available-now) query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return query


# The default state store copies all of its rows in every micro-batch and holds them in memory, so a long
# recording would take time with the square of its length.  RocksDB writes what a micro-batch changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_settings(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Session settings for the state of a query that is started meanwhile; it copies them when it starts.

    The state has ``partitions`` parts, by default the cluster's default
    parallelism.  Settings of the state store that the session has already stay.
    """
    wanted = {"spark.sql.shuffle.partitions": str(partitions or parallelism(spark))}
    if not _is_set(spark, next(iter(STATE_SETTINGS))):
        wanted |= STATE_SETTINGS
    before = {key: spark.conf.get(key) if _is_set(spark, key) else None for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _is_set(spark: SparkSession, key: str) -> bool:
    """Whether the session sets ``key`` itself."""
    return spark.conf.get(key, None) is not None


def start(
    writer, name: str, checkpoint: str, trigger: str | None, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a configured ``DataStreamWriter``.

    ``trigger`` is a processing-time interval such as ``"2 seconds"``, or None
    to process what is available now in micro-batches and stop.

    The number of shuffle partitions of a stateful query is fixed in its
    checkpoint on first start and every micro-batch runs one task per state
    partition.  It is set here to ``state_partitions``, by default the
    cluster's default parallelism, rather than inherited from whatever the
    session holds; a restarted query keeps the count and the state store of its checkpoint.
    """
    spark = SparkSession.active()
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    with state_settings(spark, state_partitions):
        return writer.start()


# totals as a changelog -----------------------------------------------------
def changelog_writer(totals: DataFrame, target: Target, mode: str = "update"):
    """A writer delivering each batch to ``target``: in update mode the totals it changed."""
    return totals.writeStream.outputMode(mode).foreachBatch(lambda df, batch_id: target.deliver(df, batch_id))


def current_totals(changelog: DataFrame, keys) -> DataFrame:
    """The newest emitted row per key of a changelog (rows carry ``batch_id``)."""
    return latest_per_key(changelog, list(keys), BATCH_ID).drop(BATCH_ID)


# routing ----------------------------------------------------------------------
@dataclass(frozen=True)
class RouteTargets:
    """Where each destination's rows go."""

    kafka: Target
    mysql: Target
    console: Target
    unrouted: Target

    def validate(self) -> None:
        for d in DESTINATIONS:
            getattr(self, d).validate()

    @staticmethod
    def folders(root: str) -> RouteTargets:
        """Every destination kept as a folder under ``root``; console rows are printed as well."""
        return RouteTargets(
            kafka=FolderTarget(os.path.join(root, "kafka")),
            mysql=FolderTarget(os.path.join(root, "mysql")),
            console=Tee((FolderTarget(os.path.join(root, "console")), ConsoleTarget("console batch"))),
            unrouted=FolderTarget(os.path.join(root, "unrouted")),
        )


def route_batch(batch: DataFrame, batch_id: int, targets: RouteTargets, leave_out: Sequence[str] = ()) -> None:
    """Deliver one batch of enriched rows to the target of each row's destination, but for those to ``leave_out``.

    The batch is persisted and computed whole first, so that the four
    deliveries read it once and a stream's state is committed even when a
    target reads only part of it (a console preview).  Each target replaces
    what it holds for this batch id, so a retried batch does not duplicate
    rows.  A broker topic is append-only, so there a row may come twice; when the
    batch carries the identity of the source records, its messages do too, and
    consumers can drop the repeats.  Unrouted rows keep that identity and the account
    number they came with, so that they can be completed later.
    """
    record = [c for c in RECORD_ID if c in batch.columns]
    origin = [c for c in (*RECORD_ID, SENT_ACCOUNT) if c in batch.columns]
    routed = routing.with_destination(batch.select(*ENRICHED_FIELDS, *origin)).persist()
    try:
        routed.count()
        for dest in DESTINATIONS:
            if dest in leave_out:
                continue
            rows = routed.where(F.col("destination") == F.lit(dest))
            target = getattr(targets, dest)
            if target.takes_messages:
                rows = enriched_messages(rows, name_record=len(record) == len(RECORD_ID))
            elif dest == UNROUTED:
                rows = rows.select(*ENRICHED_FIELDS, *origin)
            else:
                rows = rows.select(*ENRICHED_FIELDS)
            target.deliver(rows, batch_id)
    finally:
        routed.unpersist()


def read_routed(spark: SparkSession, targets: RouteTargets) -> DataFrame:
    """All rows delivered to folder targets, with their ``destination``."""
    parts = []
    for dest in DESTINATIONS:
        t = getattr(targets, dest)
        if isinstance(t, Tee):
            t = next((part for part in t.targets if isinstance(part, FolderTarget)), t)
        if isinstance(t, FolderTarget) and path_exists(spark, t.path):
            parts.append(t.read(spark).select(*ENRICHED_FIELDS).withColumn("destination", F.lit(dest)))
    if not parts:
        routed_schema = T.StructType([*ENRICHED.fields, T.StructField("destination", T.StringType())])
        return spark.createDataFrame([], routed_schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
