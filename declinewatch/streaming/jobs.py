"""Streaming jobs over a folder of input tables.

Each function replays ``decline_messages`` of the folder as a stream (a
recording written in arrival order, a few files per micro-batch), runs the job
until the recording is consumed and returns its result as a DataFrame.  All
checkpoints and outputs live in a fresh run folder under the session's shared
checkpoint root.  Against a live broker the same building blocks run with a
Kafka source and a processing-time trigger (see :mod:`declinewatch.streaming.monitor`).
"""

from __future__ import annotations

import dataclasses
import os
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from declinewatch import session
from declinewatch.functions.decode import decode_records
from declinewatch.functions.messages import total_messages
from declinewatch.operators import alerts, card_status, monitoring, totals
from declinewatch.plans.inputs import DeclineInputs
from declinewatch.plans.outputs import count_rows, read_output
from declinewatch.schemas import (
    DESTINATIONS,
    ENRICHED_FIELDS,
    RECORD_ID,
    TOTAL_BY_ACCOUNT_TYPE,
    TOTAL_BY_REASON,
    TRANSACTION_FIELDS,
)
from declinewatch.sinks.merged_table import MergedTable
from declinewatch.sinks.targets import FolderTarget, PreviewTarget
from declinewatch.sources import recorded
from declinewatch.streaming import core, monitor

# Records of a micro-batch, on average, and the fewest micro-batches of a replay.
BATCH_RECORDS = 500_000
FEWEST_BATCHES = 2


class Replay:
    """A run folder, a recording of the folder's broker records and fixed lookups.

    The records are recorded once.  A job that stops and resumes takes them in
    ``parts`` (see :meth:`arrivals`); with ``record=False`` it records its own form.
    """

    def __init__(
        self, spark: SparkSession, folder: str, job: str, record: bool = True, parts: int = 1, batches: int = FEWEST_BATCHES
    ):
        self.inputs = DeclineInputs(spark, folder)
        self.spark = self.inputs.spark
        self.root = session.run_folder(self.spark, job)
        self.recording = self.path("recording")
        self.parts = parts
        # A micro-batch takes one file per core; batches stay alike in size
        # however long the recording is, and each part has some.
        self.files_per_batch = session.parallelism(self.spark)
        batches = max(batches * parts, -(-self.inputs.records.count() // BATCH_RECORDS))
        self.files = batches * self.files_per_batch
        if record:
            place = self.recording if parts == 1 else self.path("recorded")
            self.recorded = recorded.record_broker_records(self.inputs.records, place, self.files)
        self._lookups = None

    @property
    def lookups(self) -> core.Lookups:
        """Lookups snapshotted once per run, with the accounts that hold a task's
        worth of records or more (at least 1 / (2 x parallelism) of them).

        Hot accounts are found from the broker record key, which the producer
        sets to the account number, so no value is parsed for it; the list only
        decides which accounts the join spreads, never a result, and is used
        only when the customers are too large to broadcast.
        """
        if self._lookups is None:
            share = 1.0 / (2 * session.parallelism(self.spark))

            def hot() -> DataFrame:
                keys = self.inputs.records.select(F.col("key").cast("string").try_cast("bigint").alias("account_no"))
                return monitoring.heavy_accounts(keys, share)

            self._lookups = core.snapshot_lookups(self.inputs, os.path.join(self.root, "lookups"), hot_accounts=hot)
        return self._lookups

    def stream(self) -> DataFrame:
        return recorded.read_recorded_stream(self.spark, self.recording, self.files_per_batch)

    def arrivals(self) -> Iterator[int]:
        """Let the recorded files arrive in the stream's folder, one part after another; yields the part's number."""
        size = -(-len(self.recorded) // self.parts)
        for part in range(self.parts):
            if self.parts > 1:
                session.move_into(self.spark, self.recorded[part * size : (part + 1) * size], self.recording)
            yield part

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)


# replay and enrichment ---------------------------------------------------------
def replay_recorded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Record each message value as a text line, replay the lines as a stream and decode them."""
    r = Replay(spark, folder, "replay_recorded_messages", record=False)
    lines = r.path("lines")
    records = r.inputs.records.dropDuplicates(list(RECORD_ID))
    recorded.record_message_lines(records, lines, r.files)
    stream = recorded.read_message_lines_stream(r.spark, lines, r.files_per_batch)
    decoded = decode_records(stream, keep=()).select(*TRANSACTION_FIELDS)
    out = r.path("decoded")
    core.run_until_done(core.start(decoded.writeStream.format("parquet").option("path", out), "replay", r.checkpoint("replay"), None))
    return read_output(r.spark, out, decoded.schema)


def stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each micro-batch against lookups fixed for the run; rows are appended to files."""
    r = Replay(spark, folder, "stream_enrich")
    enriched = core.enriched_stream(r.stream(), r.lookups)
    out = r.path("enriched")
    core.run_until_done(core.start(enriched.writeStream.format("parquet").option("path", out), "enrich", r.checkpoint("enrich"), None))
    return read_output(r.spark, out, enriched.schema).select(*ENRICHED_FIELDS)


def stream_enriched_to_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append the enriched stream to a table, by default one of its own, and read it back with SQL."""
    table = table or f"enriched_declines_{uuid.uuid4().hex[:12]}"
    r = Replay(spark, folder, "stream_enriched_to_table")
    enriched = core.enriched_stream(r.stream(), r.lookups)
    writer = (
        enriched.writeStream.format("parquet")
        .option("path", r.path("tables", table))
        .option("checkpointLocation", r.checkpoint(table))
        .queryName(table)
        .trigger(availableNow=True)
    )
    with core.state_settings(r.spark):
        query = writer.toTable(table)
    core.run_until_done(query)
    return r.spark.sql(f"SELECT {', '.join(ENRICHED_FIELDS)} FROM {table}")


def stream_route_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Route each micro-batch to the four destinations; returns the delivered rows."""
    r = Replay(spark, folder, "stream_route_by_target")
    targets = core.RouteTargets.folders(r.path("routed"))
    enriched = core.enriched_stream(r.stream(), r.lookups)
    writer = enriched.writeStream.foreachBatch(lambda df, bid: core.route_batch(df, bid, targets))
    core.run_until_done(core.start(writer, "route", r.checkpoint("route"), None))
    return core.read_routed(r.spark, targets)


def notify_customers_of_declines(spark: SparkSession, folder: str) -> DataFrame:
    """Write a notice for every declined record with a known customer and reason, as records stream in.

    The job stops half-way and resumes from its checkpoint; the file sink keeps
    each notice once.
    """
    r = Replay(spark, folder, "notify_customers_of_declines", parts=2)
    out = r.path("notices")
    for _ in r.arrivals():
        notices = alerts.decline_notices(
            core.decoded_stream(r.stream()), r.lookups.customers, r.lookups.reasons, r.lookups.hot_accounts
        )
        writer = notices.writeStream.format("parquet").option("path", out)
        core.run_until_done(core.start(writer, "notices", r.checkpoint("notices"), None))
    return read_output(r.spark, out, notices.schema)


def card_decline_status(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each card's newest decline and its declines since it last worked, as records stream in.

    The job stops half-way and resumes from its checkpoint.
    """
    r = Replay(spark, folder, "card_decline_status", parts=2)
    table = MergedTable(r.path("cards"), combine=card_status.combine_moments)
    for _ in r.arrivals():
        writer = core.decoded_stream(r.stream()).writeStream.foreachBatch(
            lambda batch, batch_id: table.deliver(card_status.card_moments(batch), batch_id)
        )
        core.run_until_done(core.start(writer, "cards", r.checkpoint("cards"), None))
    schema = card_status.card_moments(r.inputs.decoded(with_arrival=True)).schema
    return card_status.card_status(table.read(r.spark, schema), r.lookups.reasons)


# running totals ------------------------------------------------------------------
def _totals_stream(r: Replay, name: str, group: str, **kw) -> DataFrame:
    """Run update-mode totals by ``group`` into a changelog; return the current totals."""
    enriched = core.enriched_stream(r.stream(), r.lookups)
    if group == "decline_code" and not kw.pop("windowed", True):
        agg = totals.declines_by_code(enriched)
        keys = ["decline_code"]
    else:
        agg = totals.windowed_sum(enriched, group, **kw)
        keys = ["start_time", group]
    log = FolderTarget(r.path("changelog", name))
    core.run_until_done(core.start(core.changelog_writer(agg, log), name, r.checkpoint(name), None))
    return core.current_totals(log.read(r.spark, agg.schema), keys)


def stream_amount_by_account_type(spark: SparkSession, folder: str) -> DataFrame:
    """Running window totals by account type in update mode; the newest total per key."""
    r = Replay(spark, folder, "stream_amount_by_account_type")
    return _totals_stream(r, "account_type_totals", "account_type")


def stream_amount_by_decline_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Running window totals by decline reason in update mode; the newest total per key."""
    r = Replay(spark, folder, "stream_amount_by_decline_reason")
    return _totals_stream(r, "reason_totals", "decline_reason")


def stream_declines_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Running count and amount per decline code in update mode; the newest row per code."""
    r = Replay(spark, folder, "stream_declines_by_code")
    return _totals_stream(r, "code_totals", "decline_code", windowed=False)


def restart_totals_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Run the account-type totals on the first part of the records, stop, then restart
    from the same checkpoint after the rest has arrived."""
    r = Replay(spark, folder, "restart_totals_after_stop", parts=2)
    log = FolderTarget(r.path("changelog", "account_type_totals"))
    for _ in r.arrivals():
        agg = totals.amount_by_account_type(core.enriched_stream(r.stream(), r.lookups))
        core.run_until_done(
            core.start(core.changelog_writer(agg, log), "account_type_totals", r.checkpoint("account_type_totals"), None)
        )
    return core.current_totals(log.read(r.spark, agg.schema), ["start_time", "account_type"])


def stream_totals_with_watermark(spark: SparkSession, folder: str, watermark: str = "10 seconds") -> DataFrame:
    """Window totals by account type with an event-time watermark, in append mode.

    Rows whose event time is more than ``watermark`` behind the newest one seen
    are dropped, and each window is emitted once, when the watermark passes its
    end.  Copies of a record are recognised under the same watermark, so its
    state is released with the windows.
    """
    r = Replay(spark, folder, "stream_totals_with_watermark")
    enriched = core.enriched_stream(r.stream(), r.lookups, keep=("event_time",), event_time_watermark=watermark)
    agg = totals.windowed_sum(enriched, "account_type")
    out = r.path("finished_windows")
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", out)
    core.run_until_done(core.start(writer, "watermarked_totals", r.checkpoint("watermarked_totals"), None))
    return read_output(r.spark, out, agg.schema)


def publish_totals_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish running totals as keyed messages, account types and reasons to separate topics.

    Each topic here is a folder of messages per batch; the result is the
    newest message per key of the account-type topic.
    """
    r = Replay(spark, folder, "publish_totals_to_topic")
    enriched = core.enriched_stream(r.stream(), r.lookups)
    topics = {}
    for name, group in (("account_type_totals", "account_type"), ("reason_totals", "decline_reason")):
        topic = FolderTarget(r.path("topics", name))
        topics[name] = topic
        messages = total_messages(totals.windowed_sum(enriched, group), group)
        core.run_until_done(core.start(core.changelog_writer(messages, topic), name, r.checkpoint(name), None))
    return core.current_totals(topics["account_type_totals"].read(r.spark, messages.schema), ["key"])


class _Batches(StreamingQueryListener):
    """Input rows of every micro-batch of one query, however many there are."""

    def __init__(self, name: str):
        self.name, self.rows, self.run, self.ended = name, {}, None, threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.name:
            self.rows[event.progress.batchId] = event.progress.numInputRows

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run:
            self.ended.set()


def console_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """Print each micro-batch of enriched rows, and of changed account-type
    totals, to the console untruncated (up to ``rows`` rows per batch).

    Returns, per output and batch, the number of input rows, from the
    streams' progress.
    """
    r = Replay(spark, folder, "console_preview")
    enriched = core.enriched_stream(r.stream(), r.lookups)
    outputs = {"enriched": (enriched, "append"), "account_type_totals": (totals.amount_by_account_type(enriched), "update")}
    progress = []
    for name, (batch_rows, mode) in outputs.items():
        batches = _Batches(f"console_{name}")
        r.spark.streams.addListener(batches)
        try:
            writer = core.changelog_writer(batch_rows, PreviewTarget(name, rows), mode)
            core.run_until_done(core.start(writer, f"console_{name}", r.checkpoint(f"console_{name}"), None))
            batches.ended.wait(60)
        finally:
            r.spark.streams.removeListener(batches)
        progress += [(name, batch, n) for batch, n in batches.rows.items()]
    return r.spark.createDataFrame(progress, "output string, batch_id long, input_rows long")


# the main job -----------------------------------------------------------------
def monitor_config(r: Replay, trigger: str | None) -> monitor.MonitorConfig:
    """The main job with every output in a folder of the run."""
    return monitor.MonitorConfig(
        checkpoint_root=r.path("checkpoints"),
        enriched_path=r.path("enriched"),
        routes=core.RouteTargets.folders(r.path("routed")),
        account_type_totals=FolderTarget(r.path("totals", "account_type")),
        reason_totals=FolderTarget(r.path("totals", "decline_reason")),
        quarantine=FolderTarget(r.path("quarantine")),
        trigger=trigger,
    )


def output_counts(spark: SparkSession, config: monitor.MonitorConfig) -> DataFrame:
    """Rows each output of the job holds: routed rows, totals keys, quarantined records."""
    routed = core.read_routed(spark, config.routes)
    frames = {d: routed.where(F.col("destination") == F.lit(d)) for d in DESTINATIONS}
    for name, target, keys, schema in (
        ("account_type_totals", config.account_type_totals, ["start_time", "account_type"], TOTAL_BY_ACCOUNT_TYPE),
        ("reason_totals", config.reason_totals, ["start_time", "decline_reason"], TOTAL_BY_REASON),
    ):
        frames[name] = core.current_totals(target.read(spark, schema), keys)
    frames["quarantine"] = (
        config.quarantine.read(spark)
        if session.path_exists(spark, config.quarantine.path)
        else spark.createDataFrame([], "topic string")
    )
    return count_rows(frames)


def _run_monitor(r: Replay, config: monitor.MonitorConfig) -> None:
    """Run the main job over all recorded records, stopping and starting it again between their parts."""
    for _ in r.arrivals():
        queries = monitor.start_monitor(r.spark, r.stream(), r.lookups, config)
        if config.trigger is None:
            continue
        try:
            # The enrichment first, then the outputs that read its table.
            for q in queries:
                q.processAllAvailable()
        finally:
            for q in queries:
                q.stop()


def monitor_in_dev_mode(spark: SparkSession, folder: str, trigger: str | None = core.DEFAULT_TRIGGER) -> DataFrame:
    """Run the main job in development mode: every enriched row and every changed total is printed.

    Returns the enriched rows and the different keys of both totals that were printed.
    """
    r = Replay(spark, folder, "monitor_in_dev_mode")
    config = monitor.development_config(r.root, trigger=trigger)
    _run_monitor(r, config)
    by_type = config.account_type_totals.read(r.spark, TOTAL_BY_ACCOUNT_TYPE)
    by_reason = config.reason_totals.read(r.spark, TOTAL_BY_REASON)
    return count_rows(
        {
            "enriched": core.read_routed(r.spark, config.routes),
            "account_type_totals": by_type.select("start_time", "account_type").distinct(),
            "reason_totals": by_reason.select("start_time", "decline_reason").distinct(),
        }
    )


def maintain_monitor_tables(spark: SparkSession, folder: str, batches: int = 6, fan_in: int = 3) -> DataFrame:
    """Run the main job in many micro-batches into tables that are merged as it runs.

    Returns the rows that the enriched history and both tables of totals store
    after a last merge, and their amounts.
    """
    r = Replay(spark, folder, "maintain_monitor_tables", batches=batches)
    stored = {
        "enriched": MergedTable(r.path("history"), fan_in=fan_in),
        "account_type_totals": MergedTable(r.path("totals", "account_type"), ["start_time", "account_type"], fan_in),
        "reason_totals": MergedTable(r.path("totals", "decline_reason"), ["start_time", "decline_reason"], fan_in),
    }
    config = dataclasses.replace(
        monitor_config(r, None),
        history=stored["enriched"],
        account_type_totals=stored["account_type_totals"],
        reason_totals=stored["reason_totals"],
    )
    _run_monitor(r, config)
    sums = []
    for name, table in stored.items():
        table.merge(r.spark, whole=True)
        rows = table.read(r.spark, T.StructType([T.StructField("amount", T.DoubleType())]))
        sums.append(rows.agg(F.count("*").alias("rows"), F.sum("amount").alias("amount")).select(F.lit(name).alias("output"), "rows", "amount"))
    return sums[0].union(sums[1]).union(sums[2])


def decline_monitor_stream(spark: SparkSession, folder: str, trigger: str | None = core.DEFAULT_TRIGGER) -> DataFrame:
    """Run the main job over the recorded records as it runs against a broker:
    all outputs together on ``trigger`` micro-batches.  Half-way through the
    input every output is stopped and started again from its checkpoint.
    Returns the rows each output holds at the end.

    With ``trigger=None`` each output instead processes what is available and
    stops, one after another, which measures the work without trigger waits.
    """
    r = Replay(spark, folder, "decline_monitor_stream", parts=2)
    config = monitor_config(r, trigger)
    _run_monitor(r, config)
    return output_counts(r.spark, config)
