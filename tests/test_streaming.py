"""Streaming jobs equal their batch counterparts, survive restarts and handle late data."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from compare import compare, diff, rows_of
from declinewatch.operators import totals
from declinewatch.plans import backfill, batch
from declinewatch.plans.duckdb_sql import BY_QUERY, NOTIFY_CUSTOMERS_OF_DECLINES_SQL
from declinewatch.streaming import core, jobs
from helpers import console_of


def test_stream_totals_equal_batch(spark, small):
    got = jobs.stream_amount_by_account_type(spark, small)
    assert not compare(got, small, BY_QUERY["amount_by_account_type"])


def test_stream_reason_totals_equal_batch(spark, small):
    got = jobs.stream_amount_by_decline_reason(spark, small)
    assert not compare(got, small, BY_QUERY["amount_by_decline_reason"])


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, small):
    got = jobs.restart_totals_after_stop(spark, small)
    assert not compare(got, small, BY_QUERY["amount_by_account_type"])


def test_stream_enrich_equals_batch(spark, odd):
    got = jobs.stream_enrich(spark, odd)
    assert not compare(got, odd, BY_QUERY["enrich_transactions"])


def test_stream_routing_delivers_each_row_once(spark, small):
    got = jobs.stream_route_by_target(spark, small)
    assert not compare(got, small, BY_QUERY["route_by_target"])


def test_replay_equals_decode_of_non_null_values(spark, odd):
    got = jobs.replay_recorded_messages(spark, odd)
    want = batch.decode_transactions(spark, odd).join(
        batch.quarantine_bad_messages(spark, odd).where("cause = 'null_value'"), ["topic", "partition", "offset"], "left_anti"
    )
    cols = got.columns
    assert not diff(rows_of(got.toPandas(), cols), rows_of(want.select(*cols).toPandas(), cols))


def test_monitor_counts_equal_backfill(spark, small):
    stream = {r["output"]: r["rows"] for r in jobs.decline_monitor_stream(spark, small).collect()}
    with tempfile.TemporaryDirectory() as out:
        bounded = {r["output"]: r["rows"] for r in backfill.decline_backfill_batch(spark, small, os.path.join(out, "b")).collect()}
        again = {r["output"]: r["rows"] for r in backfill.decline_backfill_batch(spark, small, os.path.join(out, "b")).collect()}
    assert bounded == again
    assert bounded.pop("enriched") == batch.decode_transactions(spark, small).count()
    assert stream == bounded


def test_late_rows_with_and_without_watermark(spark, tmp_path):
    """Late data: without a watermark a late row revises its window; with one it is dropped."""
    from declinewatch.sinks.targets import FolderTarget
    from declinewatch.streaming import core

    src = str(tmp_path / "src")
    base = dt.datetime(2024, 1, 1)
    batches = [(base + dt.timedelta(seconds=1), 1.0), (base + dt.timedelta(hours=1), 2.0), (base + dt.timedelta(hours=2), 4.0), (base + dt.timedelta(seconds=1), 8.0)]

    def run(watermark, mode, name):
        stream = spark.readStream.schema("time string, amount double").option("maxFilesPerTrigger", 1).json(src)
        stream = stream.withColumn("g", stream["amount"] * 0)
        agg = totals.windowed_sum(stream, "g", "1 second", watermark=watermark)
        log = FolderTarget(str(tmp_path / name))
        writer = agg.writeStream.outputMode(mode).foreachBatch(lambda df, bid: log.deliver(df, bid))
        core.run_until_done(core.start(writer, name, str(tmp_path / f"ck-{name}"), None))
        return log

    for i, (ts, amount) in enumerate(batches):
        path = tmp_path / "src"
        path.mkdir(exist_ok=True)
        (path / f"b{i}.json").write_text(json.dumps({"time": ts.strftime("%Y-%m-%d %H:%M:%S"), "amount": amount}))
        os.utime(path / f"b{i}.json", (1_700_000_000 + i, 1_700_000_000 + i))
    free = jobs.core.current_totals(run(None, "update", "free").read(spark), ["start_time"])
    got = {r["start_time"][-8:]: r["amount"] for r in free.collect()}
    assert got == {"00:00:01": 9.0, "01:00:00": 2.0, "02:00:00": 4.0}
    bounded = jobs.core.current_totals(run("10 seconds", "update", "bounded").read(spark), ["start_time"])
    got = {r["start_time"][-8:]: r["amount"] for r in bounded.collect()}
    assert got == {"00:00:01": 1.0, "01:00:00": 2.0, "02:00:00": 4.0}


def test_totals_do_not_depend_on_batch_sizes(spark, small, tmp_path):
    """Six one-file micro-batches give the same totals as the batch query."""
    from declinewatch.plans.inputs import DeclineInputs
    from declinewatch.sinks.targets import FolderTarget
    from declinewatch.sources import recorded
    from declinewatch.streaming import core

    inputs = DeclineInputs(spark, small)
    recording = str(tmp_path / "recording")
    recorded.record_broker_records(inputs.records, recording, files=6)
    lookups = core.snapshot_lookups(inputs, str(tmp_path / "lookups"))
    stream = recorded.read_recorded_stream(spark, recording, max_files_per_trigger=1)
    agg = totals.amount_by_decline_reason(core.enriched_stream(stream, lookups))
    log = FolderTarget(str(tmp_path / "log"))
    q = core.run_until_done(core.start(core.changelog_writer(agg, log), "small_batches", str(tmp_path / "ck"), None))
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 6
    got = core.current_totals(log.read(spark), ["start_time", "decline_reason"])
    assert not compare(got, small, BY_QUERY["amount_by_decline_reason"])


def test_large_customer_lookup_takes_the_salted_join(spark, small):
    """With broadcasting off the stream joins the bucketed snapshot, salted for
    the hot account, and still equals the batch result."""
    keys = ("spark.sql.autoBroadcastJoinThreshold",)
    saved = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        r = jobs.Replay(spark, small, "salted_stream")
        assert r.lookups.hot_accounts is not None
        from declinewatch.streaming import core

        enriched = core.enriched_stream(r.stream(), r.lookups)
        out = r.path("enriched")
        core.run_until_done(core.start(enriched.writeStream.format("parquet").option("path", out), "salted", r.checkpoint("salted"), None))
        got = spark.read.parquet(out)
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert not compare(got, small, BY_QUERY["enrich_transactions"])


def test_a_partition_hours_behind_loses_nothing(spark, tmp_path):
    """One partition arrives three hours behind the other, over several batches."""
    from declinewatch.operators import enrich
    from declinewatch.plans.inputs import DeclineInputs
    from declinewatch.sources import recorded
    from declinewatch.streaming import core
    from helpers import tx_json, write_tables

    base = dt.datetime(2024, 1, 1, 12)
    rows = []
    for k in range(12):
        at = base - dt.timedelta(hours=3 * (k % 2), seconds=k)
        value = tx_json(55000003, 881, 1.0 + k, "declined", 32, 7, at.strftime("%Y-%m-%d %H:%M:%S"))
        rows.append((None, bytearray(value.encode()), "t", k % 2, k, at, 0))
    folder = write_tables(spark, str(tmp_path / "in"), rows)
    inputs = DeclineInputs(spark, folder)
    recording = str(tmp_path / "recording")
    for part in (0, 1):  # the partition that is ahead comes first
        for half in (0, 1):
            some = inputs.records.where(f"partition = {part} and offset % 4 div 2 = {half}")
            some.coalesce(1).write.mode("append").parquet(recording)
    lookups = core.snapshot_lookups(inputs, str(tmp_path / "lookups"))
    stream = lambda: core.enriched_stream(recorded.read_recorded_stream(spark, recording), lookups)
    out = str(tmp_path / "out")
    q = core.run_until_done(core.start(stream().writeStream.format("parquet").option("path", out), "late", str(tmp_path / "a"), None))
    assert len([p for p in q.recentProgress if p["numInputRows"]]) == 4
    assert spark.read.parquet(out).count() == 12
    from declinewatch.sinks.targets import FolderTarget

    for group, column in ((totals.amount_by_account_type, "account_type"), (totals.amount_by_decline_reason, "decline_reason")):
        log = FolderTarget(str(tmp_path / column))
        core.run_until_done(core.start(core.changelog_writer(group(stream()), log), column, str(tmp_path / f"ck-{column}"), None))
        got = core.current_totals(log.read(spark), ["start_time", column])
        want = group(inputs.enriched())
        assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_streams_without_other_tests_equal_their_batch_queries(spark, small):
    assert not compare(jobs.stream_enriched_to_table(spark, small), small, BY_QUERY["enrich_transactions"])
    assert not compare(jobs.stream_declines_by_code(spark, small), small, BY_QUERY["declines_by_code"])
    published = jobs.publish_totals_to_topic(spark, small)
    assert published.count() == batch.encode_total_messages(spark, small).count()
    preview = jobs.console_preview(spark, small).groupBy("output").sum("input_rows").collect()
    records = batch.DeclineInputs(spark, small).records.count()
    assert {r[0]: r[1] for r in preview} == {"enriched": records, "account_type_totals": records}


def test_watermarked_windows_come_out_once_and_drop_late_rows(spark, small):
    got = jobs.stream_totals_with_watermark(spark, small)
    every = batch.amount_by_account_type(spark, small)
    keys = ["start_time", "account_type"]
    assert 0 < got.count() == got.select(*keys).distinct().count() < every.count()
    assert got.select(*keys).exceptAll(every.select(*keys)).count() == 0


def test_each_decline_is_notified_once_over_a_restart(spark, odd):
    got = jobs.notify_customers_of_declines(spark, odd)
    assert got.count() > 0 and not compare(got, odd, NOTIFY_CUSTOMERS_OF_DECLINES_SQL)


def test_development_mode_prints_every_row_and_total(spark, odd):
    driver, lines = console_of(
        f"""
        from declinewatch.streaming import jobs
        print(json.dumps({{r["output"]: r["rows"] for r in jobs.monitor_in_dev_mode(spark, {odd!r}, trigger=None).collect()}}))
        """
    )
    counts, printed = json.loads(driver), {}
    for title, row in lines:
        printed.setdefault(tuple(title.split()[:2]), []).append(row)
    enriched = [row for (kind, _), rows in printed.items() if kind == "routed" for row in rows]
    assert len(enriched) == counts["enriched"] == batch.decode_transactions(spark, odd).count()
    want = batch.enrich_transactions(spark, odd).collect()
    assert sorted(map(str, enriched)) == sorted(str(r.asDict()) for r in want)
    for name, group, totals_of in (
        ("account_type_totals", "account_type", batch.amount_by_account_type),
        ("reason_totals", "decline_reason", batch.amount_by_decline_reason),
    ):
        keys = {(r["start_time"], r[group]) for r in printed[("totals", group)]}
        assert len(keys) == counts[name] == totals_of(spark, odd).count()


def test_maintained_tables_hold_what_the_batch_queries_give(spark, odd):
    got = {r["output"]: (r["rows"], r["amount"]) for r in jobs.maintain_monitor_tables(spark, odd, batches=4, fan_in=2).collect()}
    for name, query in (
        ("enriched", batch.enrich_transactions),
        ("account_type_totals", batch.amount_by_account_type),
        ("reason_totals", batch.amount_by_decline_reason),
    ):
        rows, amount = query(spark, odd).selectExpr("count(*)", "sum(amount)").first()
        assert got.pop(name) == (rows, pytest.approx(amount))
    assert not got


def test_state_of_long_recordings_is_not_held_in_memory(spark, tmp_path):
    """Each micro-batch writes what it changed, and the session's own settings are as before."""
    spark.range(5).write.parquet(str(tmp_path / "in"))
    settings = dict(spark.conf.getAll)
    seen = spark.readStream.schema("id long").parquet(str(tmp_path / "in")).dropDuplicates(["id"])
    query = core.start(seen.writeStream.format("noop"), "seen", str(tmp_path / "checkpoint"), None)
    core.run_until_done(query)
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 5
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert dict(spark.conf.getAll) == settings


def test_micro_batches_scan_the_customers_once_beside_hot_accounts(spark, tmp_path):
    """The customers of hot accounts are found when the job starts, not again in every micro-batch."""
    from declinewatch.operators.enrich import attach_customer
    from declinewatch.plans.inputs import DeclineInputs
    from helpers import broker_rows, tx_json, write_tables

    values = [tx_json(1, account, 1.0, "declined", 31, 7, "2024-01-01 12:00:00") for account in (880, 880, 884, 999, None)]
    inputs = DeclineInputs(spark, write_tables(spark, str(tmp_path / "in"), broker_rows(values)))
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Account 999 has no customer, and an account may be listed twice.
        hot = lambda: spark.createDataFrame([(880,), (880,), (999,)], "account_no long")
        found = core.snapshot_lookups(inputs, str(tmp_path / "lookups"), hot_accounts=hot)
        joined = attach_customer(inputs.decoded(), found.customers, found.hot_accounts)
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
        got, want = sorted(map(str, joined.collect())), sorted(map(str, attach_customer(inputs.decoded(), found.customers).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert got == want and len(got) == len(values)
    assert plan.count("Relation spark_catalog.default.declinewatch_customers") == 1
