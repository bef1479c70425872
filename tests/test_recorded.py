"""Recordings: files in arrival order, written in a fixed number of passes over the input."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from declinewatch import session
from declinewatch.schemas import BROKER_RECORD
from declinewatch.sources import recorded
from declinewatch.streaming import core, jobs

START = dt.datetime(2024, 6, 1, 6)


@pytest.fixture(scope="module")
def records(spark):
    """Two partitions, one of them silent at first, given in no order; half of all records arrive in one second."""
    times = [n if n < 100 else 100 for n in range(200)]
    rows = [(None, bytearray(b"%d" % n), "t", int(n > 60 and n % 2), n, START + dt.timedelta(seconds=s), 0) for n, s in enumerate(times)]
    return spark.createDataFrame(sorted(rows, key=lambda r: r[4] * 37 % 200), BROKER_RECORD).repartition(3)


def test_files_follow_the_arrival_of_their_records(spark, records, tmp_path):
    files = recorded.record_broker_records(records, str(tmp_path / "r"), files=8)
    assert len(files) == 8
    local = [f.removeprefix("file:") for f in files]
    assert sorted(local, key=os.path.getmtime) == local
    before = None
    for file in files:
        rows = spark.read.schema(BROKER_RECORD).parquet(file).collect()
        assert 10 <= len(rows) <= 45
        assert [(r.partition, r.offset) for r in rows] == sorted((r.partition, r.offset) for r in rows)
        first, last = min(r.timestamp for r in rows), max(r.timestamp for r in rows)
        assert before is None or before <= first
        before = last
    assert spark.read.parquet(str(tmp_path / "r")).exceptAll(records).count() == 0


def test_the_input_is_read_as_often_for_many_files_as_for_few(spark, records, tmp_path):
    def reads(files: int) -> int:
        seen = spark.sparkContext.accumulator(0)

        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        watched = records.mapInArrow(count, records.schema)
        recorded.record_broker_records(watched, str(tmp_path / f"of-{files}"), files)
        return seen.value

    assert reads(2) == reads(24) <= 2 * records.count()


def test_a_stream_takes_the_files_in_order_and_in_parts(spark, records, tmp_path):
    files = recorded.record_broker_records(records, str(tmp_path / "all"), files=6)
    seen = []

    def note(batch, batch_id):
        seen.append(tuple(batch.agg(F.min("timestamp"), F.max("timestamp"), F.count("*")).first()))

    for part in (files[:2], files[2:]):
        session.move_into(spark, part, str(tmp_path / "arrived"))
        stream = recorded.read_recorded_stream(spark, str(tmp_path / "arrived"))
        core.run_until_done(core.start(stream.writeStream.foreachBatch(note), "in_order", str(tmp_path / "ck"), None))
    assert len(seen) == 6 and sum(n for *_, n in seen) == 200
    assert all(a[1] <= b[0] for a, b in zip(seen, seen[1:]))


def test_replays_have_more_batches_for_more_records(spark, small, monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_RECORDS", 500)
    r = jobs.Replay(spark, small, "many_batches", parts=2)
    batches = -(-r.inputs.records.count() // 500)
    assert len(r.recorded) == r.files == batches * session.parallelism(spark)
    assert [n for n in r.arrivals()] == [0, 1]
    assert len(session.data_files(spark, r.recording)) == len(r.recorded)


def test_message_lines_leave_out_records_without_a_value(spark, tmp_path):
    rows = [(None, v and bytearray(v), "t", 0, n, START, 0) for n, v in enumerate([b"a\nb", None, b"", "é".encode()])]
    recorded.record_message_lines(spark.createDataFrame(rows, BROKER_RECORD), str(tmp_path / "l"), files=2)
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "l")).collect()) == ["", "a b", "é"]
