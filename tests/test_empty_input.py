"""Jobs over an input with no broker records return empty results."""

from __future__ import annotations

import pytest

from declinewatch.plans import backfill, batch
from declinewatch.streaming import jobs
from helpers import write_tables


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), [])


@pytest.mark.parametrize(
    "job",
    [
        batch.amount_by_account_type,
        batch.decode_transactions,
        jobs.stream_amount_by_account_type,
        jobs.stream_enrich,
        jobs.stream_route_by_target,
        jobs.restart_totals_after_stop,
        jobs.publish_totals_to_topic,
    ],
)
def test_no_records(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_counts_are_zero(spark, empty, tmp_path):
    counts = {r["output"]: r["rows"] for r in backfill.decline_backfill_batch(spark, empty, str(tmp_path / "out")).collect()}
    assert set(counts.values()) == {0} and len(counts) == 8
    stream = {r["output"]: r["rows"] for r in jobs.decline_monitor_stream(spark, empty, trigger=None).collect()}
    assert set(stream.values()) == {0} and len(stream) == 7
