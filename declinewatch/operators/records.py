"""Broker-record identity: counting each delivered record once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from declinewatch.schemas import RECORD_ID
from declinewatch.session import parallelism


def distinct_records(
    records: DataFrame, watermark: str | None = None, time_column: str = "event_time"
) -> DataFrame:
    """One row per broker record, identified by (topic, partition, offset).

    A record delivered twice at the same offset is the same event and is kept
    once; equal content at another offset is another event and stays.

    On a bounded DataFrame this is one shuffle, which spreads evenly because
    offsets are unique within a partition.  The rows must hold nothing but the
    record identity and values derived from the record: copies are then
    whole-row equal and a plain ``distinct`` keeps one.  It aggregates on
    grouping keys only (a hash aggregate with no buffers), and an input already
    hash-partitioned by the record identity is deduplicated without another
    exchange.

    On a stream the identities seen stay in the state store, so a record of any
    age counts, once; the streaming jobs keep it in RocksDB, not in memory.  Only a
    job whose feature is to drop late rows passes a ``watermark`` on
    ``time_column``, which also bounds that state.
    """
    if not records.isStreaming:
        return records.distinct()
    if watermark is None:
        return records.dropDuplicates(list(RECORD_ID))
    return records.withWatermark(time_column, watermark).dropDuplicatesWithinWatermark(list(RECORD_ID))


def spread_records(records: DataFrame) -> DataFrame:
    """Hash-partition records by identity when the scan yields too few tasks.

    Decoding is the costliest per-record step.  A table stored as a few large
    unsplittable files would be decoded by a few tasks only; this spreads such
    input over the session's default parallelism first.  Partitioning by the
    record identity is also what deduplication needs, so it adds no exchange
    there.  Inputs that already arrive in enough splits, as a large table does,
    are returned unchanged.
    """
    if records.isStreaming:
        return records
    target = parallelism(records.sparkSession)
    try:
        splits = records.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API keep the scan's own split.
        return records
    if splits >= target:
        return records
    return records.repartition(target, *RECORD_ID)
