"""Recorded broker records: replaying a topic from files instead of a broker.

A recording is a folder of files in the broker's record layout (key, value,
topic, partition, offset, timestamp, timestampType), each holding one stretch of
arrival time.  A file stream takes files by modification time, so those times
follow the arrival order and a stream reads each partition in offset order, a
few files per micro-batch.  A text recording holds one message value per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from declinewatch import session
from declinewatch.schemas import BROKER_RECORD


def record_broker_records(records: DataFrame, folder: str, files: int = 4) -> list[str]:
    """Write broker records to a new ``folder`` as a replayable recording; returns its files in arrival order.

    One write sorts the records into ``files`` stretches of arrival time with
    about as many records each, so the input is read a fixed number of times
    however many files there are.  Within a file, rows are sorted by partition
    and offset.
    """
    return _record(records, folder, files, "parquet", records.columns)


def record_message_lines(records: DataFrame, folder: str, files: int = 4) -> list[str]:
    """Write each non-null record value as one text line, in files as of :func:`record_broker_records`.

    Line breaks within a value become spaces.
    """
    text = F.regexp_replace(F.col("value").cast("string"), r"[\r\n]", " ")
    lines = records.where(F.col("value").isNotNull()).select("timestamp", "partition", "offset", text.alias("value"))
    return _record(lines, folder, files, "text", ["value"])


def _record(records: DataFrame, folder: str, files: int, kind: str, columns: Sequence[str]) -> list[str]:
    stretches = records.repartitionByRange(files, "timestamp", "partition", "offset")
    stretches.sortWithinPartitions("partition", "offset").select(*columns).write.format(kind).save(folder)
    # File names begin with the number of their stretch.
    written = session.data_files(records.sparkSession, folder)
    session.order_by_time(records.sparkSession, written)
    return written


def read_recorded_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the broker records in a recording, ``max_files_per_trigger`` files per batch."""
    return (
        spark.readStream.schema(BROKER_RECORD)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def read_message_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of recorded message lines (column ``value``), a few files per batch."""
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(folder)
