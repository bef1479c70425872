"""Sinks that a micro-batch (or a bounded batch) is delivered to.

Every sink writes one batch at a time and is told the batch id, so that a
retried batch replaces its own rows instead of adding them again:

* :class:`FolderTarget` keeps one Parquet sub-folder per batch id and
  overwrites it on retry;
* :class:`JdbcTarget` appends to a database table and, on retry, first deletes
  the rows carrying that batch id;
* :class:`KafkaTopicTarget` publishes keyed messages; a broker topic is
  append-only, so a retried batch is there twice, and headers let consumers
  tell: totals carry their batch, enriched rows their source record;
* :class:`ConsoleTarget` prints the whole batch, untruncated, where its rows
  are, and :class:`PreviewTarget` its first rows on the driver.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from declinewatch.functions.messages import header, json_object
from declinewatch.session import path_exists
from declinewatch.sinks import jdbc
from declinewatch.sources.kafka import KafkaTopic

BATCH_ID = "batch_id"


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """``batch`` for several readers: kept on the executors meanwhile, unless the caller keeps it already."""
    if batch.is_cached:
        yield batch
        return
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


class Target:
    """A place one batch of rows is delivered to."""

    # Whether rows are to be encoded as (key, value) messages first.
    takes_messages = False

    def validate(self) -> None:
        """Raise ``ValueError`` when the target is not usable."""

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


@dataclass(frozen=True)
class FolderTarget(Target):
    """Parquet files under ``path``, one ``batch_id=<n>`` folder per batch."""

    path: str

    def validate(self) -> None:
        if not self.path:
            raise ValueError("a folder target needs a path")

    def batch_path(self, batch_id: int) -> str:
        return os.path.join(self.path, f"{BATCH_ID}={batch_id}")

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """Everything delivered so far, with the ``batch_id`` column.

        With the ``schema`` of the delivered rows, a target that received no
        batch reads as an empty table.
        """
        if schema is not None and not path_exists(spark, self.path):
            return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())]))
        return spark.read.option("basePath", self.path).parquet(self.path)


def print_lines(title: str, rows: Iterator[tuple[str]]) -> None:
    """Print the text of each row after ``title``, one whole line at a time, as other tasks print meanwhile."""
    for (line,) in rows:
        sys.stdout.buffer.write(f"{title} {line}\n".encode())
        sys.stdout.buffer.flush()


@dataclass(frozen=True)
class ConsoleTarget(Target):
    """The console: prints every row of each batch as a JSON object with all its values in full.

    Each executor prints the rows it holds, so however long a batch is, none of
    them passes through the driver.  A local session prints them on its own
    console, a cluster in the executors' logs.  Outputs that run together share a
    console, so each line begins with its batch.  With ``columns`` only those are printed.
    """

    title: str = "batch"
    columns: tuple = ()

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(json_object(self.columns or batch.columns))
        lines.foreachPartition(partial(print_lines, f"{self.title} {batch_id}"))


@dataclass(frozen=True)
class PreviewTarget(Target):
    """The driver's console: prints the first ``rows`` rows of each batch as a table, untruncated.

    Only these rows come to the driver.  The batch is computed whole first, so
    that a stream's state is committed.
    """

    title: str = "batch"
    rows: int = 20

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        print(f"-------- {self.title} {batch_id} --------")
        with computed_once(batch):
            batch.count()
            batch.show(self.rows, truncate=False)


@dataclass(frozen=True)
class KafkaTopicTarget(Target):
    """A broker topic; rows must already be (key, value) messages, with headers if they have any.

    Each message also gets its batch as a header: of two totals with one key the
    one with the higher batch is newer, and one with the same batch a repeat.
    """

    topic: KafkaTopic
    takes_messages = True

    def validate(self) -> None:
        self.topic.validate()

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        with_batch(batch, batch_id).write.format("kafka").options(**self.topic.sink_options()).save()


def with_batch(messages: DataFrame, batch_id: int) -> DataFrame:
    """``messages`` with their batch as a further header."""
    own = F.array(header(BATCH_ID, F.lit(batch_id)))
    headers = F.concat("headers", own) if "headers" in messages.columns else own
    return messages.select("key", "value", headers.alias("headers"))


@dataclass(frozen=True)
class JdbcTarget(Target):
    """A database table reached through JDBC; rows carry their ``batch_id``."""

    connection: jdbc.Connection
    table: str
    options: dict = field(default_factory=dict)

    def validate(self) -> None:
        self.connection.validate()
        if not self.table:
            raise ValueError("a database target needs a table name")

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if jdbc.table_exists(spark, self.connection, self.table):
            jdbc.execute(spark, self.connection, f"DELETE FROM {self.table} WHERE {BATCH_ID} = {int(batch_id)}")
        jdbc.write_table(batch.withColumn(BATCH_ID, F.lit(batch_id)), self.connection, self.table, "append")


@dataclass(frozen=True)
class Tee(Target):
    """Delivers each batch to several targets in turn."""

    targets: tuple

    def validate(self) -> None:
        for t in self.targets:
            t.validate()

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """What the first of the targets that keep rows holds."""
        return next(t for t in self.targets if hasattr(t, "read")).read(spark, schema)

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            for t in self.targets:
                t.deliver(batch, batch_id)
