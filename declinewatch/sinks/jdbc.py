"""Relational databases through JDBC: parallel reads, save modes and keyed merges.

Connection settings and credentials come from job arguments.  A read is split
into ``num_partitions`` ranges of a numeric column with about as many rows each, so
executors read in parallel and every stored row is read exactly once.  A merge writes the batch
in parallel to a staging table and then runs one statement in the database
that updates present keys and inserts new ones.  Group keys may be null or long
texts, so merged tables are keyed by a digest of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from declinewatch.functions.messages import json_object

KEY_DIGEST = "key_digest"
SAVE_MODES = ("overwrite", "append", "ignore", "error")


@dataclass(frozen=True)
class Connection:
    """JDBC URL, credentials and driver class of a database."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    def validate(self) -> None:
        if not self.url or not self.url.startswith("jdbc:"):
            raise ValueError("a database connection needs a jdbc: URL")

    def properties(self) -> dict[str, str]:
        props = {}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props


def bounds_query(table: str, column: str, ranges: int) -> str:
    """The query for the first value of each of ``ranges`` runs of ``column`` with as many rows each."""
    numbered = f"SELECT {column} AS v, NTILE({int(ranges)}) OVER (ORDER BY {column}) AS n FROM {table} WHERE {column} IS NOT NULL"
    return f"SELECT MIN(v) AS lo FROM ({numbered}) t GROUP BY n"


def range_conditions(column: str, bounds: Sequence[int]) -> list[str]:
    """Conditions, one per task, that between them hold for every row once; nulls go with the first."""
    cuts = sorted(set(bounds))[1:]
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *inner, f"{column} >= {cuts[-1]}"]


def read_table(
    spark: SparkSession,
    conn: Connection,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """A database table, read in up to ``num_partitions`` parallel ranges of ``partition_column``.

    The database itself finds bounds between which lie as many rows each, however
    the numbers cluster.
    """
    conn.validate()
    if partition_column is None:
        return spark.read.jdbc(conn.url, table, properties=conn.properties())
    query = f"({bounds_query(table, partition_column, num_partitions)}) bounds"
    bounds = [int(r[0]) for r in spark.read.jdbc(conn.url, query, properties=conn.properties()).collect()]
    return spark.read.jdbc(
        conn.url, table, predicates=range_conditions(partition_column, bounds), properties=conn.properties()
    )


def write_table(df: DataFrame, conn: Connection, table: str, mode: str) -> None:
    """Write ``df`` to ``table`` under a save mode: overwrite, append, ignore or error."""
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}, not {mode!r}")
    conn.validate()
    df.write.mode(mode).jdbc(conn.url, table, properties=conn.properties())


def _jvm_connection(spark: SparkSession, conn: Connection):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in conn.properties().items():
        props.setProperty(k, v)
    if conn.driver:
        jvm.java.lang.Class.forName(conn.driver)
    return jvm.java.sql.DriverManager.getConnection(conn.url, props)


def execute(spark: SparkSession, conn: Connection, statement: str) -> int:
    """Run one statement in the database from the driver; returns the update count."""
    c = _jvm_connection(spark, conn)
    try:
        s = c.createStatement()
        try:
            return s.executeUpdate(statement)
        finally:
            s.close()
    finally:
        c.close()


def table_exists(spark: SparkSession, conn: Connection, table: str) -> bool:
    c = _jvm_connection(spark, conn)
    try:
        meta = c.getMetaData()
        for name in (table, table.upper(), table.lower()):
            rs = meta.getTables(None, None, name, None)
            try:
                if rs.next():
                    return True
            finally:
                rs.close()
        return False
    finally:
        c.close()


def keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with ``key_digest``: the SHA-256 of its key columns as 64 hexadecimal digits.

    Keys of any length get digests alike in length, which every database can
    index.  Keys that differ only in letter case or trailing spaces, which many
    databases take as equal, or in null and empty text, get different ones.
    """
    return df.withColumn(KEY_DIGEST, F.sha2(json_object(keys), 256))


def merge_statement(table: str, staging: str, columns: Sequence[str], dialect: str) -> str:
    """The statement that merges ``staging`` into ``table`` by ``key_digest``; ``columns`` are the others.

    ``dialect`` is ``"mysql"`` (``INSERT ... ON DUPLICATE KEY UPDATE``) or
    ``"merge"`` (standard ``MERGE``, for databases that have it).
    """
    every = [KEY_DIGEST, *columns]
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in columns)
        return f"INSERT INTO {table} ({', '.join(every)}) SELECT {', '.join(every)} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    if dialect == "merge":
        updates = ", ".join(f"{c} = s.{c}" for c in columns)
        return (
            f"MERGE INTO {table} t USING {staging} s ON t.{KEY_DIGEST} = s.{KEY_DIGEST} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(every)}) VALUES ({', '.join(f's.{c}' for c in every)})"
        )
    raise ValueError(f"unknown merge dialect {dialect!r}")


# Column types of upserted tables.  Texts are of any length, as no index needs them.
_COLUMN_TYPES = {"string": "TEXT", "double": "DOUBLE PRECISION", "bigint": "BIGINT", "int": "INTEGER", "boolean": "BOOLEAN"}


def creation_statement(table: str, rows: DataFrame) -> str:
    """The statement that creates a table of :func:`keyed` ``rows``, with the digest as primary key."""
    columns = [f"{c} {_COLUMN_TYPES[kind]}" for c, kind in rows.dtypes if c != KEY_DIGEST]
    return f"CREATE TABLE {table} ({KEY_DIGEST} CHAR(64) PRIMARY KEY, {', '.join(columns)})"


def upsert(
    batch: DataFrame,
    conn: Connection,
    table: str,
    keys: Sequence[str],
    batch_id: int,
    dialect: str = "merge",
) -> None:
    """Merge ``batch`` into ``table`` by ``keys``: update present keys, insert new ones.

    The batch goes to a staging table named after the batch id in parallel,
    then one statement merges it.  Merging the same batch again gives the same
    table, so a retried micro-batch is harmless.
    """
    spark = batch.sparkSession
    rows = keyed(batch, keys)
    if not table_exists(spark, conn, table):
        execute(spark, conn, creation_statement(table, rows))
    staging = f"{table}_staging_{int(batch_id)}"
    write_table(rows, conn, staging, "overwrite")
    try:
        execute(spark, conn, merge_statement(table, staging, batch.columns, dialect))
    finally:
        execute(spark, conn, f"DROP TABLE {staging}")
