"""Session settings and shared storage the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC so that zone-less event times and window bounds
# are UTC text, and adaptive execution so that shuffles coalesce and a hot
# account's join partition is split at run time.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to ``spark`` and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and job tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session may leave
    that unset and gets a fresh local folder; on a cluster other machines could
    not read such a folder, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="declinewatch-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def parallelism(spark: SparkSession) -> int:
    """The number of tasks the cluster runs at once (its default parallelism)."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under :func:`shared_root` for one run of ``job``."""
    root = shared_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and return it as read from there.

    Later steps then neither compute it again nor depend on the executors that
    made it.  The folder belongs to the run; the shared root's retention clears it.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path`` and the path as it takes it (local, HDFS, object store)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents on its file system."""
    fs, hpath = _located(spark, path)
    fs.mkdirs(hpath)


def path_size(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` on its file system."""
    fs, hpath = _located(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """The data files right under ``folder``, by name."""
    fs, hpath = _located(spark, folder)
    found = [str(f.getPath().toString()) for f in fs.listStatus(hpath) if f.isFile()]
    return sorted(f for f in found if os.path.basename(f)[0] not in "._")


def order_by_time(spark: SparkSession, files: list[str]) -> None:
    """Give ``files`` modification times in their order, a millisecond apart, ending now.

    File systems that let nobody set times (most object stores) keep the order of writing.
    """
    start = int(time.time() * 1000) - len(files)
    for n, file in enumerate(files):
        fs, hpath = _located(spark, file)
        fs.setTimes(hpath, start + n, -1)


def move_into(spark: SparkSession, files: list[str], folder: str) -> None:
    """Move ``files`` into ``folder``, which is created if missing; they keep their times."""
    make_dirs(spark, folder)
    for file in files:
        fs, hpath = _located(spark, file)
        if not fs.rename(hpath, _located(spark, os.path.join(folder, os.path.basename(file)))[1]):
            raise OSError(f"could not move {file} into {folder}")


def move(spark: SparkSession, path: str, to: str) -> None:
    """Give a file or folder a new path, which must not exist yet; its content appears there at once."""
    make_dirs(spark, os.path.dirname(to))
    fs, hpath = _located(spark, path)
    if path_exists(spark, to) or not fs.rename(hpath, _located(spark, to)[1]):
        raise OSError(f"could not move {path} to {to}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not exist yet; readers see it whole or not at all."""
    draft = os.path.join(os.path.dirname(path), f"_{uuid.uuid4().hex}")
    fs, hpath = _located(spark, draft)
    out = fs.create(hpath)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    move(spark, draft, path)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, hpath = _located(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made itself in this run."""
    fs, hpath = _located(spark, path)
    fs.delete(hpath, True)


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast size limit in bytes (-1 when broadcasting is off)."""
    text = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)
