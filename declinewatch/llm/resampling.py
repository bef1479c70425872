"""Drawing the documents of a corpus that look most like a target corpus, by importance weights of hashed words."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from declinewatch.llm.radix import with_places
from declinewatch.session import staged

BUCKETS = 10_000
# Distinct features whose buckets a task remembers before it starts anew.
REMEMBERED = 1 << 19
# Bytes of a text: ASCII letters in lower case, digits and all of non-ASCII characters stay, others part words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class _Buckets(dict):
    """The bucket of each feature, remembered."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % BUCKETS
        return bucket

    def of(self, text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
        """The number of words of a text and the buckets of all its runs of up to ``longest`` words."""
        words = (text or b"").translate(_WORD_BYTES).split()
        found = list(map(self.__getitem__, words))
        for n in range(2, longest + 1):
            found += [self[b" ".join(words[i : i + n])] for i in range(len(words) - n + 1)]
        return len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of the ``text`` column fall in each bucket; every task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = _Buckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(buckets.of(text.as_py(), longest)[1], minlength=BUCKETS)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    parts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier the target makes it than the raw corpus, one added to each count."""
    raw_size, target_size = int(raw.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratio = lambda s, t: float((t + 1) * raw_size) / float((s + 1) * target_size)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def luck(doc_id: int | None, seed: int) -> int:
    """1000 times a Gumbel number that depends on the document and ``seed`` alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resampling_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, seed: int = 2024
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text; others are left out).

    A word is a run of ASCII letters and digits and other characters beyond
    ASCII; features are all runs of up to ``longest`` words.  The weight is the
    mean gain of a text's features, the score adds :func:`luck`, so that the
    highest scores are a draw without replacement in proportion to the weights.
    Of the rows with at least ``min_words`` words, ``percent`` are drawn; they
    are ranked from 1, ties by the smaller doc_id, the others have no rank.

    Null and empty texts have no features and weight 0.  Repeated rows compete
    as often as they occur, rows without a doc_id come last among equal scores.
    An empty ``docs`` gives an empty result; with an empty ``target`` the texts
    of rare words weigh most.  A text of any length counts whole.
    """
    gain = gains(bucket_counts(docs, longest), bucket_counts(target, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in batches:
            ids, columns = batch.column(0).to_pylist(), [[], [], [], []]
            for doc_id, text in zip(ids, batch.column(1)):
                words, found = buckets.of(text.as_py(), longest)
                weight = int(gain[found].sum()) // max(1, len(found))
                for column, value in zip(columns, (words, len(found), weight, weight + luck(doc_id, seed))):
                    column.append(value)
            arrays = [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_features", "weight", "score"])

    scored = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long, score long"
    )
    scored = staged(scored, "resampling-scores")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    placed = with_places(scored.where(long_enough), [-F.col("score"), F.col("doc_id")])
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return placed.select(*columns, rank.alias("rank")).union(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("long"))
    )


def resampled_documents(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`resampling_ranks` draws, with all their columns; rows of one doc_id go together."""
    drawn = resampling_ranks(docs, target, **settings).where("rank is not null").select(F.col("doc_id").alias("drawn_id")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn_id"]), "left_semi")


def rank_documents_by_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight, score and rank in a draw of a tenth that resembles the benchmark texts."""
    read = lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
    return resampling_ranks(read("documents"), read("benchmark"))
