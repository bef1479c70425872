"""Exact nearest-vector search by inner product, in tiles of queries and candidates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows of a tile's two sides.  Every vector is sent once per block of queries, so these are large.
QUERY_ROWS = 16384
SHARD_ROWS = 8192
# Queries of a tile that are multiplied at a time, which bounds the scores held in memory.
PRODUCT_ROWS = 1024
# Top lists merged into one at a time.
FAN_IN = 16


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have vec_id and vector (whole numbers as array<double>, products below
    2**53, so that sums are exact).  Returns query_id, rank from 1, vec_id and
    score; ties go to the smaller vec_id.  A query never matches its own vec_id.
    Null vectors and vectors with null, infinite or NaN components take no part;
    vectors of different lengths are not compared.  A repeated candidate row
    competes as often as it occurs, a repeated query counts once.

    Both sides are cut into blocks by a hash of vec_id.  Every block of queries
    meets every shard in one matrix product, which keeps only its k best per
    query; those short lists are then merged in a tree.
    """
    queries, vectors = _blocks(_usable(queries.dropDuplicates(["vec_id"])), QUERY_ROWS), _blocks(_usable(vectors), SHARD_ROWS)
    n_queries, n_shards = (x.agg(F.coalesce(F.max("blocks"), F.lit(1))).first()[0] for x in (queries, vectors))
    every_query_block, every_shard = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (n_queries, n_shards))
    asked = queries.select("vec_id", "vector", F.lit(True).alias("asks"), F.col("block").alias("query_block"), every_shard.alias("shard"))
    offered = vectors.select("vec_id", "vector", F.lit(False).alias("asks"), every_query_block.alias("query_block"), F.col("block").alias("shard"))
    sides = asked.union(offered)

    def tile(table: pa.Table) -> pa.Table:
        return _best_of_tile(table.combine_chunks(), k)

    lists = sides.groupBy("query_block", "shard").applyInArrow(tile, "query_id long, vec_id long, score long, shard int")
    best_first = [F.desc("score"), F.asc("vec_id")]
    while n_shards > FAN_IN:
        n_shards = -(-n_shards // FAN_IN)
        lists = lists.withColumn("shard", F.pmod("shard", F.lit(n_shards)))
        order = Window.partitionBy("query_id", "shard").orderBy(*best_first)
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")
    order = Window.partitionBy("query_id").orderBy(*best_first)
    return (
        lists.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "vector").where(F.col("vector").isNotNull() & finite)


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Deal vectors to as many blocks as hold about ``rows`` each."""
    blocks = max(1, -(-vectors.count() // rows))
    return vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "blocks", F.lit(blocks)
    )


def _best_of_tile(table: pa.Table, k: int) -> pa.Table:
    """The k best candidates of the tile for each of its queries."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    table = table.sort_by("vec_id")
    lengths = table["vector"].combine_chunks().value_lengths().to_numpy()
    asks, ids = table["asks"].to_numpy(), table["vec_id"].to_numpy()
    for length in np.unique(lengths[asks]):
        same = np.flatnonzero(lengths == length)
        flat = table["vector"].take(pa.array(same)).combine_chunks().flatten().to_numpy()
        matrix, asking, own = flat.reshape(len(same), length), asks[same], ids[same]
        query_ids, vec_ids = own[asking], own[~asking]
        if not len(vec_ids):
            continue
        asked, offered = matrix[asking], matrix[~asking].T
        for at in range(0, len(query_ids), PRODUCT_ROWS):
            some_ids = query_ids[at : at + PRODUCT_ROWS]
            scores = asked[at : at + PRODUCT_ROWS] @ offered
            scores[some_ids[:, None] == vec_ids[None, :]] = -np.inf
            rows = np.arange(len(some_ids))
            for _ in range(min(k, len(vec_ids))):
                best = scores.argmax(axis=1)  # the first of equal scores has the smallest vec_id
                value = scores[rows, best]
                real = value > -np.inf
                found.append((some_ids[real], vec_ids[best[real]], value[real].astype(np.int64)))
                scores[rows, best] = -np.inf
    query_id, vec_id, score = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((),) * 3))
    shard = table["shard"][0].as_py() if len(table) else 0
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score, "shard": pa.array([shard] * len(score), pa.int32())})


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one, on components in steps of 1/256."""
    step = lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 256).cast("double"))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", F.transform("embedding", step).alias("vector")
    )
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors)
