"""Near copies by SimHash: 64-bit fingerprints that differ in few bits, compared exactly in tiles.

Fingerprints are tiled by the population counts of their 16-bit quarters.  Two
fingerprints that differ in r bits have counts that differ by r at most in sum,
so a tile meets only the tiles around it; the pairs of tiles beyond that, nearly
all of them, are never read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from declinewatch.operators.components import connected_components
from declinewatch.session import staged

SEED = 42
# Bits of a quarter, and the step between the counts of two quarters in a tile's number.
QUARTER = 16
STEP = 32
# Most fingerprints of a tile's two sides in one comparison; a fuller tile is cut into several.
OWN_ROWS = 8192
OFFERED_ROWS = 65536
# Pairs compared at a time, and rows a task gets by taking several small tiles.
PAIRS = 1 << 21
TASK_ROWS = 1 << 18
# Shingles whose bits are counted at a time.
SHINGLES = 1 << 14


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 without words.

    A bit is set when more than half of the hashes of the word shingles have it.
    ASCII letters count in lower case, a repeated shingle as often as it occurs;
    fewer words than ``width`` are one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - width + 1)
    cuts = zip(starts[:n].tolist(), ends[min(width, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in cuts), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES):
        some = hashes[at : at + SHINGLES]
        ones += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, bits) for every row of ``docs`` (doc_id, text; other columns are left out)."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(prints, "doc_id long, bits long")


def near_copies(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text; others are left out).

    Texts whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest doc_id that links reach, the row's own
    included.  The fingerprint is written as 16 hexadecimal digits.

    Null, empty and blank texts have fingerprint 0 and are linked like others.
    Rows are told apart by fingerprint, so repeated rows, rows that share a
    doc_id and rows without one all stay; where no linked row has a doc_id,
    component_id is null.  An empty table gives an empty result.  A text of any
    length is read whole.
    """
    rows = staged(fingerprints(docs, width), "fingerprints")
    distinct = staged(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    reached = connected_components(_links(distinct.select("bits"), radius)).toDF("bits", "component")
    groups = distinct.join(reached, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "component").select("bits", "component_id")
    text = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return rows.join(named, "bits").select("doc_id", text.alias("fingerprint"), "component_id")


def _tile(bits: str) -> Column:
    """The number of a fingerprint's tile: the population counts of its quarters."""
    quarters = [
        F.bit_count(F.shiftrightunsigned(bits, at).bitwiseAND(F.lit((1 << QUARTER) - 1).cast("long"))) * F.lit(STEP ** k)
        for k, at in enumerate(range(0, 64, QUARTER))
    ]
    return sum(quarters[1:], quarters[0]).cast("int")


def _steps(radius: int) -> list[int]:
    """Steps from a tile to itself and to the later one of each pair of tiles that may hold a link."""
    near = range(-radius, radius + 1)
    moves = (m for m in itertools.product(near, repeat=64 // QUARTER) if sum(map(abs, m)) <= radius)
    return sorted(step for m in moves if (step := sum(d * STEP**k for k, d in enumerate(m))) >= 0)


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``radius``, directly or over others.

    Each fingerprint is compared within its own tile and offered to the later
    tiles near it.  A tile with many fingerprints is cut into blocks, and what is
    offered to it into parts, so that a comparison is of bounded size.
    """
    prints = prints.withColumn("home", _tile("bits")).withColumn("mark", F.xxhash64("bits"))
    near = F.explode(F.array(*[F.col("home") + F.lit(s) for s in _steps(radius)]))
    sizes = prints.groupBy("home").count()
    offered = sizes.select(near.alias("tile"), "count").groupBy("tile").agg(F.sum("count").alias("offered"))
    # At most one row for each of the 17**4 combinations of population counts.
    tiles = staged(
        sizes.join(offered, F.col("home") == F.col("tile")).select(
            "tile",
            F.ceil(F.col("count") / OWN_ROWS).alias("blocks"),
            F.ceil(F.col("offered") / OFFERED_ROWS).alias("parts"),
            (F.col("count") * F.ceil(F.col("offered") / OFFERED_ROWS) + F.col("offered") * F.ceil(F.col("count") / OWN_ROWS)).alias("rows"),
        ),
        "tiles",
    )
    tasks = 1 + (tiles.agg(F.sum("rows")).first()[0] or 0) // TASK_ROWS
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    block, part = F.pmod("mark", F.col("blocks")), F.pmod(F.shiftright("mark", 20), F.col("parts"))
    placed = prints.select("bits", "mark", "home", near.alias("tile")).join(F.broadcast(tiles), "tile")
    at_home = F.col("tile") == F.col("home")
    own = placed.where(at_home).select("bits", "tile", block.alias("block"), upto("parts").alias("part"), F.lit(True).alias("own"))
    # Within a tile, a block is offered to the blocks before it.
    others = (
        placed.withColumn("own_block", block)
        .withColumn("block", upto("blocks"))
        .where(~at_home | (F.col("block") < F.col("own_block")))
        .select("bits", "tile", "block", part.alias("part"), F.lit(False).alias("own"))
    )

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("block", "ascending"), ("part", "ascending"), ("own", "descending")])
        bits, own = table["bits"].to_numpy(), table["own"].to_numpy()
        keys = np.stack([table[c].to_numpy() for c in ("tile", "block", "part")])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        found = []
        for a, b in zip(starts, np.append(starts[1:], len(bits))):
            members = int(own[a:b].sum())
            # The other parts of a block repeat its members; the first compares them with each other.
            root = link_near(bits[a:b], members, radius, within=keys[2, a] == 0)
            tied = np.flatnonzero(root != np.arange(b - a))
            found.append(np.stack([bits[a + tied], bits[a + root[tied]]]))
        both = np.concatenate(found, axis=1)
        return pa.table({"a": both[0], "b": both[1]})

    key = F.pmod(F.xxhash64("tile", "block", "part"), F.lit(tasks))
    return own.union(others).groupBy(key.alias("task")).applyInArrow(links, "a long, b long")


def link_near(bits: np.ndarray, members: int, radius: int, within: bool = True) -> np.ndarray:
    """For each fingerprint the first position it is connected with, comparing the first ``members`` with all.

    Without ``within``, members are compared with the others only.
    """
    root = np.arange(len(bits))
    first = 0 if within else members
    against = bits[first:].view(np.uint64)
    if not len(against):
        return root
    rows = max(1, PAIRS // len(against))
    for at in range(0, members, rows):
        some = bits[at : min(at + rows, members)].view(np.uint64)
        a, b = np.nonzero(np.bitwise_count(some[:, None] ^ against) <= radius)
        _unite(root, a + at, b + first)
    return root


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Connect positions ``a`` with ``b`` in ``root``, which names the first position of each connected set."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def group_documents_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to: three-word shingles, two bits."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
