"""Groups of documents whose word shingles overlap, found by an exact set join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from declinewatch.llm.words import hashed_shingles, mix, slices
from declinewatch.operators.components import connected_components
from declinewatch.session import staged

# Shingles that one task compares at a time; larger candidate groups are compared block by block.
BLOCK_SHINGLES = 4_000_000

# Candidate groups of more sets than this are taken apart by all their shingles before they are compared.
CROWD_SETS = 200


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text and any other columns).

    Two documents link when their sets of distinct ``width``-word shingles share
    at least ``percent`` of their union; component_id is the smallest doc_id
    reachable over links.  A text of fewer words is one shingle; null, empty and
    blank texts have none and stay alone.  Repeated rows come back as often.  Rows
    without a doc_id link like others; a group of nothing else has no component_id.

    The join is exact.  Sets that link share a shingle among the rarest
    ``100 - percent`` percent of each, so only those index positions are listed;
    a set whose rarest shingles nobody else has needs no comparison.  Sets that
    meet in such a list are compared in memory, where the overlaps of a set
    follow from those of the similar set before it.  Passages that many otherwise
    different texts contain tie no large groups together (see :func:`_families`).
    Equal sets are compared once.  Sets are told apart by 64-bit digests.
    """
    sets, named = _grouped_sets(docs, width, percent)
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return (
        sets.select("doc_id", "n", "set")
        .join(named.join(smallest, "component").select("set", "component_id"), "set", "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The row of ``docs`` with the smallest doc_id of every group of near duplicates, with all its columns.

    Groups are those of :func:`near_duplicate_groups`.  Rows with one doc_id but
    different texts are different documents; rows equal in both count once.  A
    group without any doc_id keeps one of its rows.  Null, empty and blank texts
    are no duplicates of each other and stay.
    """
    sets, named = _grouped_sets(docs, width, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    wordless = sets.where("n = 0").select("text_key")
    first = (
        sets.where("n > 0")
        .join(named.select("set", "component"), "set")
        .groupBy("component")
        .agg(F.min_by("text_key", order).alias("text_key"))
        .select("text_key")
    )
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), _text_key())
    return rows.join(first.union(wordless), "text_key", "left_semi").dropDuplicates(["text_key"]).select("row.*")


def _grouped_sets(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The shingle sets of all rows, and (set, first_doc, component) of the different ones."""
    sets = staged(_shingle_sets(docs, width, percent, _counted_share(percent)), "shingle-sets")
    classes = _classes(sets)
    members = _members(docs, sets, classes, percent)
    families = staged(_families(members, width, percent), "families")
    links = staged(_compare(members, families, width, percent), "near-duplicate-links")
    roots = connected_components(links)
    named = classes.join(roots.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "first_doc", F.coalesce("component", "set").alias("component")
    )
    return sets, named


def _classes(sets: DataFrame) -> DataFrame:
    """The different sets, each with its smallest doc_id and one of its texts."""
    return (
        sets.where("n > 0")
        .groupBy("set")
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.min("text_key").alias("text_key"),
            F.first("n").alias("n"),
            F.first("near").alias("near"),
        )
    )


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("text_key")


def _prefix(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of its rarest shingles a set of ``n`` must list to meet every set it links with."""
    return n - (percent * n + 99) // 100 + (n > 0)


def _counted_share(percent: int) -> float:
    """The share of all hash values that every set lists, a little more than its prefix."""
    return min(1.0, 1.25 * (100 - percent) / 100)


def _shingle_sets(docs: DataFrame, width: int, percent: int, share: float) -> DataFrame:
    """Each document's set: size, digest, and its smallest shingle hashes as the part to be listed.

    The listed part holds every hash in the lowest ``share`` of all hash values
    (``near`` of them), whose document counts are then exact, and at least the prefix length.
    ``text_key`` finds the text again, also where rows share a doc_id or have none.
    """
    bound = np.uint64(min(int(share * 2.0**64), 2**64 - 1))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                hashes, offsets = hashed_shingles(texts, width)
                n = np.diff(offsets)
                sums = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64))
                digest = mix(sums[offsets[1:]] - sums[offsets[:-1]] + mix(n.astype(np.uint64)))
                below = np.concatenate([[0], np.cumsum(hashes < bound)])
                near = below[offsets[1:]] - below[offsets[:-1]]
                listed = np.maximum(near, _prefix(n, percent))
                ends = np.concatenate([[0], np.cumsum(listed)])
                take = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], listed)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array(n),
                        pa.array(digest.view(np.int64)),
                        pa.array(near),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[take].view(np.int64))),
                        batch.column(2).slice(at, len(texts)),
                    ],
                    names=["doc_id", "n", "set", "near", "listed", "text_key"],
                )

    return docs.select("doc_id", "text", _text_key()).mapInArrow(
        sets, "doc_id long, n long, set long, near long, listed array<long>, text_key long"
    )


def _rarest_shared(sets: DataFrame, classes: DataFrame, percent: int, share: float) -> DataFrame:
    """(shingle, set, n) for shingles that different sets have, among the rarest of each set.

    All sets order shingles alike: those counted in full first, by count, then
    the rest by hash.  Shingles of one set only come first and are never listed.
    """
    rows = sets.select("set", F.explode("listed").alias("shingle"))
    shared = (
        rows.groupBy("shingle")
        .agg(F.count("*").alias("df"), F.min("set").alias("low"), F.max("set").alias("high"))
        .where("low <> high")
        .select("shingle", "df")
    )
    # Hashes compare as unsigned numbers: shift them so that signed comparison agrees.
    bound = min(int(share * 2.0**64), 2**64 - 1) - 2**63
    unsigned = F.col("shingle").bitwiseXOR(F.lit(-(2**63)))
    known = (
        rows.join(shared, "shingle")
        .groupBy("set", "shingle")
        .agg(F.first("df").alias("df"))
        .withColumn("counted", unsigned < F.lit(bound))
    )
    own = Window.partitionBy("set")
    room = F.col("n") - F.ceil(F.lit(percent) * F.col("n") / 100) + 1 - F.col("near") + F.col("n_counted")
    return (
        known.withColumn("n_counted", F.sum(F.col("counted").cast("long")).over(own))
        .withColumn("rank", F.row_number().over(own.orderBy(F.desc("counted"), "df", "shingle")))
        .join(classes.select("set", "n", "near"), "set")
        .where((F.col("rank") <= room) | ~F.col("counted"))
        .select("shingle", "set", "n")
    )


def _met(candidates: DataFrame) -> DataFrame:
    """(set, family) for sets that meet another one in a list, directly or over others."""
    heads = (
        candidates.groupBy("shingle").agg(F.min("set").alias("b"), F.max("set").alias("top")).where("b <> top")
    )
    met = candidates.join(heads, "shingle").select(F.col("set").alias("a"), "b")
    return connected_components(met).toDF("set", "family")


def _members(docs: DataFrame, sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(set, family, n, text) for the sets that meet another one by the shingles listed of all documents."""
    candidates = staged(_rarest_shared(sets, classes, percent, _counted_share(percent)), "shared-shingles")
    met = _met(candidates).join(classes, "set").select("set", "family", "n", "text_key")
    return staged(met.join(docs.select("text", _text_key()), "text_key").drop("text_key"), "candidate-texts")


def _families(members: DataFrame, width: int, percent: int) -> DataFrame:
    """(set, family, n): the groups of sets to be compared with each other.

    Documents list only part of their shingles, so short texts with a common
    passage may meet by it, and such meetings tie ever more texts together as a
    corpus grows.  Groups of many sets are therefore formed anew from all
    shingles of their members: then a passage that many share is among the
    rarest of a set only if the set holds little else.
    """
    crowds = staged(members.groupBy("family").agg(F.count("*").alias("k")).where(F.col("k") > CROWD_SETS), "crowds")
    met = members.select("set", "family", "n").distinct()
    if crowds.isEmpty():
        return met
    texts = members.join(crowds, "family", "left_semi").select(F.col("set").alias("doc_id"), "text")
    whole = staged(_shingle_sets(texts, width, percent, 1.0), "crowd-sets")
    different = whole.select("set", "n", "near").distinct()
    apart = _met(staged(_rarest_shared(whole, different, percent, 1.0), "crowd-shingles"))
    apart = apart.join(different, "set").select("set", "family", "n")
    return met.join(crowds, "family", "left_anti").select("set", "family", "n").union(apart)


def _compare(members: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b): links that connect all linked sets of every family.

    Small families share tasks.  A family beyond BLOCK_SHINGLES is cut into
    blocks and each pair of blocks is a task, so no task holds more than two.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    total = families.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = max(1, 8 * total // BLOCK_SHINGLES)
    blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    block = F.pmod(F.xxhash64("set"), F.col("blocks"))
    placed = (
        families.join(sizes, "family")
        .withColumn("block", block)
        .withColumn("other", F.explode(blocks))
        .select(
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(buckets))).otherwise(F.col("family")).alias("part"),
            F.least("block", "other").alias("i"),
            F.greatest("block", "other").alias("j"),
            F.col("blocks").alias("of"),
            "family",
            "set",
        )
    )

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("set", "ascending")])
        family, sets = table["family"].to_numpy(), table["set"].to_numpy()
        # A repeated row stands for its set once.
        keep = np.append(True, sets[1:] != sets[:-1]) if len(sets) else np.zeros(0, bool)
        table, family, sets = table.filter(pa.array(keep)), family[keep], sets[keep]
        hashes, sizes = [], []
        for _, texts in slices(table["text"]):
            values, offsets = hashed_shingles(texts, width)
            hashes.append(values)
            sizes.append(np.diff(offsets))
        values = np.concatenate(hashes)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        starts = np.append(np.flatnonzero(np.append(True, family[1:] != family[:-1])), len(family))
        found = [
            sets[a + link_sets([values[offsets[k] : offsets[k + 1]] for k in range(a, b)], percent)]
            for a, b in zip(starts[:-1], starts[1:])
        ]
        both = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pa.table({"a": both[:, 0], "b": both[:, 1]})

    return (
        placed.join(members.select("set", "text"), "set")
        .groupBy("part", "i", "j", "of")
        .applyInArrow(links, "a long, b long")
    )


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs of positions in ``sets`` that connect all sets linked at ``percent``, directly or over others.

    Sets are taken by size.  Elements that most sets have are noted where they are
    missing instead: differences between sets stay the same, and the lists of
    elements stay short among near copies.  ``overlap`` holds how many notes each
    earlier set shares with the current one; for a set close to the one before, it
    is mended by the lists of the notes in which the two differ instead of counted
    anew.  Lists are in order of position, so the part of later sets is skipped whole.
    """
    order = sorted(range(len(sets)), key=lambda k: (len(sets[k]), int(sets[k][0]) if len(sets[k]) else 0))
    sizes = np.array([len(sets[k]) for k in order], np.int64)
    elements, ids = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    usual = np.flatnonzero(2 * np.bincount(ids, minlength=len(elements)) > len(order))
    notes = [np.setxor1d(ids[a:b], usual, assume_unique=True) for a, b in zip(bounds[:-1], bounds[1:])]
    noted = np.array([len(note) for note in notes], np.int64)
    ids = np.concatenate(notes)
    holders = np.repeat(np.arange(len(order)), noted)[np.argsort(ids, kind="stable")]
    lists = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=len(elements)))])
    # Two sets share as many elements as notes, and half of what both have more elements than notes.
    more = sizes - noted
    label = np.arange(len(order))
    overlap = np.zeros(len(order), np.int64)
    for k in range(1, len(order)):
        own, last = notes[k], notes[k - 1]
        new = np.setdiff1d(own, last, assume_unique=True)
        gone = np.setdiff1d(last, own, assume_unique=True)
        if len(new) + len(gone) < len(own):
            overlap[k - 1] = noted[k - 1]
        else:
            overlap[:k], new, gone = 0, own, own[:0]
        for change, changed in ((1, new), (-1, gone)):
            for e in changed:
                at = holders[lists[e] : lists[e + 1]]
                overlap[at[: np.searchsorted(at, k)]] += change
        # Smaller sets than this share too little even if the current one holds them whole.
        low = int(np.searchsorted(sizes[:k], -(-percent * sizes[k] // 100)))
        shared = overlap[low:k] + (more[k] + more[low:k]) // 2
        linked = low + np.flatnonzero(100 * shared >= percent * (sizes[k] + sizes[low:k] - shared))
        if len(linked):
            roots = np.unique(label[linked])
            label[k] = roots[0]
            if len(roots) > 1:
                label[:k][np.isin(label[:k], roots)] = roots[0]
    tied = np.flatnonzero(label != np.arange(len(order)))
    places = np.array(order, np.int64)
    return np.stack([places[tied], places[label[tied]]], axis=1)


def group_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: five-word shingles, at least 80 percent shared."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
