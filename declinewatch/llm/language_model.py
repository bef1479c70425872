"""A class-based bigram language model trained on a corpus, and the scores it gives every text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from declinewatch.llm.words import hashed_words, mix, slices
from declinewatch.session import staged

# Bytes of text whose words one task counts or scores together.
CHUNK_BYTES = 16 << 20
# Most frequent words that are classed first, and groups by ending that give all others the class they start from.
FREQUENT, ENDINGS = 500, 128
# Times that every word of the training texts may then move to a better class, and words that one task moves together.
SWEEPS, MOVED_WORDS = 2, 100_000
# A neighbouring class of a word (the class before, or classes + the class after) and how often it stands there.
NEIGHBOUR = np.dtype([("slot", "<u2"), ("n", "<u4")])


@dataclass
class Units:
    """What the first clustering moves: frequent words, groups of words by their last two letters, and the end of text."""

    frequent: np.ndarray  # word hashes in ascending order

    @property
    def end(self) -> int:
        return len(self.frequent) + ENDINGS

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        rare = len(self.frequent) + (mix(endings.astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)
        if not len(self.frequent):
            return rare
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, at, rare)


def score_texts(docs: DataFrame, train: Column, classes: int = 32) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model of the rows for which ``train`` is true.

    Tokens are words with ASCII letters in lower case, then one end of text;
    null is an empty text.  Returns doc_id, trained_on, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (log10 probability by smoothed
    word frequency) and score (by the class model).

    The class model multiplies the chance of a token's class after the class of
    the token before with the chance of the token within its class.  Every word
    of the training texts has a class by its own neighbours.  All counts come from
    all training texts.  Texts are dealt to chunks; a chunk asks for
    the counts of its own distinct words, so that no task holds the vocabulary.
    Without training rows every token is unknown and scores follow the smoothing.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, -(-size // CHUNK_BYTES))))
    texts = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("trained_on"), chunk.alias("chunk"))

    used = texts.groupBy("chunk").applyInArrow(_count_words, "chunk long, word long, ending long, n long")
    same = Window.partitionBy("word")
    counted = staged(
        used.withColumn("count", F.sum("n").over(same)).withColumn("first", F.min("chunk").over(same) == F.col("chunk")),
        "word-counts",
    )
    vocabulary = counted.where("first and count > 0")
    frequent = [r.word for r in vocabulary.orderBy(F.desc("count"), "word").limit(FREQUENT).select("word").collect()]
    units = Units(np.sort(np.array(frequent, np.int64).view(np.uint64)))
    class_of = _first_classes(texts, units, classes)
    end = int(class_of[units.end])
    words, follows = _exchange_words(texts, counted, units, class_of, classes)
    after = np.log10((follows + 0.5) / (follows.sum(axis=1, keepdims=True) + 0.5 * classes))
    n_texts = texts.where("trained_on").count()
    tokens, distinct = np.zeros(classes, np.int64), np.zeros(classes, np.int64)
    for k, n, m in words.where("first and count > 0").groupBy("class").agg(F.sum("count"), F.count("*")).collect():
        tokens[k], distinct[k] = n, m
    tokens[end] += n_texts
    distinct[end] += n_texts > 0
    total, known = int(tokens.sum()), int(distinct.sum())

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        words = counts["word"].to_numpy()
        order = np.argsort(words)
        words, seen, classed = words[order], counts["count"].to_numpy()[order], counts["class"].to_numpy()[order]
        parts = []
        for at, rows in slices(texts["text"]):
            hashes, bounds, _ = hashed_words(rows)
            n = np.diff(bounds) + 1
            starts = bounds[:-1] + np.arange(len(n))
            ends = starts + n - 1
            is_word = np.ones(int(n.sum()), bool)
            is_word[ends] = False
            c = np.full(len(is_word), n_texts, np.int64)
            own = np.full(len(is_word), end)
            if len(hashes):
                place = np.searchsorted(words, hashes.view(np.int64))
                c[is_word], own[is_word] = seen[place], classed[place]
            before = np.append(end, own[:-1])
            before[starts] = end
            base = np.log10((c + 0.5) / (total + 0.5 * (known + 1)))
            within = np.log10((c + 0.5) / (tokens[own] + 0.5 * (distinct[own] + 1)))
            parts.append(
                pa.table(
                    {
                        "doc_id": texts["doc_id"].slice(at, len(rows)),
                        "trained_on": texts["trained_on"].slice(at, len(rows)),
                        "n_tokens": n,
                        "n_known": np.add.reduceat((c > 0).astype(np.int64), starts),
                        "train_tokens": np.full(len(rows), total),
                        "base_score": np.add.reduceat(base, starts),
                        "score": np.add.reduceat(after[before, own] + within, starts),
                    }
                )
            )
        return pa.concat_tables(parts) if parts else _NO_SCORES

    return (
        texts.groupBy("chunk")
        .cogroup(words.select("chunk", "word", "count", "class").groupBy("chunk"))
        .applyInArrow(
            score,
            "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


_NO_SCORES = pa.schema(
    [("doc_id", pa.int64()), ("trained_on", pa.bool_())]
    + [(name, pa.int64()) for name in ("n_tokens", "n_known", "train_tokens")]
    + [("base_score", pa.float64()), ("score", pa.float64())]
).empty_table()


def _count_words(texts: pa.Table) -> pa.Table:
    """The distinct words of a chunk with their number in its training texts."""
    words, endings, trained = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    train = texts["trained_on"].to_numpy()
    for at, rows in slices(texts["text"]):
        hashes, bounds, last = hashed_words(rows)
        words.append(hashes)
        endings.append(last)
        trained.append(np.repeat(train[at : at + len(rows)].astype(np.int64), np.diff(bounds)))
    found, first, which = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
    return pa.table(
        {
            "chunk": np.full(len(found), texts["chunk"][0].as_py() if len(texts) else 0),
            "word": found.view(np.int64),
            "ending": np.concatenate(endings)[first],
            "n": np.bincount(which, np.concatenate(trained), len(found)).astype(np.int64),
        }
    )


def _first_classes(texts: DataFrame, units: Units, classes: int) -> np.ndarray:
    """The class of each unit."""
    n = units.end + 1

    def pairs(batches):
        counts = np.zeros(n * n, np.int64)
        for batch in batches:
            for _, rows in slices(batch.column(0)):
                hashes, bounds, endings = hashed_words(rows)
                # Every text begins after an end and closes with one.
                line = np.insert(units.of(hashes, endings), bounds[1:], units.end)
                counts += np.bincount(np.append(units.end, line[:-1]) * n + line, minlength=n * n)
        pair = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(counts[pair])], names=["pair", "n"])

    summed = (
        texts.where("trained_on").select("text").mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    ).toArrow()
    counts = np.zeros(n * n)
    counts[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return exchange_clusters(counts.reshape(n, n), classes)


def _exchange_words(
    texts: DataFrame, counted: DataFrame, units: Units, class_of: np.ndarray, classes: int
) -> tuple[DataFrame, np.ndarray]:
    """``counted`` with the class of each word, and how often each class follows each in the training texts.

    Words start from the class of their unit.  In each sweep all words move at
    once to the class whose neighbours are most like their own.
    """
    end = int(class_of[units.end])

    def start(batches):
        for batch in batches:
            own = class_of[units.of(batch.column("word").to_numpy().view(np.uint64), batch.column("ending").to_numpy())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)], names=[*batch.schema.names, "class"])

    def neighbours(texts: pa.Table, words: pa.Table) -> pa.Table:
        order = np.argsort(words["word"].to_numpy())
        names = words["word"].to_numpy()[order]
        own = np.append(words["class"].to_numpy()[order], end)
        pairs, keys, counts = np.zeros(classes * classes, np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, rows in slices(texts["text"]):
            hashes, bounds, _ = hashed_words(rows)
            # Every text begins after an end and closes with one.
            place = np.insert(np.searchsorted(names, hashes.view(np.int64)), bounds[1:], len(names))
            line = own[place]
            before = np.append(end, line[:-1])
            pairs += np.bincount(before * classes + line, minlength=classes * classes)
            word = np.flatnonzero(place < len(names))
            slots = np.concatenate([before[word], classes + line[word + 1]])
            key, n = np.unique(np.tile(place[word], 2) * (2 * classes) + slots, return_counts=True)
            keys.append(key)
            counts.append(n)
        key, which = np.unique(np.concatenate(keys), return_inverse=True)
        found = np.empty(len(key), NEIGHBOUR)
        found["slot"], found["n"] = key % (2 * classes), np.bincount(which, np.concatenate(counts), len(key))
        word, first = np.unique(key // (2 * classes), return_index=True)
        offsets = (np.append(first, len(key)) * NEIGHBOUR.itemsize).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(word), [None, pa.py_buffer(offsets), pa.py_buffer(found.tobytes())])
        pair = np.flatnonzero(pairs)
        return pa.table(
            {
                "word": pa.concat_arrays([pa.array(names[word], pa.int64()), pa.nulls(len(pair), pa.int64())]),
                "near": pa.concat_arrays([packed, pa.nulls(len(pair), pa.binary())]),
                "pair": pa.concat_arrays([pa.nulls(len(word), pa.int64()), pa.array(pair)]),
                "n": pa.concat_arrays([pa.nulls(len(word), pa.int64()), pa.array(pairs[pair])]),
            }
        )

    def look(words: DataFrame, job: str) -> tuple[DataFrame, np.ndarray]:
        """The neighbours of all words by class, and the class pairs."""
        sides = texts.where("trained_on").groupBy("chunk").cogroup(words.select("chunk", "word", "class").groupBy("chunk"))
        seen = staged(sides.applyInArrow(neighbours, "word long, near binary, pair long, n long"), job)
        follows = np.zeros(classes * classes)
        for pair, n in seen.where("word is null").groupBy("pair").agg(F.sum("n")).collect():
            follows[pair] = n
        return seen.where("word is not null").select("word", "near"), follows.reshape(classes, classes)

    words = staged(counted.mapInArrow(start, f"{_ddl(counted)}, class long"), "word-classes")
    groups = max(1, -(-counted.where("first").count() // MOVED_WORDS))
    near, follows = look(words, "word-neighbours")
    for _ in range(SWEEPS):
        ratio = np.log((follows + 0.5) * follows.sum().clip(1) / np.outer(follows.sum(axis=1) + 1, follows.sum(axis=0) + 1))
        gains = np.concatenate([ratio, ratio.T])

        def move(rows: pa.Table) -> pa.Table:
            names, which = np.unique(rows["word"].to_numpy(), return_inverse=True)
            packed = rows["near"].to_pylist()
            found = np.frombuffer(b"".join(packed), NEIGHBOUR)
            at = np.repeat(which, [len(x) // NEIGHBOUR.itemsize for x in packed])
            counts = np.bincount(at * 2 * classes + found["slot"], found["n"], len(names) * 2 * classes)
            return pa.table({"word": names, "moved": (counts.reshape(-1, 2 * classes) @ gains).argmax(axis=1)})

        moved = near.groupBy(F.pmod(F.xxhash64("word"), F.lit(groups))).applyInArrow(move, "word long, moved long")
        joined = words.join(moved, "word", "left").withColumn("class", F.coalesce("moved", "class"))
        words = staged(joined.select(*words.columns), "word-classes")
        near, follows = look(words, "word-neighbours")
    return words, follows


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def exchange_clusters(counts: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Assign units to classes so that class bigrams predict best.

    ``counts[a, b]`` says how often b follows a.  Each unit in turn moves to the
    class that raises the likelihood of all pairs most, until a sweep moves none.
    """
    n = len(counts)
    order = np.argsort(-counts.sum(axis=1), kind="stable")
    class_of = np.empty(n, np.int64)
    class_of[order] = np.arange(n) % classes
    information = lambda x: x * np.log(np.maximum(x, 1))
    members = np.eye(classes)[class_of]
    pairs = members.T @ counts @ members
    for _ in range(sweeps):
        moved = 0
        for u in order:
            own, self_pairs = class_of[u], counts[u, u]
            members[u] = 0
            after, before = counts[u] @ members, counts[:, u] @ members
            pairs[own] -= after
            pairs[:, own] -= before
            pairs[own, own] -= self_pairs
            # What the unit adds to each class's row, column and their crossing.
            gain = (information(pairs + after) - information(pairs)).sum(axis=1)
            gain += (information(pairs + before[:, None]) - information(pairs)).sum(axis=0)
            crossing = np.diag(pairs)
            gain += information(crossing + after + before + self_pairs) + information(crossing)
            gain -= information(crossing + after) + information(crossing + before)
            for side, added in ((1, after), (0, before)):
                size = pairs.sum(axis=side)
                gain -= information(size + added.sum() + self_pairs) - information(size)
            best = int(gain.argmax())
            moved += best != own
            class_of[u] = best
            members[u, best] = 1
            pairs[best] += after
            pairs[:, best] += before
            pairs[best, best] += self_pairs
        if not moved:
            break
    return class_of


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents by a model of four fifths of them; the rest is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(docs, ~held_out)
    return scores.select(
        "doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
