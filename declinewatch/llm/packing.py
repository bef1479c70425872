"""Packing tokenized documents into training sequences by bin completion."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from declinewatch.llm.tokens import Encoder

# Bytes of text that one task tokenizes and packs together.
TASK_BYTES = 16 << 20


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The documents (doc_id, text) as pieces placed in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file on the driver.  A document is
    its ids and then ``end_id``; null is an empty text.  Only documents longer
    than ``capacity`` are cut: all pieces are full but the first.  Returns
    doc_id, piece, start (ids of the document before it), length, ids
    (little-endian 32-bit), sequence_id and offset; repeated rows are packed
    each by itself.

    Documents are dealt to tasks at random, each an even sample of all lengths,
    and packed task by task, which costs at most about one sequence a task over
    packing them all together.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(1, -(-size // TASK_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40
        heads: list[tuple[int, bytes]] = []
        for batch in batches:
            for at in range(0, len(batch), 500):
                ids, texts = (batch.column(k).slice(at, 500).to_pylist() for k in (0, 1))
                full = []
                for doc_id, text in zip(ids, texts):
                    tokens = encoder.encode(text or "") + end
                    n = len(tokens) // 4
                    head = n if n <= capacity else n % capacity or capacity
                    heads.append((doc_id, tokens[: 4 * head]))
                    for k, start in enumerate(range(head, n, capacity)):
                        full.append((doc_id, k + 1, start, tokens[4 * start : 4 * (start + capacity)], sequence, 0))
                        sequence += 1
                yield _rows(full)
        by_length: dict[int, list[int]] = {}
        for k, (_, tokens) in enumerate(heads):
            by_length.setdefault(len(tokens) // 4, []).append(k)
        placed = []
        for filling in complete_bins({n: len(of) for n, of in by_length.items()}, capacity):
            offset = 0
            for n in filling:
                doc_id, tokens = heads[by_length[n].pop()]
                placed.append((doc_id, 0, 0, tokens, sequence, offset))
                offset += n
            sequence += 1
            if len(placed) > 2000:
                yield _rows(placed)
                placed = []
        yield _rows(placed)

    return (
        docs.select("doc_id", "text")
        .repartition(tasks, F.xxhash64("doc_id"))
        .mapInArrow(pack, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
    )


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    doc_id, piece, start, ids, sequence, offset = zip(*pieces) if pieces else ((),) * 6
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc_id, pa.int64()),
            pa.array(piece, pa.int32()),
            pa.array(start, pa.int64()),
            pa.array([len(i) // 4 for i in ids], pa.int64()),
            pa.array(ids, pa.binary()),
            pa.array(sequence, pa.int64()),
            pa.array(offset, pa.int64()),
        ],
        names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
    )


def complete_bins(counts: dict[int, int], capacity: int, steps_per_item: int = 20) -> list[list[int]]:
    """Fill as few bins as possible with items given as length: count.

    Each bin gets the longest item left and the undominated filling around it
    that wastes least.  The better of that packing and of best fit, longest item
    first, is the incumbent.  The search then goes back over the fillings for a
    packing with up to three bins less, in which the waste so far may not exceed
    what that number of bins allows.  It gives up after ``steps_per_item`` steps
    an item and keeps the incumbent.
    """
    total = sum(n * c for n, c in counts.items())
    items = sum(counts.values())
    least = -(-total // capacity)
    found = _search(counts, capacity, items * capacity, 2000 + steps_per_item * items)
    best = min(_best_fit(counts, capacity), found or [[]] * (items + 1), key=len)
    for bins in range(max(least, len(best) - 3), len(best)):
        found = _search(counts, capacity, bins * capacity - total, 2000 + steps_per_item * items)
        if found:
            return found
    return best


def _best_fit(counts: dict[int, int], capacity: int) -> list[list[int]]:
    bins: list[list[int]] = []
    open_bins: dict[int, list[int]] = {}
    rooms = 0  # bit r: some bin has room r
    for n in sorted(counts, reverse=True):
        for _ in range(counts[n]):
            fitting = rooms >> n
            if fitting:
                room = n + (fitting & -fitting).bit_length() - 1
                k = open_bins[room].pop()
                if not open_bins[room]:
                    rooms ^= 1 << room
                bins[k].append(n)
            else:
                room, k = capacity, len(bins)
                bins.append([n])
            open_bins.setdefault(room - n, []).append(k)
            rooms |= 1 << (room - n)
    return bins


def _search(counts: dict[int, int], capacity: int, allowed: int, steps: int) -> list[list[int]] | None:
    """Bins for all items that waste at most ``allowed`` in total, or None when there are none or steps run out."""
    left = dict(counts)
    present = sum(1 << n for n, c in left.items() if c)
    stack: list[tuple[list[int], int, list]] = []  # filling taken, its waste, fillings still to try

    def move(items: list[int], by: int) -> None:
        nonlocal present
        for n in items:
            left[n] += by
            if left[n] == 0:
                present ^= 1 << n
            elif left[n] == by:
                present |= 1 << n

    def fill(room: int, taken: list[int]) -> tuple[int, list[int]]:
        """Add the longest item that still fits until none does: no further item fits into what is wasted."""
        fitting = present & ((2 << room) - 1)
        while fitting:
            n = fitting.bit_length() - 1
            if left[n] > taken.count(n):
                taken = [*taken, n]
                room -= n
                fitting = present & ((2 << room) - 1)
            else:
                fitting ^= 1 << n
        return room, taken

    def fillings(room: int) -> list[tuple[int, list[int]]]:
        """Undominated fillings, the least waste last; one without waste ends the enumeration."""
        nonlocal steps
        found: dict[int, list[int]] = {}
        firsts = present & ((2 << room) - 1)
        while firsts:
            n = firsts.bit_length() - 1
            firsts ^= 1 << n
            waste, items = fill(room - n, [n])
            steps -= 1
            found.setdefault(waste, items)
            if waste == 0 or steps < 0:
                break
            seconds = present & ((2 << min(n, room - n)) - 1)
            for _ in range(3):  # the next longest seconds leave other rests to fill
                if not seconds:
                    break
                m = seconds.bit_length() - 1
                seconds ^= 1 << m
                if m < n or left[n] > 1:
                    waste, items = fill(room - n - m, [n, m])
                    found.setdefault(waste, items)
            if 0 in found:
                break
        return sorted(found.items(), reverse=True)[-4:] or [(room, [])]

    while present:
        longest = present.bit_length() - 1
        move([longest], -1)
        options = fillings(capacity - longest)
        while not options or options[-1][0] > allowed:  # go back to the last bin that has another filling
            move([longest], 1)
            if not stack or steps < 0:
                return None
            (longest, *items), waste, options = stack.pop()
            move(items, 1)
            allowed += waste
        waste, items = options.pop()
        move(items, -1)
        allowed -= waste
        stack.append(([longest, *items], waste, options))
    return [filling for filling, _, _ in stack]


def pack_documents_into_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: each piece's place and the checksum of its ids.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
