"""Packing: an exact round trip through the sequences, and bins against brute force."""

from __future__ import annotations

import itertools
import os
import random
from array import array
from collections import Counter

import pytest
from tokenizers import Tokenizer

from declinewatch.llm.packing import complete_bins, pack_documents

TEXTS = [None, "", " ", "one two  three\n\nfour", "don't <|endoftext|> stop", "x" * 5000, "é　ü \x85 \x1d z", "The cat sat. " * 900]


def test_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices(["alpha", "beta,", "Gamma", "42"], k=rng.randrange(300))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, 9) for k, t in enumerate(texts)], "doc_id long, text string, piece int")
    pieces = pack_documents(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.piece)
        ids = array("I", b"".join(bytes(p.ids) for p in own)).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
        assert all(p.length == 1024 for p in own[1:]) and (len(own) == 1 or len(ids) > 1024)
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= -(-sum(p.length for p in pieces) // 1024) + 1
    assert pack_documents(docs.where("false"), path).count() == 0


def fewest_bins(items: list[int], capacity: int) -> int:
    best = len(items)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(items):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= items[k]:
                place(k + 1, rooms[:i] + [room - items[k]] + rooms[i + 1 :])
        place(k + 1, rooms + [capacity - items[k]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_bins_are_as_few_as_possible(seed):
    rng = random.Random(seed)
    items = sorted((rng.randint(1, 20) for _ in range(9)), reverse=True)
    bins = complete_bins(dict(Counter(items)), 20)
    assert Counter(itertools.chain(*bins)) == Counter(items) and all(sum(b) <= 20 for b in bins)
    assert len(bins) == fewest_bins(items, 20)
