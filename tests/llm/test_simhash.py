"""Fingerprint groups against a bit-by-bit brute force over small texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from declinewatch.llm import simhash
from declinewatch.llm.simhash import near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], radius: int) -> list[int]:
    """The first position that each one reaches over links of at most ``radius`` bits."""
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= radius:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    found: list[str | None] = [None, "", " \n", "one", "ONE", "one\ttwo", "É é É é", "long " * 40_000]
    for _ in range(25):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([2, 5, 60, 400]))]
        for _ in range(rng.choice([1, 2, 9])):
            words[rng.randrange(len(words))] = "Other"
            found.append(" ".join(words))
    return found


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # tiles of more than one block and part
        monkeypatch.setattr(simhash, "OWN_ROWS", 2)
        monkeypatch.setattr(simhash, "OFFERED_ROWS", 3)
        monkeypatch.setattr(simhash, "TASK_ROWS", 50)
        monkeypatch.setattr(simhash, "PAIRS", 4)
        monkeypatch.setattr(simhash, "SHINGLES", 7)
    rows = list(enumerate(texts(int(small)), start=100))
    docs = spark.createDataFrame([(d, t, 1, 2, 3) for d, t in rows], "doc_id long, text string, bits int, tile int, component int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies(docs, radius=6 if small else 2).collect()}
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = plain_groups(prints, 6 if small else 2)
    assert got == {d: (f"{p:016x}", rows[g][0]) for (d, _), p, g in zip(rows, prints, groups)}
    assert len(set(groups)) < len(set(prints))


def test_close_fingerprints_are_linked_over_tiles(spark):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        bits = rng.getrandbits(64) & rng.choice([(1 << 64) - 1, 0xFFFF, 0x7])
        for _ in range(rng.randrange(6)):
            prints.add(bits)
            bits ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash._links(spark.createDataFrame([(b,) for b in signed], "bits long"), 2).collect()
    group = list(range(len(prints)))
    for a, b in ((signed.index(r.a), signed.index(r.b)) for r in links):
        assert (prints[a] ^ prints[b]).bit_count() <= 2 * len(prints)
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(prints, 2)


def test_repeated_rows_shared_and_missing_ids(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (4, "other words here"), (None, "other words here"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(near_copies(docs).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in got] == [(4, 4), (4, 4), (4, 4), (None, 4), (None, None)]
    assert near_copies(docs.where("false")).count() == 0
