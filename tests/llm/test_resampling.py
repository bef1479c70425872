"""The radix sort against sorted(), and draws against a plain version, over small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from declinewatch.llm import radix
from declinewatch.llm.radix import with_places
from declinewatch.llm.resampling import resampled_documents, resampling_ranks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("block,bits", [(1 << 15, 11), (7, 3)])
def test_places_follow_the_keys(spark, monkeypatch, block, bits):
    monkeypatch.setattr(radix, "BLOCK_ROWS", block)
    monkeypatch.setattr(radix, "DIGIT_BITS", bits)
    rng = random.Random(block)
    # A third of the rows share one key; `place`, `row` and `keys` are names the sort itself uses.
    rows = [(rng.choice([5, 5, rng.randint(-40, 40), None]), rng.choice([1, 300, 70_000]), k, k) for k in range(120)]
    df = spark.createDataFrame(rows, "a long, b long, row int, keys int")
    got = with_places(df, [F.col("a"), F.col("b")]).orderBy("place").collect()
    assert [r.place for r in got] == list(range(len(rows)))
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert [order(r) for r in got] == sorted(map(order, rows))
    assert sorted(r.row for r in got) == list(range(len(rows)))


def test_places_of_few_rows_and_far_apart_keys(spark):
    ends = [(2**63 - 1,), (-(2**63),), (0,), (-1,)]
    df = spark.createDataFrame(ends, "a long")
    assert [r.a for r in with_places(df, [F.col("a")]).orderBy("place").collect()] == sorted(a for a, in ends)
    assert [tuple(r) for r in with_places(df.limit(1), [F.lit(3)]).select("place").collect()] == [(0,)]
    assert with_places(df.where("false"), [F.col("a")]).count() == 0


def plain_ranks(docs: list[tuple], target: list[str | None], percent: int, longest: int) -> list[tuple]:
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    found = [features(text) for _, text in docs]
    s = Counter(b for _, f in found for b in f)
    t = Counter(b for text in target for b in features(text)[1])
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    rows = []
    for (doc_id, _), (words, f) in zip(docs, found):
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(order[: percent * len(order) // 100])}
    return [(r[0], *r[2:], rank.get(r[0])) for r in rows]


@pytest.mark.parametrize("percent,longest", [(10, 1), (50, 2)])
def test_equals_a_plain_version(spark, percent, longest):
    rng = random.Random(longest)
    text = lambda pool: " ".join(f"{rng.choice(['W', 'w'])}{rng.randrange(*pool)}é" for _ in range(rng.choice([5, 19, 20, 80])))
    docs = [(k, text((0, 90) if k % 4 else (60, 99))) for k in range(80)]
    docs += [(900, None), (901, ""), (902, "?! --"), (903, "Long_text, " * 30_000)]
    target = [text((60, 99)) for _ in range(9)] + [None, ""]
    given = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, place int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling_ranks(given, wanted, percent=percent, longest=longest).collect()
    want = plain_ranks(docs, target, percent, longest)
    assert sorted(map(tuple, got)) == sorted(want)
    taken = resampled_documents(given, wanted, percent=percent, longest=longest)
    assert taken.columns == given.columns
    assert sorted(r.doc_id for r in taken.collect()) == sorted(r[0] for r in want if r[4])


def test_draw_prefers_texts_like_the_target(spark):
    rows = [(k, ("card payment declined " if k % 2 else "green garden flower ") * 10) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("payment card declined",)] * 300, "text string")
    drawn = [r.doc_id for r in resampled_documents(docs, target, percent=20).collect()]
    assert len(drawn) == 40 and sum(d % 2 for d in drawn) > 32


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "a " * 20)] * 3 + [(None, "a " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ranks = resampling_ranks(docs, docs.where("false"), percent=100)
    assert sorted(r.rank for r in ranks.collect()) == [1, 2, 3, 4]
    assert resampled_documents(docs, docs, percent=100).count() == 4
    assert resampling_ranks(docs.where("false"), docs).count() == 0
