"""Tiled search against a plain sort of all inner products, on small vectors made up for the test."""

from __future__ import annotations

import random

import pytest

from declinewatch.llm import search


@pytest.mark.parametrize("shard", [8192, 7])
def test_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(search, "SHARD_ROWS", shard)
    monkeypatch.setattr(search, "QUERY_ROWS", 5)
    monkeypatch.setattr(search, "PRODUCT_ROWS", 2)
    monkeypatch.setattr(search, "FAN_IN", 3)
    rng = random.Random(shard)
    rows = [(k, [float(rng.randint(-2, 2)) for _ in range(4)]) for k in range(150)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (904, [1.0]), (0, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got: dict = {}
    for r in search.top_matches(vectors.where("vec_id % 10 = 0"), vectors, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = rows + [odd[-1]]
    for query, vector in rows[::10]:
        scored = [(v, int(sum(a * b for a, b in zip(vector, x)))) for v, x in usable if v != query]
        assert got.pop(query) == sorted(scored, key=lambda s: (-s[1], s[0]))[:5]
    assert not got
    assert search.top_matches(vectors.where("false"), vectors.where("false")).count() == 0
