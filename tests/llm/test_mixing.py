"""Source mixing on small tables made up for the test."""

from __future__ import annotations

import random

import pytest

from declinewatch.llm.mixing import mixed_documents, mixing_plan


def rows(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    names = ["a", "b", "é", "z", None, "c"]
    return [
        (k, " ".join(["word"] * rng.randrange(0, 40)) if rng.random() > 0.02 else None, rng.choice(names[: 1 + k % 6]), 0)
        for k in range(n)
    ]


def expected_targets(sizes: dict) -> dict:
    """Share out the budget source by source until nobody is asked for more than twice its words."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full: set = set()
    while True:
        free = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        level = free / max(1e-9, sum(weight[s] for s in order if s not in full))
        over = {s for s in order if s not in full and level * weight[s] > 2 * sizes[s]}
        if not over:
            return {s: 2 * sizes[s] if s in full else level * weight[s] for s in order}
        full |= over


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_come_near_their_targets(spark, seed):
    data = rows(seed, 900)
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, size int")
    plan = mixing_plan(docs).collect()
    sizes: dict = {}
    for _, text, source, _ in data:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = expected_targets(sizes)
    assert len(plan) == len(data)
    for source, size in sizes.items():
        own = [r for r in plan if r.source == source]
        assert {r.mix_source_size for r in own} == {size}
        assert own[0].mix_target == pytest.approx(targets[source])
        assert abs(sum(r.mix_size * r.mix_passes for r in own) - targets[source]) <= 40
        assert max(r.mix_passes for r in own) <= 2
    assert sorted(plan) == sorted(mixing_plan(docs.repartition(7)).collect())


def test_mixed_rows_come_as_often_as_planned(spark):
    docs = spark.createDataFrame(rows(3, 200), "doc_id long, text string, source string, size int")
    taken = {r.doc_id: r.mix_passes for r in mixing_plan(docs).collect() if r.mix_passes}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    got: dict = {}
    for r in mixed.collect():
        got[r.doc_id] = got.get(r.doc_id, 0) + 1
    assert got == taken


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [r.mix_passes for r in mixing_plan(docs).collect()] == [0, 0, 0]
    assert mixed_documents(docs).count() == 0
    assert mixing_plan(docs.where("false")).count() == 0
