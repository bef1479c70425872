"""The corpus pipeline: each stage's effect on a corpus with planted cases, and the whole over the smallest tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# Column names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key int, spans int, score int, component int"


def test_runs_and_packs_whole_sequences(spark, small):
    pieces = corpus_pipeline.run(spark, small).select("sequence_id", "offset", "length").collect()
    ends: dict = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert ends and max(ends.values()) <= 1024


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder with labels, documents by name): all texts, names and addresses are made up for the test."""
    rng = random.Random(11)
    nouns = "river stone cloud window paper garden music bridge".split()
    plain = lambda n=60: " ".join(rng.choice(nouns) + str(rng.randrange(40)) for _ in range(n))
    toxic = lambda: f"{plain(20)}. You worthless zorgling, {plain(20)}"
    taught = [(1000 + k, toxic() if k % 3 == 0 else plain(40), int(k % 3 == 0)) for k in range(300)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(d, y, 1) for d, _, y in taught], "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    base = plain()
    planted = {
        "original": (5, base),
        "near copy": (9, base.replace("river", "River") + " end"),
        "near copy without an id": (None, base + " end"),
        "other text under the same id": (5, plain()),
        "toxic": (20, toxic()),
        "toxic without an id": (None, toxic()),
        "clean text under a toxic one's id": (20, plain()),
        "address": (30, f"{plain(20)} write to jo.doe@example.org {plain(20)}"),
        "null": (40, None),
        "empty": (41, ""),
        "long": (42, plain(30_000)),
    }
    rows = [(d, t, "en", "web" if d else None, len(t or ""), 1, 2, 3, 4) for d, t in [*((d, t) for d, t, _ in taught), *planted.values()]]
    rows.append(rows[300])  # a repeated row
    return folder, planted, spark.createDataFrame(rows, SCHEMA)


def held(df, planted) -> set:
    rows = {(r.doc_id, r.text) for r in df.collect()}
    return {name for name, row in planted.items() if row in rows}


def test_toxic_texts_go_and_nothing_else(spark, corpus):
    folder, planted, docs = corpus
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.schema == docs.schema
    assert held(kept, planted) == set(planted) - {"toxic", "toxic without an id"}
    assert kept.count() == docs.count() - 102


def test_one_document_of_each_group_stays(spark, corpus):
    folder, planted, docs = corpus
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert held(kept, planted) == set(planted) - {"near copy", "near copy without an id"}
    assert kept.count() == docs.count() - 3  # the copies and the repeated row


def test_personal_data_is_masked_and_all_rows_stay(spark, corpus):
    folder, planted, docs = corpus
    masked = corpus_pipeline.mask_personal_data(spark, docs, folder)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert held(masked, planted) == set(planted) - {"address"}
    (row,) = masked.where("doc_id = 30").collect()
    assert "write to [email] " in row.text and row.n_chars == len(row.text)
    assert tuple(row)[5:] == (1, 2, 3, 4)


def test_mixing_repeats_documents_by_source(spark, corpus):
    folder, _, docs = corpus
    docs = docs.where("doc_id is null or doc_id <> 42")  # the long text alone is most of all words
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    count = lambda df: {r.source: r.n for r in df.selectExpr("source", "size(split(text, ' ')) n").groupBy("source").agg({"n": "sum"}).toDF("source", "n").collect()}
    before, after = count(docs.where("text <> ''")), count(mixed)
    assert 1.4 < sum(after.values()) / sum(before.values()) < 1.6


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, corpus, stage):
    folder, _, docs = corpus
    assert stage(spark, docs.where("false"), folder).count() == 0
