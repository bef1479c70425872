"""Base scores against plain counting, and the class model on held-out texts, all made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from declinewatch.llm import language_model
from declinewatch.llm.language_model import exchange_clusters, score_texts


def test_base_scores_and_held_out_gain(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 4000)
    rng = random.Random(2)
    nouns, verbs = [f"noun{k}" for k in range(30)], [f"do{k}es" for k in range(30)]
    rows = [(k, " ".join(w for _ in range(rng.randrange(2, 30)) for w in (rng.choice(nouns), rng.choice(verbs)))) for k in range(300)]
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "NOUN1 Ünseen"), (1003, "NOUN1 Ünseen"), (1005, "do1es " * 4000)]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, word int")
    got = score_texts(docs, F.col("doc_id") % 3 != 1).collect()
    words = {d: [w.lower() if w.isascii() else w for w in (t or "").split()] + [None] for d, t in rows}
    counts = Counter(w for d, t in rows if d % 3 != 1 for w in words[d])
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for r in got:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held = [r for r in got if not r.trained_on and r.doc_id < 1000]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert score_texts(docs.where("false"), F.lit(True)).count() == 0


def test_clusters_separate_words_that_alternate():
    counts = np.zeros((8, 8))
    counts[:4, 4:] = counts[4:, :4] = 10 + np.arange(16).reshape(4, 4)
    found = exchange_clusters(counts, 2)
    assert len(set(found[:4])) == len(set(found[4:])) == 1 and found[0] != found[4]


def test_rare_words_are_classed_by_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 11)
    rng = random.Random(3)
    # All words end alike, so only their neighbours tell the two kinds apart.
    nouns, verbs = [f"n{k}xx" for k in range(300)], [f"v{k}xx" for k in range(300)]
    rows = [(k, " ".join(w for _ in range(20) for w in (f"the{k % 5}", rng.choice(nouns), "we", f"will{k % 5}", rng.choice(verbs)))) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = score_texts(docs, F.col("doc_id") % 4 != 1, classes=6).where("not trained_on").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.7 * held[1]
