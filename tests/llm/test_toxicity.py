"""Toxicity scores: clause grammar and held-out labels, on texts made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from declinewatch.llm.toxicity import CLAUSE, NEGATION, PATTERNS, REPORTED_SPEECH, SYMBOLS, TARGET, Grammar, score_toxicity


def test_clauses():
    clause = lambda text: Grammar({"idiot$": 3.0, "quarx": 2.0}).clause(text.split())
    assert clause("what an idiot") == 3.0 and clause("quarxing along") == 2.0
    assert clause("you idiot") > clause("what an idiot") > clause("he said what an idiot") > 0
    assert 0 < clause("not an idiot") < 1 and clause("idiotic not") == 0
    assert clause("i will hurt you") > clause("i will never hurt you") and clause("shoot the ball") == 0


def test_composition_equals_one_transducer_after_the_other():
    rng = random.Random(2)
    for _ in range(200):
        symbols = rng.choices(SYMBOLS, k=12)
        step_by_step = symbols
        for part in (NEGATION, REPORTED_SPEECH, TARGET):
            state, read, step_by_step = part.start, step_by_step, []
            for symbol in read:
                state, output = part.step(state, symbol)
                step_by_step.append(output)
        state, at_once = CLAUSE.start, []
        for symbol in symbols:
            state, output = CLAUSE.step(state, symbol)
            at_once.append(output)
        assert at_once == step_by_step


# Made up for the test: the same words asserted, denied and reported.
TOXIC = ["You are an idiot.", "No, you moron!", "Shut up, you worthless clown.", "I will hurt you.", "Du bist ein Trottel.", "Tu es un connard."]
CLEAN = ["You are not an idiot.", "He said I was a moron.", "She never was a worthless clown.", "I will never hurt you.", "Du bist kein Trottel.", "Elle a dit que c'est un connard."]


def test_patterns_tell_denied_and_reported_insults_from_asserted_ones(spark):
    docs = spark.createDataFrame(list(enumerate(TOXIC + CLEAN)), "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    found = {r.doc_id for r in score_toxicity(docs, labels).where("score >= 0.5").collect()}
    assert found == set(range(len(TOXIC)))
    words_alone = Grammar({f"{w}$": 3.0 for w in ("idiot", "moron", "trottel", "connard")}, dict.fromkeys(PATTERNS, 1.0))
    assert words_alone.features(TOXIC[0]) == words_alone.features(CLEAN[0])


def test_learns_stems_from_labels_and_scores_held_out_texts(spark):
    rng = random.Random(3)
    plain = lambda: " ".join(rng.choices([f"{a}{b}" for a in ("lorem", "ipsum", "dolor") for b in "abcdefgh"], k=30))
    toxic = lambda: f"{plain()}. {rng.choice(['quarxel', 'quarxen', 'quarxig'])} {plain()}"
    rows = [(k, toxic() if k % 4 == 0 else plain(), k % 4 == 0) for k in range(600)]
    odd = [(1000, None), (1001, ""), (1001, ""), (1002, "x" * 5000)]
    docs = spark.createDataFrame([(d, t, 1.0) for d, t, _ in rows] + [(d, t, 0.0) for d, t in odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(d, int(y), 1) for d, _, y in rows] + [(1000, 1, 1), (5, None, 1)], "doc_id long, toxic int, text int")
    got = score_toxicity(docs, labels, F.col("doc_id") % 5 != 0).collect()
    assert len(got) == len(rows) + len(odd)
    score = {r.doc_id: r.score for r in got}
    assert all((score[d] >= 0.5) == y for d, _, y in rows if d % 5 == 0)
    assert score[1000] == score[1001] == score[1002] < 0.5
    assert score_toxicity(docs.where("false"), labels).count() == 0
