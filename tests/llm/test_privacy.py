"""Personal data against the plain patterns, and disclosing terms.  All people and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from declinewatch.llm.privacy import KINDS, find_personal_data, passes_luhn, personal_spans, remove_personal_data

PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(re.sub(r"\D", "", t)) <= 19 and passes_luhn(re.sub(r"\D", "", t))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(re.sub(r"\D", "", t)) <= 15),
]


def plain_spans(text: str) -> list[tuple]:
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(PLAIN) for m in re.finditer(p, text) if ok(m[0]))


@pytest.mark.parametrize("seed", range(300))
def test_equals_plain_patterns(seed):
    rng = random.Random(seed)
    parts = ["a", "é", "@", ".", "b.c", "1", "255", "256", "007", "+", " ", "-", "(", ")", "x@y.z", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    text = "".join(rng.choices(parts, k=60))
    assert personal_spans(text) == plain_spans(text)


def test_terms_that_give_a_person_away(spark):
    rng = random.Random(1)
    filler = lambda: " ".join(rng.choices([f"word{k}" for k in range(50)], k=6))
    rows = [(k, f"{filler()} Zebulon ann@mail.example.org {filler()}") for k in range(12)]
    rows += [(20 + k, f"{filler()} common bob@mail.example.org {filler()}") for k in range(12)]
    rows += [(40 + k, f"{filler()} common {filler()}") for k in range(12)]
    rows += [(60, "öö (ZEBULON) called"), (61, None), (62, ""), (62, ""), (63, "9" * 9000)]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, spans int, term string")
    got = find_personal_data(docs).collect()
    assert len(got) == len(rows)
    spans = {r.doc_id: [(s.start, KINDS[s.kind], s.end) for s in r.spans] for r in got}
    assert spans[60] == [(4, "term", 11)] and not (spans[61] or spans[62] or spans[63])
    assert all([k for _, k, _ in spans[d]] == ["term", "email"] for d in range(12))
    assert all([k for _, k, _ in spans[20 + k]] == ["email"] and not spans[40 + k] for k in range(8))
    clean = {r.doc_id: r.text for r in remove_personal_data(docs).collect()}
    assert clean[60] == "öö ([term]) called" and clean[61] is None and clean[40] == dict(rows)[40]
    assert "[term] [email] " in clean[0]
    assert remove_personal_data(docs.where("false")).count() == 0


def test_names_in_a_fixed_signature(spark):
    rng = random.Random(2)
    filler = lambda: " ".join(rng.choices([f"word{k}" for k in range(200)], k=30))
    sign = "Kind regards from Quillon Vantreaux, head of sales, ann@mail.example.org"
    rows = [(k, f"{filler()}. {sign}") for k in range(15)]
    rows += [(20 + k, f"{filler()}. Kind regards from the head of sales") for k in range(15)]
    # One text copied with small changes says nothing about the words in it.
    copied = f"{filler()} {filler()} Ostrevane bob@mail.example.org {filler()} {filler()}"
    rows += [(40 + k, f"{copied} {k}") for k in range(15)]
    rows += [(60, "Vantreaux called")]
    clean = {r.doc_id: r.text for r in remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[60] == "[term] called"
    assert all(clean[k].endswith(". Kind regards from [term] [term], head of sales, [email]") for k in range(15))
    assert all("Ostrevane [email]" in clean[40 + k] for k in range(15)) and clean[20] == dict(rows)[20]
