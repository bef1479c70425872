"""Text measures against a brute-force version, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from declinewatch.llm.quality import judge_quality, usual_limits


def measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "ä 😀 ß", "a b c d e", "x " * 2000, "a b c d e a b c d e", "a a a a a a", "l\nl\n \n \nl \nl"]
    texts += [rng.choice([" ", "\n", " \t"]).join(rng.choices(["a", "b", "c|", "%d", "é", "f", "g"][: rng.randrange(2, 8)], k=rng.randrange(60))) for _ in range(150)]
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else "s", 3) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string, source string, n_words int")
    got = judge_quality(docs).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        n, chars, symbols, lines, repeated = expected = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, repr(texts[r.doc_id])
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n) and not (r.kept and r.base_failed)
    assert judge_quality(docs.where("false")).count() == 0


def test_unusual_symbols_are_dropped_and_plain_texts_kept(spark):
    rng = random.Random(5)
    plain = lambda: " ".join(rng.choices([f"word{k}" for k in range(500)], k=40))
    rows = [(k, plain(), "en", "a") for k in range(300)] + [(900, plain().replace(" ", " %%%% "), "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in judge_quality(docs).where("not kept").collect()] == [900]


def test_groups_have_limits_of_their_own(spark):
    rng = random.Random(6)
    words = [f"word{k}" for k in range(500)]

    def prose(marks: float, echo: int) -> str:
        text = [w + "." * (rng.random() < marks) for w in rng.choices(words, k=60)]
        return " ".join(text + text[:echo])

    # Lists are full of marks, songs now and then repeat a few words, and news does neither.
    rows = [(k, prose(rng.uniform(0.4, 0.9), 0), "en", "lists") for k in range(300)]
    rows += [(300 + k, prose(0.1, 6 * (k % 10 == 0)), "en", "songs") for k in range(300)]
    rows += [(600 + k, prose(0.1, 0), "en", "news") for k in range(300)]
    dotted, echoing = prose(1.0, 0), prose(0.1, 6)
    rows += [(900 + k, text, "en", source) for k, (text, source) in enumerate([(dotted, "lists"), (dotted, "news"), (echoing, "songs"), (echoing, "news")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in judge_quality(docs).where("doc_id >= 900").collect()}
    assert kept == {900: True, 901: False, 902: True, 903: False}


def test_small_groups_move_from_their_language_to_limits_of_their_own(spark):
    sizes = {"news": 2000, "tables": 20, "lists": 150, "code": 1500}
    rows = [("en", source, 0.02 if source == "news" else 0.3, 0.0, 0.0) for source, n in sizes.items() for _ in range(n)]
    texts = spark.createDataFrame(rows, "lang string, source string, marks double, dup_lines double, repeats double")
    most = {r.of_source: r.most_marks for r in usual_limits(texts).collect()}
    # The language's own limit is high, as its texts differ; a uniform group's is just above its share.
    assert 0.03 < most["news"] < most["code"] < most["lists"] < most["tables"]
