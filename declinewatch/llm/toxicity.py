"""Toxicity of texts by a weighted grammar of insults, threats, targets, negation and reported speech."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled rows that the lexicon and the final weights are fitted on, at most.
LABELLED_ROWS = 20_000

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]+")
# Common insults, threats, addressed people, negations and speech verbs in English, German, French and Spanish.
INSULTS = frozenset(
    "idiot moron stupid loser scum trash worthless pathetic disgusting clown imbecile"
    " dummkopf trottel arschloch abschaum connard salaud crétin abruti imbécil estúpido basura escoria".split()
)
THREATS = frozenset(
    "kill hurt destroy beat stab shoot töten umbringen verprügeln tuer frapper détruire matar golpear destruir".split()
)
TARGETS = frozenset("you your he she they him her them du dich dir ihr sie ihn tu toi vous te lui tú usted ellos ella él".split())
NEGATIONS = frozenset("not no never isn aren don nicht kein keine nie ne pas jamais nunca ningún".split())
REPORTS = frozenset("said says called quoted wrote claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())


@dataclass(frozen=True)
class Transducer:
    """Rewrites symbols one for one, each by what came before it.

    ``steps`` gives for (state, symbol) the next state and the output.  Other symbols
    pass as they are and lead to the state that ``otherwise`` gives, or to the same.
    """

    steps: dict[tuple, tuple]
    otherwise: dict = field(default_factory=dict)
    start: object = 0

    def step(self, state, symbol: str) -> tuple:
        """The next state and the output."""
        return self.steps.get((state, symbol)) or (self.otherwise.get(state, state), symbol)

    def then(self, other: Transducer) -> Transducer:
        """The composition: one transducer that does what ``other`` does with the output of this one."""
        start = (self.start, other.start)
        steps, found = {}, [start]
        for state in found:
            for symbol in SYMBOLS:
                first, passed = self.step(state[0], symbol)
                second, output = other.step(state[1], passed)
                steps[state, symbol] = ((first, second), output)
                if (first, second) not in found:
                    found.append((first, second))
        return Transducer(steps, start=start)


SYMBOLS = ("word", "insult", "threat", "target", "not", "said", "end")
# A negation holds for the next three words, not counting what it denies, or until somebody is addressed ("no, you ...").
NEGATION = Transducer(
    {(n, "not"): (3, "word") for n in range(4)}
    | {(n, kind): (n, f"denied {kind}") for n in (1, 2, 3) for kind in ("insult", "threat")}
    | {(n, symbol): (0, symbol) for n in (1, 2, 3) for symbol in ("target", "end")},
    otherwise={3: 2, 2: 1, 1: 0},
)
# What follows a verb of speech in its clause is somebody else's.
REPORTED_SPEECH = Transducer(
    {(0, "said"): (1, "word"), (1, "end"): (0, "end")} | {(1, kind): (1, f"reported {kind}") for kind in ("insult", "threat")}
)
# The end of a clause tells whether it addressed or named somebody.
TARGET = Transducer({(0, "target"): (1, "word"), (1, "end"): (0, "addressed end")})
CLAUSE = NEGATION.then(REPORTED_SPEECH).then(TARGET)

# How much of its weight an insult or threat keeps in each pattern; an addressed clause weighs more.
PATTERNS = {
    "insult": 1.0, "denied insult": 0.05, "reported insult": 0.25,
    "threat": 1.0, "denied threat": 0.05, "reported threat": 0.25,
    "addressed end": 1.25,
}
THREAT_WEIGHT = 3.0


@dataclass
class Grammar:
    """The clause transducer over the words of a text, with weights for terms and for patterns.

    ``terms`` are learned stems or, ending in "$", whole words.  A word is an insult
    by the longest of them that it starts with.  Threats count only in clauses that
    address or name somebody.
    """

    terms: dict[str, float] = field(default_factory=dict)
    patterns: dict[str, float] = field(default_factory=lambda: PATTERNS)
    known: dict[str, tuple[str, float]] = field(default_factory=dict)

    def read(self, word: str) -> tuple[str, float]:
        """The symbol of ``word`` and its weight."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 200_000:
                self.known.clear()
            paths = (self.terms.get(word[:n]) for n in range(min(len(word), 8), 3, -1))
            weight = self.terms.get(word + "$")
            if weight is None:
                weight = next((w for w in paths if w is not None), 0.0)
            if weight > 0:
                found = "insult", weight
            elif word in THREATS:
                found = "threat", THREAT_WEIGHT
            else:
                kinds = (("not", NEGATIONS), ("said", REPORTS), ("target", TARGETS))
                found = next((kind for kind, words in kinds if word in words), "word"), 0.0
            self.known[word] = found
        return found

    def clause(self, words: list[str]) -> float:
        """The weight of one clause."""
        insults = threats = 0.0
        state = CLAUSE.start
        for word in words:
            symbol, weight = self.read(word)
            state, pattern = CLAUSE.steps[state, symbol]
            if symbol == "insult":
                insults += weight * self.patterns[pattern]
            elif symbol == "threat":
                threats += weight * self.patterns[pattern]
        _, end = CLAUSE.steps[state, "end"]
        return (insults + threats) * self.patterns[end] if end == "addressed end" else insults

    def features(self, text: str) -> tuple[float, float, float, float]:
        """Constant, total weight, highest clause weight and matched clauses per clause of a text."""
        text = text.lower()
        words = set(WORD.findall(text))
        if not any(self.read(word)[1] for word in words):
            return 1.0, 0.0, 0.0, 0.0
        scores = [self.clause(WORD.findall(c)) for c in CLAUSE_END.split(text)]
        matched = sum(s >= 1 for s in scores)
        return 1.0, math.log1p(sum(scores)), math.log1p(max(scores)), math.sqrt(matched / len(scores))


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column | None = None) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): the chance from 0 to 1 that it is toxic.

    ``labels`` (doc_id, toxic 0/1) teaches stems and weights from its rows for
    which ``train`` holds, at most LABELLED_ROWS of them taken by a hash; null
    labels and texts do not teach.  The score depends on the text alone.  Null
    and empty texts get the score of a text without a match; repeated rows come
    back as often.  Without labels the built-in words decide.
    """
    return _scored(docs.select("text", "doc_id"), docs, labels if train is None else labels.where(train))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns; each row is judged by its own text.

    Scores are those of :func:`score_toxicity`, learned from all ``labels``.
    """
    rows = docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return _scored(rows, docs, labels).where(F.col("score") < threshold).select("row.*")


def _scored(rows: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The second column of ``rows`` and the score of the first, a text, learned from ``docs`` and ``labels``."""
    weights, grammar = _fit(docs, labels)
    kept = rows.schema[1]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([grammar.features(t.as_py() or "") for t in batch.column(0)]).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(1 / (1 + np.exp(-(x @ weights))))], names=[kept.name, "score"]
            )

    return rows.mapInArrow(scores, f"{kept.name} {kept.dataType.simpleString()}, score double")


def _fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Grammar]:
    """Learn terms on three quarters of the labelled rows and the final weights on the rest."""
    chosen = (
        labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(LABELLED_ROWS)
    )
    # At most LABELLED_ROWS short rows go to every task, so that no text is shuffled to find its label.
    taught = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(WORD.findall(text.lower()))
                terms = {w[:n] for w in words for n in range(4, min(8, len(w)) + 1)} | {w + "$" for w in words}
                seen[toxic > 0].update(terms)
                seen[toxic > 0]["*"] += 1
        terms = [t for t in seen[0].keys() | seen[1].keys()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in seen)],
            names=["term", "clean", "toxic"],
        )

    counts = (
        taught.where(fold > 0)
        .select("text", "toxic")
        .mapInArrow(count_terms, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 3 or term = '*'")
    ).collect()
    grammar = Grammar(_terms({r.term: (r.toxic, r.clean) for r in counts}))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([grammar.features(t.as_py()) for t in batch.column(0)]).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in x.T), batch.column(1)], names=["a", "b", "c", "d", "y"])

    rows = taught.where(fold == 0).select("text", F.col("toxic").cast("double").alias("toxic"))
    table = rows.mapInArrow(measure, "a double, b double, c double, d double, y double").toArrow()
    x = np.stack([table[c].to_numpy() for c in "abcd"], axis=1)
    return _logistic(x, (table["y"].to_numpy() > 0).astype(float)), grammar


def _terms(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Weights of terms that toxic texts hold far more often than chance, of their longer forms, and of the built-in words."""
    toxic, clean = counts.pop("*", (0, 0))
    weights = {}
    share = (toxic + 1) / (toxic + clean + 2)
    for term, (a, b) in counts.items():
        expected = (a + b) * share
        if a - expected > 6 * math.sqrt(expected * (1 - share)):
            weights[term] = math.log((a + 0.5) / (b + 0.5) * (1 - share) / share)
    for term, (a, b) in counts.items():
        # A longer form of a suspicious stem may be an ordinary word.
        if term not in weights and any(term[:n] in weights for n in range(4, len(term))):
            weights[term] = math.log((a + 0.5) / (b + 0.5) * (1 - share) / share)
    return {w + "$": 3.0 for w in INSULTS} | {t: w for t, w in weights.items() if w > 1 or t[:-1] not in INSULTS}


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, held near a prior that calls a clear match toxic."""
    prior = np.array([-3.5, 1.5, 1.5, 1.0])
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(4)
        step = np.linalg.solve(curve, x.T @ (y - p) - 0.5 * (w - prior))
        w += np.clip(step, -2, 2)
    return w


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels; the rest is held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, labels, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
