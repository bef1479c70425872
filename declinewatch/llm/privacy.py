"""Finding and removing personal data, and the terms that give a person away."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from declinewatch.llm.words import BLANK, mix, placed_words, slices, text_buffer
from declinewatch.session import staged

KINDS = ("email", "ip", "card", "phone", "term")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Where a sentence or a block of lines ends.  All its words may give away a personal value in it.
STOP = re.compile(r"[.!?\u2026\u3002\uff01\uff1f](?=\s)|\n[^\S\n]*\n")
# Words on either side of a value that count as near it across a stop, and the most that do without one, as in tables.
LEAST_WORDS, MOST_WORDS = 3, 60
# Bits of the table that finds candidate terms in texts; more terms only cost more exact checks.
FILTER_BITS = 1 << 22
# ASCII characters that separate terms: all but letters, digits, apostrophe and hyphen.
APART = BLANK.copy()
APART[[b for b in range(128) if not (chr(b).isalnum() or chr(b) in "'-")]] = True

SPAN = "array<struct<start:long,kind:int,end:long>>"


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit checks the others by Luhn's rule."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of e-mail addresses, IP addresses, card and phone numbers in code points, sorted."""
    spans = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            spans.append((start, 0, host.end()))
            free = host.end()
        at = text.find("@", max(at + 1, free))
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def find_personal_data(docs: DataFrame, support: int = 5, disclosure: float = 0.9) -> DataFrame:
    """Each row's doc_id, text_key and spans (start, kind as a place in KINDS, end; code points, sorted).

    Kinds 0 to 3 follow their patterns.  A term is disclosing when it stands near
    one protected value, mostly in its sentence, in at least ``support`` different
    texts, and these are at least ``disclosure`` of all texts that hold it: who
    reads the term then knows the value.  Every occurrence of it is a span of
    kind 4.  Copies of a text count once, and so do most near copies.

    Null and empty texts have no spans; equal rows come back with equal spans.
    ``text_key`` tells rows of one doc_id apart by their text.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")
    found = staged(keyed.mapInArrow(_patterns, f"doc_id long, text_key long, spans {SPAN}, near array<struct<value:long,context:long,term:long>>"), "personal-spans")
    near = found.select(F.explode("near").alias("n")).select("n.*").distinct()
    # A frequent pair is one row per context here; both counts combine before their shuffle.
    close = near.groupBy("value", "term").agg(F.count("*").alias("contexts")).where(F.col("contexts") >= support)
    terms = staged(close.groupBy("term").agg(F.max("contexts").alias("contexts")), "candidate-terms")
    places = staged(_occurrences(keyed, terms), "candidate-places")
    # Copies of a text count once here too.
    spread = places.groupBy("term").agg(F.count_distinct("context").alias("all_contexts"))
    telling = terms.join(spread, "term").where(F.col("contexts") >= disclosure * F.col("all_contexts")).select("term")
    extra = (
        places.join(telling, "term")
        .select("text_key", F.struct("start", F.lit(4).alias("kind"), "end").alias("span"))
        .groupBy("text_key")
        .agg(F.collect_set("span").alias("terms"))
    )
    spans = F.array_sort(F.concat("spans", F.coalesce(F.col("terms").cast(SPAN), F.array().cast(SPAN))))
    return found.join(extra, "text_key", "left").select("doc_id", "text_key", spans.alias("spans"))


def _term_places(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, hash, context, first and end code point of every term of the rows.

    The context stands for the whole text: it is the least hash of two terms in a
    row, which near copies mostly share and other texts with the same few lines do not.
    """
    data, bounds = text_buffer(texts)
    hashes, starts, ends = placed_words(data, bounds, APART)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    row = np.searchsorted(bounds, starts, side="right") - 1
    context = hashes
    if len(hashes):
        begins = np.flatnonzero(np.diff(row, prepend=-1))
        following = np.append(hashes[1:], np.uint64(0))
        following[begins[1:] - 1] = 0
        least = np.minimum.reduceat(mix(hashes + mix(following)), begins)
        context = np.repeat(least, np.diff(np.append(begins, len(hashes))))
    first = points[bounds[row]]
    return row, hashes, context, points[starts] - first, points[ends + 1] - first


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pattern spans of every text, and the terms around them with their contexts."""
    for batch in batches:
        texts = batch.column(2).to_pylist()
        spans = [personal_spans(t) if t else [] for t in texts]
        near: list[list[tuple]] = [[] for _ in texts]
        with_spans = [k for k, s in enumerate(spans) if s]
        if with_spans:
            values = pa.array([texts[k][a:b] for k in with_spans for a, _, b in spans[k]])
            data, bounds = text_buffer(values)
            whole = np.zeros(256, bool)
            names = iter(placed_words(data, bounds, whole)[0].view(np.int64).tolist())
            for at, rows in slices(pa.array([texts[k] for k in with_spans])):
                row, hashes, context, first, end = _term_places(rows)
                cuts = np.searchsorted(row, np.arange(len(rows) + 1))
                for i in range(len(rows)):
                    k = with_spans[at + i]
                    a, b = cuts[i], cuts[i + 1]
                    near[k] = _near_terms(texts[k], spans[k], names, *(x[a:b] for x in (hashes, context, first, end)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(1),
                pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in s] for s in spans], _SPANS),
                pa.array([[{"value": v, "context": c, "term": t} for v, c, t in n] for n in near], _NEAR),
            ],
            names=["doc_id", "text_key", "spans", "near"],
        )


def _near_terms(text: str, spans: list[tuple], names: Iterator[int], hashes, context, first, end) -> list[tuple]:
    """(value, context, term) for the terms of a text near each of its values, other values left out."""
    stops = [m.end() for m in STOP.finditer(text)]
    terms = hashes.view(np.int64).tolist()
    inside = [
        (int(np.searchsorted(end, start, side="right")), int(np.searchsorted(first, stop))) for start, _, stop in spans
    ]
    free = np.ones(len(terms), bool)
    for left, right in inside:
        free[left:right] = False
    found = set()
    for (start, _, stop), (left, right) in zip(spans, inside):
        value = next(names)
        before, after = bisect_right(stops, start), bisect_left(stops, stop)
        opens = int(np.searchsorted(first, stops[before - 1])) if before else 0
        closes = int(np.searchsorted(first, stops[after])) if after < len(stops) else len(terms)
        opens = max(0, left - MOST_WORDS, min(opens, left - LEAST_WORDS))
        closes = min(len(terms), right + MOST_WORDS, max(closes, right + LEAST_WORDS))
        found.update((value, terms[j]) for j in range(opens, closes) if free[j])
    return [(value, int(context[:1].view(np.int64)[0]), term) for value, term in found]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
_NEAR = pa.list_(pa.struct([("value", pa.int64()), ("context", pa.int64()), ("term", pa.int64())]))


def _occurrences(keyed: DataFrame, terms: DataFrame) -> DataFrame:
    """(text_key, term, context, start, end) wherever a candidate term stands in any text.

    A bit table of fixed size goes to all tasks and lets through the candidates
    and few other words; a join then keeps exactly the candidates.
    """
    slot = F.pmod(F.col("term"), F.lit(FILTER_BITS))
    words = terms.groupBy(F.floor(slot / 8).alias("byte")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.pmod(slot, F.lit(8)).cast("int"))).alias("bits")
    )
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    summed = words.toArrow()
    table[summed["byte"].to_numpy()] = summed["bits"].to_numpy()
    if not len(summed):
        return keyed.sparkSession.createDataFrame([], "text_key long, term long, context long, start long, end long")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in slices(batch.column(1)):
                row, hashes, context, first, end = _term_places(rows)
                slots = hashes.view(np.int64) % FILTER_BITS
                hit = np.flatnonzero(table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)
                keys = batch.column(0).slice(at, len(rows)).take(pa.array(row[hit]))
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array(x[hit]) for x in (hashes.view(np.int64), context.view(np.int64), first, end))],
                    names=["text_key", "term", "context", "start", "end"],
                )

    schema = "text_key long, term long, context long, start long, end long"
    return keyed.select("text_key", "text").mapInArrow(places, schema).join(terms.select("term"), "term").select(
        "text_key", "term", "context", "start", "end"
    )


def remove_personal_data(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with every span of its texts replaced by its kind, like [email], and n_chars, if there, kept right.

    Overlapping spans become one mark of the first one's kind.
    """
    spans = find_personal_data(docs, **settings).where("size(spans) > 0").dropDuplicates(["text_key"])
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64("doc_id", "text").alias("text_key"))
    marked = keyed.join(spans.select("text_key", "spans"), "text_key", "left").select("row", "spans", F.col("row.text").alias("text"))
    masked = marked.withColumn("text", _mask("text", "spans"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.when(F.col("spans").isNotNull(), F.length("text")).otherwise(F.col("row.n_chars"))
        new["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return masked.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def _mask(text: str, spans: str) -> Column:
    """The text with each of the sorted spans replaced by its kind in brackets."""
    state = "struct<done:string,at:long>"
    between = lambda done, a, b: F.concat(done, F.substring(F.col(text), (a + 1).cast("int"), (b - a).cast("int")))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    masked = F.aggregate(
        spans,
        F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")).cast(state),
        lambda s, x: F.struct(
            F.when(x["start"] >= s["at"], F.concat(between(s["done"], s["at"], x["start"]), names[x["kind"]])).otherwise(s["done"]).alias("done"),
            F.greatest(s["at"], x["end"]).alias("at"),
        ).cast(state),
        lambda s: between(s["done"], s["at"], F.length(text).cast("long")),
    )
    return F.when(F.col(spans).isNotNull(), masked).otherwise(F.col(text))


def _listed(spans) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, checksum and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return found.select(
        "doc_id",
        *[number(kind) for kind in range(4)],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
