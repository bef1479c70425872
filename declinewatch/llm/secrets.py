"""Finding credentials in texts by their form and by how random they are."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from declinewatch.session import staged

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
# Unbroken strings that may be keys: long enough to test, and with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
# Share of ordinary strings accepted among all that are reported as random.
FALSE_DISCOVERIES = 0.01
# Characters of candidates by kind, and how often each kind follows each in names, paths and addresses.
FAMILIES = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789", "+/_=-")
FOLLOWS = (
    (0.12, 0.68, 0.005, 0.015, 0.03, 0.15),
    (0.38, 0.40, 0.005, 0.015, 0.03, 0.17),
    (0.12, 0.38, 0.10, 0.30, 0.03, 0.07),
    (0.35, 0.15, 0.15, 0.25, 0.03, 0.07),
    (0.03, 0.07, 0.01, 0.04, 0.60, 0.25),
    (0.20, 0.45, 0.04, 0.11, 0.17, 0.03),
)


def _places(text: Column, pattern: str, kind: int, keeps=None, group: int = 0) -> Column:
    """Spans (start, kind, end, value) of the leftmost matches of ``pattern`` whose ``group`` passes ``keeps``.

    A match starts where the texts between matches and the matches before it end.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["gap"])
        end = begin + F.length(match["whole"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match["whole"].alias("value"))
        kept = F.lit(True) if keeps is None else keeps(match["tested"])
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    matches = F.filter(
        F.arrays_zip(whole.alias("whole"), tested.alias("tested"), between.alias("gap")), lambda m: m["whole"].isNotNull()
    )
    found = F.aggregate(matches, start, add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(_SPANS))


_SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans (start, kind as a place in KINDS, end, value; code points, sorted) for every row of ``docs``.

    Kinds 0 to 2 follow their patterns: values assigned to a credential's name,
    access keys and long hexadecimal numbers.  Kind 3 holds unbroken
    strings elsewhere that pass as random.  Null and empty texts have no spans; repeated
    rows come back as often.
    """
    text = F.coalesce("text", F.lit(""))
    at_least = lambda n: lambda value: F.length(value) >= n
    fixed = F.concat(
        _places(text, ASSIGN, 0, at_least(6), 2), _places(text, ACCESS, 1, at_least(20)), _places(text, HEX, 2)
    )
    open_places = F.filter(
        "candidates", lambda c: ~F.exists("fixed", lambda f: (f["start"] < c["end"]) & (c["start"] < f["end"]))
    )
    spotted = staged(
        docs.select("doc_id", fixed.alias("fixed"), _places(text, CANDIDATE, 3).alias("candidates")), "secret-candidates"
    ).withColumn("candidates", open_places)
    random = random_strings(spotted.select(F.explode("candidates.value").alias("value")))
    # Few texts hold candidates: only theirs are looked up, by a key of the row.
    keyed = spotted.withColumn("row_key", F.xxhash64("doc_id", "candidates"))
    accepted = (
        keyed.where("size(candidates) > 0")
        .select("row_key", F.explode("candidates").alias("span"))
        .join(random, F.col("span.value") == F.col("value"))
        .groupBy("row_key")
        .agg(F.collect_set("span").alias("random"))
    )
    spans = F.array_sort(F.concat("fixed", F.coalesce(F.col("random").cast(_SPANS), F.array().cast(_SPANS))))
    return keyed.join(accepted, "row_key", "left").select("doc_id", spans.alias("spans"))


def random_strings(values: DataFrame) -> DataFrame:
    """The distinct strings of ``values`` (value) that look drawn at random.

    Each string is tested for its inferred encoding, hexadecimal or base 64:
    whether its characters are spread evenly over the alphabet (chi-squared),
    whether it changes between digits and letters as often as chance would (runs)
    and whether neighbours are unrelated (serial correlation).  A string is
    random as far as the tests do not reject that, and the tests of a short
    string reject little.  So the same three traits are weighed over the whole
    string: how much likelier its characters, changes and neighbours are by chance
    than in ordinary text.  An ordinary string is k times likelier by chance with
    a probability of 1 / k at most, which is its p-value.  Benjamini and Hochberg's
    rule over all strings keeps the share of false finds under FALSE_DISCOVERIES.
    """
    distinct = values.distinct()
    chars = distinct.withColumn("hex", F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$")).withColumn(
        "codes", F.transform(F.split("value", ""), lambda c: F.ascii(c))
    )
    n = F.size("codes")
    alphabet = F.when(F.col("hex"), 16).otherwise(64)
    sorted_codes = F.sort_array("codes")
    # The sum of squared counts is twice the equal pairs plus n: count them along the sorted characters.
    squares = F.aggregate(
        sorted_codes,
        F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("run"), F.lit(0).cast("long").alias("sum")),
        lambda s, c: F.struct(
            c.alias("last"),
            F.when(c == s["last"], s["run"] + 1).otherwise(F.lit(1).cast("long")).alias("run"),
            (s["sum"] + F.when(c == s["last"], 2 * s["run"] + 1).otherwise(F.lit(1).cast("long"))).alias("sum"),
        ),
        lambda s: s["sum"],
    )
    digit = lambda c: (c <= 57).cast("int")
    pairs = F.arrays_zip(F.slice("codes", 1, n - 1).alias("a"), F.slice("codes", 2, n - 1).alias("b"))
    family = F.translate("value", "".join(FAMILIES), "".join(str(k) * len(f) for k, f in enumerate(FAMILIES)))
    families = F.transform(F.split(family, ""), lambda c: c.cast("int"))
    steps = F.arrays_zip(F.slice(families, 1, n - 1).alias("a"), F.slice(families, 2, n - 1).alias("b"))
    rarity = F.array(*[F.lit(math.log(len(f) / x)) for row in FOLLOWS for f, x in zip(FAMILIES, row)])
    total = lambda array, f: F.aggregate(array, F.lit(0.0), lambda s, x: s + f(x))
    measured = chars.select(
        "value",
        n.alias("n"),
        alphabet.alias("alphabet"),
        squares.alias("squares"),
        total("codes", digit).alias("digits"),
        (1 + total(pairs, lambda p: F.abs(digit(p["a"]) - digit(p["b"])))).alias("runs"),
        (total("codes", lambda c: c) / n).alias("mean"),
        total("codes", lambda c: c * c.cast("double")).alias("power"),
        (F.get("codes", F.lit(0)) + F.get("codes", n - 1)).alias("ends"),
        total(pairs, lambda p: p["a"] * p["b"].cast("double")).alias("product"),
        total(steps, lambda p: F.get(rarity, len(FAMILIES) * p["a"] + p["b"])).alias("rarity"),
    )
    df = F.col("alphabet") - 1
    chi = F.col("alphabet") * F.col("squares") / F.col("n") - F.col("n")
    # Wilson and Hilferty's cube root makes chi-squared nearly normal.
    uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df))
    letters = F.col("n") - F.col("digits")
    mixed = 2 * F.col("digits") * letters / F.col("n")
    spread = F.sqrt(F.greatest(mixed * (mixed - 1) / (F.col("n") - 1), F.lit(0.25)))
    runs = F.abs(F.col("runs") - 1 - mixed) / spread
    variance = F.greatest(F.col("power") - F.col("n") * F.pow("mean", F.lit(2)), F.lit(1.0))
    # The sum of neighbours' products about the mean; the first and last character have one neighbour each.
    together = F.col("product") + F.col("mean") * F.col("ends") - (F.col("n") + 1) * F.pow("mean", F.lit(2))
    serial = F.abs(together / variance) * F.sqrt("n")
    surprise = F.col("rarity") - (F.col("n") - 1) * F.log("alphabet")
    passes = (uneven < 3) & (runs < 3) & (serial < 3)
    level = F.when(passes, F.least(F.lit(200), F.greatest(F.lit(0), F.floor(4 * surprise))))
    tested = measured.select("value", level.alias("level"))
    # p-values in steps: few levels, however many strings, so that ranks need no global sort.
    # Strings that fail a test have no level; they count among all strings and come last.
    found, everything = (F.sum("strings").over(w) for w in (Window.orderBy(F.desc_nulls_last("level")), Window.partitionBy()))
    levels = (
        tested.groupBy("level")
        .agg(F.count("*").alias("strings"))
        .withColumn("holds", F.exp(-F.col("level") / 4) <= FALSE_DISCOVERIES * found / everything)
        .withColumn("least", F.min(F.when(F.col("holds"), F.col("level"))).over(Window.partitionBy()))
        .where("level >= least")
    )
    # At most 201 levels.
    return tested.join(F.broadcast(levels.select("level")), "level").select("value")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, checksum and places of the credentials in every document."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return found.select(
        "doc_id",
        *[number(kind) for kind in range(3)],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
