"""Quality rules for texts whose limits adapt to each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from declinewatch.session import staged

WORD = r"[^\x20\x09-\x0D]+"
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!\"'()+,-./:;=?@[\\]^_`{}~"
WINDOW = 5
# Texts at which a group's own limits weigh as much as those of its language; they weigh more with every further text.
EVEN_TEXTS = 30
# Items a sketch keeps at its widest: ranks are then right to about 0.3 %, so that the 98 % quantile tells groups apart.
SKETCH_ITEMS = 1000
# A text is dropped when a share lies above high + distances * (high - low) + slack, by two quantiles of its group.
# Every text has marks, so quartiles show their spread; most have no repeats at all, so only the tail shows what is usual.
# (low, high, distances, slack)
LIMITS = {"marks": (0.25, 0.75, 6.0, 0.01), "dup_lines": (0.5, 0.98, 2.0, 0.002), "repeats": (0.5, 0.98, 2.0, 0.02)}


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """The number of words in windows of WINDOW words that occur twice or more in the list."""
    codes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        codes,
        lambda c: F.transform(
            F.sequence(F.lit(0), F.size(c) - WINDOW), lambda i: F.xxhash64(*[F.get(c, i + k) for k in range(WINDOW)])
        ),
    )

    def covered(w: Column) -> Column:
        # Equal windows are neighbours once sorted; the marked places then come in order again.
        placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        marked = let(
            placed,
            lambda p: F.filter(
                F.transform(
                    p,
                    lambda s, k: F.when(
                        F.coalesce(F.get(p, k - 1)["x"] == s["x"], F.lit(False))
                        | F.coalesce(F.get(p, k + 1)["x"] == s["x"], F.lit(False)),
                        s["i"],
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        return let(
            F.sort_array(marked),
            lambda m: F.aggregate(
                F.transform(m, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(m, k + 1) - i, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    counted = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(F.lit(0)).cast("long")


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, plus n_words, word_chars, n_symbols, n_marks, n_dup_lines and n_repeat_words of it; null is empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.transform(F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, SPACE, "")) > 0), lambda line: F.xxhash64(line))
    characters = F.length(F.translate(text, SPACE, ""))
    measures = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    without = lambda signs: (characters - F.length(F.translate(text, SPACE + signs, ""))).cast("long")
    return docs.select(
        *[docs[c] for c in docs.columns if c != "text"],
        measures.alias("word_measures"),
        characters.cast("long").alias("word_chars"),
        without(SYMBOLS).alias("n_symbols"),
        without(MARKS).alias("n_marks"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def usual_limits(texts: DataFrame) -> DataFrame:
    """The most marks, repeated lines and repeated words that are usual in each language and source of ``texts``.

    Limits come from quantile sketches of all texts, one per language and source;
    the sketches of a language are merged, and the fewer texts a group has, the
    nearer its limits are to those of its language.
    """
    sketches = texts.groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *[F.kll_sketch_agg_double(s, SKETCH_ITEMS).alias(s) for s in LIMITS]
    )
    languages = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(s, SKETCH_ITEMS).alias(f"all_{s}") for s in LIMITS])

    def limit(share: str) -> Column:
        below, above, distances, slack = LIMITS[share]

        def most(sketch: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (below, above))
            return high + distances * (high - low) + slack

        own = F.col("texts") / (F.col("texts") + EVEN_TEXTS)
        return (own * most(share) + (1 - own) * most(f"all_{share}")).alias(f"most_{share}")

    return (
        sketches.alias("s")
        .join(languages.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
        .select(F.col("s.lang").alias("of_lang"), F.col("s.source").alias("of_source"), *[limit(s) for s in LIMITS])
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """doc_id, measures, base_failed and kept for every row of ``docs`` (doc_id, text, lang, source).

    A text fails at once with under 10 words or with over a fifth of its words in
    repeated windows.  Of the others a text is dropped when its share of marks
    (symbols and punctuation), repeated lines or repeated words lies far above
    what is usual in its language and source, as ``usual_limits`` tells.  Null
    language and source are groups of their own.
    """
    ratio = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    measured = measure_texts(docs.select("doc_id", "text", "lang", "source")).select(
        "doc_id", "lang", "source", "word_measures.*", "word_chars", "n_symbols", "n_marks", "n_dup_lines"
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    shares = {
        "marks": ratio("n_marks", "word_chars"),
        "dup_lines": ratio("n_dup_lines", "n_words"),
        "repeats": ratio("n_repeat_words", "n_words"),
    }
    judged = staged(measured.withColumn("base_failed", failed).withColumns(shares), "text-measures")
    limits = usual_limits(judged.where("not base_failed"))
    usual = F.lit(True)
    for share in LIMITS:
        usual = usual & (F.col(share) <= F.coalesce(f"most_{share}", F.lit(1.0)))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return judged.join(limits, same, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & usual).alias("kept"),
    )


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
