"""Mixing the sources of a corpus to target weights by weighted fair queueing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from declinewatch.session import staged

WORD = r"[^\x20\x09-\x0D]+"


def mixing_plan(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), percent: int = 150, passes: int = 2
) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, source, others) with how often the mix takes it.

    The mix holds ``percent`` of all words.  Sources in code-point order, null
    last, weigh ``weights``, repeating; a source gives at most ``passes`` times
    its words and the others share the rest by weight.  Added columns, all named
    ``mix_...``: size (words), source_size, target (words asked of the source),
    passes (how often the row is taken whole), finish_time.

    Documents queue in a random but fixed order within their source.  The finish
    time is the source's words up to and with the document, divided by the
    target, so that all sources run out at time 1, where the budget is used up:
    a pass over a document is taken when more than half of it lies before that.
    Null and empty texts have size 0 and are not taken; repeated rows queue
    separately.  Running totals are built from fixed slices of the random order,
    about as many as a slice has rows, so a source of any size spreads out.
    """
    bits = max(1, math.ceil(math.log2(max(2, docs.count())) / 2))
    mark = F.xxhash64("doc_id", F.lit("queue"))
    queued = (
        docs.withColumn("mix_size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("mix_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("mix_mark", mark)
        .withColumn("mix_slice", F.shiftrightunsigned(mark, 64 - bits))
    )
    slices = staged(queued.groupBy("mix_key", "mix_slice").agg(F.sum("mix_size").alias("words")), "mixing-slices")
    targets = _targets(slices, weights, percent, passes)
    earlier = Window.partitionBy("mix_key").orderBy("mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    places = slices.select(
        "mix_key", "mix_slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("mix_before")
    ).join(targets, "mix_key")
    within = (
        Window.partitionBy("mix_key", "mix_slice")
        .orderBy("mix_mark", "doc_id", "mix_size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    until = F.col("mix_before") + F.col("mix_within")
    taken = F.floor((F.col("mix_target") - until + F.col("mix_size") / 2) / F.col("mix_source_size")) + 1
    return (
        queued.withColumn("mix_within", F.sum("mix_size").over(within))
        .join(places, ["mix_key", "mix_slice"])
        .withColumn(
            "mix_passes",
            F.when(F.col("mix_size") == 0, 0).otherwise(F.greatest(F.lit(0), F.least(F.lit(passes), taken))).cast("int"),
        )
        .withColumn("mix_finish_time", F.when(F.col("mix_target") > 0, until / F.col("mix_target")).otherwise(0.0))
        .select(
            *[docs[c] for c in docs.columns],
            "mix_size",
            "mix_source_size",
            "mix_target",
            "mix_passes",
            "mix_finish_time",
        )
    )


def _targets(slices: DataFrame, weights: Sequence[float], percent: int, passes: int) -> DataFrame:
    """(mix_key, mix_source_size, mix_target) per source.

    The level is the words per unit of weight.  Each round fixes the sources that
    the level would ask for more than they may give and shares out the rest anew.
    """
    order = Window.orderBy(F.col("mix_key") == "", "mix_key")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    sources = staged(
        slices.groupBy("mix_key").agg(F.sum("words").alias("mix_source_size")).withColumn("weight", weight),
        "mixing-sources",
    )
    most = F.col("mix_source_size") * F.lit(float(passes))
    budget = (sources.agg(F.sum("mix_source_size")).first()[0] or 0) * percent / 100
    level, before = 0.0, -1
    while True:
        full = most <= F.col("weight") * F.lit(level)
        n, given, open_weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == before or not open_weight:
            break
        level, before = (budget - given) / open_weight, n
    return sources.select("mix_key", "mix_source_size", F.least(most, F.col("weight") * F.lit(level)).alias("mix_target"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, in the order of their finish times."""
    plan = mixing_plan(docs, **settings)
    copy = F.explode(F.sequence(F.lit(1), F.col("mix_passes")))
    turn = F.col("mix_finish_time") + (F.col("mix_pass") - 1) * F.col("mix_source_size") / F.col("mix_target")
    return plan.where("mix_passes > 0").withColumn("mix_pass", copy).orderBy(turn, "doc_id").select(*docs.columns)


def mix_documents_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the default mix takes of every document, in queue order.

    Returns doc_id, size, source_size, target, taken (words, repeats counted) and
    finish_time.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    plan = mixing_plan(docs).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_passes")).alias("taken"),
        F.col("mix_finish_time").alias("finish_time"),
    )
    return staged(plan, "mixing-plan").orderBy("finish_time", "doc_id")
