"""Ranks of all rows of a table by a distributed radix sort."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from declinewatch.session import staged

# Most bits of a digit, and rows of a block: about 16 rows for each digit value and block.
DIGIT_BITS = 11
BLOCK_ROWS = 1 << 15


def with_places(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """``rows`` and their ``place`` from 0 in ascending order of ``keys`` (whole numbers, the first counts most).

    Keys are cut into digits, and the rows are dealt out by one digit after the
    other, the least one first.  A pass counts the digits of every block of
    rows, adds the counts up over all digits and blocks, and so knows the place
    of each block's first row of each digit; its other rows follow in the order
    of the pass before.  The new places are cut into blocks again, so all blocks
    are alike in size, whatever the keys.  Digits in which no row differs are
    left out.

    Null keys come last.  Rows with equal keys get places next to each other in
    any order.  An empty table stays empty.
    """
    parts = [part for key in keys for part in (key.isNull().cast("long"), F.coalesce(key.cast("long"), F.lit(0)))]
    state = staged(
        rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), F.array(*parts).alias("keys")), "unsorted"
    )
    ends = state.agg(F.count("*"), *[f(F.col("keys")[k]) for k in range(len(parts)) for f in (F.min, F.max)]).first()
    blocks = -(-ends[0] // BLOCK_ROWS)
    if not blocks:
        return rows.withColumn("place", F.lit(0).cast("long")).limit(0)
    digits = [d for k in reversed(range(len(parts))) for d in _digits(k, ends[1 + 2 * k], ends[2 + 2 * k])]
    # Where the scan happens to read a row spreads the rows over the first blocks, whatever they hold.
    state = state.withColumn("place", F.monotonically_increasing_id())
    state = state.withColumn("block", F.pmod(F.xxhash64("place"), F.lit(blocks)))
    for digit in digits or [F.lit(0)]:
        state = staged(_dealt(state, digit.cast("int")), "sorted-by-digit")
    return state.select("row.*", "place")


def _digits(k: int, low: int, high: int) -> list[Column]:
    """The digits of ``keys[k]``, least first, in which values from ``low`` to ``high`` can differ."""
    # With the sign bit turned over, two's complement numbers are ordered as unsigned ones.
    value = F.col("keys")[k].bitwiseXOR(F.lit(-(1 << 63)))
    bits = ((low ^ high) & ((1 << 64) - 1)).bit_length()
    passes = -(-bits // DIGIT_BITS)
    width = -(-bits // passes) if passes else 0
    return [F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << width) - 1).cast("long")) for at in range(0, bits, width or 1)]


def _dealt(state: DataFrame, digit: Column) -> DataFrame:
    """One stable pass: the rows with the places and blocks that ``digit`` gives them."""
    state = state.withColumn("digit", digit)
    counts = staged(state.groupBy("digit", "block").count(), "digit-counts")
    # At most 2 ** DIGIT_BITS totals.
    totals = np.zeros((1 << DIGIT_BITS) + 1, np.int64)
    for value, total in counts.groupBy("digit").agg(F.sum("count")).collect():
        totals[value + 1] = total
    starts = totals.cumsum()
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("block", "digit", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    row_type = state.schema["row"].dataType.simpleString()

    def deal(rows: pa.Table, offsets: pa.Table) -> pa.Table:
        order = np.argsort(rows["place"].to_numpy(), kind="stable")
        digits = rows["digit"].to_numpy()[order].astype(np.uint16)
        by_digit = np.argsort(digits, kind="stable")
        size = np.bincount(digits, minlength=len(starts))
        shift = starts + size - size.cumsum()
        shift[offsets["digit"].to_numpy()] += offsets["before"].to_numpy()
        place = np.arange(len(order)) + shift[digits[by_digit]]
        moved = rows.take(pa.array(order[by_digit])).select(["row", "keys"])
        return moved.append_column("place", pa.array(place)).append_column("block", pa.array(place // BLOCK_ROWS))

    return (
        state.groupBy("block")
        .cogroup(offsets.groupBy("block"))
        .applyInArrow(deal, f"row {row_type}, keys array<bigint>, place long, block long")
    )
