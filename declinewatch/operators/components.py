"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from declinewatch.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, any order, one type).

    The component is its smallest node.  Each round links all neighbours of a
    node to the smallest one around it, once towards larger and once towards
    smaller neighbours, so a component shrinks to a star in a number of rounds
    that grows with the logarithm of its size.  Every step is a grouped minimum
    or an equi-join on a node, which Spark combines before its shuffle or splits
    when a node has very many edges.  Null ends and loops add nothing; an edge
    table without rows gives no rows.
    """
    pairs = _distinct(edges.select("a", "b"), F.greatest("a", "b"), F.least("a", "b"))
    before = None
    while True:
        pairs = staged(_smaller_to_root(_larger_to_root(pairs)), "components")
        # A star forest maps to itself, so equal sums mean that nothing moved.
        state = pairs.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct()
    )


def _distinct(pairs: DataFrame, high: Column, low: Column) -> DataFrame:
    return pairs.select(high.alias("a"), low.alias("b")).where("a > b").distinct()


def _larger_to_root(pairs: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it, itself included."""
    both = pairs.union(pairs.select("b", "a")).toDF("node", "other")
    roots = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    larger = pairs.select(F.col("b").alias("node"), F.col("a").alias("other"))
    return _distinct(larger.join(roots, "node"), F.col("other"), F.col("root"))


def _smaller_to_root(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    roots = pairs.groupBy("a").agg(F.min("b").alias("root"))
    moved = pairs.join(roots, "a")
    return _distinct(moved.select("b", "root").union(roots), F.col("b"), F.col("root"))
