"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.iterate import cut_lineage


def _stars(pairs: DataFrame) -> DataFrame:
    """Link every ``v`` listed for ``u``, and ``u`` itself, to the smallest of them."""
    least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    linked = pairs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``: the smallest
    node that can be reached from it.

    Alternates two star operations until the edges stop changing: first every
    node links its larger neighbours to its smallest one, then its smaller
    neighbours.  Paths shorten by a factor each time, so long chains need a
    number of rounds that grows with the logarithm of their length.  There is
    no limit on rounds.  Nodes without a partner and rows with a NULL end are
    left out."""
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    nodes = edges.where("u = v").select(F.col("u").alias("node"))
    state, before = cut_lineage(edges.where("u <> v").distinct()), None
    while True:
        both = state.union(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        state = cut_lineage(_stars(larger.where("u <> v").distinct()))
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = state.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = nodes.select("node", F.col("node").alias("component"))
    return found.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))
