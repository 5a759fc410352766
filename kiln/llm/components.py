"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``.

    ``component`` is the smallest node reachable.  Large-star and small-star
    steps alternate: each hangs a node's neighbours under the smallest one, so
    links turn into stars in a number of rounds that grows with the logarithm
    of the graph, and no component is ever gathered in one place.  Links from
    a node to itself and nulls are ignored; no links give no rows.
    """
    tree = scratch.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        both = tree.union(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(low, "u").where("v > u").select(
            F.col("v").alias("u"), F.least("m", "u").alias("v")
        ).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        last, tree = tree, scratch.store(small.union(low).distinct())
        scratch.drop(last)
        # The same links as before: every node hangs under its smallest one.
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = tree.select("v").distinct()
    return tree.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select(F.col("v").alias("node"), F.col("v").alias("component"))
    )
