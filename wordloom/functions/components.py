"""Connected components of a large graph, with DataFrames.

The edges are rewritten round by round.  First every node hands its larger
neighbours to its smallest one, then every node and its smaller neighbours are
hung below the smallest of them.  Paths shorten geometrically, so the number of
rounds grows with the logarithm of the graph, and in the end every node hangs
directly below the smallest of its component.  Each round is cut off with
``checkpoint()``, so a lost executor replays one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum; equal states mean equal edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def component_links(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge, except the smallest of each component.

    ``edges`` has columns ``src, dst`` of any orderable type (structs compare
    field by field).  Loops and repeated edges are allowed.
    """
    links = edges.where("src != dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    links = links.distinct().checkpoint()
    state = _state(links)
    while True:
        both = links.select("high", "low").union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
        least = both.groupBy(F.col("node").alias("of")).agg(F.min("near").alias("near_min"))
        least = least.select("of", F.least("of", "near_min").alias("least"))
        links = both.where("near > node").join(least, F.col("node") == F.col("of")).select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        least = links.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("least"))
        joined = links.join(least, F.col("high") == F.col("of"))
        links = joined.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low")).union(least.select("of", "least")).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            return links.toDF("node", "component")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` as in :func:`component_links`,
    between those nodes.  Returns ``node, component``, one row per distinct node.
    """
    links = component_links(edges).withColumnRenamed("node", "linked")
    return (
        nodes.select("node").distinct()
        .join(links, F.col("node") == F.col("linked"), "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
