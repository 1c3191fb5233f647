"""Connected components of a graph by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.llm.staging import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node on an edge, the smallest node that it is connected with.

    ``edges`` has columns a and b of one orderable type; direction, repeats,
    loops and NULLs don't matter.  In each round every node joins its
    neighbour of the lowest hash and the edges are redrawn between the joined
    nodes.  Fewer than half of the nodes are expected to be left each time,
    also on long chains.  Result: node, component.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    rounds: list[DataFrame] = []
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        own, other = (F.struct(F.xxhash64(F.lit(len(rounds)), x).alias("hash"), F.col(x).alias("node")) for x in "ab")
        joined = stored(both.groupBy("a").agg(F.min(F.least(own, other))["node"].alias("to")), "joined")
        rounds.append(joined)
        a, b = joined.toDF("a", "to_a"), joined.toDF("b", "to_b")
        redrawn = edges.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        edges = stored(redrawn.where("a <> b").distinct(), "edges")
    root = reduce(
        lambda known, joined: known.join(joined.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root")),
        rounds,
        nodes.withColumn("root", F.col("node")),
    )
    root = stored(root, "roots")
    return root.join(root.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
