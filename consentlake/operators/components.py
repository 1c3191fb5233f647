"""Connected components of a bipartite graph by minimum-label propagation with pointer jumping.

Nodes on the left side (emails) are linked through shared right-side values
(serials).  Every node starts labelled with itself.  Each round

1. gives every right value the smallest label among its nodes and every node
   the smallest label among its values (propagation), then
2. replaces each node's label by its label's label (pointer jumping), which
   halves the distance along long chains of shared values,

until no label changes.  A label is always a node of the same component and
never grows, so the result is the smallest node of each component.  Rounds
are distributed group-bys and joins; the jump join is keyed by label, which a
giant component makes hot, so hot labels are joined by broadcast.  Each
round's labels are checkpointed to the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.operators.skew import DEFAULT_MIN_SHARE, heavy_keys, salted_join


def bipartite_components(
    edges: DataFrame, node: str, via: str, min_share: float = DEFAULT_MIN_SHARE
) -> DataFrame:
    """(node, component) where component is the smallest node reachable through shared ``via`` values."""
    e = edges.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull()).distinct()
    e = e.checkpoint()
    labels = e.select(node).distinct().withColumn("component", F.col(node)).checkpoint()
    while True:
        via_label = e.join(labels, node).groupBy(via).agg(F.min("component").alias("__l"))
        spread = (
            e.join(via_label, via)
            .groupBy(node)
            .agg(F.min("__l").alias("__new"))
            .join(labels, node)
            .select(node, F.least("component", "__new").alias("component"), F.col("component").alias("__old"))
        )
        targets = spread.select(F.col(node).alias("__target"), F.col("component").alias("__jump"))
        # Hot labels are read off the previous round's stored labels: cheap to count,
        # and which keys count as hot only decides the join route, never the result.
        hot = heavy_keys(labels, "component", min_share)
        jumped = salted_join(spread, targets, "component", "__target", "inner", hot).select(
            node, F.least("component", "__jump").alias("component"), "__old"
        )
        # Each round is written to the shared checkpoint folder: it cuts the
        # lineage and survives the loss of the executors that computed it.
        jumped = jumped.checkpoint()
        changed = jumped.where(F.col("component") < F.col("__old")).limit(1).count()
        labels = jumped.select(node, "component")
        if changed == 0:
            return labels
