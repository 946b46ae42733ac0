"""Connected components of a graph given as an edge table, by iterated min-label joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` (either direction).  Each
    round every node takes the smallest label among itself and its neighbours, then
    jumps to its label's own label (a node's label is always a node of the same
    component, so the jump keeps it there while halving chains); both steps are joins
    and aggregations keyed by node.  Labels are written and read back each round, so
    neither the lineage nor a lost executor grows the cost.  The loop ends when no
    label changes, which a finite graph always reaches, as labels only ever fall; the smallest id of a component always keeps its own label, so the
    settled label of every node is that id.
    """
    both = materialize(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = materialize(nodes.select("id", F.col("id").alias("label")).distinct())
    while True:
        offered = (both.join(labels, both["src"] == labels["id"])
                   .select(F.col("dst").alias("id"), F.col("label")))
        hooked = offered.unionByName(labels).groupBy("id").agg(F.min("label").alias("label"))
        parents = hooked.select(F.col("id").alias("_pid"), F.col("label").alias("_plabel"))
        jumped = (hooked.join(parents, hooked["label"] == parents["_pid"], "left")
                  .select("id", F.least(F.col("label"), F.coalesce(F.col("_plabel"), F.col("label"))).alias("label")))
        updated = materialize(jumped)
        changed = (updated.join(labels.withColumnRenamed("label", "_old"), "id")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels
