"""Connected components of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeingest.session import ensure_checkpoint_dir


def _min_label(df: DataFrame) -> DataFrame:
    return df.groupBy("node").agg(F.min("component").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component: (node, component).

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``.  Labels
    only decrease and always name a node of the same component.  Each round:

    1. every node takes the smallest label among itself and its neighbours;
    2. a node whose label dropped passes the new label to its old label's node,
       so whole trees merge at once (hooking);
    3. every node jumps to its label's label (pointer jumping).

    Chains therefore shrink geometrically and the number of rounds grows with
    the logarithm of the component size rather than with its diameter.  All
    steps are joins and partial-aggregated minimums; labels are checkpointed
    every round so the plan does not grow with the number of rounds.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("component")).distinct().checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "component"
        )
        lowered = _min_label(labels.unionByName(offered))
        moves = lowered.join(labels.withColumnRenamed("component", "old"), "node").where(
            F.col("component") < F.col("old")
        )
        hooked = _min_label(lowered.unionByName(moves.select(F.col("old").alias("node"), "component")))
        parent = hooked.select(F.col("node").alias("component"), F.col("component").alias("grand"))
        jumped = hooked.join(parent, "component", "left").select(
            "node", F.least("component", F.coalesce("grand", "component")).alias("component")
        )
        updated = jumped.checkpoint()
        changed = (
            updated.join(labels.withColumnRenamed("component", "old"), "node")
            .where(F.col("component") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels
