"""Connected components of a bipartite graph, as iterated DataFrame joins.

Nodes on the left (for example customer ids) are linked through shared
right-hand values (for example e-mail addresses). Each round propagates the
smallest left node id across one hop and back:

    value_label(v) = min(label(n) for every node n holding v)
    label(n)       = min(label(n), min(value_label(v) for every v of n))
    label(n)       = min(label(n), label(label(n)))        (pointer jumping)

until no label changes, so every node ends with the smallest node id of its
component. A label is always a node of the same component, so the jump is
safe, and it roughly halves the remaining distance to the component's
smallest id each round: a chain of addresses of length d needs about
log2(d) rounds instead of d.

Every step is a grouped ``min`` (combined map-side, so an address shared
by very many ids is reduced inside each task first) or an equi-join on one
key (a hot key there is split by adaptive skew handling). The joins are
sort-merge joins by hint: broadcasting the labels would put a copy of them
into the driver's memory several times a round.
The label table is checkpointed every round into the session's shared
checkpoint folder, which keeps the plan from growing with the number of
rounds and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import checkpoint_root


def min_label_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         value: str = "value") -> DataFrame:
    """Component label (smallest node id) of every node.

    ``nodes`` has a column ``node``; ``edges`` has (``node``, ``value``)
    pairs. Returns (``node``, ``component``).
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    links = edges.select(F.col(node).alias("n"), F.col(value).alias("v")).distinct()
    links = links.checkpoint(eager=True)
    labels = (nodes.select(F.col(node).alias("n")).distinct()
                   .withColumn("label", F.col("n")))
    labels = labels.checkpoint(eager=True)
    while True:
        value_labels = (links.join(labels.hint("merge"), "n")
                             .groupBy("v").agg(F.min("label").alias("vlabel")))
        offered = (links.join(value_labels.hint("merge"), "v")
                        .groupBy("n").agg(F.min("vlabel").alias("offer")))
        stepped = (labels.join(offered.hint("merge"), "n", "left")
                         .select("n", F.col("label").alias("_old"),
                                 F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label")))
                                 .alias("label")))
        stepped = stepped.checkpoint(eager=True)
        targets = stepped.select(F.col("n").alias("_target"), F.col("label").alias("_jump"))
        jumped = stepped.join(targets.hint("merge"), stepped["label"] == targets["_target"], "left")
        updated = jumped.select(
            "n", F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label"),
            (F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label")))
             < F.col("_old")).alias("_changed"))
        updated = updated.checkpoint(eager=True)
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.select("n", "label")
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
