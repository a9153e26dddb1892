"""Connected components of a membership graph.

Nodes belong to groups (for example, clients sharing an email).  Two nodes are
connected when they share a group, directly or through a chain of groups.  The
edges are never expanded into node pairs, so a huge group costs no more than its
member count.

Each round contracts the graph: every component joins the one with the smallest
label that it shares a group with, chains of such joins are followed to their end, and the
memberships are rewritten between the components that are left.  Components at
least about halve in number each round, so a chain of n links takes about log2(n)
rounds; the loop ends when nothing joins any more.  Every round is checkpointed,
which keeps the plan short and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Smallest node id of each node's component.

    ``nodes``: ``node`` (distinct ids).  ``memberships``: ``node``, ``group``.
    Returns ``node``, ``component``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    edges = memberships.select(F.col("node").alias("part"), "group").distinct().checkpoint()
    labels = edges.select(F.col("part").alias("node"), F.col("part").alias("component")).distinct()
    while True:
        smallest = edges.groupBy("group").agg(F.min("part").alias("low"))
        joins = edges.join(smallest, "group").groupBy("part").agg(F.min("low").alias("into")).checkpoint()
        if joins.where("into < part").isEmpty():
            break
        moving = True
        while moving:  # follow each chain of joins to its end, twice as far every time
            onward = joins.select(F.col("part").alias("into"), F.col("into").alias("next"))
            further = joins.join(onward, "into").select("part", "into", "next").checkpoint()
            joins = further.select("part", F.col("next").alias("into"))
            moving = not further.where("next < into").isEmpty()
        labels = (labels.join(joins.withColumnRenamed("part", "component"), "component")
                  .select("node", F.col("into").alias("component")).checkpoint())
        edges = edges.join(joins, "part").select(F.col("into").alias("part"), "group").distinct().checkpoint()
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
