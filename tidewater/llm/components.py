"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``.

    Nodes are hashes, so their order is random. Each round points every node at
    its smallest neighbour and contracts the graph along those pointers, which
    removes a constant share of the nodes; the pointers of all rounds, followed
    in order, name the component. Only per-node minima are gathered, so a node
    linked to very many others costs no task more than its share.
    """
    links = stage(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "links")
    rounds = []
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                       .select("node", F.least("node", "low").alias("parent")), "parents")
        rounds.append(parent)
        left = parent.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = parent.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        moved = links.join(left, "a").join(right, "b").where("pa <> pb")
        links = stage(moved.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
                      "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[-1].select("node", F.col("parent").alias("component"))
    for parent in reversed(rounds[:-1]):
        later = found.select(F.col("node").alias("parent"), "component")
        found = parent.join(later, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    return stage(found, "components")
