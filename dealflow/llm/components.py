"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.sinks.tables import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` has two bigint columns, in any order and with repeats. In each round
    every node moves to the first of itself and its neighbours, and links between the nodes
    that are left go on to the next round. The first round goes by the nodes' own order,
    which settles groups around their smallest node at once. The others go by a hash of the
    node: a chain of growing ids would lose one node a round in its own order, but loses a
    share of all nodes each time in this one. All tables stay in Spark; each round is stored
    in the shared folder, so that a lost executor doesn't restart the rounds.
    """
    a, b = links.columns
    links = cut_lineage(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                        .where("a < b").distinct())
    found, rounds = None, 0
    while not links.isEmpty():
        def place(node: str) -> F.Column:
            return F.struct((F.xxhash64(node) if rounds else F.lit(0)).alias("rank"), F.col(node).alias("node"))

        ends = links.union(links.select("b", "a"))
        moves = cut_lineage(ends.groupBy("a").agg(F.min(place("b")).alias("other"))
                            .select(F.col("a").alias("node"), F.least(place("a"), "other")["node"].alias("target")))
        if found is None:
            found = moves.withColumnRenamed("target", "component")
        else:
            found = cut_lineage(found.join(moves.withColumnRenamed("node", "component"), "component", "left")
                                .select("node", F.coalesce("target", "component").alias("component")))
        left = moves.select(F.col("node").alias("a"), F.col("target").alias("x"))
        right = moves.select(F.col("node").alias("b"), F.col("target").alias("y"))
        links = cut_lineage(links.join(left, "a").join(right, "b").where("x <> y")
                            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        rounds += 1
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    if rounds == 1:
        return found
    smallest = found.groupBy("component").agg(F.min("node").alias("smallest"))
    return found.join(smallest, "component").select("node", F.col("smallest").alias("component"))
