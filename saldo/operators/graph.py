"""Connected components by random contraction.

In every round each node moves to the neighbour (or itself) with the smallest random
rank, and edges that now join a node to itself disappear. A constant share of the nodes
vanishes per round in expectation, so long chains take as few rounds as dense groups.
Ranks are taken with partial aggregation and every round's tables are stored in the
shared folder, so a node with a third of all edges stays spread over many tasks and a
lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.session import materialize


def contract(edges: DataFrame) -> DataFrame:
    """Labels every node of ``edges`` (columns ``src``, ``dst`` of one type) with a node
    of its component: ``(node, root)``, the same ``root`` for all nodes of a component.
    """
    edges = materialize(edges.select("src", "dst").where("src != dst").distinct())
    labels = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = labels.select("node", F.col("node").alias("root"))
    seed = 0
    while not edges.isEmpty():
        seed += 1
        ends = edges.select("src", "dst").union(edges.select("dst", "src"))
        moves = materialize(
            ends.groupBy("src")
            .agg(F.min(F.struct(F.xxhash64("dst", F.lit(seed)).alias("rank"), "dst")).alias("best"))
            .select(
                F.col("src").alias("root"),
                F.least("best", F.struct(F.xxhash64("src", F.lit(seed)).alias("rank"), F.col("src").alias("dst")))["dst"].alias("to"),
            )
        )
        edges = materialize(
            edges.join(moves.select(F.col("root").alias("src"), F.col("to").alias("a")), "src")
            .join(moves.select(F.col("root").alias("dst"), F.col("to").alias("b")), "dst")
            .where("a != b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct()
        )
        labels = labels.join(moves, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return materialize(labels)


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Labels every node with the smallest node id of its component.

    ``nodes``: one column ``node`` (string). ``memberships``: ``(node, hub)`` pairs, so a
    shared property costs one row per member instead of one per pair of members.
    Returns ``(node, component, component_size)``.
    """
    edges = memberships.select(F.concat(F.lit("n"), "node").alias("src"), F.concat(F.lit("h"), "hub").alias("dst"))
    roots = contract(edges).where(F.col("node").startswith("n")).select(F.expr("substring(node, 2)").alias("node"), "root")
    labelled = nodes.select("node").distinct().join(roots, "node", "left")
    labelled = labelled.select("node", F.coalesce("root", F.concat(F.lit("n"), "node")).alias("root"))
    groups = labelled.groupBy("root").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return labelled.join(groups, "root").select("node", "component", "component_size")
