"""Compute the connected components of an edge list by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from lobbygraph.plans.joins import HotKeySalter
from lobbygraph.plans.lineage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest reachable node. That root node has no output row.

    Each materialized edge points from a ``node`` to a ``lower`` one, and a node's parent is its smallest
    target. Each iteration redirects parent edges to the grandparent and moves both endpoints of other
    edges to their parents, until only stars remain (Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components", 2019). Long chains halve in each iteration, and high-degree
    nodes are salted.
    """
    node = col("node")
    lower = col("lower")
    parent = col("parent")
    while True:
        parents = edges.groupBy("node").agg(F.min(lower))
        salter = HotKeySalter(
            edges.select(explode(array(node, lower)).alias("end")), ["end"]
        )
        with_parents = salter.join(
            edges.withColumn("end", node), parents.toDF("end", "parent")
        )
        with_parents = salter.join(
            with_parents.withColumn("end", lower), parents.toDF("end", "beyond"), "left"
        )
        new_src = when(lower == parent, node).otherwise(parent)
        new_dst = coalesce("beyond", lower)
        updated_edges = with_parents.select(
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("lower"),
            ((new_src != node) | (new_dst != lower)).alias("moved"),
        )
        next_edges = materialize(
            updated_edges.filter(node != lower)
            .groupBy("node", "lower")
            .agg(F.max("moved").alias("moved"))
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges.toDF("node", "component")
