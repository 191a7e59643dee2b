"""Player reachability and connected components via shared buckets. Both are computed at the bucket level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from lobbygraph.operators.bucket_graph import BUCKET_KEYS, SIGNATURE_KEYS, BucketGraph
from lobbygraph.operators.walk import HOPS_PER_CHECKPOINT, hop, step_from_heads
from lobbygraph.plans.joins import coalesce_if_small, skew_join
from lobbygraph.plans.lineage import checkpoint, materialize

NODE_KEYS = ["queue", "node"]


def hops_from_head(graph: BucketGraph) -> DataFrame:
    """Return each player's shortest-path distance from the queue head in shared buckets, or null if unreachable.

    ``in_reach`` is true if the player is within the walk's step limit, at two steps per hop.
    """
    hop_cost = (col("attribute") != col("to_attribute")).cast("int")
    visited_df = step_from_heads(graph).select(*BUCKET_KEYS, lit(1).alias("hops"))
    depth = 1
    while True:
        for _ in range(HOPS_PER_CHECKPOINT):
            visited_df = hop(graph, visited_df, {"hops": F.min(col("hops") + hop_cost)})
        depth += HOPS_PER_CHECKPOINT
        visited_df = coalesce_if_small(checkpoint(visited_df), graph.most_links)
        if visited_df.filter(col("hops") == depth).isEmpty():
            break

    hops_df = graph.with_queues(
        graph.per_signature(visited_df, [F.min("hops").alias("hops")]), "head"
    )
    hops = when(col("priority") == col("head"), 0).otherwise(col("hops"))
    in_reach = coalesce(
        2 * hops <= graph.settings.column(lambda s: s.steps), lit(False)
    )
    return graph.per_player(hops_df, "left").select(
        "queue", "priority", hops.alias("hops"), in_reach.alias("in_reach")
    )


def components(graph: BucketGraph) -> DataFrame:
    """Return each player's connected ``component``, identified by its minimum priority, and ``component_size``."""
    # Use each bucket's minimum priority as its node ID, so a component's smallest node is also its ID.
    nodes_df = graph.buckets.select(*BUCKET_KEYS, col("first_priority").alias("node"))
    signatures_df = checkpoint(
        graph.per_signature(nodes_df, [collect_set("node").alias("nodes")])
    )
    signatures_df = coalesce_if_small(signatures_df, graph.most_buckets)
    edges_df = signatures_df.select(
        "queue", explode("nodes").alias("node"), array_min("nodes").alias("parent")
    )
    roots_df = _contract_to_stars(
        edges_df.filter(col("node") != col("parent")).distinct(), graph.most_buckets
    )

    labelled_df = skew_join(
        signatures_df.withColumn("node", array_min("nodes")),
        roots_df,
        NODE_KEYS,
        graph.most_buckets,
        "left",
    )
    labelled_df = labelled_df.select(
        *SIGNATURE_KEYS, "players", coalesce("parent", "node").alias("component")
    )
    sizes_df = labelled_df.groupBy("queue", "component").agg(
        F.sum("players").alias("component_size")
    )
    components_df = skew_join(
        labelled_df, sizes_df, ["queue", "component"], graph.signature_count
    )
    return graph.per_player(components_df).select(
        "queue", "priority", "component", "component_size"
    )


def _contract_to_stars(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Rewrite edges from a ``node`` to a smaller ``parent`` until each points to its component's minimum node.

    Implements the alternating large-star/small-star algorithm of Kiveris et al. (2014). The edge
    count never grows, and long chains converge in a logarithmic number of iterations.
    """

    def with_min_parent(pairs_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
        min_parent_df = neighbours_df.groupBy(*NODE_KEYS).agg(
            F.min("parent").alias("lowest")
        )
        return skew_join(pairs_df, min_parent_df, NODE_KEYS, max_edges, "left")

    while True:
        children_df = edges_df.select(
            "queue", col("parent").alias("node"), col("node").alias("child")
        )
        large_star_df = with_min_parent(children_df, edges_df).select(
            "queue",
            col("child").alias("node"),
            coalesce("lowest", "node").alias("parent"),
        )
        source_node = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("parent")
        )
        small_star_df = with_min_parent(large_star_df, large_star_df).select(
            "queue", source_node.alias("node"), col("lowest").alias("parent")
        )
        edges_df = coalesce_if_small(materialize(small_star_df.distinct()), max_edges)
        if _is_star_forest(edges_df):
            return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints_df = edges_df.select(
        "queue", posexplode(array("node", "parent")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy(*NODE_KEYS).agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees_df.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()
