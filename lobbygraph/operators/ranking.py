"""Candidate ranking by descending score, with ties broken by longest wait."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit

from lobbygraph.functions.numbers import rank_key
from lobbygraph.operators.bucket_graph import SIGNATURE_KEYS, BucketGraph
from lobbygraph.operators.walk import signature_scores, join_non_head_players
from lobbygraph.plans.ordering import top_n_per_group


def rank_order(priority_col: str = "priority") -> list[Column]:
    return [desc("rank_key"), asc(priority_col)]


def top_signatures(
    graph: BucketGraph, scores: DataFrame, need: int, walk_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the scored signatures that may contain one of a walk's top ``need`` players."""
    group_keys = ["queue", *walk_keys]
    with_rank_key = graph.with_queues(scores, "queue_size").withColumn(
        "rank_key", rank_key(col("score"), col("queue_size"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("rank_key"))
    tie_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    higher_ranked_count = F.sum("players").over(rank_window) - F.sum("players").over(
        tie_window
    )
    return (
        top_n_per_group(with_rank_key, group_keys, rank_order("first_priority"), need)
        .withColumn("better", higher_ranked_count)
        .filter(col("better") < need)
        .drop("place", "better")
    )


def top_matches(graph: BucketGraph, k: int = 1) -> DataFrame:
    """Return the ``k`` candidates most similar to each queue's head, ranked by ``place``."""
    best_signatures = top_signatures(graph, signature_scores(graph), need=k + 1)
    candidates = join_non_head_players(
        graph, best_signatures.select(*SIGNATURE_KEYS, "score", "rank_key")
    )
    ranked = top_n_per_group(candidates, ["queue"], rank_order(), k)
    return ranked.select("queue", "place", "priority", "score")


def select_match_members(graph: BucketGraph, partners: int = 1) -> DataFrame:
    """Return each queue's next match: the head in ``seat`` 0, followed by its top candidates, if any."""
    heads = graph.queues.select(
        "queue", lit(0).alias("seat"), col("head").alias("priority")
    )
    top_partners = top_matches(graph, partners).withColumnRenamed("place", "seat")
    return heads.unionByName(top_partners, allowMissingColumns=True)
