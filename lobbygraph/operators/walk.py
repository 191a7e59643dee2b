"""Random walk with restart over the bipartite graph of players and buckets.

In each step, a player distributes its score to its buckets by attribute weight, and a bucket
distributes its score evenly to its players. The walk restarts with probability ``1 - beta``.

A score after ``n`` steps is therefore a mixture of walks without restart, one for each possible
number of steps since the last restart. Such a walk is on a bucket after every odd step, so one join
to the bucket-to-bucket edges advances it two steps: the default ten steps take four joins.
Player scores are derived from bucket scores at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lobbygraph.functions.text import vertex_label
from lobbygraph.operators.bucket_graph import BUCKET_KEYS, BucketGraph, explode_buckets
from lobbygraph.plans.lineage import checkpoint
from lobbygraph.settings import PLAYER_KIND, WalkSettings

HOPS_PER_CHECKPOINT = 7

# Maps a queue's settings to the step after which scores are reported.
StepSelector = Callable[[WalkSettings], int]


def last_step(settings: WalkSettings) -> int:
    return settings.steps


def step_before_last(settings: WalkSettings) -> int:
    return settings.steps - 1


def step_from_players(
    graph: BucketGraph, seeds: DataFrame, walk: Sequence[str] = ()
) -> DataFrame:
    """Propagate ``mass`` one step from the signatures in ``seeds`` to their buckets."""
    return (
        seeds.select("queue", *walk, "mass", explode_buckets())
        .groupBy(*walk, *BUCKET_KEYS)
        .agg(F.sum(col("mass") * graph.weight_of("attribute")).alias("mass"))
    )


def step_from_heads(graph: BucketGraph) -> DataFrame:
    """Take the first step of one walk per queue, seeded at its longest-waiting player."""
    heads = graph.queues.withColumns(
        {"signature": col("head_signature"), "mass": lit(1.0)}
    )
    return step_from_players(graph, heads)


def incoming_value(value_col: str) -> Column:
    """Return a ``hop`` aggregate that sums incoming ``value_col``, weighted by transition probability."""
    return F.sum(col(value_col) * col("chance"))


def self_loop_value(value_col: str) -> Column:
    """Return a ``hop`` aggregate that carries the bucket's own ``value_col`` along its self-loop.

    This lets each hop read the previous state only once, so the query plan grows
    linearly with the number of hops.
    """
    return F.max(when(col("attribute") == col("to_attribute"), col(value_col)))


def hop(
    graph: BucketGraph,
    state: DataFrame,
    columns: Mapping[str, Column],
    walk: Sequence[str] = (),
) -> DataFrame:
    """Propagate per-bucket ``state`` along the edges and aggregate ``columns`` by destination bucket."""
    return (
        graph.follow_links(state)
        .groupBy("queue", *walk, "to_attribute", "to_bucket")
        .agg(*[column.alias(name) for name, column in columns.items()])
        .withColumnsRenamed({"to_attribute": "attribute", "to_bucket": "bucket"})
    )


def bucket_scores(
    graph: BucketGraph,
    start: DataFrame,
    output_steps: Mapping[str, StepSelector],
    walk: Sequence[str] = (),
) -> DataFrame:
    """Compute bucket scores after each of ``output_steps``, with null for buckets not yet reached.

    The ``walk`` columns of ``start`` identify independent walks over the same queue.
    """

    def weighted_mass(selector: StepSelector, length: int) -> Column:
        probability = graph.settings.column(lambda s: s.run_chance(length, selector(s)))
        return col("mass") * probability

    state = start.withColumns(
        {name: weighted_mass(selector, 1) for name, selector in output_steps.items()}
    )
    aggregates = {"mass": incoming_value("mass")} | {
        name: self_loop_value(name) for name in output_steps
    }
    max_steps = max(
        selector(s)
        for selector in output_steps.values()
        for s in graph.settings.variants
    )
    for completed_hops, length in enumerate(range(3, max_steps + 1, 2)):
        if completed_hops and completed_hops % HOPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
        totals = {
            name: _null_safe_add(col(name), weighted_mass(selector, length))
            for name, selector in output_steps.items()
        }
        state = hop(graph, state, aggregates, walk).withColumns(totals)
    return state.drop("mass")


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def per_player_share(graph: BucketGraph, score_col: str) -> Column:
    """Return a bucket's contribution to each of its players in the next step. Requires a ``degree`` column."""
    return graph.beta * col(score_col) / col("degree")


def restart_bonus(graph: BucketGraph) -> Column:
    """Return the restart mass the seed receives in each step, in addition to its buckets' contributions."""
    return 1 - graph.beta


def bucket_shares(
    graph: BucketGraph, start: DataFrame, walk: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``share`` that each reached bucket contributes to each of its players in the last step."""
    scores = bucket_scores(graph, start, {"score": step_before_last}, walk)
    reached = graph.with_buckets(scores.filter(col("score").isNotNull()), "degree")
    return reached.select(
        *walk, *BUCKET_KEYS, per_player_share(graph, "score").alias("share")
    )


def signature_scores(graph: BucketGraph, shares: DataFrame | None = None) -> DataFrame:
    """Compute the per-player ``score`` of every reached signature, excluding the restart bonus.

    The walk starts at the head of each queue, unless the ``shares`` of another walk are given.
    """
    if shares is None:
        shares = bucket_shares(graph, step_from_heads(graph))
    return graph.per_signature(shares, [F.sum("share").alias("score")])


def join_non_head_players(
    graph: BucketGraph, by_signature: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a per-signature table to all non-head players. The table must include the heads' signatures."""
    players = graph.per_player(graph.with_queues(by_signature, "head"), how)
    return players.filter(~col("priority").eqNullSafe(col("head"))).drop("head")


def candidate_scores(graph: BucketGraph) -> DataFrame:
    """Score every player reached by the walk from the head of their queue, excluding the head."""
    return join_non_head_players(graph, signature_scores(graph)).select(
        "queue", "priority", "score"
    )


def random_walk_with_restart(graph: BucketGraph) -> DataFrame:
    """Score every player and bucket reached by the walk from the head of its queue."""
    output_steps = {"giving": step_before_last, "score": last_step}
    buckets = checkpoint(
        graph.with_buckets(
            bucket_scores(graph, step_from_heads(graph), output_steps), "degree"
        )
    )

    shares = buckets.select(
        *BUCKET_KEYS, per_player_share(graph, "giving").alias("share")
    )
    bonus = when(col("priority") == col("head"), restart_bonus(graph))
    player_nodes = graph.per_player(
        graph.with_queues(signature_scores(graph, shares), "head")
    ).select(
        "queue",
        lit(PLAYER_KIND).alias("kind"),
        col("priority").alias("id"),
        _null_safe_add(col("score"), bonus).alias("score"),
    )
    bucket_nodes = buckets.select(
        "queue", graph.kind.alias("kind"), col("bucket").alias("id"), "score"
    )
    reached = player_nodes.unionByName(bucket_nodes).dropna(subset=["score"])
    return reached.select(
        "queue",
        vertex_label(col("kind"), col("id")).alias("node"),
        "kind",
        "id",
        "score",
    )
