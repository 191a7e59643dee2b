"""Diagnostics for the random walk from a queue's head: score distribution, attribution and convergence."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from lobbygraph.functions.numbers import rank_key
from lobbygraph.operators.bucket_graph import BUCKET_KEYS, SIGNATURE_KEYS, BucketGraph
from lobbygraph.operators.walk import (
    HOPS_PER_CHECKPOINT,
    incoming_value,
    bucket_scores,
    bucket_shares,
    hop,
    step_from_heads,
    restart_bonus,
    per_player_share,
    signature_scores,
    self_loop_value,
    join_non_head_players,
)
from lobbygraph.plans.joins import coalesce_if_small
from lobbygraph.plans.lineage import checkpoint

# Doubles lose relative precision below this threshold.
MIN_SCORE = 1e-300


def signature_groups(graph: BucketGraph) -> DataFrame:
    """Return each signature with the ``total_score`` of its players, including the head."""
    scores = signature_scores(graph).select(*SIGNATURE_KEYS, "score")
    bonus = when(col("first_priority") == col("head"), restart_bonus(graph)).otherwise(
        0.0
    )
    total = col("players") * coalesce("score", lit(0.0)) + bonus
    scored = graph.with_queues(graph.signatures, "head").join(
        scores, SIGNATURE_KEYS, "left"
    )
    return scored.select(*graph.signatures.columns, total.alias("total_score"))


def score_breakdown(graph: BucketGraph) -> DataFrame:
    """Break down each candidate's score into per-attribute contributions.

    ``shared_buckets`` counts the buckets that the candidate has in common with the head.
    """
    kinds = list(enumerate(graph.settings.kinds))
    contributions = {
        f"from_{kind}": F.sum(
            when(col("attribute") == index, col("share")).otherwise(0.0)
        )
        for index, kind in kinds
    }
    shared_count = sum(
        (col("signature")[index] == col("head_signature")[index]).cast("int")
        for index, _ in kinds
    )
    shares = bucket_shares(graph, step_from_heads(graph))
    by_signature = graph.per_signature(
        shares, [expr.alias(name) for name, expr in contributions.items()]
    )
    breakdown = graph.with_queues(by_signature, "head_signature").select(
        *SIGNATURE_KEYS, *contributions, shared_count.alias("shared_buckets")
    )
    return join_non_head_players(graph, breakdown).select(
        "queue", "priority", *contributions, "shared_buckets"
    )


def step_trace(graph: BucketGraph) -> DataFrame:
    """Return per-step metrics, including vertices ``reached``, L1 score change (``moved``) and the top candidate."""
    steps = graph.settings.steps
    score = coalesce(col("history")[col("step_no")], lit(0.0))
    previous_score = coalesce(col("history")[col("step_no") - 1], lit(0.0))
    sort_key = struct(-rank_key(score, col("queue_size")), col("candidate"))
    by_step = graph.with_queues(
        _score_histories(graph, steps), "queue_size"
    ).withColumn("step_no", explode(sequence(lit(1), lit(steps))))
    role = col("role")
    return by_step.groupBy("queue", "step_no").agg(
        F.sum(when(score > 0, col("vertices"))).alias("reached"),
        F.sum(when(role != "bucket", score * col("vertices"))).alias("player_mass"),
        F.sum(when(role == "head", score)).alias("target_score"),
        F.sum(F.abs(score - previous_score) * col("vertices")).alias("moved"),
        F.min(when((role == "others") & (score > 0), sort_key))["candidate"].alias(
            "leader_priority"
        ),
    )


def _score_histories(graph: BucketGraph, steps: int) -> DataFrame:
    """Return groups of equally scored ``vertices`` with their per-vertex score ``history`` from step 0."""
    snapshots = {
        f"after_{step}": lambda _, step=step: step for step in range(steps + 1)
    }
    buckets = checkpoint(
        graph.with_buckets(
            bucket_scores(graph, step_from_heads(graph), snapshots), "degree"
        )
    )
    incoming_scores = [
        lit(None),
        *[F.sum(per_player_share(graph, name)) for name in list(snapshots)[:-1]],
    ]
    signatures = graph.per_signature(
        buckets, [array(*incoming_scores).alias("history")]
    )
    signatures = checkpoint(graph.with_queues(signatures, "head"))

    def add_restart_bonus(score: Column, step: Column) -> Column:
        return coalesce(score, lit(0.0)) + when(step == 0, 1.0).otherwise(
            restart_bonus(graph)
        )

    def select_group(
        df: DataFrame,
        role: str,
        vertex_count: Column,
        history: Column,
        candidate: Column,
    ) -> DataFrame:
        columns = {
            "role": lit(role),
            "vertices": vertex_count,
            "history": history,
            "candidate": candidate,
        }
        return df.select(
            "queue", *[column.alias(name) for name, column in columns.items()]
        )

    contains_head = col("first_priority") == col("head")
    first_peers = (
        join_non_head_players(
            graph, signatures.filter(contains_head).select(*SIGNATURE_KEYS)
        )
        .groupBy("queue")
        .agg(F.min("priority").alias("first_twin"))
    )
    one = lit(1).cast("long")
    no_candidate = lit(None)
    history = col("history")
    heads = signatures.filter(contains_head)
    return (
        select_group(
            signatures.filter(~contains_head),
            "others",
            col("players"),
            history,
            col("first_priority"),
        )
        .union(
            select_group(
                heads.join(first_peers, "queue"),
                "others",
                col("players") - 1,
                history,
                col("first_twin"),
            )
        )
        .union(
            select_group(
                heads, "head", one, transform(history, add_restart_bonus), no_candidate
            )
        )
        .union(select_group(buckets, "bucket", one, array(*snapshots), no_candidate))
    )


def limit_scores(graph: BucketGraph, tolerance: float = 1e-11) -> DataFrame:
    """Return the stationary ``limit_score`` alongside the ``score`` after the configured number of steps.

    The result has one row per player reachable from the head. Iteration stops when another step
    would change no bucket by more than ``tolerance`` times its own score. The tolerance is relative
    so that distant players with tiny scores are as accurate as nearby ones.
    """
    limits = graph.with_buckets(_solve_bucket_limits(graph, tolerance), "degree")
    shares = limits.select(
        *BUCKET_KEYS, per_player_share(graph, "value").alias("limit_share")
    ).join(bucket_shares(graph, step_from_heads(graph)), BUCKET_KEYS, "left")
    totals = [
        F.sum("limit_share").alias("limit_score"),
        coalesce(F.sum("share"), lit(0.0)).alias("score"),
    ]
    players = graph.per_player(
        graph.with_queues(graph.per_signature(shares, totals), "head")
    )
    bonus = when(col("priority") == col("head"), restart_bonus(graph)).otherwise(0.0)
    scores = [(col(name) + bonus).alias(name) for name in ("limit_score", "score")]
    return players.select("queue", "priority", *scores)


def _solve_bucket_limits(graph: BucketGraph, tolerance: float) -> DataFrame:
    """Solve ``value = source + beta^2 * (value after a hop)`` by second-order Richardson iteration.

    The walk is reversible, so the eigenvalues of a damped hop lie between 0 and ``beta^2``. With
    optimal step sizes for that range, each hop leaves 25% of the error at the default beta,
    compared with 64% for plain fixed-point iteration.
    """
    beta = graph.settings.beta
    damping = beta**2
    step_size = 2 / (2 - damping)
    momentum = 2 / (1 + math.sqrt(1 - (damping / (2 - damping)) ** 2))

    def zero_if_null(name: str) -> Column:
        return coalesce(name, lit(0.0))

    residual = zero_if_null("source") + damping * col("inflow") - zero_if_null("value")
    next_value = momentum * (zero_if_null("value") + step_size * residual) + (
        1 - momentum
    ) * zero_if_null("before")
    converged = coalesce(
        F.abs(residual) <= tolerance * col("value") + MIN_SCORE, lit(False)
    )
    aggregates = {"inflow": incoming_value("value")} | {
        name: self_loop_value(name) for name in ("source", "value", "before")
    }

    source = (1 - beta) * beta * col("mass")
    state = step_from_heads(graph).withColumns(
        {"source": source, "value": source, "before": source}
    )
    while True:
        for _ in range(HOPS_PER_CHECKPOINT):
            state = hop(graph, state, aggregates).select(
                *BUCKET_KEYS,
                "source",
                next_value.alias("value"),
                col("value").alias("before"),
                converged.alias("settled"),
            )
        state = coalesce_if_small(checkpoint(state), graph.most_links)
        if state.filter(~col("settled")).isEmpty():
            return state
