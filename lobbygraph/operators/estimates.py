"""Approximate random walk scores using fewer hops, with an a priori error bound.

Let ``K`` be the two-step, player-to-player transition matrix without restart. The scores are a
polynomial in ``K`` applied to the start vector, and each degree beyond the first costs a hop. ``K`` is
symmetric with eigenvalues in [0, 1], so any polynomial that is close on that interval gives close scores.
Truncating the Chebyshev series yields one of lower degree, and the dropped terms bound the error.
"""

from __future__ import annotations

from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, min_by, sqrt, when

from lobbygraph.operators.bucket_graph import BUCKET_KEYS, BucketGraph, explode_buckets
from lobbygraph.operators.walk import (
    HOPS_PER_CHECKPOINT,
    incoming_value,
    hop,
    step_from_heads,
    signature_scores,
    self_loop_value,
    join_non_head_players,
)


def estimate_scores(graph: BucketGraph, relative_error: float = 0.05) -> DataFrame:
    """Return a ``score_estimate`` for every player except the head. All queues must have the same settings.

    The total error in a queue is guaranteed to be at most ``relative_error`` times the sum of its
    true scores. Falls back to exact scores if no shorter walk meets that bound.
    """
    coefficients = reduce_polynomial_degree(
        graph.settings.player_chances, relative_error * _error_budget(graph)
    )
    shares = (
        None if coefficients is None else _weighted_bucket_shares(graph, coefficients)
    )
    players = join_non_head_players(graph, signature_scores(graph, shares), "left")
    return players.select(
        "queue", "priority", greatest("score", lit(0.0)).alias("score_estimate")
    )


def reduce_polynomial_degree(
    coefficients: list[float], tolerance: float
) -> list[float] | None:
    """Return the fewest coefficients that approximate the polynomial within ``tolerance * sum(coefficients)``.

    Returns None if the degree cannot be reduced.
    """
    series = Polynomial(coefficients or [0.0]).convert(kind=Chebyshev, domain=[0, 1])
    for term_count in range(1, min(len(coefficients), HOPS_PER_CHECKPOINT + 2)):
        if abs(series.coef[term_count:]).sum() <= tolerance * sum(coefficients):
            return series.truncate(term_count).convert(kind=Polynomial).coef.tolist()
    return None


def _error_budget(graph: BucketGraph) -> float:
    """Return the fraction of the allowed error available to the polynomial, as the minimum over all queues.

    If the head's buckets are small, a small L2 error can grow by a factor of up to ``amplification`` when
    summed over players. Up to ``head_mass`` of the total score also stays on the head, who is not a candidate.
    """
    share = col("share")
    to_share = col("to_share")
    amplification = sqrt(F.sum(share * to_share * col("shared") * col("queue_size")))
    head_mass = F.sum(when(col("attribute") == col("to_attribute"), share))
    by_queue = (
        _head_overlaps(graph)
        .groupBy("queue")
        .agg(((1 - head_mass) / amplification).alias("leeway"))
    )
    return by_queue.agg(F.min("leeway")).first()[0] or 0.0


def _head_overlaps(graph: BucketGraph) -> DataFrame:
    """Return the ``shared`` player count and the step-2 per-player shares for each pair of the head's buckets."""

    def compute_share(attribute: str) -> Column:
        # A bucket's largest overlap is with itself, so the maximum is the bucket's size.
        return graph.weight_of(attribute) / F.max("shared").over(
            Window.partitionBy("queue", attribute)
        )

    return (
        graph.memberships.select(
            *BUCKET_KEYS, "players", "first_priority", explode_buckets("to_")
        )
        .groupBy(*BUCKET_KEYS, "to_attribute", "to_bucket")
        .agg(
            F.sum("players").alias("players"),
            F.min("first_priority").alias("first_priority"),
        )
        .groupBy("queue", "attribute", "to_attribute")
        .agg(
            min_by("players", "first_priority").alias("shared"),
            F.sum("players").alias("queue_size"),
        )
        .withColumns(
            {
                "share": compute_share("attribute"),
                "to_share": compute_share("to_attribute"),
            }
        )
    )


def _weighted_bucket_shares(graph: BucketGraph, coefficients: list[float]) -> DataFrame:
    """Return each bucket's per-player share, weighting restart-free walks of 2, 4, 6... steps by ``coefficients``."""
    state = step_from_heads(graph).withColumn("score", coefficients[0] * col("mass"))
    for coefficient in coefficients[1:]:
        score = coalesce(
            self_loop_value("score"), lit(0.0)
        ) + coefficient * incoming_value("mass")
        state = hop(graph, state, {"mass": incoming_value("mass"), "score": score})
    return graph.with_buckets(state, "degree").select(
        *BUCKET_KEYS, (col("score") / col("degree")).alias("share")
    )
