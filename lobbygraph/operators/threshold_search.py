"""The leading signatures of many walks by joins alone, for graphs of any size.

Two facts keep this far below scoring every signature for every walk:

- Scores are linear in the start. One walk from each bucket is enough, and any player's or party's
  walk is a weighted sum of a few of those.
- A score is the sum of one share per attribute. A bucket's own share therefore bounds the score
  of all its players, and only buckets whose bound beats candidates already found are opened. This
  is the threshold algorithm of Fagin, Lotem and Naor (2001), in two set-at-a-time stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from lobbygraph.functions.numbers import RANK_DECIMALS, rank_key
from lobbygraph.operators.bucket_graph import (
    BUCKET_KEYS,
    SIGNATURE_KEYS,
    WALK_KEYS,
    BucketGraph,
    explode_buckets,
)
from lobbygraph.operators.ranking import top_signatures
from lobbygraph.operators.walk import bucket_shares, step_from_players
from lobbygraph.plans.joins import (
    skew_join,
    count_and_skew_join,
    repartition_across_cores,
)
from lobbygraph.plans.lineage import checkpoint
from lobbygraph.plans.ordering import top_n_per_group

ROUNDING_TOLERANCE = 1e-12


def search_by_threshold(
    graph: BucketGraph,
    eligible: BucketGraph,
    seeds: DataFrame,
    need: int,
    quality: float,
) -> DataFrame:
    """The leading signatures of each walk, by the same rules as ``walk_scanner.scan_walks``."""
    origin = struct("attribute", "bucket").alias("origin")
    start = step_from_players(graph, seeds, ["walk"])
    origins = (
        start.select(*BUCKET_KEYS)
        .distinct()
        .select("*", origin, lit(1.0).alias("mass"))
    )
    basis = checkpoint(
        bucket_shares(
            graph, repartition_across_cores(origins, ["queue", "origin"]), ["origin"]
        )
    )
    start = start.select(*WALK_KEYS, origin, "mass")
    if quality == 1:
        return _search(graph, eligible, start, basis, need)
    from_home = start.join(seeds.drop("mass"), WALK_KEYS)
    settled = checkpoint(
        _find_same_signature_matches(graph, eligible, from_home, basis, need, quality)
    )
    return _search(
        graph, eligible, start.join(settled, WALK_KEYS, "left_anti"), basis, need
    ).union(settled)


def _find_same_signature_matches(
    graph: BucketGraph,
    eligible: BucketGraph,
    start: DataFrame,
    basis: DataFrame,
    need: int,
    quality: float,
) -> DataFrame:
    """The walks whose own signature is close enough to the most that their buckets can give anybody."""
    tops = basis.groupBy("queue", "origin", "attribute").agg(
        F.max("share").alias("top")
    )
    own_buckets = count_and_skew_join(
        start.select("*", explode_buckets()), tops, ["queue", "origin", "attribute"]
    )
    score, ceiling = (F.sum(col("mass") * col(part)) for part in ("share", "top"))
    shared = skew_join(own_buckets, basis, ["origin", *BUCKET_KEYS], basis.count())
    bounded = shared.groupBy("walk", *SIGNATURE_KEYS).agg(
        score.alias("score"), ceiling.alias("ceiling")
    )
    crowded = eligible.signatures.filter(col("players") >= need)
    content = bounded.filter(col("score") > quality * col("ceiling")).join(
        crowded, SIGNATURE_KEYS, "left_semi"
    )
    key = rank_key(col("score"), col("queue_size")).alias("rank_key")
    return graph.with_queues(content, "queue_size").select(
        "walk", *SIGNATURE_KEYS, "score", key
    )


def _search(
    graph: BucketGraph,
    eligible: BucketGraph,
    start: DataFrame,
    basis: DataFrame,
    need: int,
) -> DataFrame:
    """Probe one promising bucket per walk, then open those that could still do better."""

    def signatures_in(buckets: DataFrame) -> DataFrame:
        opened = skew_join(
            buckets.select("walk", *BUCKET_KEYS),
            eligible.memberships,
            BUCKET_KEYS,
            eligible.most_buckets,
        )
        return opened.select("walk", *eligible.signatures.columns)

    def best_of(signatures: DataFrame) -> DataFrame:
        scored = (
            signatures.select("*", explode_buckets())
            .join(shares.select("walk", *BUCKET_KEYS, "share"), ["walk", *BUCKET_KEYS])
            .groupBy(*signatures.columns)
            .agg(F.sum("share").alias("score"))
        )
        return top_signatures(graph, scored, need, ["walk"])

    shares = checkpoint(_with_bounds(eligible, _walk_shares(start, basis)))
    promise = [col("top") - col("share"), "signatures", "attribute", "bucket"]
    probes = top_n_per_group(
        shares.filter(col("degree") >= need), WALK_KEYS, promise, 1
    )
    probed = checkpoint(best_of(signatures_in(probes)))

    # Anything that rounds to the same rank key may still win the tie.
    to_beat = F.min(col("score") - 10.0**-RANK_DECIMALS / col("queue_size"))
    floors = probed.groupBy(*WALK_KEYS).agg(to_beat.alias("floor"))
    contenders = signatures_in(_buckets_above_threshold(shares, floors))
    leading = best_of(contenders.union(probed.select(*contenders.columns)).distinct())
    return leading.select("walk", *SIGNATURE_KEYS, "score", "rank_key")


def _walk_shares(start: DataFrame, basis: DataFrame) -> DataFrame:
    """Every walk's bucket shares, mixed from the ``basis`` of one walk per bucket that a seed lies in."""
    return (
        skew_join(
            repartition_across_cores(start, WALK_KEYS),
            basis,
            ["queue", "origin"],
            basis.count(),
        )
        .groupBy("walk", *BUCKET_KEYS)
        .agg(F.sum(col("mass") * col("share")).alias("share"))
    )


def _with_bounds(eligible: BucketGraph, shares: DataFrame) -> DataFrame:
    """Add the ``top`` share of each bucket's attribute, and their sum, the walk's ``ceiling``."""
    whole_walk = Window.partitionBy(*WALK_KEYS)
    tops = [
        F.max(when(col("attribute") == index, col("share")).otherwise(0.0)).over(
            whole_walk
        )
        for index in range(len(eligible.settings.kinds))
    ]
    return eligible.with_buckets(shares, "degree", "signatures").withColumns(
        {"top": array(*tops)[col("attribute")], "ceiling": sum(tops)}
    )


def _buckets_above_threshold(shares: DataFrame, floors: DataFrame) -> DataFrame:
    """Buckets that together hold every player who scores at least their walk's ``floor``.

    Such a player falls short of the ceiling by at most ``slack``, and so of the top share in each
    attribute. Any one attribute's buckets within that distance will do, so the cheapest is taken.
    An attribute is of no use if even a share of nothing is near enough, because unreached buckets
    have no row. If all are like that, every reached bucket is opened.
    """
    slack = col("ceiling") * (1 + ROUNDING_TOLERANCE) - coalesce("floor", lit(0.0))
    near = shares.join(floors, WALK_KEYS, "left").filter(
        col("top") - col("share") <= slack
    )
    cost = F.sum("signatures").over(Window.partitionBy(*WALK_KEYS, "attribute"))
    option = when(col("top") > slack, struct(cost.alias("cost"), "attribute"))
    cheapest = F.min("option").over(Window.partitionBy(*WALK_KEYS))["attribute"]
    return (
        near.withColumn("option", option)
        .withColumn("chosen", coalesce(cheapest, "attribute"))
        .filter(col("attribute") == col("chosen"))
    )
