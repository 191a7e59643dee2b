"""Partner search beyond the queue head: for requested players, parties, or all players.

Players with the same signature share a walk, so the search runs once per signature and the
resulting shortlist is joined back to the players.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from lobbygraph.operators.bucket_graph import SIGNATURE_KEYS, WALK_KEYS, BucketGraph
from lobbygraph.operators.search import PartnerSearch
from lobbygraph.plans.joins import skew_join, count_and_skew_join
from lobbygraph.plans.lineage import checkpoint

REQUEST_KEYS = ["queue", "request_id"]


def get_request_members(players: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct players of each ``request_id``, ignoring priorities that match no player."""
    distinct_requests = requests.select("request_id", "priority").distinct()
    return count_and_skew_join(
        distinct_requests, get_requesting_players(players, requests), ["priority"]
    )


def get_requesting_players(players: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the players referenced by at least one request."""
    return players.join(requests.select("priority").distinct(), "priority", "left_semi")


def find_requested_matches(
    graph: BucketGraph, targets: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` partners for each target, scored by a walk from that target."""
    targets = checkpoint(targets.select(*SIGNATURE_KEYS, "priority"))
    shortlists = collect_shortlists(
        PartnerSearch(graph).shortlists(build_signature_seeds(targets), k + 1)
    )
    top_partners = F.slice(
        F.filter("shortlist", lambda entry: entry["priority"] != col("priority")), 1, k
    )
    return (
        skew_join(targets, shortlists, SIGNATURE_KEYS, graph.signature_count)
        .select(
            "queue", col("priority").alias("target_priority"), posexplode(top_partners)
        )
        .select(
            "queue",
            "target_priority",
            (col("pos") + 1).alias("place"),
            "col.priority",
            "col.score",
        )
    )


def best_partners(graph: BucketGraph) -> DataFrame:
    """Return each player's best partner, if any, and whether the choice is ``mutual``."""
    candidates = checkpoint(
        PartnerSearch(graph).shortlists(build_signature_seeds(graph.signatures), 2)
    )
    # Only shortlisted players can be chosen, so their own choices are enough to identify mutual pairs.
    with_shortlist = skew_join(
        candidates,
        collect_shortlists(candidates),
        SIGNATURE_KEYS,
        graph.signature_count,
    )
    with_choice = with_shortlist.withColumn(
        "chooses", best_non_self_candidate()["priority"]
    ).drop("shortlist")
    return (
        graph.per_player(collect_shortlists(with_choice, carry=["chooses"]), "left")
        .select("queue", "priority", best_non_self_candidate().alias("partner"))
        .select(
            "queue",
            "priority",
            col("partner.priority").alias("partner_priority"),
            "partner.score",
            col("partner.chooses").eqNullSafe(col("priority")).alias("mutual"),
        )
    )


def find_approximate_partners(graph: BucketGraph, quality: float = 0.9) -> DataFrame:
    """Find a partner scoring at least ``quality`` times the best score for each player with candidates.

    For most signatures, a score bound allows a same-signature partner without running a walk. Any
    player of a signature is acceptable, so using its first and last players avoids the extra scan
    needed to find the first two.
    """
    top_signatures = PartnerSearch(graph).leading(
        build_signature_seeds(graph.signatures), 2, quality
    )
    endpoints = explode(array_distinct(array("first_priority", "last_priority"))).alias(
        "priority"
    )
    candidates = skew_join(
        top_signatures, graph.signatures, SIGNATURE_KEYS, graph.signature_count
    ).select("*", endpoints)
    shortlists = collect_shortlists(candidates.withColumn("place", -col("rank_key")))
    return graph.per_player(shortlists, "left").select(
        "queue",
        "priority",
        best_non_self_candidate().priority.alias("partner_priority"),
    )


def with_best_partner(graph: BucketGraph, columns: Sequence[str]) -> DataFrame:
    """Add a ``partner`` struct with the given ``columns`` of each player's best partner, or null if none."""
    candidates = PartnerSearch(graph).shortlists(
        build_signature_seeds(graph.signatures), 2
    )
    with_shortlist = graph.per_player(
        collect_shortlists(candidates, carry=columns), "left"
    )
    return with_shortlist.withColumn("partner", best_non_self_candidate()).drop(
        "shortlist"
    )


def find_party_matches(graph: BucketGraph, members: DataFrame, k: int = 5) -> DataFrame:
    """Return each party's top ``k`` non-members, scored by a walk that restarts from all its ``members``."""
    members = checkpoint(members.select(*REQUEST_KEYS, "priority", "signature"))
    # Single-signature parties, notably solo players, share that signature's walk.
    is_single_signature = F.min("signature") == F.max("signature")
    walk_key = struct(
        when(is_single_signature, F.min("signature")).alias("signature"),
        when(~is_single_signature, col("request_id")).alias("request_id"),
    )
    parties = checkpoint(
        members.groupBy(*REQUEST_KEYS).agg(
            count("*").alias("size"), walk_key.alias("walk")
        )
    )
    seeds = (
        members.groupBy(*REQUEST_KEYS, "signature")
        .count()
        .join(parties, REQUEST_KEYS)
        .select(*WALK_KEYS, "signature", (col("count") / col("size")).alias("mass"))
        .distinct()
    )
    party_members = members.select(
        "queue", col("request_id").alias("asker"), "priority"
    )
    matches = PartnerSearch(graph).first_allowed(
        seeds,
        parties.select(*WALK_KEYS, col("request_id").alias("asker")),
        k,
        lambda candidates: candidates.join(
            party_members, ["queue", "asker", "priority"], "left_anti"
        ),
    )
    return matches.select(
        "queue", col("asker").alias("request_id"), "place", "priority", "score"
    )


def build_signature_seeds(players: DataFrame) -> DataFrame:
    """Build one seed per distinct signature in ``players``, using the signature as the walk ID."""
    signatures = players.select(*SIGNATURE_KEYS).distinct()
    return signatures.withColumns({"walk": col("signature"), "mass": lit(1.0)})


def collect_shortlists(
    candidates: DataFrame, keys: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the top candidates of each signature's walk into a ``shortlist`` array, best first."""
    entry = struct("place", "priority", "score", *carry)
    return candidates.groupBy("queue", col("walk").alias("signature"), *keys).agg(
        sort_array(collect_list(entry)).alias("shortlist")
    )


def best_non_self_candidate() -> Column:
    """Return the best entry in a player's ``shortlist``, excluding the player's own entry."""
    is_self_first = get("shortlist", 0)["priority"] == col("priority")
    return get("shortlist", is_self_first.cast("int"))
