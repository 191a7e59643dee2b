"""Partner search that excludes previously matched accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    struct,
    when,
)

from lobbygraph.operators.bucket_graph import SIGNATURE_KEYS, BucketGraph
from lobbygraph.operators.partners import (
    collect_shortlists,
    best_non_self_candidate,
    build_signature_seeds,
)
from lobbygraph.operators.search import PartnerSearch
from lobbygraph.plans.joins import skew_join, count_and_skew_join
from lobbygraph.plans.lineage import checkpoint, checkpoint_with_count, materialize


def find_matches_without_rematch(
    graph: BucketGraph, targets: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each target's best partner, excluding its own account and previously matched accounts.

    Players and ``targets`` must have a ``game_id`` column. ``history`` has one row per member of a
    logged match: ``log_id``, ``round_no`` and ``game_id``. Null or empty IDs cause no exclusions.
    """
    # Targets with the same signature and account have the same candidates, so they share one request.
    targets = checkpoint(
        targets.select(
            *SIGNATURE_KEYS, "priority", coalesce("game_id", lit("")).alias("asker")
        )
    )
    requesters = targets.select(
        "queue", col("signature").alias("walk"), "asker"
    ).distinct()
    search = PartnerSearch(
        graph,
        eligible=BucketGraph(
            _deduplicate_account_signatures(graph.players), graph.settings
        ),
    )

    # Keep two candidates because a target without an account may rank first in its own shortlist.
    allowed = search.first_allowed(
        build_signature_seeds(targets),
        requesters,
        2,
        _MatchHistoryIndex(history).drop_barred,
    )
    partner = best_non_self_candidate()
    return count_and_skew_join(
        targets,
        collect_shortlists(allowed, keys=["asker"]),
        [*SIGNATURE_KEYS, "asker"],
        "left",
    ).select(
        "queue",
        col("priority").alias("target_priority"),
        partner["priority"].alias("partner_priority"),
        partner["score"].alias("score"),
    )


def _account() -> Column:
    return nullif("game_id", lit(""))


def _deduplicate_account_signatures(players: DataFrame) -> DataFrame:
    """Keep the first player per account and signature, since the rest share its score and exclusions."""
    anonymous_key = when(_account().isNull(), col("priority"))
    deduplicated = players.groupBy(
        *SIGNATURE_KEYS, _account().alias("account"), anonymous_key
    ).agg(F.min("priority").alias("priority"))
    return materialize(deduplicated.select(*SIGNATURE_KEYS, "account", "priority"))


class _MatchHistoryIndex:
    """Index for checking whether accounts have shared a match, without enumerating all pairs per match."""

    def __init__(self, history: DataFrame) -> None:
        participants = history.select("log_id", "round_no", _account().alias("id"))
        self._seats = materialize(participants.dropna().distinct())
        self._activity, self._accounts = checkpoint_with_count(
            self._seats.groupBy("id").count()
        )

    def drop_barred(self, candidates: DataFrame) -> DataFrame:
        """Drop candidates whose ``account`` equals the ``asker`` or has already shared a match with it."""
        other_accounts = candidates.filter(~col("asker").eqNullSafe(col("account")))
        rematch_pairs = self._that_met(
            other_accounts.select("asker", "account").distinct()
        )
        return count_and_skew_join(
            other_accounts, rematch_pairs, ["asker", "account"], "left_anti"
        )

    def _that_met(self, pairs: DataFrame) -> DataFrame:
        """Find previously matched pairs by searching the less active account's matches for the other account."""
        accounts = []
        for side in ("asker", "account"):
            pairs = skew_join(
                pairs,
                self._activity.toDF(side, f"{side}_matches"),
                [side],
                self._accounts,
            )
            accounts.append(
                struct(col(f"{side}_matches").alias("matches"), col(side).alias("id"))
            )
        less_active = least(*accounts)["id"].alias("id")
        more_active = greatest(*accounts)["id"].alias("busy")
        matches = count_and_skew_join(
            self._seats,
            pairs.select("asker", "account", less_active, more_active),
            ["id"],
        )
        shared = matches.join(
            self._seats.withColumnRenamed("id", "busy"),
            ["log_id", "round_no", "busy"],
            "left_semi",
        )
        return shared.select("asker", "account").distinct()
