"""The bipartite player-bucket graph, pre-aggregated for random walks.

A signature is a player's combination of buckets. Players with the same signature are equivalent in
a walk, so one aggregation reduces a queue of any size to a signature table, and a second reduces
that to bucket-to-bucket edges. Hot buckets are reduced to counts before any shuffle, and walk
steps never read player rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, min_by, posexplode_outer

from lobbygraph.plans.joins import (
    HotKeySalter,
    fits_broadcast,
    coalesce_if_small,
    skew_join,
)
from lobbygraph.plans.lineage import checkpoint, checkpoint_with_count
from lobbygraph.settings import DEFAULT_SETTINGS, Settings

SIGNATURE_KEYS = ["queue", "signature"]
BUCKET_KEYS = ["queue", "attribute", "bucket"]
WALK_KEYS = ["queue", "walk"]


def explode_buckets(prefix: str = "") -> Column:
    """Explode ``signature`` into one row per bucket. ``attribute`` is the attribute's index in the settings."""
    # With a non-outer explode, Catalyst infers a size filter and pushes it down to the player scan.
    return posexplode_outer("signature").alias(f"{prefix}attribute", f"{prefix}bucket")


def attribute_name(attribute_names: Sequence[str]) -> Column:
    """Map each row's ``attribute`` index to its name."""
    return lit(list(attribute_names))[col("attribute")]


class BucketGraph:
    """Aggregate tables for one or more queues, built in a single pass over ``players_df``.

    ``players_df`` has the schema returned by ``features.to_players``. Each row counts as one player
    unless ``stands_for`` provides a per-row player count. The aggregate tables are DataFrames,
    broadcast when their row count allows it and shuffle-joined otherwise.
    """

    def __init__(
        self,
        players_df: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        stands_for: Column | None = None,
    ) -> None:
        self.players = players_df
        self.settings = settings
        player_count = count("*") if stands_for is None else F.sum(stands_for)
        priority_bounds = [
            F.min("priority").alias("first_priority"),
            F.max("priority").alias("last_priority"),
        ]
        signatures_df = players_df.groupBy(*SIGNATURE_KEYS).agg(
            player_count.alias("players"), *priority_bounds
        )
        self.signatures, self.signature_count = checkpoint_with_count(signatures_df)
        self.most_buckets = self.signature_count * len(settings.kinds)

    @property
    def kind(self) -> Column:
        return attribute_name(self.settings.kinds)

    @property
    def beta(self) -> Column:
        """The probability that the walk continues."""
        return self.settings.column(lambda settings: settings.beta)

    def weight_of(self, attribute_col: str) -> Column:
        """Return the weight of the attribute whose index is in ``attribute_col``."""
        return self.settings.column(lambda settings: settings.weights)[
            col(attribute_col)
        ]

    @cached_property
    def queues(self) -> DataFrame:
        """One row per queue, with its ``queue_size`` and the priority and signature of its ``head``."""
        return self._gathered.groupBy("queue").agg(
            F.sum("players").alias("queue_size"),
            F.min("first_priority").alias("head"),
            min_by("signature", "first_priority").alias("head_signature"),
        )

    @cached_property
    def memberships(self) -> DataFrame:
        """One row per (signature, bucket) membership."""
        return self._gathered.select("*", explode_buckets())

    @cached_property
    def buckets(self) -> DataFrame:
        """One row per bucket, with its player count (``degree``) and signature count (``signatures``)."""
        return self.memberships.groupBy(*BUCKET_KEYS).agg(
            F.sum("players").alias("degree"),
            count("*").alias("signatures"),
            F.min("first_priority").alias("first_priority"),
        )

    @cached_property
    def links(self) -> DataFrame:
        """Edges between buckets that share a player, with the transition probability in ``chance``.

        Every bucket also has a self-loop.
        """
        overlap_df = (
            self.memberships.select(*BUCKET_KEYS, "players", explode_buckets("to_"))
            .groupBy(*BUCKET_KEYS, "to_attribute", "to_bucket")
            .agg(F.sum("players").alias("shared"))
        )
        transition_probability = (
            col("shared") / col("degree") * self.weight_of("to_attribute")
        )
        return checkpoint(
            self.with_buckets(overlap_df, "degree").select(
                *BUCKET_KEYS,
                "to_attribute",
                "to_bucket",
                transition_probability.alias("chance"),
            )
        )

    @cached_property
    def most_links(self) -> int:
        upper_bound = self.most_buckets * len(self.settings.kinds)
        return (
            upper_bound
            if fits_broadcast(self.signatures, upper_bound)
            else self.links.count()
        )

    def follow_links(self, df: DataFrame) -> DataFrame:
        """Join each row to the outgoing edges of its bucket."""
        if fits_broadcast(self.links, self.most_links):
            return df.join(broadcast(self.links), BUCKET_KEYS)
        return self._hubs.join(self.links, df)

    def with_queues(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join the given columns of ``queues`` onto ``df``."""
        return skew_join(
            df, self.queues.select("queue", *columns), ["queue"], self.signature_count
        )

    def with_buckets(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join the given columns of ``buckets`` onto ``df``."""
        return skew_join(
            df,
            self.buckets.select(*BUCKET_KEYS, *columns),
            BUCKET_KEYS,
            self.most_buckets,
        )

    def per_signature(
        self, bucket_df: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Aggregate ``bucket_df`` over each signature's buckets. It must have at most one row per bucket."""
        joined_df = skew_join(
            self.memberships, bucket_df, BUCKET_KEYS, self.most_buckets
        )
        return joined_df.groupBy(*self.signatures.columns).agg(*aggregates)

    def per_player(self, signature_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``signature_df`` onto the players. It must have at most one row per signature."""
        return skew_join(
            self.players, signature_df, SIGNATURE_KEYS, self.signature_count, how
        )

    @cached_property
    def _hubs(self) -> HotKeySalter:
        return HotKeySalter(self.links, BUCKET_KEYS)

    @cached_property
    def _gathered(self) -> DataFrame:
        return coalesce_if_small(
            self.signatures, self.most_buckets * len(self.settings.kinds)
        )
