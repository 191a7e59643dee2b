"""Maintain the table of waiting tickets and two derived views: bucket degrees and shortlists."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from lobbygraph.operators.bucket_graph import explode_buckets, attribute_name
from lobbygraph.operators.rounds import play_rounds
from lobbygraph.operators.tickets import PAYLOAD_SCHEMA, pool_players, get_ticket_states
from lobbygraph.plans.joins import skew_join
from lobbygraph.plans.lineage import checkpoint_with_count, materialize
from lobbygraph.sources.keyed_table import KeyedTable
from lobbygraph.streaming.job import TicketIndex, TicketJob

MAX_POOL_PARTITIONS = 1024


class QueueState(TicketJob):
    """Maintains a table of waiting tickets, with values from each ticket's latest join or update event."""

    ticket_schema = f"ticket_id bigint, joined_at timestamp, {PAYLOAD_SCHEMA}"

    def reduce(self, events: DataFrame) -> DataFrame:
        return get_ticket_states(events).withColumn("deleted", ~col("waiting"))

    def result(self) -> DataFrame:
        return self.tickets.read()


class BucketDegrees(QueueState):
    """Maintains the number of waiting tickets per pool and bucket.

    Each batch subtracts the previous state of the changed tickets and adds their new state.
    """

    @cached_property
    def degrees(self) -> KeyedTable:
        schema = "pool_name string, kind string, bucket bigint, degree bigint"
        return self.table("degrees", schema, "pool_name", "kind", "bucket")

    def refresh(self, batch_id: int) -> None:
        before, after = self.tickets.changed_by(batch_id)
        deltas = self._moves(before, -1).union(self._moves(after, 1))
        net_deltas = deltas.groupBy(*self.degrees.keys).agg(F.sum("move").alias("move"))
        updated = net_deltas.join(
            self.degrees.read(batch_id - 1), self.degrees.keys, "left"
        ).withColumn("degree", coalesce("degree", lit(0)) + col("move"))
        self.degrees.upsert(batch_id, updated.withColumn("deleted", col("degree") == 0))

    def result(self) -> DataFrame:
        return self.degrees.read()

    def _moves(self, tickets: DataFrame, delta: int) -> DataFrame:
        memberships = pool_players(tickets, self.settings.attributes).select(
            "queue", explode_buckets()
        )
        kind = attribute_name(self.settings.kinds)
        return memberships.select(
            col("queue").alias("pool_name"),
            kind.alias("kind"),
            "bucket",
            lit(delta).alias("move"),
        )


class HeadCandidates(QueueState):
    """Maintains a shortlist of match candidates for the longest-waiting ticket in each pool.

    A batch reads and recomputes only the pools where a ticket was added, removed or updated.
    """

    shortlist_length = 10

    @cached_property
    def by_pool(self) -> TicketIndex:
        return TicketIndex(self, "by_pool", _pool_partition_id())

    @cached_property
    def shortlists(self) -> KeyedTable:
        schema = "pool_name string, place int, target_ticket bigint, ticket_id bigint, score double"
        return self.table(
            "shortlists", schema, "pool_name", "place", part=_pool_partition_id()
        )

    def refresh(self, batch_id: int) -> None:
        before, after = self.tickets.changed_by(batch_id)
        pools, pool_count = checkpoint_with_count(
            before.unionByName(after).select("pool_name").distinct()
        )
        waiting_tickets = skew_join(
            self.by_pool.touched_by(batch_id), pools, ["pool_name"], pool_count
        )

        players = materialize(pool_players(waiting_tickets, self.settings.attributes))
        lobbies = play_rounds(
            players, rounds=1, partners=self.shortlist_length, settings=self.settings
        )
        new_shortlists = lobbies.filter(col("seat") > 0).select(
            col("queue").alias("pool_name"),
            col("seat").alias("place"),
            col("head.ticket_id").alias("target_ticket"),
            "priority.ticket_id",
            "score",
        )
        old_shortlists = self.shortlists.read(
            batch_id - 1, self.by_pool.table.parts_changed_by(batch_id)
        )
        self.shortlists.replace(
            batch_id, old_shortlists.join(pools, "pool_name"), new_shortlists
        )

    def result(self) -> DataFrame:
        return self.shortlists.read()


def _pool_partition_id() -> Column:
    return pmod(xxhash64("pool_name"), lit(MAX_POOL_PARTITIONS))
