"""Maintain one match per pool and hour, recomputed when late join events arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lobbygraph.functions.times import epoch_day, epoch_hour
from lobbygraph.operators.rounds import play_rounds
from lobbygraph.operators.tickets import (
    PAYLOAD_SCHEMA,
    get_arrivals,
    hourly_pairs,
    hourly_players,
    hourly_queue,
)
from lobbygraph.plans.joins import skew_join
from lobbygraph.plans.lineage import checkpoint_with_count, materialize
from lobbygraph.sources.keyed_table import KeyedTable
from lobbygraph.streaming.job import TicketIndex, TicketJob


class HourlyMatches(TicketJob):
    """Matches the first arrival in each pool and hour with the most similar ticket in that group.

    A batch reads and recomputes only the hours that gain an arrival, or that lose one because an
    earlier join event arrives for the same ticket.
    """

    ticket_schema = (
        f"ticket_id bigint, joined_at timestamp, event_id bigint, {PAYLOAD_SCHEMA}"
    )

    @cached_property
    def by_hour(self) -> TicketIndex:
        return TicketIndex(self, "by_hour", epoch_hour(col("joined_at")))

    @cached_property
    def matches(self) -> KeyedTable:
        schema = (
            "pool_name string, hour_start timestamp, players bigint, target_ticket bigint, "
            "partner_ticket bigint, score double"
        )
        return self.table(
            "matches",
            schema,
            "pool_name",
            "hour_start",
            part=epoch_day(col("hour_start")),
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        return get_arrivals(events).withColumn("deleted", lit(False))

    def refresh(self, batch_id: int) -> None:
        before, after = self.tickets.changed_by(batch_id)
        hours, hour_count = checkpoint_with_count(
            before.unionByName(after).select(hourly_queue().alias("queue")).distinct()
        )
        arrivals = self.by_hour.touched_by(batch_id).withColumn("queue", hourly_queue())
        affected_arrivals = skew_join(arrivals, hours, ["queue"], hour_count)

        players = materialize(
            hourly_players(affected_arrivals, self.settings.attributes)
        )
        new_matches = hourly_pairs(
            play_rounds(players, rounds=1, settings=self.settings)
        )
        self.matches.replace(batch_id, hours.select("queue.*").dropna(), new_matches)

    def result(self) -> DataFrame:
        return self.matches.read()
