"""Queue wait time statistics per pool and skill bucket."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide, when

from lobbygraph.functions.numbers import parse_attribute, nearest_bucket
from lobbygraph.functions.times import seconds_between
from lobbygraph.operators.features import unusable_reason
from lobbygraph.operators.tickets import (
    JOIN,
    LEAVE,
    PAYLOAD_SCHEMA,
    first_join,
    is_event_type,
)
from lobbygraph.plans.joins import HotKeySalter
from lobbygraph.sources.keyed_table import KeyedTable
from lobbygraph.streaming.job import TicketJob

SKILL_ATTRIBUTE = "mmr"
GROUP_KEYS = ["pool_name", "mmr_bucket"]


class WaitTimes(TicketJob):
    """Aggregate wait times, measured from a ticket's arrival to its first leave event at or after that time.

    A late join event can move the arrival before a previously ignored leave, so every leave time
    is stored as a separate row. Partial aggregates are stored per ticket partition, and each
    batch recomputes only the partitions it changes.
    """

    ticket_schema = f"ticket_id bigint, departure struct<left_at: timestamp>, joined_at timestamp, {PAYLOAD_SCHEMA}"
    ticket_keys = ("ticket_id", "departure")

    @cached_property
    def subtotals(self) -> KeyedTable:
        schema = (
            "ticket_part bigint, pool_name string, mmr_bucket bigint, arrivals bigint, departed bigint, "
            "total_seconds double, max_seconds double"
        )
        return self.table(
            "subtotals", schema, "ticket_part", *GROUP_KEYS, part=col("ticket_part")
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        """Return one row per ticket and leave time, plus an arrival row with a null leave time."""
        departure = struct(
            when(is_event_type(LEAVE), col("event_time")).alias("left_at")
        )
        return (
            events.filter(is_event_type(JOIN, LEAVE) & col("event_time").isNotNull())
            .groupBy("ticket_id", departure.alias("departure"))
            .agg(first_join().alias("arrival"))
            .select("ticket_id", "departure", "arrival.*", lit(False).alias("deleted"))
        )

    def refresh(self, batch_id: int) -> None:
        changed_partitions = self.tickets.parts_changed_by(batch_id)
        new_subtotals = (
            self._waits(self.tickets.read(batch_id, changed_partitions))
            .groupBy(self.ticket_part.alias("ticket_part"), *GROUP_KEYS)
            .agg(
                count("*").alias("arrivals"),
                count("seconds").alias("departed"),
                F.sum("seconds").alias("total_seconds"),
                F.max("seconds").alias("max_seconds"),
            )
        )
        self.subtotals.replace(
            batch_id,
            self.subtotals.read(batch_id - 1, changed_partitions),
            new_subtotals,
        )

    def result(self) -> DataFrame:
        return (
            self.subtotals.read()
            .groupBy(*GROUP_KEYS)
            .agg(
                F.sum("arrivals").alias("arrivals"),
                F.sum("departed").alias("departed"),
                try_divide(F.sum("total_seconds"), F.sum("departed")).alias(
                    "mean_wait_seconds"
                ),
                F.max("max_seconds").alias("max_wait_seconds"),
            )
        )

    def _waits(self, tickets: DataFrame) -> DataFrame:
        """Return one row per valid arrival in a pool, with its wait time in ``seconds`` (null if it has not left)."""
        attributes = self.settings.attributes
        skill = attributes[self.settings.kinds.index(SKILL_ATTRIBUTE)]
        bucket = nearest_bucket(parse_attribute(skill), skill.width).alias("mmr_bucket")
        valid_tickets = tickets.dropna(subset=["joined_at", "pool_name"]).filter(
            unusable_reason(attributes).isNull()
        )
        arrivals = valid_tickets.select("ticket_id", "joined_at", "pool_name", bucket)
        leaves = tickets.select("ticket_id", "departure.left_at").dropna()
        wait_seconds = seconds_between(col("joined_at"), col("left_at"))
        candidate_waits = HotKeySalter(leaves, ["ticket_id"]).join(
            leaves, arrivals.select("ticket_id", "joined_at")
        )
        departures = (
            candidate_waits.filter(wait_seconds >= 0)
            .groupBy("ticket_id")
            .agg(F.min(wait_seconds).alias("seconds"))
        )
        return arrivals.join(departures, "ticket_id", "left")
