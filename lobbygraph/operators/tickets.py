"""Aggregate the event feed into tickets, each representing one session in a pool's queue.

Every aggregate is a minimum or maximum per ticket, so it works in both batch and streaming, is
combined map-side for hot tickets, and is unaffected by duplicate, late or out-of-order events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from lobbygraph.functions.times import epoch_hour, hour_start
from lobbygraph.operators.features import to_players
from lobbygraph.schema import MATCHED_FIELDS
from lobbygraph.settings import DEFAULT_ATTRIBUTES, Attribute

JOIN, UPDATE, LEAVE = "join", "update", "leave"
PAYLOAD_FIELDS = ("pool_name", "game_id", *MATCHED_FIELDS)
PAYLOAD_SCHEMA = ", ".join(f"{name} string" for name in PAYLOAD_FIELDS)


def is_event_type(*types: str) -> Column:
    return col("event_type").isin(*types)


def first_join(time_col: str = "event_time") -> Column:
    """Return an aggregate for a ticket's earliest join event: ``joined_at``, ``event_id`` and the payload."""
    return F.min(
        when(
            is_event_type(JOIN),
            struct(col(time_col).alias("joined_at"), "event_id", *PAYLOAD_FIELDS),
        )
    )


def get_arrivals(events: DataFrame) -> DataFrame:
    """Return each ticket's earliest join event with a non-null ``event_time``."""
    join_events = events.filter(is_event_type(JOIN) & col("event_time").isNotNull())
    return (
        join_events.groupBy("ticket_id")
        .agg(first_join().alias("arrival"))
        .select("ticket_id", "arrival.*")
    )


def get_ticket_states(events: DataFrame) -> DataFrame:
    """Return each ticket's latest join or update payload, and whether it is ``waiting`` (joined and never left)."""
    valid_events = events.filter(
        is_event_type(JOIN, UPDATE, LEAVE) & col("event_time").isNotNull()
    )
    states = valid_events.groupBy("ticket_id").agg(
        F.min(when(is_event_type(JOIN), col("event_time"))).alias("joined_at"),
        bool_or(is_event_type(LEAVE)).alias("has_left"),
        F.max(
            when(
                is_event_type(JOIN, UPDATE),
                struct("event_time", "event_id", *PAYLOAD_FIELDS),
            )
        ).alias("latest"),
    )
    is_waiting = col("joined_at").isNotNull() & ~col("has_left")
    return states.select(
        "ticket_id",
        "joined_at",
        *[f"latest.{name}" for name in PAYLOAD_FIELDS],
        is_waiting.alias("waiting"),
    )


def pool_players(
    tickets: DataFrame, attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """Convert waiting tickets to players in one queue per pool, prioritised by ``joined_at``, then ``ticket_id``."""
    with_priority = tickets.dropna(subset=["pool_name"]).withColumn(
        "priority", struct("joined_at", "ticket_id")
    )
    return to_players(with_priority, attributes, queue=col("pool_name"))


def arrival_order() -> Column:
    return struct("joined_at", "event_id", "ticket_id")


def hourly_queue() -> Column:
    """Return an arrival's queue key: its pool and UTC hour."""
    return struct(
        "pool_name", hour_start(epoch_hour(col("joined_at"))).alias("hour_start")
    )


def hourly_players(
    arrivals: DataFrame, attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """Convert arrivals to players in one queue per pool and hour, prioritised by ``arrival_order``."""
    with_priority = arrivals.dropna(subset=["pool_name"]).withColumn(
        "priority", arrival_order()
    )
    return to_players(with_priority, attributes, queue=hourly_queue())


def hourly_pairs(seats: DataFrame) -> DataFrame:
    """Aggregate the seats assigned to ``hourly_players`` in two-player rounds into one row per round."""
    partner = when(col("seat") == 1, col("priority.ticket_id"))
    pairs = seats.groupBy("queue", "round_no").agg(
        F.max("queue_size").alias("players"),
        F.max("head.ticket_id").alias("target_ticket"),
        F.max(partner).alias("partner_ticket"),
        F.max("score").alias("score"),
    )
    return pairs.select("queue.*", "*").drop("queue")
