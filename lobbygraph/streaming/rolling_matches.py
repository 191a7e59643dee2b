"""Streaming matchmaking: each pool fills one lobby per hour, and unmatched tickets carry over."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from lobbygraph.functions.times import HOURS_PER_DAY, epoch_day, epoch_hour, hour_start
from lobbygraph.operators.features import to_players
from lobbygraph.operators.rounds import play_scheduled_rounds
from lobbygraph.operators.tickets import (
    JOIN,
    LEAVE,
    PAYLOAD_SCHEMA,
    arrival_order,
    first_join,
    is_event_type,
)
from lobbygraph.plans.joins import skew_join
from lobbygraph.plans.lineage import checkpoint, checkpoint_with_count, materialize
from lobbygraph.settings import WalkSettings
from lobbygraph.sources.keyed_table import KeyedTable
from lobbygraph.streaming.job import TicketJob

MAX_HOUR = 2**63 - 1
LOBBY_SCHEMA = "ticket_id bigint, pool_name string, matched_at timestamp, seat int"


class RollingMatches(TicketJob):
    """Run one matching round per pool at the end of each hour in which a ticket joined that pool.

    The watermark is based on ``received_at``. A lobby is written to the ``lobbies`` log once, when
    the watermark passes the end of its hour. Until then it is stored in ``open_lobbies``, which
    holds the provisional assignments that would apply if the feed ended now.

    Each batch replays the changed pools from their earliest changed hour. It reads only the log
    partitions from that day on and the tickets that had neither left nor been matched by then. Only
    out-of-order files can therefore revise the log, and the final log is the same in any order.
    """

    ticket_schema = f"ticket_id bigint, joined_at timestamp, event_id bigint, {PAYLOAD_SCHEMA}, left_at timestamp"
    partners = 9

    @cached_property
    def lobbies(self) -> KeyedTable:
        return self.table(
            "lobbies",
            LOBBY_SCHEMA,
            "ticket_id",
            "matched_at",
            part=epoch_day(col("matched_at")),
        )

    @cached_property
    def open_lobbies(self) -> KeyedTable:
        return self.table("open_lobbies", LOBBY_SCHEMA, "ticket_id")

    @cached_property
    def by_last_hour(self) -> KeyedTable:
        """Tickets partitioned by last active hour, which is ``MAX_HOUR`` until they leave or are matched."""
        schema = f"{self.ticket_schema}, matched_hour bigint, last_hour bigint"
        return self.table(
            "by_last_hour", schema, "last_hour", "ticket_id", part=col("last_hour")
        )

    @cached_property
    def matched(self) -> KeyedTable:
        """The hour in which each ticket was matched, stored so that later events do not requeue it."""
        return self.table(
            "matched",
            "ticket_id bigint, matched_hour bigint",
            "ticket_id",
            part=self.ticket_part,
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        left_at = F.min(when(is_event_type(LEAVE), col("received_at")))
        return (
            events.filter(is_event_type(JOIN, LEAVE))
            .groupBy("ticket_id")
            .agg(first_join("received_at").alias("entry"), left_at.alias("left_at"))
            .select("ticket_id", "entry.*", "left_at", lit(False).alias("deleted"))
        )

    def refresh(self, batch_id: int) -> None:
        old_tickets, new_tickets = self.tickets.changed_by(batch_id)
        changed_pools = checkpoint(
            _find_earliest_changed_hours(old_tickets, new_tickets)
        )
        pool_count, earliest_hour = changed_pools.agg(
            count("*"), coalesce(F.min("since"), lit(MAX_HOUR))
        ).first()

        def with_replay_start(df: DataFrame) -> DataFrame:
            return skew_join(df, changed_pools, ["pool_name"], pool_count, "left")

        matched = self.matched.read(
            batch_id - 1, self.tickets.parts_changed_by(batch_id)
        )
        outdated, changed = (
            _with_last_hour(tickets.join(matched, "ticket_id", "left"))
            for tickets in (old_tickets, new_tickets)
        )
        unchanged = self.by_last_hour.read(
            batch_id - 1, range(earliest_hour, MAX_HOUR + 1)
        ).join(new_tickets, "ticket_id", "left_anti")
        needs_replay = (coalesce("matched_hour", "since") >= col("since")).eqNullSafe(
            True
        )
        active_tickets = materialize(
            with_replay_start(unchanged.unionByName(changed)).withColumn(
                "replayed", needs_replay
            )
        )

        logged_lobbies = with_replay_start(
            self.lobbies.read(
                batch_id - 1, range(earliest_hour // HOURS_PER_DAY, MAX_HOUR)
            )
        )
        open_lobbies = with_replay_start(self.open_lobbies.read(batch_id - 1))
        hour = epoch_hour(col("matched_at")) - 1
        is_unaffected = coalesce(hour < col("since"), lit(True))
        replayed_lobbies = run_hourly_rounds(
            active_tickets.filter("replayed"), self.partners, self.settings
        )
        current_lobbies = materialize(
            replayed_lobbies.unionByName(
                open_lobbies.filter(is_unaffected).drop("since")
            )
        )
        self._retire(
            batch_id,
            active_tickets,
            current_lobbies.select("ticket_id", hour.alias("hour")),
            unchanged.unionByName(outdated),
        )

        observed_hours = [
            new_tickets.select(epoch_hour(greatest("joined_at", "left_at"))),
            logged_lobbies.select(hour + 1),
        ]
        watermark = (
            reduce(
                DataFrame.union,
                observed_hours,
                current_lobbies.select(hour.alias("hour")),
            )
            .agg(F.max("hour"))
            .first()[0]
        )
        self.lobbies.replace(
            batch_id,
            logged_lobbies.filter(~is_unaffected),
            current_lobbies.filter(hour < lit(watermark)),
        )
        self.open_lobbies.replace(
            batch_id, open_lobbies, current_lobbies.filter(hour >= lit(watermark))
        )

    def result(self) -> DataFrame:
        """Return the lobby log, including open lobbies, as if the feed ended now."""
        return self.lobbies.read().union(self.open_lobbies.read())

    def _retire(
        self,
        batch_id: int,
        active_tickets: DataFrame,
        assignments: DataFrame,
        stored_tickets: DataFrame,
    ) -> None:
        """Replace ``stored_tickets`` with ``active_tickets``, taking replayed match hours from ``assignments``."""
        tickets = active_tickets.join(assignments, "ticket_id", "left")
        new_matched_hour = when(col("replayed"), col("hour")).otherwise(
            col("matched_hour")
        )
        self.by_last_hour.replace(
            batch_id,
            stored_tickets,
            _with_last_hour(tickets.withColumn("matched_hour", new_matched_hour)),
        )
        changed_matches = tickets.filter(
            ~new_matched_hour.eqNullSafe(col("matched_hour"))
        )
        self.matched.upsert(
            batch_id,
            changed_matches.withColumns(
                {"matched_hour": new_matched_hour, "deleted": new_matched_hour.isNull()}
            ),
        )


def _with_last_hour(tickets: DataFrame) -> DataFrame:
    """Add each ticket's last active hour as ``last_hour`` and drop tickets that have not joined a pool."""
    leave_hour = when(col("left_at").isNull(), MAX_HOUR).otherwise(
        epoch_hour(greatest("joined_at", "left_at"))
    )
    return tickets.withColumn("last_hour", least(leave_hour, "matched_hour")).dropna(
        subset="pool_name"
    )


def _find_earliest_changed_hours(
    old_tickets: DataFrame, new_tickets: DataFrame
) -> DataFrame:
    """Return each pool's earliest hour with a new join or leave event, as ``since``.

    Join and leave times can only move earlier. An earlier join may name a different pool, in which case both pools change.
    """
    previous_state = old_tickets.select(
        "ticket_id", struct("event_id", "left_at", "pool_name").alias("known")
    )
    new_joined_at = when(
        ~col("event_id").eqNullSafe(col("known.event_id")), col("joined_at")
    )
    new_left_at = when(~col("left_at").eqNullSafe(col("known.left_at")), col("left_at"))
    pools = explode(array("pool_name", "known.pool_name")).alias("pool_name")
    changes = new_tickets.join(previous_state, "ticket_id", "left").select(
        pools, epoch_hour(least(new_joined_at, new_left_at)).alias("since")
    )
    return changes.dropna().groupBy("pool_name").agg(F.min("since").alias("since"))


def run_hourly_rounds(
    tickets: DataFrame, partners: int, settings: WalkSettings
) -> DataFrame:
    """Compute each pool's lobbies from hour ``since`` onward, given the tickets not matched before then."""
    since = col("since")
    tickets_with_hours = tickets.withColumns(
        {
            "priority": arrival_order(),
            "entry_hour": greatest(epoch_hour(col("joined_at")), since - 1),
            "leave_hour": coalesce(epoch_hour(col("left_at")), lit(MAX_HOUR)),
        }
    )
    relevant_tickets = tickets_with_hours.filter(
        (col("entry_hour") >= since) | (col("leave_hour") > since)
    )
    hour_columns = ["since", "entry_hour", "leave_hour"]
    players = materialize(
        to_players(
            relevant_tickets, settings.attributes, col("pool_name"), hour_columns
        )
    )
    schedule, schedule_row_count = checkpoint_with_count(_build_round_schedule(players))

    def with_round(
        df: DataFrame, hour_col: str, round_col: str, offset: int
    ) -> DataFrame:
        rounds = schedule.select(
            "queue",
            col("hour").alias(hour_col),
            (col("rounds_before") + offset).alias(round_col),
        )
        return skew_join(df, rounds, ["queue", hour_col], schedule_row_count)

    scheduled_players = with_round(
        with_round(players, "entry_hour", "first_round", 1),
        "leave_hour",
        "last_round",
        0,
    )
    round_ends = schedule.filter("plays").select(
        "queue",
        (col("rounds_before") + 1).alias("round_no"),
        hour_start(col("hour") + 1).alias("matched_at"),
    )
    assignments = skew_join(
        play_scheduled_rounds(scheduled_players, partners, settings),
        round_ends,
        ["queue", "round_no"],
        schedule_row_count,
    )
    return assignments.select(
        "priority.ticket_id", col("queue").alias("pool_name"), "matched_at", "seat"
    )


def _build_round_schedule(players: DataFrame) -> DataFrame:
    """For each pool's entry and leave hours, flag whether a round runs (``plays``) and count the preceding rounds."""
    hour_flags = array(
        struct(
            col("entry_hour").alias("hour"),
            (col("entry_hour") >= col("since")).alias("plays"),
        ),
        struct(col("leave_hour").alias("hour"), lit(False).alias("plays")),
    )
    hours = (
        players.select("queue", inline(hour_flags))
        .groupBy("queue", "hour")
        .agg(bool_or("plays").alias("plays"))
    )
    preceding_window = (
        Window.partitionBy("queue")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return hours.withColumn("rounds_before", count_if("plays").over(preceding_window))
