"""Match players in a full queue table, producing a match log and the renumbered remaining queue."""

from __future__ import annotations

from collections.abc import Callable
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    when,
)

from lobbygraph.operators.bucket_graph import BucketGraph
from lobbygraph.operators.features import to_players
from lobbygraph.operators.queues import split_off_members
from lobbygraph.operators.ranking import select_match_members
from lobbygraph.operators.rounds import play_round_batches
from lobbygraph.plans.joins import broadcast_if_small, coalesce_if_small
from lobbygraph.plans.lineage import checkpoint, materialize_batches
from lobbygraph.plans.ordering import count_aggregate, with_prefix_aggregates
from lobbygraph.settings import DEFAULT_SETTINGS, WalkSettings


class MatchResult(NamedTuple):
    """The matched and remaining records of a queue. Both keep its columns and add ``old_priority``.

    In ``log``, each member has a ``round_no``, a ``seat``, a ``score``, and its ``priority`` at the
    start of its round. In ``rest``, ``priority`` is renumbered for the next round.
    """

    log: DataFrame
    rest: DataFrame


def match_round(
    queue: DataFrame, partners: int = 1, settings: WalkSettings = DEFAULT_SETTINGS
) -> MatchResult:
    """Match the head of a queue with its most similar players. Invalid records stay in the queue."""
    members = select_match_members(
        BucketGraph(to_players(queue, settings.attributes), settings), partners
    )
    assignments = members.withColumns(
        {"round_no": lit(1).cast("long"), "moved_up": lit(0)}
    )
    return _split_queue(queue, assignments, partners + 1)


def match_rounds(
    queue: DataFrame,
    rounds: int = 1,
    partners: int = 1,
    settings: WalkSettings = DEFAULT_SETTINGS,
    on_batch: Callable[[int, DataFrame], None] | None = None,
) -> MatchResult:
    """Repeat ``match_round`` on the remaining queue, stopping early if no players are left.

    Renumbering preserves order, so it is done once at the end and the full records are never
    rewritten between rounds. ``on_batch`` is called after each batch of rounds, before the next one
    runs, with the batch index and the matched records, including their ``round_no``.
    """
    max_members = rounds * (partners + 1)

    def report_batch(batch_index: int, assignments: DataFrame) -> DataFrame:
        if on_batch is None:
            return assignments
        assignments = checkpoint(assignments)
        members = queue.join(
            broadcast_if_small(assignments.select("priority", "round_no"), max_members),
            "priority",
        )
        on_batch(batch_index, coalesce_if_small(checkpoint(members), max_members))
        return assignments

    batches = play_round_batches(
        to_players(queue, settings.attributes), rounds, partners, settings
    )
    assignments = coalesce_if_small(
        materialize_batches(starmap(report_batch, enumerate(batches))), max_members
    )
    return _split_queue(queue, _with_priority_shift(assignments, rounds), max_members)


def _with_priority_shift(assignments: DataFrame, rounds: int) -> DataFrame:
    """For each member, count the players ahead of it in the queue who were matched in earlier rounds.

    Two round numbers share a binary prefix, followed by a 0 in the earlier and a 1 in the later one.
    One running count per bit therefore counts every such pair exactly once, without enumerating the pairs.
    """
    leading_bits = call_function("shiftright", col("round_no"), col("bit"))
    by_bit = assignments.withColumn(
        "bit", explode(sequence(lit(0), lit(rounds.bit_length())))
    ).withColumns(
        {"prefix": shiftright(leading_bits, 1), "is_later": leading_bits % 2 == 1}
    )
    running_counts = with_prefix_aggregates(
        by_bit,
        "priority",
        {"ahead": count_aggregate(~col("is_later"))},
        ["bit", "prefix"],
    )
    return running_counts.groupBy(*assignments.columns).agg(
        F.sum(when(col("is_later"), col("ahead"))).alias("moved_up")
    )


def _split_queue(
    queue: DataFrame, assignments: DataFrame, max_members: int
) -> MatchResult:
    assignments = checkpoint(
        assignments.select("priority", "round_no", "seat", "score", "moved_up")
    )
    members, remaining = split_off_members(queue, assignments, max_members)
    priority_cols = {
        "old_priority": col("priority"),
        "priority": col("priority") - col("moved_up"),
    }
    return MatchResult(
        coalesce_if_small(
            checkpoint(members.withColumns(priority_cols).drop("moved_up")), max_members
        ),
        remaining,
    )
