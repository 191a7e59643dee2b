"""Queue operations: assigning priorities, removing players and compacting priorities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit

from lobbygraph.plans.joins import broadcast_if_small, skew_join, effective_row_count
from lobbygraph.plans.lineage import checkpoint_with_count
from lobbygraph.plans.ordering import (
    count_aggregate,
    max_aggregate,
    with_row_numbers,
    with_prefix_aggregates,
)

# Up to this many priorities are inlined as literals, which allows predicate pushdown and avoids a shuffle.
SMALL_MEMBER_LIMIT = 64


def assign_priority(
    arrivals: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    name: str = "priority",
) -> DataFrame:
    """Add a contiguous, zero-based row number ordered by ``order_by``, which must form a unique key."""
    return with_row_numbers(arrivals, order_by, name, within)


def validate_priorities(queue: DataFrame) -> None:
    """Raise ``ValueError`` on null or duplicate priorities, since a priority identifies a player."""
    counts = queue.groupBy("priority").count()
    invalid = counts.filter(col("priority").isNull() | (col("count") > 1)).first()
    if invalid is not None:
        raise ValueError(
            f"priorities must be unique and not null, but {invalid['count']} rows have {invalid.priority}"
        )


def replicate_queue(
    queue: DataFrame, passes: int = 2000, block: int = 1000
) -> DataFrame:
    """Extend a contiguously numbered queue by repeating its prefix ``passes`` times with new priorities.

    A pass stops at the end of the queue or when the new priorities reach a multiple of ``block``.
    Every output block therefore has the same layout, so a row's ``pass_no`` and ``source_priority``
    can be computed from its new priority.
    """
    if passes < 0 or block < 1:
        raise ValueError(
            f"passes must not be negative and a block holds a row: {passes}, {block}"
        )
    first_block = queue.filter(col("priority") < block).withColumnRenamed(
        "priority", "source_priority"
    )
    prefix, prefix_size = checkpoint_with_count(first_block)
    passes_per_block = -(-block // max(prefix_size, 1))
    full_blocks, remaining_passes = divmod(passes, passes_per_block)
    total_rows = (
        full_blocks * block + remaining_passes * prefix_size if prefix_size else 0
    )

    offset = col("priority") % block
    pass_no = _quotient(col("priority"), block) * passes_per_block + _quotient(
        offset, max(prefix_size, 1)
    )
    priority_mapping = (
        queue.sparkSession.range(total_rows)
        .toDF("priority")
        .withColumns(
            {
                "pass_no": pass_no.cast("int"),
                "source_priority": offset % max(prefix_size, 1),
            }
        )
    )
    return skew_join(
        priority_mapping,
        prefix,
        ["source_priority"],
        effective_row_count(prefix, prefix_size),
    )


def _quotient(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def get_matched_records(queue: DataFrame, members: DataFrame) -> DataFrame:
    """Return the queue rows for ``members``, without the ``priority`` column."""
    return queue.join(_distinct_priorities(members), "priority", "left_semi").drop(
        "priority"
    )


def remove_matched(queue: DataFrame, members: DataFrame) -> DataFrame:
    """Remove ``members`` from the queue without renumbering the remaining rows."""
    return queue.join(_distinct_priorities(members), "priority", "left_anti")


def compact_priorities(queue: DataFrame, members: DataFrame) -> DataFrame:
    """Remove ``members`` and decrement each remaining priority by the number of rows removed before it.

    Order and existing gaps are preserved, and the original value is kept as ``old_priority``.
    Member priorities that are not in the queue are ignored.
    """
    removed = _distinct_priorities(members).withColumn("removed", lit(True))
    return close_gaps(queue.join(removed, "priority", "left"), "removed")


def close_gaps(queue: DataFrame, removed_col: str) -> DataFrame:
    """Remove rows where ``removed_col`` is true and renumber the rest as in ``compact_priorities``."""
    is_removed = col(removed_col).eqNullSafe(True)
    with_counts = with_prefix_aggregates(
        queue, "priority", {"ahead": count_aggregate(is_removed)}
    )
    return _shift_priorities(with_counts.filter(~is_removed), col("ahead")).drop(
        removed_col, "ahead"
    )


def split_off_members(
    queue: DataFrame, members: DataFrame, max_members: int
) -> tuple[DataFrame, DataFrame]:
    """Split the queue into the rows joined with ``members`` and the compacted remainder.

    ``members`` must contain at most ``max_members`` players, all distinct and present in the queue.
    """
    priority = col("priority")
    hinted_members = broadcast_if_small(members, max_members)
    if max_members > SMALL_MEMBER_LIMIT:
        flagged = queue.join(
            hinted_members.select(priority, lit(True).alias("removed")),
            "priority",
            "left",
        )
        return queue.join(hinted_members, "priority"), close_gaps(flagged, "removed")
    removed_priorities = [row.priority for row in members.select(priority).collect()]
    removed_before = sum(
        ((priority > member).cast("long") for member in removed_priorities), lit(0)
    )
    matched = queue.filter(priority.isin(removed_priorities)).join(
        hinted_members, "priority"
    )
    return matched, _shift_priorities(
        queue.filter(~priority.isin(removed_priorities)), removed_before
    )


def _shift_priorities(queue: DataFrame, offset: Column) -> DataFrame:
    return queue.withColumn("old_priority", col("priority")).withColumn(
        "priority", col("priority") - offset
    )


def _distinct_priorities(members: DataFrame) -> DataFrame:
    return members.select("priority").dropna().distinct()


def find_priority_gaps(queue: DataFrame) -> DataFrame:
    """Return the ranges of missing priorities between 0 and the maximum priority."""
    priorities = queue.select("priority").filter(col("priority") >= 0)
    with_previous = with_prefix_aggregates(
        priorities, "priority", {"previous": max_aggregate(col("priority"))}
    )
    gap_start = coalesce(col("previous") + 1, lit(0))
    return with_previous.filter(gap_start < col("priority")).select(
        gap_start.alias("gap_start"),
        (col("priority") - 1).alias("gap_end"),
        (col("priority") - gap_start).alias("missing"),
    )
