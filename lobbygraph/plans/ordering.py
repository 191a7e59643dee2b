"""Prefix aggregates, row numbering and top-N selection that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from lobbygraph.plans.joins import broadcast_if_small, coalesce_if_small
from lobbygraph.plans.limits import get_shuffle_partitions, get_max_task_rows
from lobbygraph.plans.lineage import checkpoint, checkpoint_with_count

KEY_BITS = 64
BLOCK_BITS = 13
GROUP_LIMIT_THRESHOLD_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"
# Deliberately high estimate of the ratio of scan partitions to downstream shuffle partitions.
INPUTS_PER_SHUFFLE_PARTITION = 32


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be combined with ``merge``.

    A partial result over no rows is null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def sum_aggregate(value: Column) -> MergeableAggregate:
    """Return an aggregate that sums ``value``, yielding 0 for empty input."""
    return MergeableAggregate(value, F.sum, _null_safe_add)


def count_aggregate(condition: Column | None = None) -> MergeableAggregate:
    """Return an aggregate that counts rows matching ``condition``, or all rows if it is omitted."""
    indicator = lit(1) if condition is None else condition
    return sum_aggregate(indicator.cast("long"))


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return an aggregate that takes the maximum ``value``, yielding null for empty input."""
    return MergeableAggregate(value, F.max, greatest)


def get_block_id(key_col: str) -> Column:
    """Map a unique integer key to a block of at most a few thousand consecutive values."""
    return shiftright(key_col, BLOCK_BITS)


def with_prefix_aggregates(
    df: DataFrame,
    key_col: str,
    aggs: Mapping[str, MergeableAggregate],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each aggregate, computed over rows in the same group with a lower ``key_col``.

    ``key_col`` must be an integer that is unique within its group, and ``group_cols`` must be non-null.
    The key's high bits then split a group of any size into small blocks. A window function runs within
    each block, and a prefix scan over the block totals supplies each block's starting offset.
    """
    return _prefix_scan_blocks(df, key_col, aggs, list(group_cols), KEY_BITS)


def _prefix_scan_blocks(
    df: DataFrame,
    key_col: str,
    aggs: Mapping[str, MergeableAggregate],
    group_cols: list[str],
    key_bits: int,
) -> DataFrame:
    block_col = f"{key_col}_block"
    blocked_df = df.withColumn(block_col, get_block_id(key_col))
    totals_df, block_count = checkpoint_with_count(
        blocked_df.groupBy(*group_cols, block_col).agg(
            *[
                agg.aggregate(agg.value).alias(f"{name}_total")
                for name, agg in aggs.items()
            ]
        )
    )
    total_aggs = {
        name: agg._replace(value=col(f"{name}_total")) for name, agg in aggs.items()
    }
    if block_count > get_max_task_rows(df.sparkSession) and key_bits > 2 * BLOCK_BITS:
        offsets_df = _prefix_scan_blocks(
            totals_df, block_col, total_aggs, group_cols, key_bits - BLOCK_BITS
        )
    else:
        offsets_df = prefix_scan_summary(
            coalesce_if_small(totals_df, block_count),
            [block_col],
            total_aggs,
            group_cols,
        )
    offsets_df = offsets_df.select(
        *group_cols, block_col, *[col(name).alias(f"{name}_start") for name in aggs]
    )

    within_block_cols = _build_prefix_columns(aggs, [*group_cols, block_col], [key_col])
    merged_cols = {
        name: agg.merge(col(f"{name}_start"), within_block_cols[name])
        for name, agg in aggs.items()
    }
    return (
        blocked_df.join(
            broadcast_if_small(offsets_df, block_count), [*group_cols, block_col]
        )
        .withColumns(merged_cols)
        .select(*df.columns, *aggs)
    )


def prefix_scan_summary(
    summary_df: DataFrame,
    order: Sequence[str],
    aggs: Mapping[str, MergeableAggregate],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add aggregates over the preceding rows of a table with one row per block, partition or split.

    Each group in the summary must fit in one task. Without ``group_cols``, the whole summary is one
    group, and partitioning the window by partition ID avoids Spark's unpartitioned window warning.
    """
    if group_cols:
        return summary_df.withColumns(_build_prefix_columns(aggs, group_cols, order))
    return summary_df.coalesce(1).withColumns(
        _build_prefix_columns(aggs, [spark_partition_id()], order)
    )


def _build_prefix_columns(
    aggs: Mapping[str, MergeableAggregate],
    group_cols: Sequence[Column | str],
    order: Sequence[str],
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: agg.merge(agg.aggregate(agg.value).over(preceding_window), lit(None))
        for name, agg in aggs.items()
    }


def with_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 0-based row numbers within each group, ordered by columns of any sortable type.

    Range partitioning spreads a large group over many partitions, and a checkpoint fixes the sampled
    boundaries. Each run (a group's rows within one partition) is then offset by the row count of the
    preceding runs. Null keys form their own group. Without ``group_cols`` or ``order``, rows are
    numbered in their existing order.
    """
    sorted_df = df.orderBy(*group_cols, *order) if group_cols or order else df
    checkpointed_df = checkpoint(
        sorted_df.withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    runs_df, run_count = checkpoint_with_count(
        checkpointed_df.groupBy("_part", *group_cols).agg(
            count("*").alias("_rows"), F.min("_serial").alias("_first")
        )
    )
    run_key = struct("_part", *group_cols).alias("_run")
    run_starts_df = prefix_scan_summary(
        coalesce_if_small(runs_df, run_count),
        ["_part"],
        {"_start": sum_aggregate(col("_rows"))},
        group_cols,
    )
    offsets_df = run_starts_df.select(
        run_key, (col("_start") - col("_first")).alias("_shift")
    )
    return (
        checkpointed_df.select("*", run_key)
        .join(broadcast_if_small(offsets_df, run_count), "_run")
        .select(*df.columns, (col("_serial") + col("_shift")).alias(name))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies a small window group limit in each input partition before the shuffle. It skips this
    optimization for large limits, so those fall back to distributed row numbering.
    """
    spark = df.sparkSession
    if limit >= int(spark.conf.get(GROUP_LIMIT_THRESHOLD_KEY)):
        top_df = with_row_numbers(df, order, "place", group_cols).filter(
            col("place") < limit
        )
        return top_df.withColumn(
            "place", (col("place") + 1).cast("int" if limit < 2**31 else "long")
        )

    def filter_top_n(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn("place", rank).filter(col("place") <= limit)

    # A session sized for very large inputs has so many partitions that even the per-partition top rows
    # would overload a group's task. In that case, salt the groups and compute a partial top N first.
    slice_count = (
        limit
        * INPUTS_PER_SHUFFLE_PARTITION
        * get_shuffle_partitions(spark)
        // max(get_max_task_rows(spark), 1)
    )
    if slice_count > 1:
        salted_df = df.withColumn("_slice", spark_partition_id() % slice_count)
        df = filter_top_n(salted_df, [*group_cols, "_slice"]).drop("_slice", "place")
    return filter_top_n(df, group_cols)
