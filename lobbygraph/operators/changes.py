"""Apply a batch of updates, cancellations and external matches to a queue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from lobbygraph.operators.queues import close_gaps
from lobbygraph.plans.joins import count_and_skew_join
from lobbygraph.schema import MATCHED_FIELDS

UPDATE = "update"
MATCHED = "matched"
REMOVALS = ("cancel", MATCHED)


def get_matched_priorities(changes_df: DataFrame) -> DataFrame:
    """Return the priorities that the changes report as matched."""
    return changes_df.filter(col("change_type") == MATCHED).select("priority")


def apply_changes(queue_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Merge the changes into the queue and renumber it, keeping the previous priority as ``old_priority``.

    Removals take precedence over updates. Otherwise, each of ``MATCHED_FIELDS`` takes its latest non-null
    update, ordered by ``changed_at`` (nulls first) and then ``change_id``. Changes are aggregated to one row
    per player before the join, so input order is irrelevant and frequently updated players cause no skew.
    """
    is_update = col("change_type") == UPDATE
    latest_values = [
        F.max(
            when(
                is_update & col(field).isNotNull(),
                struct("changed_at", "change_id", field),
            )
        )[field].alias(f"new_{field}")
        for field in MATCHED_FIELDS
    ]
    net_changes_df = changes_df.groupBy("priority").agg(
        bool_or(col("change_type").isin(*REMOVALS)).alias("removed"), *latest_values
    )
    merged_df = queue_df.join(net_changes_df, "priority", "left").withColumns(
        {field: coalesce(f"new_{field}", field) for field in MATCHED_FIELDS}
    )
    return close_gaps(merged_df.select(*queue_df.columns, "removed"), "removed")


def get_ignored_changes(queue_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the changes that ``apply_changes`` ignores, each with a ``reason``."""
    orphan_keys_df = (
        changes_df.select("priority").distinct().join(queue_df, "priority", "left_anti")
    )
    flagged_df = count_and_skew_join(
        changes_df,
        orphan_keys_df.withColumn("stranger", lit(True)),
        ["priority"],
        "left",
    )
    is_known_type = col("change_type").isin(UPDATE, *REMOVALS).eqNullSafe(True)
    is_unknown_priority = col("priority").isNull() | col("stranger")
    reason = when(~is_known_type, "unknown_type").when(
        is_unknown_priority, "unknown_priority"
    )
    return flagged_df.select(*changes_df.columns, reason.alias("reason")).dropna(
        subset=["reason"]
    )
