"""Jobs that convert raw player exports into the prioritized queue file used for matching."""

from pyspark.sql import DataFrame, SparkSession

from lobbygraph.operators.queues import replicate_queue
from lobbygraph.plans.ordering import count_aggregate, with_prefix_aggregates
from lobbygraph.sources.records import read_exports, write_queue_lines


def assign_priorities(lines_df: DataFrame) -> DataFrame:
    """Assign valid export lines a zero-based ``priority`` that is contiguous across files."""
    projected_df = lines_df.select("position", "source", "player_line")
    return with_prefix_aggregates(
        projected_df, "position", {"priority": count_aggregate()}
    ).drop("position")


def prepare_queue(
    spark: SparkSession, exports_dir: str, queue_path: str, quarantine_path: str
) -> DataFrame:
    """Write all complete lines from a directory of exports to a queue file and return its rows."""
    queue_df = assign_priorities(
        read_exports(spark, exports_dir).quarantine(quarantine_path)
    )
    write_queue_lines(queue_df, queue_path)
    return queue_df


def prepare_replicated_queue(
    spark: SparkSession,
    exports_dir: str,
    queue_path: str,
    quarantine_path: str,
    passes: int = 2000,
    block: int = 1000,
) -> DataFrame:
    """Write a large queue for load tests by replicating the first ``block`` exported players."""
    players_df = assign_priorities(
        read_exports(spark, exports_dir).quarantine(quarantine_path)
    )
    queue_df = replicate_queue(players_df, passes, block)
    write_queue_lines(queue_df, queue_path)
    return queue_df
