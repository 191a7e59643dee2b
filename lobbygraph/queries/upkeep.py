"""Queue maintenance queries for player arrivals, updates and removals."""

from pyspark.sql import DataFrame, SparkSession

from lobbygraph.jobs.stored_queue import StoredQueue
from lobbygraph.operators import queues
from lobbygraph.operators.changes import get_matched_priorities
from lobbygraph.plans.lineage import new_scratch_path
from lobbygraph.queries.inputs import (
    restore_export_folder,
    parse_file_id,
    waiting_players,
)
from lobbygraph.schema import MATCHED_FIELDS
from lobbygraph.sources.tables import load_table


def match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original records of matched players, without the priority column."""
    return queues.get_matched_records(
        waiting_players(spark, data_dir), _load_matched_members(spark, data_dir)
    )


def remove_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue with matched players removed."""
    return queues.remove_matched(
        waiting_players(spark, data_dir), _load_matched_members(spark, data_dir)
    )


def compact_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each remaining player's old and new priority after closing the gaps left by matched players."""
    priorities = waiting_players(spark, data_dir).select("priority")
    return queues.compact_priorities(
        priorities, _load_matched_members(spark, data_dir)
    ).select("old_priority", "priority")


def priority_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the queue's priority sequence."""
    return queues.find_priority_gaps(waiting_players(spark, data_dir))


def append_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored queue after appending the same exports twice; the append is idempotent."""
    stored_queue = _create_stored_queue(spark, data_dir)
    export_folder = restore_export_folder(spark, data_dir)
    stored_queue.append_exports(export_folder)
    stored_queue.append_exports(export_folder)
    return stored_queue.read().select(
        "priority", parse_file_id(), "game_id", *MATCHED_FIELDS
    )


def merge_queue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored queue after merging the same changes twice; the merge is idempotent."""
    stored_queue = _create_stored_queue(spark, data_dir)
    changes = load_table(spark, data_dir, "queue_changes")
    stored_queue.merge_changes(changes)
    stored_queue.merge_changes(changes)
    return stored_queue.read().select(
        "old_priority", "priority", "game_id", *MATCHED_FIELDS
    )


def _load_matched_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_matched_priorities(load_table(spark, data_dir, "queue_changes"))


def _create_stored_queue(spark: SparkSession, data_dir: str) -> StoredQueue:
    stored_queue = StoredQueue(spark, new_scratch_path(spark, "stored-queue"))
    stored_queue.create(waiting_players(spark, data_dir))
    return stored_queue
