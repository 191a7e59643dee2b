"""A persistent queue table that incrementally ingests new exports and change batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lobbygraph.folders import Folder
from lobbygraph.functions.text import extract_fields
from lobbygraph.jobs.preparation import assign_priorities
from lobbygraph.operators.changes import apply_changes, get_ignored_changes
from lobbygraph.operators.queues import validate_priorities
from lobbygraph.plans.lineage import materialize
from lobbygraph.schema import PLAYER_FIELDS, PLAYER_SCHEMA
from lobbygraph.sources.commits import CommitLog
from lobbygraph.sources.records import read_exports

SCHEMA = f"priority bigint, {PLAYER_SCHEMA}, source string, old_priority bigint"
CREATE = "create"
APPEND = "append"
MERGE = "merge"


class StoredQueue:
    """A queue where each update is one atomic commit, so an interruption never leaves partial state.

    Each commit also records its inputs, which makes ingestion idempotent. An append writes only the
    new rows; a merge renumbers the queue and therefore rewrites it in full.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._log = CommitLog(spark, path)

    def create(self, records_df: DataFrame) -> None:
        """Initialize the queue with these records and their priorities. If not called, the queue starts empty."""
        if len(self._log):
            raise FileExistsError(f"{self._log.path} holds a queue already")
        validate_priorities(records_df)
        with self._log.commit(action=CREATE) as commit_dir:
            records_df.select("priority", *PLAYER_FIELDS).write.parquet(
                f"{commit_dir}/rows"
            )

    def read(self) -> DataFrame:
        """Return the queue, with the ``source`` of appended rows and the ``old_priority`` before the last merge."""
        commit_dirs = []
        for commit in self._log.commits():
            commit_dirs = (
                [*commit_dirs, commit.path]
                if commit.note["action"] == APPEND
                else [commit.path]
            )
        queue_df = self.spark.read.schema(SCHEMA).parquet(
            *[f"{commit_dir}/rows" for commit_dir in commit_dirs]
        )
        return queue_df.withColumn("old_priority", coalesce("old_priority", "priority"))

    def append_exports(self, exports_dir: str) -> list[str]:
        """Append the players from exports that have not been ingested yet and return those exports' names."""
        ingested_exports = {
            name
            for commit in self._log.commits()
            for name in commit.note.get("exports", [])
        }
        new_exports = [
            name
            for name in Folder(self.spark, exports_dir).entries()
            if name not in ingested_exports
        ]
        if not new_exports:
            return []
        next_priority = (
            self.read().agg(coalesce(F.max("priority") + 1, lit(0))).first()[0]
        )
        with self._log.commit(action=APPEND, exports=new_exports) as commit_dir:
            lines_df = read_exports(self.spark, exports_dir, new_exports).quarantine(
                f"{commit_dir}/quarantine"
            )
            arrivals_df = assign_priorities(lines_df).select(
                (col("priority") + next_priority).alias("priority"),
                *extract_fields(col("player_line")),
                "source",
            )
            arrivals_df.write.parquet(f"{commit_dir}/rows")
        return new_exports

    def merge_changes(self, changes_df: DataFrame) -> bool:
        """Apply the changes with an unprocessed ``change_id`` and return whether there were any.

        Priorities in ``changes_df`` refer to the queue's current numbering.
        """
        merge_dirs = [
            commit.path
            for commit in self._log.commits()
            if commit.note["action"] == MERGE
        ]
        processed_ids_df = self.spark.read.schema("change_id bigint").parquet(
            *[f"{commit_dir}/changes" for commit_dir in merge_dirs]
        )
        new_changes_df = changes_df.distinct().join(
            processed_ids_df, "change_id", "left_anti"
        )
        if new_changes_df.isEmpty():
            return False
        queue_df = self.read()
        with self._log.commit(action=MERGE) as commit_dir:
            new_changes_df = materialize(new_changes_df, f"{commit_dir}/changes")
            get_ignored_changes(queue_df, new_changes_df).write.parquet(
                f"{commit_dir}/ignored"
            )
            apply_changes(queue_df, new_changes_df).write.parquet(f"{commit_dir}/rows")
        return True
