"""A matching run that can be interrupted at any point and resumed from its persisted state."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lobbygraph.operators.features import to_players, unusable_records
from lobbygraph.operators.queues import validate_priorities, split_off_members
from lobbygraph.operators.rounds import play_rounds
from lobbygraph.plans.joins import skew_join
from lobbygraph.plans.lineage import materialize
from lobbygraph.settings import DEFAULT_SETTINGS, WalkSettings
from lobbygraph.sources.commits import Commit, CommitLog

QUEUE_SCHEMA = (
    "queue int, first_priority bigint, priority bigint, signature array<bigint>"
)
LOG_SCHEMA = "first_priority bigint, priority bigint, round_no int, seat int"


class ResumableRun:
    """Persists each round in two commits: first its log entry, then the remaining queue.

    The match log acts as a write-ahead log. If an entry has no corresponding queue snapshot, the round
    is completed from that entry, so no match is duplicated and no player is lost. A failure before
    either commit leaves the last committed queue intact.

    Player records are immutable and stored once. Each round rewrites only the queue state: the
    waiting players, their priorities and their buckets.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._queues = CommitLog(spark, f"{folder}/queue")
        self._entries = CommitLog(spark, f"{folder}/log")

    @property
    def has_begun(self) -> bool:
        return len(self._queues) > 0

    @property
    def rounds_finished(self) -> int:
        return len(self._stored_queues()) - 1

    def begin(
        self,
        records_df: DataFrame,
        partners: int = 1,
        settings: WalkSettings = DEFAULT_SETTINGS,
    ) -> None:
        """Commit the initial queue and the run configuration, quarantining invalid records."""
        if self.has_begun:
            raise FileExistsError(f"a run has already begun in {self._queues.path}")
        validate_priorities(records_df)
        with self._queues.commit(
            partners=partners, settings=asdict(settings)
        ) as commit_dir:
            records_df = materialize(records_df, f"{commit_dir}/records")
            unusable_records(records_df, settings.attributes).write.parquet(
                f"{commit_dir}/quarantine"
            )
            players_df = to_players(records_df, settings.attributes).withColumn(
                "first_priority", col("priority")
            )
            players_df.write.parquet(f"{commit_dir}/waiting")

    def play_until(self, total_rounds: int) -> None:
        """Run until ``total_rounds`` rounds have completed overall or the queue is empty."""
        while self.rounds_finished < total_rounds and self.log_next_match():
            self.replace_queue()

    def log_next_match(self) -> bool:
        """Log the next round's match unless it is already logged. Return False if the queue is empty."""
        if len(self._entries) > self.rounds_finished:
            return True
        waiting_df = self._waiting()
        run_config = self._stored_queues()[0].note
        if waiting_df.isEmpty():
            return False
        settings = WalkSettings.from_dict(run_config["settings"])
        seats_df = play_rounds(waiting_df, 1, run_config["partners"], settings)
        members_df = skew_join(
            waiting_df,
            seats_df.select("priority", "seat"),
            ["priority"],
            run_config["partners"] + 1,
        )
        round_no = lit(self.rounds_finished + 1).alias("round_no")
        with self._entries.commit() as commit_dir:
            members_df.select(
                "first_priority", "priority", round_no, "seat"
            ).write.parquet(commit_dir)
        return True

    def replace_queue(self) -> None:
        """Complete the logged round by committing the queue without its matched players."""
        entry_df = self._read_entries([self._entries[self.rounds_finished]])
        _, remaining_df = split_off_members(
            self._waiting(), entry_df, self._stored_queues()[0].note["partners"] + 1
        )
        with self._queues.commit() as commit_dir:
            remaining_df.drop("old_priority").write.parquet(f"{commit_dir}/waiting")

    def queue(self) -> DataFrame:
        """Return the waiting players' records, with their initial priority as ``first_priority``."""
        return self._with_records(self._waiting().drop("queue", "signature"))

    def log(self) -> DataFrame:
        """Return the records of players matched in completed rounds, with ``round_no`` and ``seat``."""
        return self._with_records(
            self._read_entries(self._entries.commits()[: self.rounds_finished])
        )

    def _stored_queues(self) -> CommitLog:
        if not self.has_begun:
            raise FileNotFoundError(f"no run has begun in {self._queues.path}")
        return self._queues

    def _waiting(self) -> DataFrame:
        return self.spark.read.schema(QUEUE_SCHEMA).parquet(
            f"{self._queues[self.rounds_finished].path}/waiting"
        )

    def _read_entries(self, entries: list[Commit]) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(
            *[entry.path for entry in entries]
        )

    def _with_records(self, players_df: DataFrame) -> DataFrame:
        records_df = self.spark.read.parquet(f"{self._stored_queues()[0].path}/records")
        return players_df.join(
            records_df.withColumnRenamed("priority", "first_priority"), "first_priority"
        )
