"""Queries that read the ticket event feed as a table or replay it through the streaming jobs.

A replay splits its input table into two batches. The job is stopped after the first batch and
restarted for the second, recovering only from the state persisted in its directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from lobbygraph.operators import queues, tickets
from lobbygraph.plans.lineage import new_scratch_path
from lobbygraph.queries.inputs import (
    parse_file_id,
    restore_exports,
    split_into_two_batches,
)
from lobbygraph.sources.tables import load_table
from lobbygraph.streaming.hourly_matches import HourlyMatches
from lobbygraph.streaming.ingest import ExportIngest
from lobbygraph.streaming.job import TicketJob
from lobbygraph.streaming.queue_state import BucketDegrees, HeadCandidates, QueueState
from lobbygraph.streaming.rolling_matches import RollingMatches
from lobbygraph.streaming.wait_times import WaitTimes


def assign_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number tickets in arrival order, both globally and within each pool."""
    order = ["joined_at", "event_id"]
    arrivals_df = tickets.get_arrivals(
        load_table(spark, data_dir, "queue_events")
    ).select("ticket_id", "pool_name", *order)
    global_priority_df = queues.assign_priority(arrivals_df, order).drop("event_id")
    return queues.assign_priority(
        global_priority_df, ["priority"], within=["pool_name"], name="pool_priority"
    )


def stream_queue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets still waiting at the end of the feed."""
    return _replay_feed(spark, data_dir, QueueState)


def stream_bucket_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's bucket sizes at the end of the feed."""
    return _replay_feed(spark, data_dir, BucketDegrees)


def stream_head_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top candidates for each pool's longest-waiting ticket at the end of the feed."""
    return _replay_feed(spark, data_dir, HeadCandidates)


def stream_hourly_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match for the first arrival in each pool and hourly window."""
    return _replay_feed(spark, data_dir, HourlyMatches)


def stream_rolling_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lobbies formed in each pool every hour."""
    return _replay_feed(spark, data_dir, RollingMatches)


def stream_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket wait time statistics by pool and skill bucket."""
    return _replay_feed(spark, data_dir, WaitTimes)


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports and read every line back from the player table or the quarantine."""
    scratch_dir = new_scratch_path(spark, "stream")
    for batch_df in split_into_two_batches(
        load_table(spark, data_dir, "player_lines"), col("file_id")
    ):
        restore_exports(batch_df, f"{scratch_dir}/feed")
        job = ExportIngest(spark, f"{scratch_dir}/feed", f"{scratch_dir}/job")
        job.catch_up()
    return job.result().select(parse_file_id(), "player_line", "verdict")


def _replay_feed(
    spark: SparkSession, data_dir: str, kind_of_job: type[TicketJob]
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "stream")
    for batch_df in split_into_two_batches(
        load_table(spark, data_dir, "queue_events"), unix_micros("received_at")
    ):
        batch_df.write.mode("append").parquet(f"{scratch_dir}/feed")
        job = kind_of_job(spark, f"{scratch_dir}/feed", f"{scratch_dir}/job")
        job.catch_up()
    return job.result()
