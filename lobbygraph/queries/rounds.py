"""End-to-end matching runs on a queue file, raw exports, a stored queue or all pools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lobbygraph.functions.text import append_priority
from lobbygraph.jobs import matching, pools
from lobbygraph.jobs.resumable import ResumableRun
from lobbygraph.plans.lineage import new_scratch_path
from lobbygraph.queries.inputs import (
    restore_export_folder,
    restore_queue_file,
    waiting_players,
)
from lobbygraph.sources.match_log import read_log_lines
from lobbygraph.sources.tables import load_table


def match_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one round on the queue file and return each player's destination and output line."""
    folder = new_scratch_path(spark, "round")
    match_log, remaining = matching.run_round(
        spark,
        restore_queue_file(spark, data_dir),
        f"{folder}/output",
        f"{folder}/matches",
        f"{folder}/quarantine",
    )
    matched = match_log.select(
        "old_priority",
        lit("matches").alias("destination"),
        col("player_line").alias("out_line"),
    )
    queue_line = append_priority(col("player_line"), col("priority"))
    return matched.union(remaining.select("old_priority", lit("output"), queue_line))


def match_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three rounds on the queue file and return each player's match round, if any, and last priority."""
    match_log, remaining = matching.run_rounds(
        spark,
        restore_queue_file(spark, data_dir),
        new_scratch_path(spark, "runs"),
        rounds=3,
    ).matched
    return match_log.unionByName(remaining, allowMissingColumns=True).select(
        col("old_priority").alias("first_priority"),
        col("round_no").cast("int"),
        col("seat").eqNullSafe(0).alias("is_target"),
        col("priority").alias("last_priority"),
        "player_line",
    )


def exports_to_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three rounds directly from the raw exports and read back the text match log."""
    run = matching.run_from_exports(
        spark,
        restore_export_folder(spark, data_dir),
        new_scratch_path(spark, "runs"),
        rounds=3,
    )
    return read_log_lines(spark, run.folder, ["matches"]).withColumn(
        "round_no", col("round_no").cast("int")
    )


def resume_match_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored result of a four-round run that is interrupted during round three and resumed.

    The first restart recovers from the folder alone and completes the run. The second is a no-op.
    """
    folder = new_scratch_path(spark, "resumable-run")
    interrupted_run = ResumableRun(spark, folder)
    interrupted_run.begin(waiting_players(spark, data_dir))
    interrupted_run.play_until(2)
    interrupted_run.log_next_match()

    ResumableRun(spark, folder).play_until(4)
    completed_run = ResumableRun(spark, folder)
    completed_run.play_until(4)
    all_players = (
        completed_run.log()
        .drop("priority")
        .unionByName(completed_run.queue(), allowMissingColumns=True)
    )
    return all_players.select("first_priority", "game_id", "round_no", "priority")


def pool_lobby_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five rounds of ten-player lobbies in each pool and return the match log."""
    events = load_table(spark, data_dir, "queue_events")
    return pools.fill_lobbies(
        events, new_scratch_path(spark, "lobby-log"), rounds=5, partners=9
    )


def drain_hourly_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rounds until each pool's hourly queue is empty and return the match log."""
    return pools.match_hourly_arrivals(
        load_table(spark, data_dir, "queue_events"),
        new_scratch_path(spark, "hourly-log"),
    )
