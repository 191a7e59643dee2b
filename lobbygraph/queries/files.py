"""Queries that read and write exports, queue files and match logs as text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lobbygraph.functions.text import last_field, extract_fields
from lobbygraph.jobs import preparation
from lobbygraph.plans.lineage import new_scratch_path, materialize
from lobbygraph.queries.inputs import (
    restore_export_folder,
    parse_file_id,
    restore_queue_file,
    waiting_players,
)
from lobbygraph.schema import MATCHED_FIELDS, PLAYER_FIELDS
from lobbygraph.sources import match_log, records
from lobbygraph.sources.tables import load_table
from lobbygraph.sources.text import scan_lines, write_lines


def read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the player exports into their 20 named fields."""
    players_df = records.read_players(
        spark,
        restore_export_folder(spark, data_dir),
        new_scratch_path(spark, "quarantine"),
    )
    return players_df.select(parse_file_id(), *PLAYER_FIELDS)


def read_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the queue file into its 20 named fields and a numeric priority."""
    return records.read_queue(
        spark,
        restore_queue_file(spark, data_dir),
        new_scratch_path(spark, "quarantine"),
    )


def validate_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's validation status, writing valid lines to a clean queue and quarantining the rest."""
    scratch_dir = new_scratch_path(spark, "validation")
    validation_result = records.validate_queue(
        load_table(spark, data_dir, "queue_lines")
    )
    write_lines(
        validation_result.quarantine(f"{scratch_dir}/quarantine"),
        col("line_text"),
        ["priority"],
        f"{scratch_dir}/queue",
    )
    return validation_result.rows.select("line_id", "verdict", "priority")


def write_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the waiting players to a queue file and read it back."""
    scratch_dir = new_scratch_path(spark, "written-queue")
    records.write_queue(
        waiting_players(spark, data_dir),
        f"{scratch_dir}/queue",
        f"{scratch_dir}/quarantine",
    )
    return _read_queue_lines(spark, f"{scratch_dir}/queue")


def prepare_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the exports to a queue file with sequential priorities and read it back."""
    scratch_dir = new_scratch_path(spark, "prepared-queue")
    preparation.prepare_queue(
        spark,
        restore_export_folder(spark, data_dir),
        f"{scratch_dir}/queue",
        f"{scratch_dir}/quarantine",
    )
    return _read_queue_lines(spark, f"{scratch_dir}/queue")


def replicate_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a load-test queue (2000 passes over blocks of 1000 players) and return each line's provenance."""
    scratch_dir = new_scratch_path(spark, "replicated-queue")
    queue_df = preparation.prepare_replicated_queue(
        spark,
        restore_export_folder(spark, data_dir),
        f"{scratch_dir}/queue",
        f"{scratch_dir}/quarantine",
        passes=2000,
        block=1000,
    )
    return queue_df.select("priority", "pass_no", "source_priority")


def read_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of all logged matches, after materializing them with all their fields."""
    scratch_dir = new_scratch_path(spark, "match-history")
    lines_df = load_table(spark, data_dir, "match_log_lines")
    match_log.find_malformed_log_lines(lines_df).write.parquet(
        f"{scratch_dir}/quarantine"
    )
    metadata_cols = ["log_id", "round_no", "seat", "closed"]
    members_df = match_log.read_match_log(lines_df).select(
        *metadata_cols, *extract_fields(col("player_line"))
    )
    return materialize(members_df, f"{scratch_dir}/members").select(
        *metadata_cols, "game_id", *MATCHED_FIELDS
    )


def write_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all logged runs to one text log and read it back, appending twice to exercise idempotency."""
    members_df = materialize(
        match_log.extract_members(load_table(spark, data_dir, "match_log_lines"))
    )
    log = match_log.MatchLog(spark, new_scratch_path(spark, "match-log"))
    log.append(members_df, member_order="line_id")
    log.append(members_df, member_order="line_id")
    return log.read()


def _read_queue_lines(spark: SparkSession, path: str) -> DataFrame:
    line = col("line_text")
    return scan_lines(spark, path).select(
        last_field(line).cast("long").alias("priority"), line.alias("queue_line")
    )
