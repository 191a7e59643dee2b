"""Load the tables in a data directory as job inputs: queues, text files or event batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lpad, percentile_approx, right, when

from lobbygraph.functions.text import extract_fields
from lobbygraph.operators.bucket_graph import BucketGraph
from lobbygraph.operators.features import to_players
from lobbygraph.operators.statistics import match_quality
from lobbygraph.plans.lineage import new_scratch_path
from lobbygraph.schema import MATCHED_FIELDS
from lobbygraph.settings import DEFAULT_SETTINGS, WalkSettings
from lobbygraph.sources.match_log import extract_members
from lobbygraph.sources.tables import load_table
from lobbygraph.sources.text import write_lines, write_sources

LONG_DIGITS = 19
MIN_LONG = -(2**63)


def waiting_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "waiting_players")


def build_queue_graph(
    spark: SparkSession,
    data_dir: str,
    settings: WalkSettings = DEFAULT_SETTINGS,
    keep: Sequence[str] = (),
) -> BucketGraph:
    return BucketGraph(
        to_players(waiting_players(spark, data_dir), settings.attributes, keep=keep),
        settings,
    )


def load_match_history(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Load the given fields for every member of each logged match."""
    members = extract_members(load_table(spark, data_dir, "match_log_lines"))
    return members.select(
        "log_id", "round_no", *extract_fields(col("player_line"), fields)
    )


def load_rated_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_quality(
        load_match_history(spark, data_dir, MATCHED_FIELDS),
        load_table(spark, data_dir, "match_ratings"),
    )


def restore_queue_file(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the queue file from the ``queue_lines`` table and return its path."""
    path = new_scratch_path(spark, "queue-file")
    write_lines(
        load_table(spark, data_dir, "queue_lines"), col("line_text"), ["line_id"], path
    )
    return path


def restore_export_folder(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the export files from the ``player_lines`` table and return their folder."""
    folder = new_scratch_path(spark, "exports")
    restore_exports(load_table(spark, data_dir, "player_lines"), folder)
    return folder


def restore_exports(lines: DataFrame, folder: str) -> None:
    """Write one export per ``file_id``, named so that lexicographic order matches ID order."""
    file_id = col("file_id")
    file_name = when(file_id >= 0, _zero_pad(file_id)).otherwise(
        concat(lit("-"), _zero_pad(file_id - MIN_LONG))
    )
    write_sources(lines.withColumn("file", file_name), "file", "line_id", folder)


def _zero_pad(number: Column) -> Column:
    return lpad(number.cast("string"), LONG_DIGITS, "0")


def parse_file_id() -> Column:
    """Parse the file ID from the ``source`` name of a restored export."""
    source = col("source")
    digits = right(source, lit(LONG_DIGITS)).cast("long")
    return (
        when(source.contains("-"), digits + MIN_LONG).otherwise(digits).alias("file_id")
    )


def split_into_two_batches(df: DataFrame, arrival_order: Column) -> list[DataFrame]:
    """Split rows into two batches at the approximate median of a non-null numeric column."""
    median = lit(df.agg(percentile_approx(arrival_order, 0.5, 100)).first()[0] or 0)
    return [df.filter(arrival_order <= median), df.filter(arrival_order > median)]
