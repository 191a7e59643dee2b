"""Feature extraction and statistics queries for waiting players."""

from pyspark.sql import DataFrame, SparkSession

from lobbygraph.operators import features, statistics
from lobbygraph.operators.correlations import rank_correlations
from lobbygraph.operators.graph import player_label
from lobbygraph.plans.lineage import new_scratch_path
from lobbygraph.queries.inputs import waiting_players
from lobbygraph.schema import PLAYER_FIELDS


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing total hours as zero, preserving every row and its raw value."""
    hours_df = waiting_players(spark, data_dir).select("priority", "total_hours")
    return features.fill_missing(hours_df, "total_hours", "hrs")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid player's skill, latency and hours, and quarantine invalid records."""
    records_df = waiting_players(spark, data_dir)
    features.unusable_records(records_df).write.parquet(
        new_scratch_path(spark, "quarantine")
    )
    return features.select_features(records_df)


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player to the nearest skill, latency and hours buckets."""
    return features.bucketize(
        features.select_features(waiting_players(spark, data_dir))
    )


def queue_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest-waiting valid player and their vertex label."""
    head_df = features.queue_head(
        features.select_features(waiting_players(spark, data_dir))
    )
    return head_df.select(
        "priority", player_label().alias("node"), "mmr", "ping", "hrs"
    )


def approx_attribute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each attribute to help choose bucket widths."""
    return statistics.attribute_quantiles(
        features.select_features(waiting_players(spark, data_dir))
    )


def approx_bucket_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts in each bucket."""
    players_df = features.to_players(waiting_players(spark, data_dir), keep=["game_id"])
    return statistics.count_accounts_per_bucket(players_df).drop("queue")


def field_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation of each pair of the 19 player metrics, using pairwise-complete records."""
    return rank_correlations(waiting_players(spark, data_dir), PLAYER_FIELDS[1:])
