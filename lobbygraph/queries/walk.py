"""Scores, rankings and diagnostics for the random walk from the head of the queue."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lobbygraph.operators import diagnostics, estimates, ranking, walk
from lobbygraph.operators.features import select_features
from lobbygraph.operators.profiles import (
    rejected_profiles,
    sweep_profiles,
    iter_valid_profiles,
)
from lobbygraph.plans.joins import skew_join
from lobbygraph.plans.lineage import new_scratch_path, materialize
from lobbygraph.queries.inputs import build_queue_graph, waiting_players
from lobbygraph.settings import DEFAULT_ATTRIBUTES, Attribute, WalkSettings
from lobbygraph.sources.tables import load_table

LOGGER = logging.getLogger(__name__)

EXTENDED_ATTRIBUTES = (
    Attribute("mmr", "league_index", width=1.0, weight=0.3),
    Attribute("ping", "action_latency", width=25.0, weight=0.3),
    Attribute("hrs", "total_hours", width=500.0, weight=0.1, fill=0.0),
    Attribute("apm", "apm", width=20.0, weight=0.2),
    Attribute("age", "age", width=5.0, weight=0.1, fill=0.0),
)


def walk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each player and bucket reached within ten steps by similarity to the queue head."""
    return walk.random_walk_with_restart(build_queue_graph(spark, data_dir)).drop(
        "queue"
    )


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity between the queue head and every other player the walk reaches."""
    return walk.candidate_scores(build_queue_graph(spark, data_dir)).drop("queue")


def custom_attribute_walk(
    spark: SparkSession,
    data_dir: str,
    attributes: tuple[Attribute, ...] = EXTENDED_ATTRIBUTES,
) -> DataFrame:
    """Score candidates on custom attributes, by default adding actions per minute and age."""
    return walk.candidate_scores(
        build_queue_graph(spark, data_dir, WalkSettings(attributes))
    ).drop("queue")


def approx_walk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's similarity to the queue head with a shorter walk, within 5% total error."""
    return estimates.estimate_scores(
        build_queue_graph(spark, data_dir), relative_error=0.05
    ).drop("queue")


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 players most similar to the queue head."""
    return ranking.top_matches(build_queue_graph(spark, data_dir), k=100).drop("queue")


def match_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next match: the queue head and its best partner, with their account IDs."""
    members = ranking.select_match_members(
        build_queue_graph(spark, data_dir), partners=1
    )
    member_records = skew_join(
        waiting_players(spark, data_dir), members, ["priority"], most_rows=2
    )
    return member_records.select(
        "priority", (col("seat") == 0).alias("is_target"), "game_id"
    )


def profile_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue head's top matches for each valid stored profile and report rejected profiles."""
    profiles = load_table(spark, data_dir, "walk_profiles")
    report_path = new_scratch_path(spark, "rejected-profiles")
    if rejected_count := materialize(rejected_profiles(profiles), report_path).count():
        LOGGER.warning(
            "rejected %d profiles; the reasons are in %s", rejected_count, report_path
        )
    return sweep_profiles(
        select_features(waiting_players(spark, data_dir)), iter_valid_profiles(profiles)
    )


def signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players with identical buckets and return each group's total walk score."""
    buckets = [
        col("signature")[index].alias(attr.bucket_column)
        for index, attr in enumerate(DEFAULT_ATTRIBUTES)
    ]
    groups = diagnostics.signature_groups(build_queue_graph(spark, data_dir))
    return groups.select(*buckets, "players", "first_priority", "total_score")


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each candidate's score into skill, latency and hours contributions."""
    return diagnostics.score_breakdown(build_queue_graph(spark, data_dir)).drop("queue")


def walk_step_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of nodes reached, total score change and top candidate at each walk step."""
    return diagnostics.step_trace(build_queue_graph(spark, data_dir)).drop("queue")


def walk_to_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged walk scores alongside the ten-step scores used for matching."""
    scores = diagnostics.limit_scores(build_queue_graph(spark, data_dir))
    return scores.select(
        "priority", "limit_score", col("score").alias("ten_step_score")
    )
