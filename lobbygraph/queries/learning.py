"""Queries that train models on rated matches and player records.

Training queries write their output to ``folder``, or to a new folder whose path is logged. The two
model-based matching queries reuse the model in ``folder`` if it exists, and train one otherwise.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from lobbygraph.folders import Folder
from lobbygraph.models import fairness, regression, styles, tuning
from lobbygraph.operators.bucket_graph import BucketGraph
from lobbygraph.operators.features import select_features, to_players
from lobbygraph.operators.profiles import iter_valid_profiles
from lobbygraph.operators.ranking import top_matches
from lobbygraph.plans.lineage import new_scratch_path, materialize
from lobbygraph.queries.inputs import (
    load_rated_matches,
    build_queue_graph,
    waiting_players,
)
from lobbygraph.schema import MATCHED_FIELDS
from lobbygraph.settings import WalkSettings
from lobbygraph.sources.tables import load_table

LOGGER = logging.getLogger(__name__)


def match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member similarity metrics and player ratings for each logged match."""
    return load_rated_matches(spark, data_dir).drop("fair_ratings")


def learn_attribute_weights(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Learn the skill, latency and hours weights from match ratings and save them."""
    weights = fairness.learn_attribute_weights(load_rated_matches(spark, data_dir))
    return materialize(weights, folder or _new_output_folder(spark, "learned-weights"))


def matches_by_learned_weights(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the 100 players most similar to the queue head, using the learned weights."""
    has_saved_weights = _has_success_marker(spark, folder)
    weights = (
        spark.read.parquet(folder)
        if has_saved_weights
        else learn_attribute_weights(spark, data_dir, folder)
    )
    settings = WalkSettings(fairness.with_learned_weights(weights))
    return top_matches(build_queue_graph(spark, data_dir, settings), k=100).drop(
        "queue"
    )


def tune_walk_settings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rank the stored profiles and variants of the default profile by match fairness across all players."""
    profiles = iter_valid_profiles(load_table(spark, data_dir, "walk_profiles"))
    candidate_settings = {
        f"profile {profile.profile_id}": profile.settings for profile in profiles
    }
    features = select_features(waiting_players(spark, data_dir))
    report = tuning.tune_settings(
        features, load_rated_matches(spark, data_dir), candidate_settings
    )
    return materialize(report, folder or _new_output_folder(spark, "tuning-report"))


def predict_league(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict a league for each unranked player from gameplay features."""
    return regression.predict_league(
        waiting_players(spark, data_dir),
        folder or _new_output_folder(spark, "league-model"),
    )


def impute_total_hours(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Impute missing total hours from the other fields of each record."""
    return regression.impute_total_hours(
        waiting_players(spark, data_dir),
        folder or _new_output_folder(spark, "hours-model"),
    )


def complete_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the queue's matching fields, with missing or unparseable leagues and hours imputed."""
    records = waiting_players(spark, data_dir)
    imputed = regression.impute_records(
        records, folder or _new_output_folder(spark, "record-models")
    )
    return imputed.select(
        "priority", *MATCHED_FIELDS, "league_estimated", "hours_estimated"
    )


def cluster_play_styles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster players with no missing features into eight play styles."""
    records = waiting_players(spark, data_dir)
    return styles.cluster_play_styles(
        records, folder or _new_output_folder(spark, "style-model"), styles=8
    )


def matches_by_play_style(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the 100 players most similar to the queue head, with play style as a fourth attribute."""
    records = waiting_players(spark, data_dir)
    if _has_success_marker(spark, folder):
        assignments = styles.assign_styles(
            styles.extract_style_features(records), folder
        )
    else:
        assignments = cluster_play_styles(spark, data_dir, folder)
    settings = WalkSettings(styles.with_style(weight=0.2))
    players = materialize(
        to_players(records.join(assignments, "priority", "left"), settings.attributes)
    )
    return top_matches(BucketGraph(players, settings), k=100).drop("queue")


def _new_output_folder(spark: SparkSession, purpose: str) -> str:
    folder = new_scratch_path(spark, purpose)
    LOGGER.info("storing the %s in %s", purpose, folder)
    return folder


def _has_success_marker(spark: SparkSession, folder: str | None) -> bool:
    return folder is not None and Folder(spark, folder).has("_SUCCESS")
