"""Evaluate random walk matching against first-come, first-served and nearest-neighbour baselines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, explode, struct

from lobbygraph.operators.bucket_graph import BucketGraph
from lobbygraph.operators.features import to_players
from lobbygraph.operators.nearest import distance, nearest_players
from lobbygraph.operators.partners import with_best_partner
from lobbygraph.plans.lineage import materialize
from lobbygraph.plans.ordering import (
    count_aggregate,
    max_aggregate,
    with_prefix_aggregates,
)
from lobbygraph.settings import DEFAULT_SETTINGS, WalkSettings

DISTANCE_COLUMNS = ["walk_distance", "first_come_distance", "nearest_distance"]


def compare_with_baselines(
    records_df: DataFrame, settings: WalkSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each valid player's distance to their partner under three strategies, or null if unmatched.

    The strategies are the walk's best partner, pairing adjacent players in queue order, and the
    nearest neighbour among all players, who is identified by ``nearest_priority``.
    """
    attribute_names = settings.kinds
    attributes = settings.attributes
    players_df = materialize(to_players(records_df, attributes, keep=attribute_names))
    player = struct("priority", *attribute_names)
    walk_df = with_best_partner(
        BucketGraph(players_df, settings), attribute_names
    ).select(
        "priority", distance(player, col("partner"), attributes).alias("walk_distance")
    )
    prefix_df = with_prefix_aggregates(
        players_df.select("priority", *attribute_names),
        "priority",
        {"ahead": count_aggregate(), "last": max_aggregate(player)},
    )
    first_come_df = prefix_df.filter(col("ahead") % 2 == 1).select(
        distance(player, col("last"), attributes).alias("first_come_distance"),
        explode(array("last.priority", "priority")).alias("priority"),
    )
    comparison_df = (
        nearest_players(players_df, attributes)
        .join(walk_df, "priority")
        .join(first_come_df, "priority", "left")
    )
    return comparison_df.select("priority", *DISTANCE_COLUMNS, "nearest_priority")


def mean_distances(comparison_df: DataFrame) -> DataFrame:
    """Return one row with the mean of each distance column, ignoring nulls."""
    return comparison_df.agg(*[avg(name).alias(name) for name in DISTANCE_COLUMNS])
