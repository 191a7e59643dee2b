"""Queries that find partners for many players at once."""

from pyspark.sql import DataFrame, SparkSession

from lobbygraph.operators import partners, rematches
from lobbygraph.operators.features import to_players
from lobbygraph.operators.pairing import pair_by_buckets
from lobbygraph.queries.inputs import (
    load_match_history,
    build_queue_graph,
    waiting_players,
)
from lobbygraph.settings import DEFAULT_ATTRIBUTES
from lobbygraph.sources.tables import load_table


def requested_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five partners for each player who requested a match."""
    graph = build_queue_graph(spark, data_dir)
    targets = partners.get_requesting_players(
        graph.players, load_table(spark, data_dir, "match_requests")
    )
    return partners.find_requested_matches(graph, targets, k=5).drop("queue")


def party_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five candidates for each request, by mean score across its party members."""
    graph = build_queue_graph(spark, data_dir)
    members = partners.get_request_members(
        graph.players, load_table(spark, data_dir, "match_requests")
    )
    return partners.find_party_matches(graph, members, k=5).drop("queue")


def matches_without_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requesting player's best partner, excluding accounts previously matched with theirs."""
    graph = build_queue_graph(spark, data_dir, keep=["game_id"])
    targets = partners.get_requesting_players(
        graph.players, load_table(spark, data_dir, "match_requests")
    )
    history = load_match_history(spark, data_dir, ["game_id"])
    return rematches.find_matches_without_rematch(graph, targets, history).drop("queue")


def best_partner_for_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's best partner and flag mutual pairs."""
    return partners.best_partners(build_queue_graph(spark, data_dir)).drop("queue")


def approx_best_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player, return a partner with at least 90% of the best score."""
    return partners.find_approximate_partners(
        build_queue_graph(spark, data_dir), quality=0.9
    ).drop("queue")


def bulk_pair_by_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair players across the queue by shared buckets and wait time, without a random walk."""
    return pair_by_buckets(
        to_players(waiting_players(spark, data_dir)), len(DEFAULT_ATTRIBUTES)
    ).drop("queue")
