"""Spark DataFrame operators and jobs for matchmaking by random walk with restart."""

from lobbygraph.operators.bucket_graph import BucketGraph
from lobbygraph.operators.features import to_players
from lobbygraph.operators.matching import match_round, match_rounds
from lobbygraph.operators.partners import best_partners
from lobbygraph.operators.ranking import top_matches
from lobbygraph.operators.rounds import play_rounds
from lobbygraph.operators.walk import candidate_scores, random_walk_with_restart
from lobbygraph.settings import DEFAULT_ATTRIBUTES, Attribute, WalkSettings

__all__ = [
    "DEFAULT_ATTRIBUTES",
    "Attribute",
    "BucketGraph",
    "WalkSettings",
    "best_partners",
    "candidate_scores",
    "match_round",
    "match_rounds",
    "play_rounds",
    "random_walk_with_restart",
    "to_players",
    "top_matches",
]
