"""Bulk pairing of an entire queue, for when running one walk per match would be too slow."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from lobbygraph.operators.bucket_graph import SIGNATURE_KEYS
from lobbygraph.plans.lineage import checkpoint
from lobbygraph.plans.ordering import (
    count_aggregate,
    max_aggregate,
    with_prefix_aggregates,
)


def pair_by_buckets(players: DataFrame, attribute_count: int) -> DataFrame:
    """Pair consecutive players, in priority order, within each group that has the same buckets.

    The first ``stage`` requires all buckets to match. Each later stage drops the last remaining
    attribute and retries the unpaired players. Players still unpaired at the end have a null partner.
    """
    unpaired = players.select(*SIGNATURE_KEYS, "priority")
    results = []
    for stage, prefix_length in enumerate(range(attribute_count, 0, -1), start=1):
        groups = unpaired.withColumn(
            "signature", F.slice("signature", 1, prefix_length)
        )
        results.append(_pair_adjacent_players(groups).withColumn("stage", lit(stage)))
        unpaired = checkpoint(_get_unpaired_players(groups))
    paired = reduce(DataFrame.unionByName, results)
    return paired.unionByName(unpaired.drop("signature"), allowMissingColumns=True)


def _pair_adjacent_players(groups: DataFrame) -> DataFrame:
    """Pair consecutive players in each group, emitting both rows from the second player to avoid a join."""
    aggregates = {
        "ahead": count_aggregate(),
        "previous": max_aggregate(col("priority")),
    }
    second_players = with_prefix_aggregates(
        groups, "priority", aggregates, SIGNATURE_KEYS
    ).filter(col("ahead") % 2 == 1)
    pair_structs = [
        struct(
            col(player_col).alias("priority"),
            col(partner_col).alias("partner_priority"),
        )
        for player_col, partner_col in (
            ("previous", "priority"),
            ("priority", "previous"),
        )
    ]
    return second_players.select("queue", inline(array(*pair_structs)))


def _get_unpaired_players(groups: DataFrame) -> DataFrame:
    last_players = groups.groupBy(*SIGNATURE_KEYS).agg(
        F.max("priority").alias("priority"), count("*").alias("players")
    )
    return last_players.filter(col("players") % 2 == 1).drop("players")
