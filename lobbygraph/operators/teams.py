"""Split lobbies into two skill-balanced teams."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    element_at,
    inline,
    min_by,
    sort_array,
    struct,
    when,
)

from lobbygraph.operators import team_splitter
from lobbygraph.operators.team_splitter import split_lobby
from lobbygraph.plans.joins import HotKeySalter, repartition_across_cores
from lobbygraph.plans.lineage import materialize
from lobbygraph.plans.ordering import count_aggregate, with_prefix_aggregates

cloudpickle.register_pickle_by_value(team_splitter)


def balance_teams(members: DataFrame, lobby_keys: Sequence[str]) -> DataFrame:
    """Add a ``team`` and the ``skill_gap`` between the teams' mean ``mmr``, for lobbies of two or more.

    Team sizes differ by at most one, and team 1 has the lobby's lowest ``seat``. The split is optimal for
    up to ten members; for larger lobbies, no pairwise swap improves it. Members of equal skill are
    interchangeable, so a task receives a lobby's counts per skill instead of its member rows.
    """
    members = materialize(members)
    level_keys = [*lobby_keys, "mmr"]
    levels = members.groupBy(*level_keys).agg(
        count("*").alias("players"), F.min("seat").alias("first_seat")
    )
    lobbies = (
        repartition_across_cores(levels, lobby_keys)
        .groupBy(*lobby_keys)
        .agg(
            F.sum("players").alias("size"),
            min_by("mmr", "first_seat").alias("first_mmr"),
            sort_array(collect_list(struct("mmr", "players"))).alias("levels"),
        )
    )
    splits = lobbies.filter(col("size") > 1).withColumn(
        "split", _split_lobby_column(col("levels"))
    )
    # The smaller team gets the lowest seats per skill, so it has the first seat if its quota for that skill is nonzero.
    first_level = array_position("levels.mmr", col("first_mmr")).cast("int")
    quotas = materialize(
        splits.select(
            *lobby_keys,
            col("split.gap").alias("skill_gap"),
            (element_at("split.taken", first_level) > 0).alias("smaller_is_first"),
            inline(arrays_zip("levels.mmr", "levels.players", "split.taken")),
        )
    )
    ranked_members = with_prefix_aggregates(
        members, "seat", {"ahead": count_aggregate()}, level_keys
    )
    team = when((col("ahead") < col("taken")) == col("smaller_is_first"), 1).otherwise(
        2
    )
    members_with_quotas = HotKeySalter(quotas, level_keys, "players").join(
        ranked_members, quotas
    )
    return members_with_quotas.select(*members.columns, team.alias("team"), "skill_gap")


def _split_lobby_column(levels: Column) -> Column:
    def split_batch(skills: pa.Array, counts: pa.Array) -> pa.Array:
        lobbies = [
            (tuple(mmrs), tuple(sizes))
            for mmrs, sizes in zip(skills.to_pylist(), counts.to_pylist())
        ]
        splits = {lobby: split_lobby(*map(np.array, lobby)) for lobby in set(lobbies)}
        result_type = pa.struct({"taken": pa.list_(pa.int64()), "gap": pa.float64()})
        return pa.array([splits[lobby] for lobby in lobbies], result_type)

    return arrow_udf(split_batch, "taken array<bigint>, gap double")(
        levels.mmr, levels.players
    )
