"""Iterative greedy matching across any number of queues in parallel.

Each round matches the head of a queue with its top candidates and removes them. Scores are then
recomputed on the remaining players for the next round.

A cohort is a group of players with the same signature and round range. Its players always tie and
are matched in priority order, so a batch of rounds depends only on each cohort's size and first
few players. Spark reduces every queue to that prefix and processes the prefixes in parallel. Each
prefix stays within the task row limit: longer runs are split into several batches, and a queue
with too many cohorts runs each round as a distributed walk. The strategy is chosen per queue, so
queues that fit in a task finish in the first batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count,
    floor,
    greatest,
    least,
    lit,
    row_number,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lobbygraph.functions.numbers import RANK_DECIMALS
from lobbygraph.operators import round_player
from lobbygraph.operators.bucket_graph import SIGNATURE_KEYS, BucketGraph
from lobbygraph.operators.ranking import select_match_members
from lobbygraph.operators.round_player import (
    ROUND_RESULT_SCHEMA,
    RoundConfig,
    play_queue_prefix,
)
from lobbygraph.plans.joins import skew_join, repartition_across_cores
from lobbygraph.plans.limits import get_max_task_rows
from lobbygraph.plans.lineage import checkpoint, materialize_batches, materialize
from lobbygraph.plans.ordering import top_n_per_group
from lobbygraph.settings import DEFAULT_SETTINGS, Settings

cloudpickle.register_pickle_by_value(round_player)

COHORT_KEYS = [*SIGNATURE_KEYS, "first_round", "last_round"]
UNLIMITED_ROUNDS = 2**53


def play_rounds(
    players: DataFrame,
    rounds: int = UNLIMITED_ROUNDS,
    partners: int = 1,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run up to ``rounds`` rounds in every queue, by default until the queue is empty.

    Returns one row per matched player with ``queue``, ``priority``, ``seat``, ``score``, the
    one-based ``round_no``, and that round's ``head`` and ``queue_size``. The head itself has seat 0
    and a null score.
    """
    return play_scheduled_rounds(_with_round_range(players, rounds), partners, settings)


def play_scheduled_rounds(
    players: DataFrame, partners: int = 1, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run rounds as in ``play_rounds``, with each player queued only from ``first_round`` to ``last_round``."""
    waiting, first_batch = _init_round_batch(players, partners, settings)
    batches = _iter_round_batches(first_batch, waiting)
    return (
        next(batches) if first_batch.reaches_the_end else materialize_batches(batches)
    )


def play_round_batches(
    players: DataFrame,
    rounds: int = UNLIMITED_ROUNDS,
    partners: int = 1,
    settings: Settings = DEFAULT_SETTINGS,
) -> Iterator[DataFrame]:
    """Yield ``play_rounds`` results in one or more batches, so each can be logged before the next runs."""
    waiting, first_batch = _init_round_batch(
        _with_round_range(players, rounds), partners, settings
    )
    return _iter_round_batches(first_batch, waiting)


def _with_round_range(players: DataFrame, rounds: int) -> DataFrame:
    return players.withColumns(
        {"first_round": lit(1).cast("long"), "last_round": lit(rounds).cast("long")}
    )


def _init_round_batch(
    players: DataFrame, partners: int, settings: Settings
) -> tuple[DataFrame, _RoundBatch]:
    if partners < 1:
        raise ValueError(f"a match needs at least one partner: {partners}")
    waiting = players.select(*COHORT_KEYS, "priority").where(
        col("first_round") <= col("last_round")
    )
    initial_state = {"served": lit(0), "next_round": col("first_round")}
    cohorts = (
        waiting.groupBy(*COHORT_KEYS)
        .agg(count("*").alias("left"))
        .withColumns(initial_state)
    )
    return waiting, _RoundBatch(cohorts, partners, settings)


def _iter_round_batches(batch: _RoundBatch, waiting: DataFrame) -> Iterator[DataFrame]:
    if batch.reaches_the_end and not batch.most.unseatable:
        yield batch.play(batch.with_cohorts(waiting))
        return
    ranked_players = top_n_per_group(
        waiting, COHORT_KEYS, ["priority"], batch.most.depth
    )
    if batch.reaches_the_end:
        yield batch.play(batch.fronts(ranked_players))
        return

    # Rank the players once. Only the cohort counters change between batches.
    ranked_players = materialize(ranked_players)
    while batch.most.cohorts_in_all:
        prefixes = checkpoint(batch.fronts(ranked_players))
        matches = checkpoint(batch.play(prefixes))
        yield matches
        batch = _RoundBatch(
            batch.cohorts_after(prefixes, matches), batch.partners, batch.settings
        )


class _RoundBatch:
    """A batch of as many rounds as can run without exceeding the per-task row limit.

    ``cohorts`` holds each cohort's matched (``served``) and remaining (``left``) counts and ``next_round``.
    """

    def __init__(self, cohorts: DataFrame, partners: int, settings: Settings) -> None:
        self.partners = partners
        self.settings = settings
        self.seats = partners + 1
        self.limit = get_max_task_rows(cohorts.sparkSession)

        max_rounds = least(col("last_round") - col("next_round") + 1, "left")
        self.cohorts = materialize(
            cohorts.withColumn("seatable", least(max_rounds * self.seats, "left"))
        )
        metrics = {
            "full_front": F.sum("seatable"),
            "front_for_one_round": F.sum(least("seatable", lit(self.seats))),
            "depth": F.max("seatable"),
            "unseatable": F.sum(col("left") - col("seatable")),
        }
        queue_stats = self.cohorts.groupBy("queue").agg(
            count("*").alias("cohorts"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        maxima = [F.max(name).alias(name) for name in metrics]
        totals = [
            F.sum("cohorts").alias("cohorts_in_all"),
            F.sum("full_front").alias("fronts_in_all"),
        ]
        self.most = queue_stats.agg(*maxima, *totals).fillna(0).first()
        self.reaches_the_end = self.most.full_front <= self.limit
        self.all_fit_tasks = (
            self.reaches_the_end or self.most.front_for_one_round <= self.limit // 2
        )

    def with_cohorts(self, players: DataFrame) -> DataFrame:
        """Join players to their cohort statistics, including the cohort's prefix length (``shown``)."""
        cohorts = (
            self.cohorts.withColumn("shown", col("seatable"))
            if self.reaches_the_end
            else self._shortened()
        )
        return skew_join(players, cohorts, COHORT_KEYS, self.most.cohorts_in_all)

    def fronts(self, ranked_players: DataFrame) -> DataFrame:
        """Select this batch's prefixes from players ranked by ``place`` within their cohort."""
        return self.with_cohorts(ranked_players).where(
            (col("place") - col("served")).between(1, col("shown"))
        )

    def play(self, prefixes: DataFrame) -> DataFrame:
        if self.all_fit_tasks:
            return self._play_in_tasks(prefixes)
        task_matches = self._play_in_tasks(prefixes.where("fits_task"))
        return task_matches.union(
            self._walk_one_round(prefixes.where("NOT fits_task")).select(
                *task_matches.columns
            )
        )

    def cohorts_after(self, prefixes: DataFrame, matches: DataFrame) -> DataFrame:
        """Apply ``matches`` to the cohort counters and return the cohorts with players and rounds remaining."""
        matched_counts = (
            prefixes.join(matches, ["queue", "priority"], "left_semi")
            .groupBy(*COHORT_KEYS)
            .count()
        )
        progress = matches.groupBy("queue").agg(F.max("round_no").alias("last_played"))
        cohort_progress = (
            self._per_queue(progress)
            .join(matched_counts, COHORT_KEYS, "left")
            .fillna({"count": 0})
        )
        return cohort_progress.select(
            *COHORT_KEYS,
            (col("served") + col("count")).alias("served"),
            (col("left") - col("count")).alias("left"),
            greatest("next_round", col("last_played") + 1).alias("next_round"),
        ).where((col("left") > 0) & (col("next_round") <= col("last_round")))

    def _per_queue(self, queue_stats: DataFrame) -> DataFrame:
        return skew_join(self.cohorts, queue_stats, ["queue"], self.most.cohorts_in_all)

    def _shortened(self) -> DataFrame:
        """Size each queue's prefix: in full if possible, else truncated to fit a task, else for one round.

        When truncating, half the row budget is allocated in proportion to cohort size and half gives
        all cohorts equal depth. A batch ends when any cohort's prefix is exhausted, so both large
        cohorts, which are consumed fastest, and small ones need enough rows.
        """
        half_limit = self.limit // 2
        seatable = col("seatable")
        depths = [self.seats << shift for shift in range(half_limit.bit_length() + 1)]
        feasible_depths = [
            when(F.sum(least(seatable, lit(depth))) <= half_limit, depth)
            for depth in depths
        ]
        budgets = self.cohorts.groupBy("queue").agg(
            (F.sum(seatable) <= self.limit).alias("whole"),
            array_max(array(*feasible_depths)).alias("equal_depth"),
            (half_limit / F.sum(seatable)).alias("portion"),
            F.min("next_round").alias("due"),
        )
        partial_fits = col("equal_depth").isNotNull()
        prefix_size = (
            when(col("whole"), seatable)
            .when(
                partial_fits,
                least(
                    seatable, greatest("equal_depth", floor(seatable * col("portion")))
                ),
            )
            .when(col("next_round") == col("due"), least("left", lit(self.seats)))
        )
        return self._per_queue(budgets).withColumns(
            {"shown": prefix_size, "fits_task": col("whole") | partial_fits}
        )

    def _play_in_tasks(self, prefixes: DataFrame) -> DataFrame:
        task_input = repartition_across_cores(
            prefixes, ["queue"], self.most.fronts_in_all
        ).select(
            "queue",
            "priority",
            row_number()
            .over(Window.partitionBy("queue").orderBy("priority"))
            .alias("position"),
            concat(
                array("first_round", "next_round", "last_round", "left"), "signature"
            ).alias("cohort"),
        )
        id_schema = task_input.select(
            "queue", "priority", col("priority").alias("head")
        ).schema
        schema = StructType(
            [*id_schema, *from_arrow_schema(ROUND_RESULT_SCHEMA)]
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)
        get_config = self.settings.each(
            lambda s: RoundConfig(
                s.weights, s.player_chances, self.partners, RANK_DECIMALS
            )
        )

        def play_queue(prefix: pa.Table) -> pa.Table:
            # Input timestamps use the session time zone, but Spark expects the output in UTC.
            return play_queue_prefix(
                prefix, get_config(prefix["queue"][0].as_py())
            ).cast(arrow_schema)

        return task_input.groupBy("queue").applyInArrow(play_queue, schema)

    def _walk_one_round(self, prefixes: DataFrame) -> DataFrame:
        omitted_count = when(
            col("place") == col("served") + 1, col("left") - col("shown")
        ).otherwise(0)
        graph = BucketGraph(prefixes, self.settings, stands_for=omitted_count + 1)
        members = graph.with_queues(
            select_match_members(graph, self.partners), "head", "queue_size"
        )
        return members.join(
            self.cohorts.groupBy("queue").agg(F.min("next_round").alias("round_no")),
            "queue",
        )
