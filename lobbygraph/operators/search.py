"""Top-k candidate search for many walks over one queue.

The search has two stages: find each walk's top signatures, then take the first few players of
each. The number of walks is unbounded. If a queue's signatures fit in a task, the walks are
hash-partitioned into shards, each of which ranks its own copy of the signatures with vectorized
operations. Larger queues fall back to the equivalent join-based threshold search.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, explode, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema

from lobbygraph.functions.numbers import RANK_DECIMALS
from lobbygraph.operators import walk_scanner
from lobbygraph.operators.bucket_graph import SIGNATURE_KEYS, WALK_KEYS, BucketGraph
from lobbygraph.operators.ranking import rank_order
from lobbygraph.operators.threshold_search import search_by_threshold
from lobbygraph.operators.walk_scanner import ScanConfig, scan_walks
from lobbygraph.plans.joins import skew_join, repartition_across_cores
from lobbygraph.plans.limits import get_shuffle_partitions, get_max_task_rows
from lobbygraph.plans.lineage import checkpoint, checkpoint_with_count
from lobbygraph.plans.ordering import top_n_per_group

cloudpickle.register_pickle_by_value(walk_scanner)

# Four doubles in a dense matrix use about as much memory as one narrow row.
MATRIX_CELLS_PER_ROW = 4
# Below this size, a shard spends more time on its copy of the signatures than on its walks.
MIN_SEEDS_PER_SHARD = 200
# Over-fetch this many candidates on the first pass, which nearly always makes up for excluded players.
EXTRA_CANDIDATES = 15
DEEPENING_FACTOR = 8


class PartnerSearch:
    """Candidate search over ``graph`` for walks defined by seed rows of ``walk``, ``signature`` and ``mass``.

    ``eligible`` restricts which players can be returned. Scores are always computed on the full graph.
    """

    def __init__(self, graph: BucketGraph, eligible: BucketGraph | None = None) -> None:
        self.graph = graph
        self.eligible = eligible or graph
        self._task_rows = get_max_task_rows(graph.players.sparkSession)

    def leading(self, seeds: DataFrame, k: int, quality: float = 1.0) -> DataFrame:
        """Return the signatures containing each walk's top ``k`` players, with ``score`` and ``rank_key``.

        Use a ``quality`` below 1 only with single-seed walks. If a bound from the seed's buckets proves
        that same-signature players reach that fraction of the best score, they rank first and the walk is skipped.
        """
        if self._fits_a_task:
            return self._scan_in_shards(seeds, k, quality)
        return search_by_threshold(self.graph, self.eligible, seeds, k, quality)

    def shortlists(self, seeds: DataFrame, depth: int) -> DataFrame:
        """Return each walk's top ``depth`` players, ranked by ``place``. Seed players are not excluded."""
        prefixes = top_n_per_group(
            self.eligible.players, SIGNATURE_KEYS, ["priority"], depth
        ).drop("place")
        candidates = skew_join(
            self.leading(seeds, depth),
            prefixes,
            SIGNATURE_KEYS,
            self.eligible.signature_count * depth,
        )
        return top_n_per_group(candidates, WALK_KEYS, rank_order(), depth)

    def first_allowed(
        self,
        seeds: DataFrame,
        requesters: DataFrame,
        k: int,
        filter_candidates: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the top ``k`` allowed players for each requester (``asker``) of a walk, ranked by ``place``.

        ``filter_candidates`` drops excluded requester-player pairs. Requesters with too few results are
        retried with longer shortlists until they have enough or candidates run out. The result is
        therefore exact, and the work per requester scales with the number of players skipped.
        """
        requester_keys = ["asker", *WALK_KEYS]
        depth, results = k + EXTRA_CANDIDATES, []
        while True:
            shortlists, row_count = checkpoint_with_count(self.shortlists(seeds, depth))
            candidates = skew_join(
                requesters, shortlists.drop("place", "signature"), WALK_KEYS, row_count
            )
            allowed = checkpoint(
                top_n_per_group(
                    filter_candidates(candidates), requester_keys, rank_order(), k
                )
            )
            requesters = checkpoint(
                requesters.join(
                    allowed.where(col("place") == k), requester_keys, "left_anti"
                ).join(shortlists.where(col("place") == depth), WALK_KEYS, "left_semi")
            )
            if requesters.isEmpty():
                return reduce(DataFrame.unionByName, results, allowed)
            results.append(allowed.join(requesters, requester_keys, "left_anti"))
            seeds = seeds.join(
                requesters.select(*WALK_KEYS).distinct(), WALK_KEYS, "left_semi"
            )
            depth *= DEEPENING_FACTOR

    @cached_property
    def _fits_a_task(self) -> bool:
        """Whether each queue's signatures and square bucket matrix fit in a single task."""
        if self.graph.signature_count > self._task_rows:
            return False
        bucket_counts = self.graph.buckets.groupBy("queue").count()
        return bucket_counts.where(
            col("count") ** 2 > self._task_rows * MATRIX_CELLS_PER_ROW
        ).isEmpty()

    def _scan_in_shards(self, seeds: DataFrame, k: int, quality: float) -> DataFrame:
        seeds, seed_count = checkpoint_with_count(
            seeds.select(*WALK_KEYS, "signature", "mass")
        )
        shard_keys = ["queue", "shard"]
        parallelism = min(
            seed_count // MIN_SEEDS_PER_SHARD,
            get_shuffle_partitions(seeds.sparkSession),
        )
        num_shards = max(parallelism, math.ceil(2 * seed_count / self._task_rows), 1)

        sharded = repartition_across_cores(
            seeds.withColumn("shard", pmod(F.hash("walk"), num_shards)),
            shard_keys,
            seed_count,
        )
        sharded = sharded.withColumn(
            "walk_no",
            dense_rank().over(Window.partitionBy(*shard_keys).orderBy("walk")),
        )
        replicated = self._signatures().withColumn(
            "shard", explode(sequence(lit(0), lit(num_shards - 1)))
        )
        # Both sides derive from the players DataFrame, so re-alias to avoid ambiguous columns in the cogroup.
        replicated = replicated.toDF(*replicated.columns)

        schema = seeds.select("queue", "walk", "signature").schema.toNullable()
        schema = schema.add("score", "double").add("rank_key", "double")
        arrow_schema = to_arrow_schema(schema)
        get_config = self.graph.settings.each(
            lambda s: ScanConfig(s.weights, s.player_chances, k, quality, RANK_DECIMALS)
        )

        def scan_shard(walks: pa.Table, signatures: pa.Table) -> pa.Table:
            if not len(walks):
                return arrow_schema.empty_table()
            return scan_walks(
                walks, signatures, get_config(walks["queue"][0].as_py())
            ).cast(arrow_schema)

        return (
            sharded.groupBy(*shard_keys)
            .cogroup(replicated.groupBy(*shard_keys))
            .applyInArrow(scan_shard, schema)
        )

    def _signatures(self) -> DataFrame:
        """Return each signature with its ``players`` count, ``eligible`` count and first eligible priority."""
        if self.eligible is self.graph:
            return self.graph.signatures.withColumn("eligible", col("players"))
        eligible = self.eligible.signatures.withColumnRenamed("players", "eligible")
        player_counts = self.graph.signatures.select(*SIGNATURE_KEYS, "players")
        return player_counts.join(eligible, SIGNATURE_KEYS, "left").fillna(
            0, ["eligible"]
        )
