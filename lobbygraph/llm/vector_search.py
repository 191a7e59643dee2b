"""Exact top-k inner product search over a pivot-distance index.

Based on Jagadish et al., "iDistance" (2005): vectors are keyed and sorted by their nearest pivot
and their distance to it. Range partitioning spreads a skewed pivot, or many duplicate vectors,
across as many files as needed.

A search runs in two phases, regardless of the number of queries. First, each query is scored against
a subset of its nearest pivot's rows to get a lower bound on its k-th score (``floor``). It is then
routed to every pivot whose score upper bound is at least that value. In both phases, a task handles
a bounded block of queries and a bounded partition of one pivot's rows.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from lobbygraph.llm.annuli import (
    ANNULUS_ROWS,
    NO_SCORE,
    OVERFLOW_MESSAGE,
    UNDERFLOW_SCORE,
    Annuli,
    TopKAccumulator,
    pairwise_distances,
    score_upper_bounds,
    squared_norms,
)
from lobbygraph.llm.arrays import to_list_array, to_matrix, to_struct_array
from lobbygraph.llm.documents import nondeterministic_udf
from lobbygraph.plans.joins import repartition_across_cores
from lobbygraph.plans.limits import get_shuffle_partitions
from lobbygraph.plans.lineage import materialize_step, materialize
from lobbygraph.plans.ordering import top_n_per_group
from lobbygraph.sources.tables import create_small_table

TOP_K_SCHEMA = "query long, query_id long, vec_id long, score long"
PIVOT_SCHEMA = "pivot long, centre array<double>"
SAMPLE_ROWS = 8192
KMEANS_ITERATIONS = 8
# Approximate number of vector components per query block and per partition of a pivot's rows.
BLOCK_COMPONENTS = 1 << 20
# Every double of at least this magnitude is an integer.
DOUBLE_INTEGER_THRESHOLD = 2.0**52


class PivotIndex(NamedTuple):
    """A pivot matrix and a materialized table of ``vec_id`` and ``vector``.

    Each entry also has its ``pivot``, distance to that pivot (``radius``), squared norm (``square``)
    and a unique row ID (``serial``).
    """

    pivots: np.ndarray
    entries: DataFrame


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each row's ``vec_id`` and quantized ``vector``, with components ``floor(scale * x)``.

    Components are stored as doubles, which represent them exactly at any magnitude. Rows with a null
    ID, a null ``embedding``, or a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < np.inf)
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    vector = transform(
        scaled,
        lambda x: when(
            F.abs(x) < DOUBLE_INTEGER_THRESHOLD, floor(x).cast("double")
        ).otherwise(x),
    )
    valid_df = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(
    vectors: DataFrame, index_dir: str | None = None, sample_rows: int = SAMPLE_ROWS
) -> PivotIndex:
    """Index the output of ``quantize_embeddings``, optionally saving it to a new directory ``index_dir``.

    Pivots are k-means centroids fitted on at most ``sample_rows`` vectors. They affect how much a
    search can prune, but never its results.
    """
    spark = vectors.sparkSession
    id_hash = xxhash64("vec_id")
    sampled_df = vectors.filter(
        pmod(id_hash, lit(max(1, vectors.count() // sample_rows))) == 0
    )
    sample = sampled_df.orderBy(id_hash).limit(sample_rows).select("vector").toArrow()
    pivots = _fit_pivots(to_matrix(sample["vector"].combine_chunks()))
    sort_keys = ["pivot", "radius", "vec_id"]
    partitioned_df = _assign_pivots(vectors, pivots).repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    )
    entries = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "serial", monotonically_increasing_id()
    )
    if index_dir is not None:
        create_small_table(spark, list(enumerate(pivots)), PIVOT_SCHEMA).write.parquet(
            f"{index_dir}/pivots"
        )
    return PivotIndex(
        pivots, materialize(entries, index_dir and f"{index_dir}/entries")
    )


def load_index(spark: SparkSession, index_dir: str) -> PivotIndex:
    pivots = spark.read.parquet(f"{index_dir}/pivots").orderBy("pivot").collect()
    return PivotIndex(
        np.array([row.centre for row in pivots], np.float64),
        spark.read.parquet(f"{index_dir}/entries"),
    )


def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the ``k`` index rows with the highest inner product for each query, or all rows if there are fewer.

    ``queries`` must come from ``quantize_embeddings``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties are broken by lowest ID, and rows with the query's own ID are excluded.
    Identical queries are deduplicated, queries that only share an ID are ranked separately, and duplicate
    index rows each get a rank. Shorter vectors are zero-padded. The search fails if a score that belongs
    in the result does not fit a 64-bit integer, whose two lowest values are reserved as sentinels.

    Queries are never collected to the driver. No other columns are read or returned, and the result is
    empty if either the queries or the index are empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def rank_matches() -> DataFrame:
        search = _Search(index, k, block_components)
        assigned_queries = _assign_pivots(
            queries.select("vec_id", "vector").distinct(), index.pivots
        )
        keyed_queries = materialize(
            assigned_queries.withColumn("query", monotonically_increasing_id())
        )
        top_matches = search.everywhere(
            keyed_queries.join(search.floors(keyed_queries), "query", "left")
        )
        score = when(
            col("score") == UNDERFLOW_SCORE, raise_error(lit(OVERFLOW_MESSAGE))
        ).otherwise(col("score"))
        return top_matches.select(
            "query_id", col("place").alias("rank"), "vec_id", score.alias("score")
        )

    return materialize_step(queries.sparkSession, rank_matches)


def _fit_pivots(sample: np.ndarray) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, 0))
    pivots = sample[: isqrt(len(sample))].astype(np.float64)
    for _ in range(KMEANS_ITERATIONS):
        assignments = pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [
                sample[assignments == pivot].mean(axis=0)
                for pivot in np.unique(assignments)
            ]
        )
    return pivots


def _assign_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch)
        distances = pairwise_distances(matrix, pivots)
        return to_struct_array(
            pivot=distances.argmin(axis=1),
            radius=distances.min(axis=1),
            square=squared_norms(matrix),
        )

    keyed_df = vectors.withColumn(
        "key",
        nondeterministic_udf(
            find_nearest_pivot, "pivot long, radius double, square double"
        )("vector"),
    )
    return keyed_df.select("key.*", "vec_id", "vector")


class _Search:
    """Two-phase top-k search.

    Each pivot's rows are hashed into partitions (``part``) no larger than a block or the average pivot.
    """

    def __init__(self, index: PivotIndex, k: int, block_components: int) -> None:
        self._pivots = index.pivots
        self._k = k
        self._block_components = block_components
        agg_exprs = (
            count("*"),
            F.sum(size("vector")),
            F.min("radius"),
            F.max("radius"),
            F.max("square"),
        )
        row_counts, component_counts, *extents = self._by_pivot(
            index.entries, *agg_exprs
        )
        self._extents = Annuli(*extents)
        self._parts = np.maximum(
            component_counts / block_components,
            row_counts / max(row_counts.mean(), ANNULUS_ROWS),
        )
        self._entries = index.entries.withColumn(
            "part", pmod(xxhash64("serial"), _count_for_pivot(self._parts))
        )

    def floors(self, queries: DataFrame) -> DataFrame:
        """Return each query's lower bound: its ``k``-th score in the first partition of its nearest pivot.

        Queries with fewer than ``k`` matches in that partition are omitted.
        """
        first_partitions = self._entries.filter(col("part") == 0)
        top_matches = self._best(
            queries.withColumn("floor", lit(NO_SCORE)),
            first_partitions,
            np.ones(len(self._pivots)),
        )
        return top_matches.filter(col("place") == self._k).select(
            "query", col("score").alias("floor")
        )

    def everywhere(self, queries: DataFrame) -> DataFrame:
        pivots, extents = self._pivots, self._extents

        def find_candidate_pivots(
            vectors: pa.Array, lower_bounds: pa.Array
        ) -> pa.Array:
            matrix = to_matrix(vectors)
            pivot_sq_norms = squared_norms(pivots)
            upper_bounds = score_upper_bounds(
                squared_norms(matrix),
                pairwise_distances(matrix, pivots),
                pivot_sq_norms,
                extents,
            )
            is_candidate = upper_bounds >= lower_bounds.to_numpy()[:, None]
            return to_list_array(
                np.nonzero(is_candidate)[1].copy(), is_candidate.sum(axis=1)
            )

        bounded_queries = queries.withColumn("floor", coalesce("floor", lit(NO_SCORE)))
        routed_queries = materialize(
            bounded_queries.withColumn(
                "pivots",
                nondeterministic_udf(find_candidate_pivots, "array<long>")(
                    "vector", "floor"
                ),
            )
        )
        return self._best(
            routed_queries.withColumn("pivot", explode("pivots")),
            self._entries,
            self._parts,
        )

    def _best(
        self, probes: DataFrame, entries: DataFrame, partition_counts: np.ndarray
    ) -> DataFrame:
        """Return each query's top-k rows and their rank (``place``) across all partitions of the pivots it probes."""
        pivots = self._pivots
        k = self._k
        tile_keys = ["pivot", "part", "block"]

        def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            query_ids = queries["vec_id"].to_numpy()
            query_vectors = to_matrix(queries["vector"].combine_chunks())
            accumulator = TopKAccumulator(
                query_ids, query_vectors, queries["floor"].to_numpy(), k
            )
            if len(queries) and len(candidates):
                candidates = candidates.sort_by("radius")
                pivot = pivots[candidates["pivot"][0].as_py()]
                vectors = to_matrix(candidates["vector"].combine_chunks())
                radii = candidates["radius"].to_numpy()
                candidate_ids = candidates["vec_id"].to_numpy()
                accumulator.search(
                    np.arange(len(queries)), pivot, radii, candidate_ids, vectors
                )
            query_indices, ids, scores = accumulator.found()
            query_keys = queries["query"].take(query_indices)
            return pa.table(
                {
                    "query": query_keys,
                    "query_id": query_ids[query_indices],
                    "vec_id": ids,
                    "score": scores,
                }
            )

        block_counts = (
            self._by_pivot(probes, F.sum(size("vector") + k))[0]
            / self._block_components
        )
        salted_probes = probes.withColumn(
            "block", pmod(xxhash64("query"), _count_for_pivot(block_counts))
        )
        queries = salted_probes.withColumn(
            "part", _explode_salts(partition_counts)
        ).select(*tile_keys, "query", "vec_id", "vector", "floor")
        probed_entries = entries.filter(
            col("pivot").isin(np.flatnonzero(block_counts).tolist())
        )
        candidates = probed_entries.withColumn(
            "block", _explode_salts(block_counts)
        ).select(*tile_keys, "radius", "vec_id", "vector")
        tiles = (
            repartition_across_cores(queries, tile_keys)
            .groupBy(tile_keys)
            .cogroup(repartition_across_cores(candidates, tile_keys).groupBy(tile_keys))
        )
        return top_n_per_group(
            tiles.applyInArrow(search_tile, TOP_K_SCHEMA),
            ["query"],
            [desc("score"), "vec_id"],
            k,
        )

    def _by_pivot(self, df: DataFrame, *agg_exprs: Column) -> np.ndarray:
        """Return a matrix with one row per aggregate and one column per pivot, with 0 for empty pivots."""
        stats = np.zeros((len(agg_exprs), len(self._pivots)))
        for pivot, *values in df.groupBy("pivot").agg(*agg_exprs).collect():
            stats[:, pivot] = values
        return stats


def _count_for_pivot(counts: np.ndarray) -> Column:
    """Look up the count for each row's pivot, rounded up to a positive integer."""
    return lit(np.maximum(np.ceil(counts), 1).astype(np.int64))[col("pivot")]


def _explode_salts(counts: np.ndarray) -> Column:
    return explode(sequence(lit(0), _count_for_pivot(counts) - 1))
