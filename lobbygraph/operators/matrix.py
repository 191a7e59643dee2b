"""Sparse matrix multiplication in coordinate (COO) format: ``row_index``, ``col_index``, ``cell_value``.

Null, NaN and infinite cells are ignored, and cells with duplicate coordinates are summed. A
product has a cell wherever two input cells are multiplied, even if its value is zero.

Adjacent columns of the right matrix are packed into one row, with nulls for missing cells, to
reduce the number of rows joined and shuffled. To handle skew, a high-degree vertex's column is
salted across several tasks, and its row is aggregated map-side.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod, posexplode, when

from lobbygraph.plans.joins import (
    HotKeySalter,
    skew_join,
    count_and_skew_join,
    repartition_across_cores,
)
from lobbygraph.plans.lineage import checkpoint, checkpoint_with_count

SLOTS = [f"slot_{index}" for index in range(4)]
PRODUCTS_PER_CHECKPOINT = 5


def sparse_matmul(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the matrix product of ``left`` and ``right``."""
    weights = _aggregate_weights(left)
    salter = HotKeySalter(weights, ["inner"])
    return _unpack_cells(_multiply(salter.salted(weights), _pack_cells(right), salter))


def power_iteration(
    matrix: DataFrame, vectors: DataFrame, steps: int = 10
) -> DataFrame:
    """Multiply the columns of ``vectors`` by ``matrix`` exactly ``steps`` times."""
    return _iterate(_aggregate_weights(matrix), _pack_cells(vectors), steps)


def restarting_walk(
    edges: DataFrame, seeds: DataFrame, beta: float = 0.8, steps: int = 10
) -> DataFrame:
    """Run a random walk with restart on an arbitrary weighted graph, for each column of ``seeds``.

    Each cell of ``edges`` is an edge from its column to its row. At every step, a vertex distributes
    the fraction ``beta`` of its score in proportion to its edge weights. The remainder, plus all mass
    on dangling vertices, returns to the seeds in proportion to their weights, so each column's scores
    sum to 1. Cells are used only if their summed value is positive.
    """
    if not 0 < beta < 1:
        raise ValueError(f"beta must lie strictly between 0 and 1: {beta}")
    transitions = _normalize_columns(edges).toDF("row_index", "inner", "weight")
    damped = transitions.withColumn("weight", beta * col("weight"))
    packed_seeds, seed_row_count = checkpoint_with_count(
        _pack_cells(_normalize_columns(seeds))
    )

    def apply_restart(scores: DataFrame) -> DataFrame:
        scores = checkpoint(scores)
        missing_mass = [(1 - F.sum(name)).alias(f"missing_{name}") for name in SLOTS]
        restart_rows = skew_join(
            packed_seeds,
            scores.groupBy("first_col").agg(*missing_mass),
            ["first_col"],
            seed_row_count,
            "left",
        )
        restart_mass = [
            (col(name) * coalesce(f"missing_{name}", lit(1.0))).alias(name)
            for name in SLOTS
        ]
        return _sum_packed_terms(
            scores.union(restart_rows.select("row_index", "first_col", *restart_mass))
        )

    return _iterate(damped, packed_seeds, steps, apply_restart)


def _normalize_columns(cells: DataFrame) -> DataFrame:
    """Return the positive cells, scaled so that every column sums to 1."""
    positive = checkpoint(_aggregate_weights(cells).filter(col("weight") > 0))
    totals = positive.groupBy("inner").agg(F.sum("weight").alias("total"))
    normalized = count_and_skew_join(positive, totals, ["inner"]).select(
        "row_index", "inner", col("weight") / col("total")
    )
    return normalized.toDF("row_index", "col_index", "cell_value")


def _iterate(
    weights: DataFrame,
    vectors: DataFrame,
    steps: int,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Multiply repeatedly. The matrix is partitioned, sorted and cached once, so only the vectors are shuffled."""
    weights, cell_count = checkpoint_with_count(weights)
    salter = HotKeySalter(weights, ["inner"])
    partitioned = (
        repartition_across_cores(salter.salted(weights), salter.on, cell_count)
        .sortWithinPartitions(*salter.on)
        .persist()
    )
    try:
        for step in range(1, steps + 1):
            vectors = postprocess(_multiply(partitioned.hint("merge"), vectors, salter))
            if step % PRODUCTS_PER_CHECKPOINT == 0 or step == steps:
                vectors = checkpoint(vectors)
        return _unpack_cells(vectors)
    finally:
        partitioned.unpersist()


def _filter_finite(cells: DataFrame) -> DataFrame:
    return cells.filter(F.abs("cell_value") < float("inf"))


def _aggregate_weights(cells: DataFrame) -> DataFrame:
    by_cell = _filter_finite(cells).groupBy(
        "row_index", col("col_index").alias("inner")
    )
    return by_cell.agg(F.sum("cell_value").alias("weight"))


def _pack_cells(cells: DataFrame) -> DataFrame:
    slot = pmod("col_index", len(SLOTS))
    sums = [
        F.sum(when(slot == index, col("cell_value"))).alias(name)
        for index, name in enumerate(SLOTS)
    ]
    return (
        _filter_finite(cells)
        .groupBy("row_index", (col("col_index") - slot).alias("first_col"))
        .agg(*sums)
    )


def _unpack_cells(packed: DataFrame) -> DataFrame:
    cells = packed.select(
        "row_index", "first_col", posexplode(array(*SLOTS)).alias("slot", "cell_value")
    )
    return cells.filter(col("cell_value").isNotNull()).select(
        "row_index", (col("first_col") + col("slot")).alias("col_index"), "cell_value"
    )


def _multiply(weights: DataFrame, right: DataFrame, salter: HotKeySalter) -> DataFrame:
    factors = salter.replicated(right.withColumnRenamed("row_index", "inner"))
    products = [(col("weight") * col(name)).alias(name) for name in SLOTS]
    return _sum_packed_terms(
        weights.join(factors, salter.on).select("row_index", "first_col", *products)
    )


def _sum_packed_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy("row_index", "first_col").agg(
        *[F.sum(name).alias(name) for name in SLOTS]
    )
