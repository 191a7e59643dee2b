"""Exact nearest-neighbour search for every player, by weighted Manhattan distance and without bucketing.

Players with identical features are first deduplicated into one point. Points are assigned to a grid fine
enough to limit the points per cell, and each searches its surrounding cells. Points with no neighbour within
the search radius are retried on a coarser grid. Those points are isolated, so few of them share a cell, and
the number of comparisons stays linear in the number of points, regardless of density or outliers.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lit,
    rint,
    struct,
    when,
)

from lobbygraph.plans.joins import HotKeySalter, skew_join, repartition_across_cores
from lobbygraph.plans.lineage import materialize_batches, materialize
from lobbygraph.settings import DEFAULT_ATTRIBUTES, Attribute

MOST_POINTS_PER_CELL = 256
GRID_FACTOR = 8
GRIDS_PER_PASS = 4
MIN_CELL_SIZE = 1e-250
# Search radius as a fraction of the cell size, so a search spans at most two cells per axis.
SEARCH_RADIUS_RATIO = 0.45


def distance(
    left: Column, right: Column, attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES
) -> Column:
    """Return the weighted Manhattan distance between two feature structs, measured in bucket widths."""
    return sum(
        a.weight / a.width * F.abs(left[a.name] - right[a.name]) for a in attributes
    )


def nearest_players(
    features: DataFrame, attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """Return ``nearest_distance`` and ``nearest_priority`` for each ``priority``, null if there is only one player."""
    players = features.select(
        "priority", struct(*[a.name for a in attributes]).alias("point")
    )
    points = materialize(
        players.groupBy("point").agg(
            count("*").alias("players"),
            F.min("priority").alias("first"),
            F.max("priority").alias("last"),
        )
    )
    nearest_by_point = points.join(
        materialize_batches(_iter_neighbor_searches(points, attributes)),
        "first",
        "left",
    )
    duplicate_priority = when(col("priority") == col("first"), col("last")).otherwise(
        col("first")
    )
    has_duplicate = col("players") > 1
    return (
        HotKeySalter(points, ["point"], "players")
        .join(players, nearest_by_point)
        .select(
            "priority",
            when(has_duplicate, 0.0)
            .otherwise(col("best.distance"))
            .alias("nearest_distance"),
            when(has_duplicate, duplicate_priority)
            .otherwise(col("best.other"))
            .alias("nearest_priority"),
        )
    )


def _iter_neighbor_searches(
    points: DataFrame, attributes: Sequence[Attribute]
) -> Iterator[DataFrame]:
    """Yield the nearest neighbours (``best``) of single-player points, one batch per increasingly coarse grid."""
    point_count = points.count()
    cell_size = _choose_cell_size(points, attributes)
    candidates = (
        repartition_across_cores(points, ["first"], point_count)
        .select("first", "point")
        .toDF("other", "theirs")
    )
    queries = points.filter(col("players") == 1).select("first", "point")
    max_queries = point_count
    while True:
        probes = queries
        for a in attributes:
            radius = SEARCH_RADIUS_RATIO * cell_size * a.width / a.weight
            cells = [
                _cell_index(col("point")[a.name] + offset, a, cell_size)
                for offset in (-radius, 0.0, radius)
            ]
            probes = probes.withColumn(
                a.bucket_column, explode(array_distinct(array(*cells)))
            )
        cell_cols = {
            a.bucket_column: _cell_index(col("theirs")[a.name], a, cell_size)
            for a in attributes
        }
        pairs = skew_join(
            candidates.withColumns(cell_cols),
            probes,
            list(cell_cols),
            max_queries * 2 ** len(attributes),
        )

        # Every point joins to itself, so it keeps a row even if no neighbour is found.
        candidate = struct(
            distance(col("point"), col("theirs"), attributes).alias("distance"), "other"
        )
        nearest = F.min(when(col("other") != col("first"), candidate))
        results = materialize(
            pairs.groupBy("first", "point").agg(nearest.alias("best"))
        )
        within_radius = (
            col("best.distance") <= SEARCH_RADIUS_RATIO * cell_size
        ).eqNullSafe(True)
        yield results.filter(within_radius).select("first", "best")

        queries, cell_size = (
            results.filter(~within_radius).select("first", "point"),
            cell_size * GRID_FACTOR,
        )
        if point_count < 2 or not (max_queries := queries.count()):
            return


def _choose_cell_size(points: DataFrame, attributes: Sequence[Attribute]) -> float:
    """Choose a cell size at which no cell exceeds ``MOST_POINTS_PER_CELL``. Each pass tries several sizes."""
    cell_sizes = [float(GRID_FACTOR) ** -level for level in range(GRIDS_PER_PASS)]
    while True:
        gridded = points.withColumn("side", explode(lit(cell_sizes)))
        cell_counts = gridded.groupBy(
            "side",
            *[_cell_index(col("point")[a.name], a, col("side")) for a in attributes],
        ).count()
        max_counts = dict(cell_counts.groupBy("side").max("count").collect())
        valid_sizes = [
            size
            for size in cell_sizes
            if max_counts.get(size, 0) <= MOST_POINTS_PER_CELL or size < MIN_CELL_SIZE
        ]
        if valid_sizes:
            return valid_sizes[0]
        cell_sizes = [size / GRID_FACTOR**GRIDS_PER_PASS for size in cell_sizes]


def _cell_index(
    value: Column, attribute: Attribute, cell_size: Column | float
) -> Column:
    """Return the cell index as a double to avoid integer overflow. Adding 0.0 normalizes negative zero."""
    return rint(value * (attribute.weight / attribute.width) / cell_size) + 0.0
