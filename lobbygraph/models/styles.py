"""Cluster players into play styles using the gameplay metrics that matching otherwise ignores."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    lit,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from lobbygraph.functions.numbers import parse_number
from lobbygraph.plans.joins import repartition_if_few_files
from lobbygraph.plans.limits import get_max_task_rows
from lobbygraph.plans.lineage import materialize
from lobbygraph.plans.projections import select_wide
from lobbygraph.schema import PLAYER_FIELDS
from lobbygraph.session import configured
from lobbygraph.settings import DEFAULT_ATTRIBUTES, Attribute
from lobbygraph.sources.tables import create_small_table

STYLE_FIELDS = [
    name
    for name in PLAYER_FIELDS[PLAYER_FIELDS.index("apm") :]
    if name != "action_latency"
]
MODEL_SCHEMA = "fields array<string>, means array<double>, factors array<double>, centres array<array<double>>"
# K-means caches points as objects and reads them twice per task, so each costs as much as several narrow rows.
ROWS_PER_POINT = 4
# Spark packs files into partitions by compressed size. An open cost of a full partition prevents this.
TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": 128 << 20,
    "spark.sql.files.openCostInBytes": 128 << 20,
}


def extract_style_features(records_df: DataFrame) -> DataFrame:
    """Parse the style fields as numbers, materialize them in task-sized files and drop incomplete rows."""
    numeric_cols = [parse_number(col(name)).alias(name) for name in STYLE_FIELDS]
    max_points = max(get_max_task_rows(records_df.sparkSession) // ROWS_PER_POINT, 1)
    with configured(
        records_df.sparkSession, {"spark.sql.files.maxRecordsPerFile": max_points}
    ):
        return materialize(
            select_wide(
                repartition_if_few_files(records_df, ["priority"]),
                "priority",
                numeric_cols,
            )
        ).dropna()


def cluster_play_styles(
    records_df: DataFrame, model_path: str, styles: int = 8, seed: int = 1
) -> DataFrame:
    """Fit up to ``styles`` k-means clusters, save the scaling and centroids, and assign each player a ``style``."""
    features_df = extract_style_features(records_df)
    fit_styles(features_df, styles, seed).write.parquet(model_path)
    return assign_styles(features_df, model_path)


def with_style(
    attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES, weight: float = 0.2
) -> tuple[Attribute, ...]:
    """Add a ``style`` attribute with ``weight`` and rescale the others. Players without a style share a bucket."""
    rescaled = [
        replace(attribute, weight=attribute.weight * (1 - weight))
        for attribute in attributes
    ]
    return (*rescaled, Attribute("style", "style", width=1.0, weight=weight, fill=-1.0))


def fit_styles(features_df: DataFrame, styles: int = 8, seed: int = 1) -> DataFrame:
    """Fit k-means on standardized features and return the model as one row. Constant features scale to 0.

    Each file from ``extract_style_features`` gets its own task, so task size stays bounded as the input grows.
    K-means samples its initial centroids per partition, so the same ``seed`` may produce different clusters
    under a different partitioning.
    """
    factors = [
        when(F.min(name) < F.max(name), try_divide(lit(1), stddev_pop(name)))
        for name in STYLE_FIELDS
    ]
    stats = features_df.agg(
        approx_count_distinct(xxhash64(*STYLE_FIELDS)).alias("different"),
        array(*[coalesce(avg(name), lit(0.0)) for name in STYLE_FIELDS]).alias("means"),
        array(*[coalesce(factor, lit(0.0)) for factor in factors]).alias("factors"),
    ).first()
    centroids = [[0.0] * len(STYLE_FIELDS)]
    if stats.different > 1:
        vectors_df = features_df.select(
            array_to_vector(
                array(*_standardize_features(stats.means, stats.factors))
            ).alias("features")
        )
        # Spark's k-means fails if initialization finds fewer than k distinct points.
        kmeans = KMeans(
            k=min(styles, stats.different), seed=seed, initSteps=3, maxIter=40, tol=0.02
        )
        with configured(features_df.sparkSession, TASK_PER_FILE_CONF):
            centroids = [
                centroid.tolist()
                for centroid in kmeans.fit(vectors_df).clusterCenters()
            ]
    return create_small_table(
        features_df.sparkSession,
        [(STYLE_FIELDS, stats.means, stats.factors, centroids)],
        MODEL_SCHEMA,
    )


def assign_styles(features_df: DataFrame, model_path: str) -> DataFrame:
    """Assign each player the style of the nearest centroid in the saved model."""
    model = (
        features_df.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path).first()
    )

    def score_centroid(centroid: list[float]) -> Column:
        """Return ``dot(x, c) - |c|^2 / 2``, highest for the nearest centroid. The shared ``|x|^2`` term is omitted."""
        terms = (
            coordinate * col(name) for name, coordinate in zip(STYLE_FIELDS, centroid)
        )
        return sum(terms, lit(-math.hypot(*centroid) ** 2 / 2))

    scaled_df = features_df.select(
        "priority", *_standardize_features(model.means, model.factors)
    )
    scored_df = scaled_df.select(
        "priority", array(*map(score_centroid, model.centres)).alias("closeness")
    )
    style = array_position("closeness", array_max("closeness")) - 1
    return scored_df.select("priority", style.cast("int").alias("style"))


def _standardize_features(means: list[float], factors: list[float]) -> list[Column]:
    return [
        ((col(name) - mean) * factor).alias(name)
        for name, mean, factor in zip(STYLE_FIELDS, means, factors)
    ]
