"""Parameter sweeps over walk settings for a single queue, with one batch of profiles per job."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    when,
)

from lobbygraph.functions.numbers import nearest_bucket
from lobbygraph.operators.bucket_graph import BucketGraph
from lobbygraph.operators.ranking import top_matches
from lobbygraph.plans.lineage import materialize_batches
from lobbygraph.settings import (
    DEFAULT_ATTRIBUTES,
    WEIGHT_SUM_TOLERANCE,
    Attribute,
    SettingsByQueue,
    WalkSettings,
)
from lobbygraph.sources.tables import create_small_table

SWEEP_SCHEMA = "profile_id bigint, place int, priority bigint, score double"

# All profiles in a batch are embedded as literals in a single query plan.
PROFILES_PER_BATCH = 64


class Profile(NamedTuple):
    profile_id: int
    settings: WalkSettings
    top_k: int


def rejected_profiles(table: DataFrame) -> DataFrame:
    """Return the ``profile_id`` and first failure ``reason`` for each invalid row of a hand-edited table."""
    return table.select("profile_id", _invalid_reason().alias("reason")).dropna(
        subset=["reason"]
    )


def iter_valid_profiles(table: DataFrame) -> Iterator[Profile]:
    """Yield valid profiles in ascending ID order, fetching one partition at a time."""
    for row in (
        table.filter(_invalid_reason().isNull()).orderBy("profile_id").toLocalIterator()
    ):
        attributes = tuple(
            Attribute(
                a.name,
                a.column,
                row[f"{a.name}_width"],
                row[f"{a.name}_weight"],
                a.fill,
            )
            for a in DEFAULT_ATTRIBUTES
        )
        yield Profile(
            row.profile_id, WalkSettings(attributes, row.beta, row.steps), row.top_k
        )


def _invalid_reason() -> Column:
    width_cols, weight_cols = (
        [f"{a.name}_{suffix}" for a in DEFAULT_ATTRIBUTES]
        for suffix in ("width", "weight")
    )
    rules = {
        f"{name} must be finite and positive": (col(name) > 0)
        & (col(name) < float("inf"))
        for name in width_cols + weight_cols
    }
    rules["the weights must sum to 1"] = (
        F.abs(sum(map(col, weight_cols)) - 1) <= WEIGHT_SUM_TOLERANCE
    )
    rules["beta must lie strictly between 0 and 1"] = (col("beta") > 0) & (
        col("beta") < 1
    )
    rules |= {
        f"{name} must be at least 1": col(name) >= 1 for name in ("steps", "top_k")
    }
    return coalesce(
        *[
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in rules.items()
        ]
    )


def batch_profiles(profiles: Iterable) -> Iterator[list]:
    remaining = iter(profiles)
    while batch := list(islice(remaining, PROFILES_PER_BATCH)):
        yield batch


def bucketize_per_settings(
    features: DataFrame, settings: SettingsByQueue, keep: Sequence[str] = ()
) -> DataFrame:
    """Replicate a queue for each settings variant and bucketize each copy with that variant's widths."""
    widths = settings.column(
        lambda s: [float(attribute.width) for attribute in s.attributes]
    )
    buckets = [
        nearest_bucket(col(kind), col("widths")[index])
        for index, kind in enumerate(settings.kinds)
    ]
    replicated = features.withColumn(
        "queue", explode(lit(list(settings.by_queue)))
    ).withColumn("widths", widths)
    return replicated.select(
        "queue", "priority", array(*buckets).alias("signature"), *keep
    )


def sweep_profiles(features: DataFrame, profiles: Iterable[Profile]) -> DataFrame:
    """Return the queue head's ``top_k`` candidates under each profile."""
    results = materialize_batches(
        _sweep_batch(features, batch) for batch in batch_profiles(profiles)
    )
    return (
        create_small_table(features.sparkSession, [], SWEEP_SCHEMA)
        if results is None
        else results
    )


def _sweep_batch(features: DataFrame, profiles: list[Profile]) -> DataFrame:
    profile_ids, variants, top_k_values = map(list, zip(*profiles))
    settings = SettingsByQueue(dict(zip(profile_ids, variants)))
    top_k = map_from_arrays(lit(profile_ids), lit(top_k_values))[col("queue")]
    matches = top_matches(
        BucketGraph(bucketize_per_settings(features, settings), settings),
        max(top_k_values),
    )
    return matches.filter(col("place") <= top_k).select(
        col("queue").cast("long").alias("profile_id"), "place", "priority", "score"
    )
