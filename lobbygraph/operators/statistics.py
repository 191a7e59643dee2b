"""Summary statistics for tuning bucket widths: approximate queue statistics and match quality metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from lobbygraph.functions.numbers import nearest_bucket
from lobbygraph.operators.bucket_graph import (
    BUCKET_KEYS,
    explode_buckets,
    attribute_name,
)
from lobbygraph.operators.features import select_features
from lobbygraph.settings import DEFAULT_ATTRIBUTES, Attribute

MATCH_KEYS = ["log_id", "round_no"]
PERCENTAGES = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def attribute_quantiles(
    features: DataFrame,
    attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES,
    percentages: Sequence[int] = PERCENTAGES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each attribute's percentiles in one pass, with a relative rank error of at most ``1 / accuracy``."""
    fractions = [percentage / 100 for percentage in percentages]
    quantiles = features.agg(
        *[
            percentile_approx(a.name, fractions, accuracy).alias(a.name)
            for a in attributes
        ]
    )
    return (
        quantiles.unpivot([], None, "kind", "estimates")
        .select("kind", posexplode("estimates").alias("index", "estimate"))
        .select("kind", lit(list(percentages))[col("index")].alias("pct"), "estimate")
    )


def count_accounts_per_bucket(
    players: DataFrame,
    attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES,
    sketch_bits: int = 15,
) -> DataFrame:
    """Return each bucket's exact ``degree`` and its approximate distinct count of ``game_id``.

    A HyperLogLog sketch of the default size has a standard error of about 0.6%, and merges
    map-side regardless of bucket size.
    """
    # Hash the ids because the sketch ignores empty strings, which count as a valid account here.
    account_hash = when(col("game_id").isNotNull(), xxhash64("game_id"))
    sketches = (
        players.select("queue", account_hash.alias("account"), explode_buckets())
        .groupBy(*BUCKET_KEYS)
        .agg(
            count("*").alias("degree"),
            hll_sketch_agg("account", sketch_bits).alias("sketch"),
        )
    )
    kind = attribute_name([attribute.name for attribute in attributes])
    estimate = least(hll_sketch_estimate("sketch"), "degree")
    return sketches.select(
        "queue",
        kind.alias("kind"),
        "bucket",
        "degree",
        estimate.alias("accounts_estimate"),
    )


def match_quality(
    members: DataFrame,
    ratings: DataFrame,
    attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES,
) -> DataFrame:
    """Compute each match's attribute spreads across its valid members, and its count and share of fair ratings.

    Matches with fewer than two valid members are excluded.
    """
    spreads = [
        (F.max(a.name) - F.min(a.name)).alias(f"{a.name}_spread") for a in attributes
    ]
    same_bucket_flags = [
        (
            nearest_bucket(F.min(a.name), a.width)
            == nearest_bucket(F.max(a.name), a.width)
        ).alias(f"same_{a.name}")
        for a in attributes
    ]
    match_stats = (
        select_features(members, attributes, keep=MATCH_KEYS)
        .groupBy(*MATCH_KEYS)
        .agg(count("*").alias("members"), *spreads, *same_bucket_flags)
        .filter(col("members") >= 2)
    )
    rating_counts = (
        ratings.dropna(subset=["fair"])
        .select("rating_id", *MATCH_KEYS, "fair")
        .distinct()
        .groupBy(*MATCH_KEYS)
        .agg(count("*").alias("ratings"), count_if("fair").alias("fair_ratings"))
    )
    rated = match_stats.join(rating_counts, MATCH_KEYS, "left").withColumn(
        "fair_share", col("fair_ratings") / col("ratings")
    )
    return rated.fillna(0, ["ratings", "fair_ratings"])
