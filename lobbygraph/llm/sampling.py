"""Stratified sampling of whole texts for model training, with row and byte limits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, struct, xxhash64

from lobbygraph.plans.joins import count_and_skew_join
from lobbygraph.plans.lineage import checkpoint
from lobbygraph.plans.ordering import (
    with_row_numbers,
    prefix_scan_summary,
    sum_aggregate,
)

# Texts larger than 1 / MIN_SAMPLE_TEXTS of the byte limit are skipped so they cannot dominate the sample.
MIN_SAMPLE_TEXTS = 8


@dataclass(frozen=True)
class SampleSize:
    """Sample limits: at most ``rows`` texts and ``text_bytes`` bytes in total, and ``rows_per_stratum`` per stratum."""

    rows: int
    rows_per_stratum: int
    text_bytes: int = 48 << 20


def stratified_sample(
    df: DataFrame, strata: Sequence[str], limits: SampleSize
) -> DataFrame:
    """Sample distinct ``text`` values by hash, along with their ``strata`` columns, which must be non-null.

    Strata are sampled round-robin, largest first, up to ``limits``, so any number of strata is supported.
    Each row includes its 1-based rank within its stratum (``place``) and the stratum's distinct text count
    (``n_texts``). The sample is deterministic regardless of input partitioning.
    """
    hashed = df.select(*strata, "text", xxhash64("text").alias("draw"))
    key_cols = [*strata, "draw"]
    distinct_hashes = checkpoint(
        hashed.groupBy(*key_cols).agg(F.max(octet_length("text")).alias("bytes"))
    )
    stratum_sizes = distinct_hashes.groupBy(*strata).agg(count("*").alias("n_texts"))
    eligible = distinct_hashes.filter(
        col("bytes") <= limits.text_bytes // MIN_SAMPLE_TEXTS
    )
    ranked = with_row_numbers(eligible, ["draw"], "place", strata).withColumn(
        "place", col("place") + 1
    )
    top_ranked = ranked.filter(
        col("place") <= min(limits.rows, limits.rows_per_stratum)
    )

    sort_key = struct("place", (-col("n_texts")).alias("rarity"), *strata)
    candidates = (
        count_and_skew_join(top_ranked, stratum_sizes, strata)
        .withColumn("turn", sort_key)
        .orderBy("turn")
        .limit(limits.rows)
    )
    running_totals = prefix_scan_summary(
        candidates, ["turn"], {"bytes_before": sum_aggregate(col("bytes"))}
    )
    sampled_keys = running_totals.filter(
        col("bytes_before") + col("bytes") <= limits.text_bytes
    ).select(*key_cols, "place", "n_texts")
    return (
        hashed.join(broadcast(sampled_keys), key_cols)
        .dropDuplicates(key_cols)
        .drop("draw")
    )
