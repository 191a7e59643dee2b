"""Verify all candidate pairs within each group of similar texts (``cell``), using tasks of bounded size.

Almost every cell fits in one block. Larger cells are split without losing any candidate pair:

1. Hash-partition the cell into blocks with two different seeds, replicating its most representative
   text to every block. This connects most of a near-duplicate cluster (``bulk``) in linear time.
2. Prune texts that have too many unique shingles to match anything. Flag those with half as many,
   such as pages generated from one template, as ``aloof``: no two flagged texts can match each other.
3. Compare the remaining texts block against block, skipping pairs where both texts are in the largest
   component or both are flagged ``aloof``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lobbygraph.llm.arrays import to_list_array
from lobbygraph.llm.components import connected_components
from lobbygraph.llm.documents import nondeterministic_udf
from lobbygraph.llm.minhash import SimilarityRule, shingle_sets
from lobbygraph.llm.overlaps import merge_similar_groups
from lobbygraph.plans.joins import HotKeySalter, repartition_across_cores
from lobbygraph.plans.lineage import materialize

BLOCK_BYTES = 6 << 20
# Fixed per-text overhead used when sizing blocks. It caps a block at a few thousand texts.
BYTES_PER_TEXT = 1024
MEMBER = ["cell", "node"]


def verified_components(
    members: DataFrame, rule: SimilarityRule, block_bytes: int
) -> DataFrame:
    """Run ``connected_components`` on the edges between nodes that share a bucket and satisfy ``rule``.

    ``members`` is a materialized table of ``cell``, ``node``, ``text``, ``n_shingles``, ``buckets`` and ``company``.
    """
    members = members.withColumns(
        {"label": col("node"), "bytes": octet_length("text") + BYTES_PER_TEXT}
    )
    large_cells = materialize(
        members.groupBy("cell")
        .agg(
            count("*").alias("n_nodes"),
            ceil(F.sum("bytes") / _block_capacity(avg("bytes"), block_bytes)).alias(
                "blocks"
            ),
            max_by("node", "company").alias("typical"),
        )
        .filter(col("blocks") > 1)
    )
    if large_cells.isEmpty():
        return connected_components(
            spanning_links(members.withColumn("tile", lit(0)), rule)
        )

    n_blocks = col("blocks")
    tiles = (
        when(n_blocks.isNull(), array(lit(0)))
        .when(col("node") == col("typical"), sequence(lit(0), 2 * n_blocks - 1))
        .otherwise(
            array(
                *[
                    seed * n_blocks + pmod(xxhash64("node", lit(seed)), n_blocks)
                    for seed in (0, 1)
                ]
            )
        )
    )
    sized_members = HotKeySalter(large_cells, ["cell"], "n_nodes").join(
        members, large_cells, "left", by=["node"]
    )
    initial_components = connected_components(
        spanning_links(sized_members.withColumn("tile", explode(tiles)), rule)
    )

    labeled_members = (
        sized_members.filter(n_blocks > 1)
        .join(initial_components, "node", "left")
        .withColumn("label", coalesce("component", "node"))
    )
    unmerged_members = materialize(
        _filter_unmerged_members(labeled_members.select(*members.columns))
    )
    new_edges = spanning_links(
        _block_pairs(
            materialize(_filter_linkable_members(unmerged_members, rule)), block_bytes
        ),
        rule,
    )
    return (
        initial_components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(initial_components))
    )


def spanning_links(tiled: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Verify pairs per ``cell`` and ``tile``, emitting an edge from each merged ``label`` to its group's minimum."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        doc_shingles = list(
            shingle_sets(tile["text"].combine_chunks(), rule.shingle_words)
        )
        groups = merge_similar_groups(
            labels, list(tile["buckets"].to_numpy()), doc_shingles, rule.percent
        )
        merged_labels, first_indices = np.unique(
            labels[groups != labels], return_index=True
        )
        return pa.table(
            {"node": merged_labels, "lower": groups[groups != labels][first_indices]}
        )

    tiles = repartition_across_cores(
        tiled.select("cell", "tile", "label", "buckets", "text"), ["cell", "tile"]
    ).groupBy("cell", "tile")
    return materialize(tiles.applyInArrow(verify_tile, "node long, lower long"))


def _block_capacity(mean_bytes: Column, block_bytes: int) -> Column:
    """Return the block size in bytes. It fits at least two average texts, since a comparison needs a pair."""
    return greatest(2 * mean_bytes, lit(block_bytes))


def _filter_unmerged_members(members: DataFrame) -> DataFrame:
    """Keep members that share a bucket with a node that has a different label."""
    bucket_entries = members.select(
        *MEMBER, "label", explode("buckets").alias("bucket")
    )
    bucket_stats = bucket_entries.groupBy("bucket").agg(
        count("*").alias("n_nodes"), (F.min("label") < F.max("label")).alias("mixed")
    )
    mixed_buckets = materialize(bucket_stats.filter("mixed"))
    return members.join(
        HotKeySalter(mixed_buckets, ["bucket"], "n_nodes").join(
            bucket_entries, mixed_buckets, "left_semi"
        ),
        MEMBER,
        "left_semi",
    )


def _filter_linkable_members(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Keep members with few enough unique shingles to match, flagging as ``aloof`` those that cannot match each other."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        doc_shingles = list(shingle_sets(texts, rule.shingle_words))
        return to_list_array(
            np.concatenate(doc_shingles).view(np.int64),
            [len(shingles) for shingles in doc_shingles],
        )

    unique_shingle_counts = (
        members.select(
            *MEMBER,
            nondeterministic_udf(compute_shingles, "array<long>")("text").alias(
                "shingles"
            )
        )
        .select(*MEMBER, explode("shingles").alias("shingle"))
        .groupBy("cell", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy(*MEMBER)
        .agg(count("*").alias("own"))
    )
    n_unique = coalesce("own", lit(0))
    mismatch_budget = (100 - rule.percent) * col("n_shingles")
    linkable_members = members.join(unique_shingle_counts, MEMBER, "left").filter(
        100 * n_unique <= mismatch_budget
    )
    return linkable_members.withColumn(
        "aloof", (100 + rule.percent) * n_unique > mismatch_budget
    )


def _block_pairs(members: DataFrame, block_bytes: int) -> DataFrame:
    """Replicate members into one ``tile`` per pair of blocks in their cell that could yield a new edge.

    A cell's blocks form three consecutive ranges: its largest component (``bulk``), members flagged
    ``aloof``, and all remaining members.
    """
    aloof_bytes = F.sum(col("bytes") * col("aloof").cast("int")).alias("aloof_bytes")
    label_stats = members.groupBy("cell", "label").agg(
        count("*").alias("n"), F.sum("bytes").alias("bytes"), aloof_bytes
    )
    largest_component = F.max(struct("bytes", "label", "aloof_bytes"))
    sizes = {
        "bulk_blocks": largest_component["bytes"],
        "aloof_blocks": F.sum("aloof_bytes") - largest_component["aloof_bytes"],
    }
    sizes["stray_blocks"] = F.sum("bytes") - sum(sizes.values())
    capacity = _block_capacity(F.sum("bytes") / F.sum("n"), block_bytes)
    block_counts = [ceil(size / capacity).alias(name) for name, size in sizes.items()]
    layout = materialize(
        label_stats.groupBy("cell").agg(
            F.sum("n").alias("n"),
            largest_component["label"].alias("bulk"),
            *block_counts
        )
    )

    bulk_blocks, aloof_blocks, remaining_blocks = map(col, sizes)
    n_blocks = bulk_blocks + aloof_blocks + remaining_blocks
    in_bulk = col("label") == col("bulk")
    is_aloof = col("aloof")
    range_start = (
        when(in_bulk, 0)
        .when(is_aloof, bulk_blocks)
        .otherwise(bulk_blocks + aloof_blocks)
    )
    range_size = (
        when(in_bulk, bulk_blocks)
        .when(is_aloof, aloof_blocks)
        .otherwise(remaining_blocks)
    )
    block_id = range_start + pmod(xxhash64("node"), range_size)
    n_skipped = when(in_bulk | is_aloof, range_size).otherwise(0)
    paired_blocks = transform(
        when(n_skipped < n_blocks, sequence(n_skipped, n_blocks - 1)),
        lambda offset: (range_start + offset) % n_blocks,
    )
    tiles = transform(
        paired_blocks,
        lambda other: least(block_id, other) * n_blocks + greatest(block_id, other),
    )
    return (
        HotKeySalter(layout, ["cell"], "n")
        .join(members, layout, by=["node"])
        .withColumn("tile", explode(tiles))
    )
