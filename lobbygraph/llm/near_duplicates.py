"""Near-duplicate document grouping with circulant MinHash, LSH banding and exact Jaccard verification.

1. Collapse exact duplicates into one *node*, with one bucket per band of its signature.
2. Group buckets shared by multiple nodes into *cells*, so that each text is shuffled roughly once
   rather than once per band or candidate pair.
3. Verify each cell's candidate pairs on their full shingle sets (``verification``). Tasks emit only
   enough edges to span the components they find, never all matching pairs.
4. Take the connected components of those edges as the duplicate groups.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    inline,
    monotonically_increasing_id,
    struct,
)

from lobbygraph.llm.arrays import WorkerCache, to_list_array, to_struct_array
from lobbygraph.llm.documents import (
    nondeterministic_udf,
    select_keyed_texts,
    join_findings,
    join_text,
)
from lobbygraph.llm.minhash import CirculantMinHash, SimilarityRule, shingle_sets
from lobbygraph.llm.verification import BLOCK_BYTES, verified_components
from lobbygraph.plans.joins import HotKeySalter, target_rows_per_task
from lobbygraph.plans.lineage import checkpoint, short_lived_intermediates, materialize
from lobbygraph.plans.projections import unique_column_name


class _Grouping(NamedTuple):
    """Per-document ``digest`` and ``n_shingles``, and group assignments for texts with exact or near duplicates."""

    documents: DataFrame
    groups: DataFrame


def near_duplicate_groups(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    ``component_id`` is the lowest id in the document's connected component. Null or empty texts have
    no shingles and match nothing. Duplicate rows get the same result, while rows that only share an id
    are treated as separate documents. ``component_id`` is null only if every id in the group is null.
    Time and memory per text are linear in its length. No other columns are read or returned, and
    empty input returns an empty DataFrame.
    """
    with short_lived_intermediates():
        doc_digests, groups = _group(documents, rule, block_bytes)
        grouped = HotKeySalter(groups, ["digest"], "copies").join(
            doc_digests, groups, "left", by=["doc_id"]
        )
        component = coalesce("component_id", "doc_id")
        is_kept = col("doc_id").eqNullSafe(component)
        return checkpoint(
            grouped.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate each group to exactly one unmodified row with the lowest id. Texts without words are all kept."""
    with short_lived_intermediates():
        groups = _group(documents, rule, block_bytes).groups
        group_info = struct(
            "component_id",
            "keeper",
            (col("keeper") == col("digest")).alias("is_kept_text"),
        )
        findings = checkpoint(groups.select("digest", group_info.alias("found")))
    group_col = unique_column_name(documents, "group")
    group = col(group_col)
    should_keep = group.isNull() | (
        group.is_kept_text & group.component_id.eqNullSafe(col("doc_id"))
    )
    retained = join_findings(documents, findings, group_col).filter(should_keep)
    if (
        documents.groupBy("doc_id")
        .agg(count("*").alias("rows"))
        .filter(col("rows") > 1)
        .isEmpty()
    ):
        return retained.drop(group_col)
    return (
        retained.filter(group.isNull())
        .union(retained.filter(group.isNotNull()).dropDuplicates([group_col]))
        .drop(group_col)
    )


def _group(documents: DataFrame, rule: SimilarityRule, block_bytes: int) -> _Grouping:
    texts = select_keyed_texts(documents)
    sketches = materialize(_compute_signatures(texts, rule))
    nodes = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = materialize(
        _assign_cells(nodes).join(nodes.select("node", "digest", "n_shingles"), "node")
    )
    members = materialize(
        join_text(candidates, texts).select(
            "node", "n_shingles", "text", inline("cells")
        )
    )
    return _Grouping(
        sketches.drop("buckets"),
        _build_groups(nodes, verified_components(members, rule, block_bytes)),
    )


def _compute_signatures(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    hasher = WorkerCache(texts.sparkSession, partial(CirculantMinHash, rule))

    def compute_sketches(batch: pa.Array) -> pa.Array:
        shingle_counts, signatures = [], []
        for shingles in shingle_sets(batch, rule.shingle_words):
            shingle_counts.append(len(shingles))
            if len(shingles):
                signatures.append(hasher.get().signature(shingles))
        buckets = to_list_array(
            hasher.get().buckets(signatures).ravel(),
            np.sign(shingle_counts) * rule.bands,
        )
        return to_struct_array(
            n_shingles=pa.array(shingle_counts, pa.int64()), buckets=buckets
        )

    sketch = nondeterministic_udf(
        compute_sketches, "n_shingles long, buckets array<long>"
    )("text")
    return texts.select("doc_id", "digest", sketch.alias("sketch")).select(
        "doc_id", "digest", "sketch.*"
    )


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` that has candidates to ``cells``, listing its shared buckets in each cell.

    ``company`` is the total size of those buckets and is highest for the cell's most representative text.
    A bucket's leader is its lowest node id, and its cell is the lowest leader among that leader's buckets.
    This single propagation step co-locates near duplicates without chaining the whole corpus into one cell.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("n_nodes"))
        .filter(col("n_nodes") > 1)
    )
    collisions = HotKeySalter(buckets, ["bucket"], "n_nodes").join(
        node_buckets, buckets
    )
    node_leaders = materialize(
        collisions.groupBy("node", "leader").agg(
            collect_list("bucket").alias("buckets"), F.sum("n_nodes").alias("sizes")
        )
    )
    leader_cells = (
        node_leaders.groupBy("node").agg(F.min("leader")).toDF("leader", "cell")
    )
    return (
        HotKeySalter(
            node_leaders,
            ["leader"],
            per_task=target_rows_per_task(nodes.sparkSession, node_leaders.count()),
        )
        .join(node_leaders, leader_cells, by=["node"])
        .repartition("node")
        .groupBy("node", "cell")
        .agg(
            flatten(collect_list("buckets")).alias("buckets"),
            F.sum("sizes").alias("company"),
        )
        .groupBy("node")
        .agg(collect_list(struct("cell", "buckets", "company")).alias("cells"))
    )


def _build_groups(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` in a multi-row group to the group's ``component_id`` and canonical digest (``keeper``)."""
    labelled = nodes.join(components, "node", "left").select(
        "digest", "doc_id", "copies", coalesce("component", "node").alias("component")
    )
    canonical = F.min(struct(col("doc_id").isNull(), "doc_id", "digest"))
    groups = materialize(
        labelled.groupBy("component")
        .agg(
            canonical.doc_id.alias("component_id"),
            canonical.digest.alias("keeper"),
            F.sum("copies").alias("n_rows"),
        )
        .filter(col("n_rows") > 1)
    )
    grouped = HotKeySalter(groups, ["component"], "n_rows").join(labelled, groups)
    return materialize(grouped.select("digest", "copies", "component_id", "keeper"))
