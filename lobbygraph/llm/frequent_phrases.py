"""Two-pass frequent phrase mining with exact counts per language.

Based on the SON algorithm: Savasere, Omiecinski and Navathe, "An Efficient Algorithm for Mining Association
Rules in Large Databases" (1995). A phrase that is frequent in the corpus is frequent in at least one shard,
provided the support threshold is scaled to that shard's share of the corpus.

1. Mine each shard in full at its local support threshold. Only hashes are shuffled, four bytes per phrase.
2. Take the union of the per-shard results as the candidate set.
3. In a second pass, rebuild the text of each candidate occurrence and count it exactly. Hash collisions
   can therefore add candidates but never change a count.

The number of shards must stay small, or the local support would drop to 1 and make every phrase a candidate.
A shard can thus be too large for one task, so its phrases are hash-partitioned into *cells* of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from lobbygraph.llm.arrays import (
    WorkerCache,
    get_bytes_and_offsets,
    iter_batch_slices,
    run_starts,
)
from lobbygraph.llm.clauses import Clauses, build_phrases
from lobbygraph.llm.documents import language_or_default, sanitize_text
from lobbygraph.llm.key_filter import MAX_FILTER_BYTES, BloomFilter, build_bloom_filter
from lobbygraph.plans.joins import repartition_across_cores
from lobbygraph.plans.limits import get_shuffle_partitions
from lobbygraph.plans.lineage import materialize_step

COUNT_SCHEMA = "lang string, n_words int, phrase string, count long"
# Target local support threshold, which determines the number of shards.
LOCAL_SUPPORT = 12
MAX_SHARDS = 256
# Approximate input text size per cell, equivalent to about three million phrases.
CELL_BYTES = 8 << 20
TEXT_BYTES_PER_BATCH = 2 << 20


def frequent_phrases(
    documents: DataFrame,
    min_count: int,
    longest: int,
    cell_bytes: int = CELL_BYTES,
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Count every ``phrase`` of up to ``longest`` words that occurs at least ``min_count`` times in a ``lang``.

    Texts are split into clauses on ``.,;:!?`` and line breaks, then into words on blanks, with A-Z
    lowercased. Overlapping occurrences are all counted. The empty phrase (``n_words`` = 0) is counted once
    per word, so its ``count`` is the language's total word count. The result is materialized.

    The second pass looks up candidates in a Bloom filter of at most ``filter_bytes``. An undersized filter
    causes more false positives to be counted but does not change the result.
    """
    if min(min_count, longest) < 1:
        raise ValueError("the least count and the greatest length must be positive")
    spark = documents.sparkSession
    num_shards = min(max(min_count // LOCAL_SUPPORT, 1), MAX_SHARDS)
    texts = documents.select(
        pmod(xxhash64("doc_id", "text"), lit(num_shards)).alias("shard"),
        language_or_default().alias("lang"),
        xxhash64(language_or_default()).alias("seed"),
        sanitize_text().alias("text"),
    )
    plan = plan_shards(texts, min_count, longest, cell_bytes)

    def count_frequent_phrases() -> DataFrame:
        candidates = materialize_step(
            spark, lambda: find_locally_frequent_keys(texts, plan).distinct()
        )
        filter_cache = WorkerCache(
            spark, BloomFilter, *build_bloom_filter(candidates, filter_bytes)
        )
        partial_counts = texts.mapInArrow(
            partial(plan.count_candidates, filter_cache), COUNT_SCHEMA
        )
        totals = partial_counts.groupBy("lang", "n_words", "phrase").agg(
            F.sum("count").alias("count")
        )
        return totals.filter(col("count") >= min_count)

    return materialize_step(spark, count_frequent_phrases)


@dataclass(frozen=True)
class ShardPlan:
    """Per-shard support thresholds and the number of leading hash bits that assign a phrase to a cell.

    A phrase's *key* is those bits plus the next 32, which form its fingerprint within the cell.
    """

    supports: tuple[int, ...]
    cell_bits: int
    longest: int

    def count_candidates(
        self, candidates: WorkerCache, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, TEXT_BYTES_PER_BATCH):
            clauses = Clauses(batch["text"])
            languages = batch["lang"].dictionary_encode()
            words = clauses.words()
            languages = languages.take(clauses.owners)
            yield from _count_by_phrase(languages, pa.repeat("", len(words)), 0)
            for n_words, (starts, keys) in enumerate(self._keyed(clauses, batch), 1):
                hits = starts[candidates.get().may_hold(keys)]
                yield from _count_by_phrase(
                    languages.take(hits), build_phrases(words, hits, n_words), n_words
                )

    def _keyed(
        self, clauses: Clauses, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for starts, hashes in clauses.phrases(
            batch["seed"].to_numpy().view(np.uint64), self.longest
        ):
            yield starts, hashes >> (32 - self.cell_bits)

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition fingerprints by shard and cell, capping repeats per batch at the local support to limit skew."""
        for batch in iter_batch_slices(batches, TEXT_BYTES_PER_BATCH):
            shards = batch["shard"].to_numpy()
            for shard in np.unique(shards):
                shard_batch = batch.filter(shards == shard)
                keys = np.concatenate(
                    [
                        keys
                        for _, keys in self._keyed(
                            Clauses(shard_batch["text"]), shard_batch
                        )
                    ]
                )
                keys = _cap_occurrences(keys, self.supports[shard])
                cell_starts = run_starts(keys >> 32)
                buffers = (
                    4 * np.append(cell_starts, len(keys)).astype(np.int32),
                    keys.astype(np.uint32),
                )
                packed = pa.Array.from_buffers(
                    pa.binary(), len(cell_starts), [None, *map(pa.py_buffer, buffers)]
                )
                cell_ids = (keys[cell_starts] >> 32).view(np.int64)
                shard_ids = np.full(len(cell_starts), shard)
                yield pa.record_batch(
                    {"shard": shard_ids, "cell": cell_ids, "fingerprints": packed}
                )


def plan_shards(
    texts: DataFrame, min_count: int, longest: int, cell_bytes: int
) -> ShardPlan:
    """Scale the support threshold to each shard's share of the text and choose the number of cells.

    There are enough cells to bound their size in the largest shard and to fill the shuffle partitions.
    """
    sizes = dict(
        texts.groupBy("shard").agg(F.sum(1 + octet_length("text"))).collect()
    ) or {0: 1}
    supports = [
        -(-min_count * sizes.get(shard, 1) // sum(sizes.values()))
        for shard in range(max(sizes) + 1)
    ]
    num_cells = max(
        max(sizes.values()) // cell_bytes,
        get_shuffle_partitions(texts.sparkSession) // len(sizes),
    )
    return ShardPlan(tuple(supports), num_cells.bit_length(), longest)


def find_locally_frequent_keys(texts: DataFrame, plan: ShardPlan) -> DataFrame:
    """Return each phrase's ``key`` once for every shard in which it meets the local support threshold."""

    def mine_cell(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard, cell = (scalar.as_py() for scalar in group_key)
        yield pa.record_batch(
            {
                "key": cell << 32
                | _find_frequent_fingerprints(plan.supports[shard], batches).astype(
                    np.int64
                )
            }
        )

    fingerprints = texts.drop("lang").mapInArrow(
        plan.deal, "shard long, cell long, fingerprints binary"
    )
    return (
        repartition_across_cores(fingerprints, ["shard", "cell"])
        .groupBy("shard", "cell")
        .applyInArrow(mine_cell, "key long")
    )


def _find_frequent_fingerprints(
    min_support: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return the fingerprints that occur at least ``min_support`` times in one cell.

    Memory use scales with the number of distinct fingerprints rather than the input size.
    """
    seen, pending = np.zeros(0, np.uint32), []
    for batch in batches:
        pending.append(get_bytes_and_offsets(batch["fingerprints"])[0].view(np.uint32))
        if sum(map(len, pending)) > len(seen):
            seen = _cap_occurrences(np.concatenate([seen, *pending]), min_support)
            pending = []
    seen = (
        _cap_occurrences(np.concatenate([seen, *pending]), min_support)
        if pending
        else seen
    )
    shifted = seen[min_support - 1 :]
    return shifted[shifted == seen[: len(shifted)]]


def _cap_occurrences(values: np.ndarray, max_count: int) -> np.ndarray:
    """Sort the values and keep at most ``max_count`` occurrences of each."""
    sorted_values = np.sort(values)
    keep_mask = np.ones(len(values), bool)
    keep_mask[max_count:] = sorted_values[max_count:] != sorted_values[:-max_count]
    return sorted_values[keep_mask]


def _count_by_phrase(
    languages: pa.DictionaryArray, phrases: pa.Array, n_words: int
) -> list[pa.RecordBatch]:
    occurrences = pa.table({"lang": languages.indices, "phrase": phrases})
    counts = occurrences.group_by(["lang", "phrase"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    columns = {
        "lang": languages.dictionary.take(counts["lang"]),
        "n_words": np.full(len(counts), n_words, np.int32),
        "phrase": counts["phrase"],
        "count": counts["count_all"],
    }
    return pa.table(columns).to_batches()
