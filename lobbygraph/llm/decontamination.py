"""Find documents that contain exact or near-exact matches of benchmark passages."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    length,
    size,
    sort_array,
)

from lobbygraph.llm.arrays import WorkerCache, iter_text_slices
from lobbygraph.llm.documents import (
    nondeterministic_udf,
    collect_in_blocks,
    text_digest,
    sanitize_text,
    join_findings,
)
from lobbygraph.llm.phrases import PhraseIndex
from lobbygraph.llm.qgrams import MatchRule, QGramIndex
from lobbygraph.plans.lineage import checkpoint, materialize_batches
from lobbygraph.plans.projections import unique_column_name

LEAKS_SCHEMA = "array<struct<item_id:long,start:int,end:int,edits:int>>"
LEAK_TYPE = pa.struct(
    {"item_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "edits": pa.int32()}
)

# Indexing this much benchmark text takes about 100 MB per worker.
BLOCK_CHARACTERS = 4_000_000
TEXT_BYTES_PER_BATCH = 1 << 19


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_characters: int = BLOCK_CHARACTERS,
    name: str = "leaks",
) -> DataFrame:
    """Add a ``leaks`` column listing the passages of ``benchmark`` (``item_id``, ``text``) in each document.

    Each leak has the ``item_id``, ``start`` and ``end`` character offsets in the document (accurate to
    within the allowed edits), and the minimum ``edits`` over its windows. Matching ignores case,
    punctuation and whitespace. The list is empty for clean, empty or null texts, and for all rows if
    the benchmark is empty. Benchmark items are deduplicated, and those with null text are ignored.

    Time and memory per text are linear in its length. An existing ``leaks`` column is replaced, and
    empty input returns no rows.

    The corpus is scanned once per benchmark block. The first block is matched map-side, so a single
    block needs no corpus shuffle. Results from any remaining blocks are joined in.
    """
    items = benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    blocks = collect_in_blocks(items, length("text"), block_characters)
    leak_columns = (
        _find_block_leaks(documents.sparkSession, block, rule) for block in blocks
    )
    no_leaks = array().cast(LEAKS_SCHEMA)
    first_block_leaks = next(leak_columns, no_leaks)
    other_leaks = materialize_batches(
        documents.select(text_digest().alias("digest"), leaks.alias("found")).filter(
            size("found") > 0
        )
        for leaks in leak_columns
    )
    if other_leaks is None:
        return documents.withColumn(name, sort_array(first_block_leaks))
    findings = checkpoint(
        other_leaks.distinct()
        .groupBy("digest")
        .agg(flatten(collect_list("found")).alias("found"))
    )
    all_leaks = sort_array(concat(first_block_leaks, coalesce(name, no_leaks)))
    return join_findings(documents, findings, name).withColumn(name, all_leaks)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks`` and return the rest unchanged."""
    leaks_col = unique_column_name(documents, "leaks")
    return (
        find_leaks(documents, benchmark, rule, name=leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def count_hits_per_item(documents: DataFrame, name: str = "leaks") -> DataFrame:
    """Count the matching documents (``n_documents``) per ``item_id`` in the output of ``find_leaks``.

    An item that matches very many documents is usually too short or too generic to be a real leak.
    Prefer removing it from the benchmark to dropping those documents from the corpus.
    """
    hits = documents.select(explode(array_distinct(col(name).item_id)).alias("item_id"))
    return hits.groupBy("item_id").agg(count("*").alias("n_documents"))


def _find_block_leaks(spark: SparkSession, block: pa.Table, rule: MatchRule) -> Column:
    """Return a column of the passages in each row's text that match one block of benchmark items."""
    indexes = WorkerCache(spark, _build_indexes, block["text"].to_pylist(), rule)
    item_ids = spark.sparkContext.broadcast(block["item_id"].to_pylist())

    def find_batch_leaks(texts: pa.Array) -> pa.Array:
        leaks = []
        for text_slice in iter_text_slices(texts, TEXT_BYTES_PER_BATCH):
            slice_leaks, strings = [
                [] for _ in range(len(text_slice))
            ], text_slice.to_pylist()
            for text_idx, item_idx, *passage in _merge_overlapping_passages(
                match for index in indexes.get() for match in index.passages(strings)
            ):
                slice_leaks[text_idx].append((item_ids.value[item_idx], *passage))
            leaks += slice_leaks
        return pa.array(leaks, pa.list_(LEAK_TYPE))

    return nondeterministic_udf(find_batch_leaks, LEAKS_SCHEMA)(sanitize_text())


def _build_indexes(items: list[str], rule: MatchRule) -> tuple[QGramIndex, PhraseIndex]:
    return QGramIndex(items, rule), PhraseIndex(items, rule.exact_words)


def _merge_overlapping_passages(
    passages: Iterable[tuple[int, ...]],
) -> list[tuple[int, ...]]:
    """Merge overlapping passages for the same text and item, keeping the minimum edit count."""
    merged = []
    for text_idx, item_idx, start, end, edits in sorted(passages):
        if merged and merged[-1][:2] == (text_idx, item_idx) and start <= merged[-1][3]:
            _, _, start, prev_end, prev_edits = merged.pop()
            end = max(end, prev_end)
            edits = min(edits, prev_edits)
        merged.append((text_idx, item_idx, start, end, edits))
    return merged
