"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split. Chunks are placed in descending order of
length, each in the open sequence with the least remaining capacity that fits it (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024).
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from lobbygraph.llm.arrays import to_list_array
from lobbygraph.llm.tokens import ID_TYPE, DocumentChunker
from lobbygraph.plans.lineage import materialize
from lobbygraph.plans.projections import unique_column_name

# Enough chunks to almost always find a tight fit, while keeping tasks small even with token IDs included.
PIECES_PER_SHARD = 32_768
# A task buffers 8 MB of token IDs while packing. The partially filled last sequence wastes about 0.1% of that.
TOKENS_PER_SHARD = 1 << 21
TOKENS_PER_BATCH = 1 << 18
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids array<int>, "
    "pieces array<struct<offset:long,length:long,doc_id:long,start:long>>"
)
PLACEMENT_TYPE = pa.struct(
    dict.fromkeys(("offset", "length", "doc_id", "start"), pa.int64())
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int,
    pad_id: int = 0,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Pack documents into training sequences with ``n_tokens``, padded ``input_ids`` and ``pieces`` columns.

    Chunking matches ``tokenize_and_chunk``, which documents the edge cases. The chunk offsets in ``pieces``
    let an attention mask separate documents. Sequences are padded to ``window`` unless their length is
    a power of two. Chunks of equal length are placed in ascending ``doc_id`` order.

    Each task packs its partition one shard at a time, so token IDs are never materialized or shuffled.
    Shuffle the input first if it is sorted by length, or shards will lack short chunks to fill the gaps.
    """
    chunker = DocumentChunker(documents.sparkSession, tokenizer_file, eos_id, window)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            sequence_ids = count(first_batch["serial"][0].as_py())
            for shard in _iter_shards(
                chunker.cut(chain([first_batch], batches)), tokens_per_shard
            ):
                yield from _build_sequences(shard, sequence_ids, window, pad_id)

    texts = documents.select(
        *chunker.inputs(), monotonically_increasing_id().alias("serial")
    )
    return texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def place_pieces(
    chunks: DataFrame, window: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``. Its ``length`` must be from 1 to ``window``.

    Chunks are distributed evenly across shards regardless of content, so duplicate rows and IDs are
    packed like any others. Spark sorts each shard and a task places its chunks in one streaming pass.
    Chunks of equal length are placed in ascending ``doc_id`` order. Offsets are contiguous, but
    sequence IDs may have gaps. Other columns pass through, and empty input produces empty output.
    """
    row_id_col = unique_column_name(chunks, "serial")
    # Materialize so that row IDs are stable across task retries.
    materialized = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    shards = max(1, -(-materialized.count() // pieces_per_shard))
    longest_first = (
        materialized.repartitionById(
            shards, pmod(xxhash64(row_id_col), lit(shards)).cast("int")
        )
        .sortWithinPartitions(desc("length"), "doc_id", row_id_col)
        .drop(row_id_col)
        .select(
            struct("*").alias("piece"),
            "length",
            spark_partition_id().cast("long").alias("sequence_id"),
            lit(0).cast("long").alias("offset"),
        )
    )
    placed = longest_first.mapInArrow(
        partial(_place_shard, window=window, shards=shards), longest_first.schema
    )
    return placed.select("piece.*", "sequence_id", "offset")


def _iter_shards(
    batches: Iterator[pa.RecordBatch], tokens_per_shard: int
) -> Iterator[list[dict]]:
    """Group consecutive chunks into shards of at least ``tokens_per_shard`` tokens, then yield the remainder."""
    shard, token_count = [], 0
    for chunk in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard.append(chunk)
        token_count += chunk["length"]
        if token_count >= tokens_per_shard:
            yield shard
            shard, token_count = [], 0
    yield shard


def _build_sequences(
    chunks: list[dict], sequence_ids: Iterator[int], window: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    open_sequences = OpenSequences(window)
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(
        chunks, key=lambda chunk: (-chunk["length"], chunk["doc_id"] or 0)
    ):
        sequence_index, chunk["offset"] = open_sequences.place(chunk["length"])
        chunks_by_sequence[sequence_index].append(chunk)

    sequences = list(chunks_by_sequence.values())
    batch_size = 1 + TOKENS_PER_BATCH // window
    for batch in (
        sequences[start : start + batch_size]
        for start in range(0, len(sequences), batch_size)
    ):
        lengths = np.array(
            [sequence[-1]["offset"] + sequence[-1]["length"] for sequence in batch]
        )
        ids = np.full((len(batch), window), pad_id, np.int32)
        positions = np.arange(window)
        ids[positions < lengths[:, None]] = np.frombuffer(
            b"".join(chunk["ids"] for chunk in chain(*batch)), ID_TYPE
        )
        padded_lengths = np.where(np.bitwise_count(lengths) == 1, lengths, window)
        yield pa.record_batch(
            {
                "sequence_id": [next(sequence_ids) for _ in batch],
                "n_tokens": lengths,
                "input_ids": to_list_array(
                    ids[positions < padded_lengths[:, None]], padded_lengths
                ),
                "pieces": pa.array(batch, pa.list_(PLACEMENT_TYPE)),
            }
        )


def _place_shard(
    batches: Iterator[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Populate ``sequence_id`` and ``offset``. IDs start at the shard index and step by ``shards`` to stay unique."""
    open_sequences = OpenSequences(window)
    for batch in batches:
        placements = [
            open_sequences.place(length) for length in batch["length"].to_pylist()
        ]
        sequence_indices, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        sequence_ids = batch["sequence_id"].to_numpy() + sequence_indices * shards
        yield pa.record_batch(
            [*batch.columns[:-2], sequence_ids, offsets], schema=batch.schema
        )


class OpenSequences:
    """Partially filled sequences, tracked in a segment tree indexed by remaining capacity.

    Leaf ``c`` holds ``c`` if some sequence has exactly that capacity left and 0 otherwise. Each internal
    node holds the maximum of its children. The tree's size depends only on the window size.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fit sequence, or a new one if none fits. Return the sequence index and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not go into a window of {self._window}"
            )
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            sequence_index = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            sequence_index = self._opened
            self._opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(sequence_index)
            self._refresh(capacity - length)
        return sequence_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        value = capacity if self._with_room[capacity] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])
