"""NumPy and Arrow helpers for code that runs on executors."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Process text in slices of this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 17
SLICE_ROWS = 1 << 10
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
GOLDEN_RATIO = 0x9E3779B97F4A7C15


class WorkerCache:
    """A value built from broadcast data once per Python worker and cached across tasks.

    Workers are reused across jobs. Freed memory is released before and after the build, so that a
    sequence of jobs needs no more memory than its largest job.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[..., Any], *data: Any
    ) -> None:
        self._build = build
        self._shelf = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        cache = self._shelf.value
        if "built" not in cache:
            release_free_memory()
            cache["built"] = self._build(*cache["data"])
            release_free_memory()
        return cache["built"]


def release_free_memory() -> None:
    """Return freed memory held by the Arrow and glibc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position of ``data`` as an integer, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of a byte or code point array. Spans must be non-empty."""
    starts = starts * values.itemsize
    ends = ends * values.itemsize
    chunk_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    positions = np.repeat(starts - 8 * offsets[:-1], chunk_counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining = np.repeat(ends, chunk_counts) - positions
    chunks = sliding_uint64(values.view(np.uint8))[positions] & LOW_BYTE_MASKS.take(
        remaining, mode="clip"
    )
    return np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO), offsets[:-1]
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are spaces, tabs or line breaks."""
    return (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, which must not contain nulls."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices within the byte and row limits. An oversized text gets its own slice."""
    _, offsets = get_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        count = int(np.clip(rows_within_limit, 1, max_rows))
        yield texts.slice(start, count)
        start += count


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive batch slices with at most ``max_bytes`` of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        offset = 0
        for texts in iter_text_slices(batch["text"], max_bytes, len(batch)):
            yield batch.slice(offset, len(texts))
            offset += len(texts)


def to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert numeric lists to matrix rows, truncated or zero-padded to ``width`` (default: the longest list)."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)), np.float64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
